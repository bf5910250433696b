"""Test models against known results, simple baselines and held-out data."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from meterloom.definitions import load_sql_definition
from meterloom.models.baseline import fit_baselines
from meterloom.models.forecast import hourly_load_forecast
from meterloom.models.load_profiles import load_profile_clusters
from meterloom.models.point_names import point_name_classifier
from tests.support import (
    at,
    make_dataframe,
    land,
    collect_rows,
    run_duckdb_query,
    collect_values,
)


def test_baseline_recovers_linear_fit_and_skips_constant_or_short_series(spark):
    days = [("line", "w", 1e6 + 2.5 * n, float(n)) for n in range(14)]
    days += [("flat", "w", float(n), 0.0) for n in range(20)]
    days += [("short", "w", float(n), float(n)) for n in range(13)]
    df = make_dataframe(
        spark,
        "cups string, station_id string, kwh double, heating_degrees double",
        days,
    )
    ((cups, _, n_days, *fit_values),) = collect_rows(fit_baselines(df))
    assert (cups, n_days) == ("line", 14)
    assert fit_values == pytest.approx([1e6, 2.5, 0.0], abs=1e-6)


def _read_normalized_profiles(input_dir: str) -> dict[str, np.ndarray]:
    hourly_means = run_duckdb_query(load_sql_definition("hourly_means"), input_dir)
    means_by_supply = defaultdict(list)
    for row in hourly_means.to_pylist():
        means_by_supply[row["cups"]].append(row["mean"])
    return {
        cups: np.array(means) / sum(means)
        for cups, means in means_by_supply.items()
        if len(means) == 24 and sum(means)
    }


def _distances_to_centroids(profiles: np.ndarray, labels: np.ndarray) -> np.ndarray:
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in labels])
    return np.linalg.norm(profiles - centroids, axis=1)


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_clustering_is_no_worse_than_peak_period_baseline(
    spark, request, warehouse, data
):
    input_dir = request.getfixturevalue(data)
    profiles_by_supply = _read_normalized_profiles(input_dir)
    rows = collect_rows(
        load_profile_clusters(spark, input_dir, warehouse=warehouse.root)
    )
    supplies, _, clusters, distances = map(np.array, zip(*rows, strict=True))
    assert list(supplies) == list(profiles_by_supply) and set(clusters) <= {0, 1, 2, 3}

    profiles = np.array(list(profiles_by_supply.values()))
    assert distances == pytest.approx(
        _distances_to_centroids(profiles, clusters), abs=1e-9
    )
    baseline_distances = _distances_to_centroids(
        profiles, profiles.reshape(-1, 4, 6).sum(axis=2).argmax(axis=1)
    )
    assert (distances**2).sum() <= (baseline_distances**2).sum() + 1e-12
    assert warehouse.table("models/load_profiles").read().count() == 24 * len(
        set(clusters)
    )


def test_clustering_returns_empty_without_complete_profiles(spark, data_dir):
    land(
        data_dir,
        meter_readings=[(1, "distributor", "S", "data_1h", at("2022-01-01"), 1.0)],
    )
    assert load_profile_clusters(spark, data_dir).isEmpty()


def test_forecast_outperforms_per_supply_mean(spark, sample_dir, warehouse):
    forecast = hourly_load_forecast(spark, sample_dir, warehouse=warehouse.root)
    assert set(collect_values(forecast.groupBy("cups").count(), "count")) == {168}
    assert forecast.filter("forecast_kwh BETWEEN 0 AND 1e9").count() == forecast.count()
    metrics = warehouse.table("reports/hourly_load_forecast_error").read().first()
    assert metrics.n_hours > 1000
    assert metrics.error_kwh <= 0.8 * metrics.error_of_mean_kwh


def test_forecast_week_does_not_leak_into_training(spark, data_dir):
    start, hour = at("2022-04-03"), timedelta(hours=1)
    series = {
        "enough": [(start - n * hour, 2.0) for n in range(1, 337)] + [(start, 900.0)],
        "one short": [(start - n * hour, 2.0) for n in range(336)],
        "old and sparse": [
            (at("1970-01-01") + n * 168 * hour, 2.0) for n in range(336)
        ],
    }
    rows = [
        (cups, "data_1h", *reading)
        for cups, readings in series.items()
        for reading in readings
    ]
    land(
        data_dir,
        meter_readings=[(n, "distributor", *row) for n, row in enumerate(rows)],
    )
    forecast = hourly_load_forecast(spark, data_dir)
    assert collect_rows(forecast.groupBy("cups").count()) == [
        ("enough", 168),
        ("old and sparse", 168),
    ]
    assert collect_values(forecast, "forecast_kwh") == pytest.approx([2.0] * 336)
    assert collect_rows(forecast.dropna(), "hour_start", "actual_kwh") == [
        (start, 900.0)
    ]


def test_forecast_is_robust_to_single_outlier(spark, data_dir):
    timestamps = [at("2022-04-03") - timedelta(hours=n) for n in range(1, 1000)]
    rows = [("distributor", "S", "data_1h", ts, 2.0) for ts in timestamps]
    rows.append(("distributor", "S", "data_1h", timestamps[30], 50_000.0))
    land(data_dir, meter_readings=[(n, *row) for n, row in enumerate(rows)])
    assert (
        max(collect_values(hourly_load_forecast(spark, data_dir), "forecast_kwh")) < 3
    )


def test_classifier_meets_accuracy_threshold_on_held_out_points(
    spark, sample_dir, warehouse
):
    predictions = point_name_classifier(spark, sample_dir, warehouse=warehouse.root)
    is_correct = collect_values(
        predictions.filter("row_role = 'test'"), "predicted_name = standard_name"
    )
    metrics = warehouse.table("reports/point_names_accuracy").read().first()
    assert metrics.accuracy == pytest.approx(np.mean(is_correct))
    assert metrics.accuracy >= 0.7


def test_held_out_labels_do_not_leak_into_training(spark, data_dir):
    def make_point(point_id, name, label):
        return {"point_id": point_id, "point_name": name, "standard_name": label}

    land(
        data_dir,
        device_points=[
            make_point(5, "Sonda CO2", "held out"),
            make_point(6, None, None),
        ],
    )
    assert collect_values(point_name_classifier(spark, data_dir), "predicted_name") == [
        None,
        None,
    ]
    training_points = [
        make_point(1, "Aula3.TempAmbient", "zone"),
        make_point(2, "T", "zone"),
        make_point(3, "CO2_zona", "co2"),
    ]
    land(data_dir, device_points=training_points)
    assert collect_rows(point_name_classifier(spark, data_dir))[3:] == [
        (5, "test", "held out", "co2"),
        (6, "unlabelled", None, "zone"),
    ]
