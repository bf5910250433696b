"""K-means clustering of supply points by the shape of their daily load profile.

Clusters are initialized by peak time of day, and no iteration can increase the clustering cost.
The result is therefore deterministic and at least as good as that heuristic. MLlib offers only
random initialization, which guarantees neither.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_position,
    avg,
    col,
    collect_list,
    count,
    expr,
    lit,
    map_entries,
    max_by,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from meterloom.functions.numbers import is_finite
from meterloom.functions.times import local_hour
from meterloom.operators.columns import with_column_computed_once
from meterloom.reports.consumption import get_valid_readings
from meterloom.session import checkpoint
from meterloom.sinks.warehouse import Warehouse
from meterloom.sources.tables import read_table

HOURS_PER_DAY = 24
NUM_CLUSTERS = 4

# Iteration stops when no centroid moves farther than this.
CONVERGENCE_TOLERANCE = 1e-4

# The mean profile of each cluster; the only data collected to the driver.
Centroids = dict[int, list[float]]


def load_profiles(readings: DataFrame) -> DataFrame:
    """Compute each supply point's ``profile``: mean usage per local hour, normalized to sum to 1."""
    hourly_means = sort_array(collect_list(struct("hour", "mean"))).mean
    return (
        readings.groupBy("cups", local_hour(col("measured_at")).alias("hour"))
        .agg(avg("kwh").alias("mean"), count("*").alias("n"))
        .groupBy("cups")
        .agg(
            F.sum("n").alias("n_hours"),
            hourly_means.alias("means"),
            F.sum("mean").alias("total"),
        )
        .filter(
            (size("means") == HOURS_PER_DAY)
            & (col("total") > 0)
            & is_finite(col("total"))
        )
        .selectExpr(
            "cups", "n_hours", "transform(means, mean -> mean / total) AS profile"
        )
    )


def peak_block_index(profile: Column) -> Column:
    """Return the index of the equal-width time block with the most load, the earliest on ties."""
    block_hours = HOURS_PER_DAY // NUM_CLUSTERS
    block_sums = transform(
        sequence(lit(1), lit(HOURS_PER_DAY), lit(block_hours)),
        lambda start: aggregate(
            F.slice(profile, start, block_hours), lit(0.0), lambda acc, x: acc + x
        ),
    )
    return (array_position(block_sums, array_max(block_sums)) - 1).cast("int")


def distance(profile: Column, centroid: Column) -> Column:
    """Return the Euclidean distance between two profiles."""
    squared_diffs = zip_with(profile, centroid, lambda a, b: (a - b) * (a - b))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def cluster_profiles(profiles: DataFrame) -> tuple[DataFrame, Centroids]:
    """Run k-means and return the profiles with their ``cluster_no``, plus the centroids."""
    assignments = with_column_computed_once(
        profiles, "cluster_no", peak_block_index(col("profile"))
    )
    centroids = _compute_centroids(assignments)
    while centroids:
        seeds = _reseed_empty_clusters(profiles, centroids)
        assignments = with_column_computed_once(
            profiles, "cluster_no", _nearest_centroid(seeds).cluster_no
        )
        previous = centroids
        centroids = _compute_centroids(assignments)
        if _has_converged(previous, centroids):
            break
    return assignments, centroids


def compute_mean_hourly_shares(assignments: DataFrame) -> DataFrame:
    """Return each cluster's mean profile, with one row per ``hour``."""
    hourly_shares = assignments.select(
        "cluster_no", posexplode("profile").alias("hour", "share")
    )
    return hourly_shares.groupBy("cluster_no", "hour").agg(avg("share").alias("share"))


def _compute_centroids(assignments: DataFrame) -> Centroids:
    centroids: Centroids = {}
    for row in sorted(compute_mean_hourly_shares(assignments).collect()):
        centroids.setdefault(row.cluster_no, []).append(row.share)
    return centroids


def _build_centroid_map(centroids: Centroids) -> Column:
    entries = (
        f"{cluster_no}, array({', '.join(f'{share!r}D' for share in centroid)})"
        for cluster_no, centroid in centroids.items()
    )
    return expr(f"map({', '.join(entries)})").cast("map<int, array<double>>")


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return the ``distance`` and ``cluster_no`` of the centroid nearest to a row's profile."""

    def to_distance_struct(entry: Column) -> Column:
        centroid_distance = distance(col("profile"), entry.value)
        return struct(
            centroid_distance.alias("distance"), entry.key.alias("cluster_no")
        )

    return array_min(
        transform(map_entries(_build_centroid_map(centroids)), to_distance_struct)
    )


def _reseed_empty_clusters(profiles: DataFrame, centroids: Centroids) -> Centroids:
    """Reseed each empty cluster with the profile farthest from its nearest centroid."""
    seeds = dict(centroids)
    for cluster_no in sorted(set(range(NUM_CLUSTERS)) - set(centroids)):
        farthest_profile = max_by(
            "profile", struct(_nearest_centroid(seeds).distance, "cups")
        )
        seeds[cluster_no] = profiles.agg(farthest_profile).first()[0]
    return seeds


def _has_converged(previous: Centroids, current: Centroids) -> bool:
    """Compare centroids by position, since a cluster of identical profiles may be renumbered."""

    def is_within_tolerance(centroid: list[float]) -> bool:
        return any(
            math.dist(centroid, old) <= CONVERGENCE_TOLERANCE
            for old in previous.values()
        )

    return all(map(is_within_tolerance, current.values()))


def load_profile_clusters(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Group supply points into four clusters by daily load profile and store the centroids."""
    readings = get_valid_readings(read_table(spark, data_dir, "meter_readings"))
    assignments, centroids = cluster_profiles(checkpoint(load_profiles(readings)))
    Warehouse(spark, warehouse).table("models/load_profiles").replace(
        compute_mean_hourly_shares(assignments)
    )
    centroid_distance = distance(
        col("profile"), _build_centroid_map(centroids)[col("cluster_no")]
    )
    return assignments.select(
        "cups", "n_hours", "cluster_no", centroid_distance.alias("distance")
    )
