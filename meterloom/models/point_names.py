"""Predict standard names for catalogue points from manually labelled examples.

The model is naive Bayes over a point's type and the tokens in its name and description. Labels are
free text with unbounded cardinality, so the model is a sparse table applied with joins rather than
a matrix that must fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    get,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
)

from meterloom.operators.joins import prepare_for_skew_join, salted_join
from meterloom.session import materialize
from meterloom.sinks.warehouse import Warehouse
from meterloom.sources.tables import read_table

# Hold out every fifth labelled point as the test set.
TEST_SPLIT_MODULUS = 5

# Smoothing: the assumed probability of a feature that was never observed with a label.
UNSEEN_FEATURE_PROB = 0.001

# Weights are stored as integers so that sums do not depend on aggregation order.
WEIGHT_SCALE = 1_000_000

# A feature present on every point; its weights encode the class priors.
BIAS_FEATURE = "always"
TYPE_PREFIX = "type:"

# Matches a lowercase or capitalized word, a run of uppercase letters, or a unit symbol.
TOKEN_PATTERN = r"\p{Lu}?[\p{Ll}\p{Lo}]+|\p{Lu}+(?!\p{Ll})|[%°]"


def with_split_and_features(device_points: DataFrame) -> DataFrame:
    """Add ``row_role`` (train, test or unlabelled) and the point's ``features``.

    Numbers only identify rooms and units, so they are excluded and many points share a feature list.
    """
    split = (
        when(col("standard_name").isNull(), "unlabelled")
        .when(col("point_id") % TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )
    base_features = array(
        lit(BIAS_FEATURE), concat(lit(TYPE_PREFIX), lower("object_type"))
    )
    features = concat(
        array_compact(base_features), _tokenize("point_name"), _tokenize("description")
    )
    return device_points.select(
        "point_id",
        split.alias("row_role"),
        "standard_name",
        sort_array(array_distinct(features)).alias("features"),
    )


def _tokenize(column: str) -> Column:
    tokens = regexp_extract_all(coalesce(column, lit("")), lit(TOKEN_PATTERN), 0)
    return transform(tokens, lambda token: concat(lit(f"{column}:"), lower(token)))


def fit_weights(training_df: DataFrame) -> DataFrame:
    """Return ``(feature, label, weight)`` with a log-scale weight for each observed pair."""
    counts = (
        training_df.selectExpr("explode(features) AS feature", "standard_name AS label")
        .groupBy("feature", "label")
        .agg(count("*").alias("n"))
    )
    is_bias = col("feature") == BIAS_FEATURE
    label_counts = counts.filter(is_bias).selectExpr("label", "n AS n_label")
    log_likelihood_ratio = log1p(col("n") / (col("n_label") + 1) / UNSEEN_FEATURE_PROB)
    weight = floor(
        when(is_bias, log("n")).otherwise(log_likelihood_ratio) * WEIGHT_SCALE
    )
    return counts.join(label_counts, "label").select(
        "feature", "label", weight.alias("weight")
    )


def score_candidates(feature_lists: DataFrame, weights: DataFrame) -> DataFrame:
    """Return ``(features, label, score)`` for every label that could rank first for a feature list.

    Bias and type features match nearly all labels, so joining on them would fan out. A label that
    shares no token with a list can only rank first if it is the top label for the list's type or
    the most frequent label, so only those are added as fallback candidates.
    """
    feature = col("feature")
    is_type = feature.startswith(TYPE_PREFIX)
    priors = weights.filter(feature == BIAS_FEATURE).selectExpr(
        "label", "weight AS prior"
    )
    type_weights = weights.filter(is_type).selectExpr(
        "feature AS type", "label", "weight AS of_type"
    )

    base_weights = weights.filter(is_type | (feature == BIAS_FEATURE)).join(
        priors, "label"
    )
    top_label = F.max(struct(col("weight") + col("prior"), "label")).label.alias(
        "label"
    )
    fallbacks = base_weights.groupBy("feature").agg(top_label, lit(0).alias("weight"))
    candidates = weights.filter(~is_type & (feature != BIAS_FEATURE)).unionByName(
        fallbacks
    )

    type_feature = get(
        F.filter("features", lambda name: name.startswith(TYPE_PREFIX)), 0
    )
    return (
        salted_join(
            feature_lists.withColumn("feature", explode("features")),
            candidates,
            ["feature"],
        )
        .groupBy("features", "label")
        .agg(F.sum("weight").alias("of_words"))
        .withColumn("type", type_feature)
        .join(priors, "label")
        .join(type_weights, ["type", "label"], "left")
        .selectExpr(
            "features", "label", "prior + coalesce(of_type, 0) + of_words AS score"
        )
    )


def predict_names(points: DataFrame, weights: DataFrame) -> DataFrame:
    """Add ``predicted_name``, the highest-scoring label, or null if the model is empty."""
    feature_lists = materialize(points.select("features").distinct(), "feature-lists")
    grouped_scores = score_candidates(feature_lists, weights).groupBy("features")
    predictions = grouped_scores.agg(
        F.max(struct("score", "label")).label.alias("predicted_name")
    )
    return points.join(prepare_for_skew_join(predictions), "features", "left").drop(
        "features"
    )


def compute_test_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the size of the test set and the accuracy on it."""
    return predictions.filter("row_role = 'test'").selectExpr(
        "count(*) AS n_points", "avg(int(predicted_name <=> standard_name)) AS accuracy"
    )


def point_name_classifier(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Predict a standard name for every point, store the model and report its accuracy."""
    target = Warehouse(spark, warehouse)
    points = with_split_and_features(read_table(spark, data_dir, "device_points"))
    weights = fit_weights(points.filter("row_role = 'train'"))
    model = target.table("models/point_names").replace(weights)
    predictions = target.publish("point_names", predict_names(points, model))
    target.publish("point_names_accuracy", compute_test_accuracy(predictions))
    return predictions
