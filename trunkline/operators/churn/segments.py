"""Segment customers by voice, SMS and data usage."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expm1,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from trunkline.functions.measures import mean, zero_if_null
from trunkline.operators.rows import deduplicate_rows
from trunkline.session import cached, run_concurrently

MEASURES = ("voice_minutes", "sms_count", "data_usage_gb")
_AVG_COLUMNS = tuple(f"avg_{measure}" for measure in MEASURES)
# Use zero tolerance, since any positive value could stop too early on tightly clustered data.
_KMEANS_PARAMS = {"maxIter": 60, "tol": 0.0}
_MIN_INITIALISATIONS = 3
_MAX_INITIALISATIONS = 5


def build_usage_profiles(usage: DataFrame) -> DataFrame:
    """Average the non-negative values of each measure per customer, defaulting to 0 if there are none."""
    means = (
        zero_if_null(mean(when(col(x) >= 0, col(x)))).alias(f"avg_{x}")
        for x in MEASURES
    )
    return (
        deduplicate_rows(usage, "usage_id", "customer_id", *MEASURES)
        .groupBy("customer_id")
        .agg(*means)
    )


def with_segments(profiles: DataFrame, num_segments: int) -> DataFrame:
    """Add each customer's ``segment`` using k-means on log-transformed, standardised usage profiles.

    Training uses all customers, with identical profiles collapsed into one weighted point. ``profiles`` is read
    several times, so it should be cached or materialised.
    """
    features = _standardise_features(profiles)
    with cached(_build_weighted_points(profiles, features)) as points:
        num_segments = min(num_segments, points.count())
        if num_segments < 2:
            return profiles.withColumn("segment", lit(0))
        model = _fit_best_kmeans(points, num_segments)
    features_df = profiles.withColumn("features", array_to_vector(array(*features)))
    return model.transform(features_df).drop("features")


def compute_segment_centres(segmented: DataFrame) -> DataFrame:
    """Compute each segment's size and centroid, converted back to minutes, messages and gigabytes."""
    centroid = (
        expm1(F.avg(log1p(f"avg_{measure}"))).alias(measure) for measure in MEASURES
    )
    return segmented.groupBy("segment").agg(count("*").alias("customers"), *centroid)


def _standardise_features(profiles: DataFrame) -> list[Column]:
    log_cols = [log1p(name) for name in _AVG_COLUMNS]
    stats = profiles.agg(
        *(struct(F.avg(x), stddev_pop(x), F.min(x) < F.max(x)) for x in log_cols)
    ).first()
    return [
        (log_col - avg) / stddev if has_variance else lit(0.0)
        for log_col, (avg, stddev, has_variance) in zip(log_cols, stats, strict=True)
    ]


def _build_weighted_points(
    profiles: DataFrame, features: Sequence[Column]
) -> DataFrame:
    """Count customers per distinct feature vector, so zero-usage customers can't seed every initial centroid."""
    points = profiles.groupBy(array(*features).alias("point")).count()
    return points.select(array_to_vector("point").alias("features"), "count")


def _fit_best_kmeans(points: DataFrame, num_clusters: int) -> KMeansModel:
    """Return the best model by non-empty clusters, then cost. Try more seeds only while it has an empty cluster."""

    def get_sort_key(model: KMeansModel) -> tuple[int, float]:
        return (
            -sum(size > 0 for size in model.summary.clusterSizes),
            model.summary.trainingCost,
        )

    def fit(_: str, estimator: KMeans) -> tuple[tuple[int, float], KMeansModel]:
        model = estimator.fit(points)
        return get_sort_key(model), model

    candidates = []
    for attempt in range(_MAX_INITIALISATIONS):
        # Random initialisation always picks distinct points; the default k-means|| may not on tiny inputs.
        init_mode = "random" if attempt else "k-means||"
        seeds = range(
            attempt * _MIN_INITIALISATIONS, (attempt + 1) * _MIN_INITIALISATIONS
        )
        params = {
            "k": num_clusters,
            "initMode": init_mode,
            "weightCol": "count",
            "predictionCol": "segment",
        }
        estimators = {
            str(seed): KMeans(seed=seed, **_KMEANS_PARAMS, **params) for seed in seeds
        }
        candidates += run_concurrently(points.sparkSession, fit, estimators).values()
        (neg_non_empty_count, _), best_model = min(
            candidates, key=lambda candidate: candidate[0]
        )
        if -neg_non_empty_count == num_clusters:
            break
    return best_model
