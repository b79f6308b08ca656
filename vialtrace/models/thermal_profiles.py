"""Unsupervised clustering and anomaly detection for shipment temperature curves.

Readings are normalized to their required range, 0 at the lower bound and 1 at the upper, so that
frozen, chilled and ambient goods are comparable.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    array_remove,
    array_size,
    avg,
    col,
    count,
    desc,
    get,
    greatest,
    lit,
    ln,
    log1p,
    percentile_approx,
    shiftright,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from vialtrace.functions.arrays import map_adjacent_pairs, array_sum, bind_once
from vialtrace.functions.instants import minutes_between
from vialtrace.functions.readings import sorted_valid_readings, usable_readings
from vialtrace.operators.joins import salted_join
from vialtrace.operators.series import with_row_number
from vialtrace.runtime import checkpoint, run_concurrently
from vialtrace.warehouse.layout import Warehouse

PROFILE_FEATURES = ["mean_level", "spread", "lowest", "highest"]
NUM_CLUSTERS = 6
# K-means can converge to a poor local optimum, so run it once per seed and keep the lowest-cost model.
CLUSTER_SEEDS = (1, 2, 3)
# Stop only when no centroid moves more than the tolerance. K-means always converges, so no iteration cap is needed.
CLUSTER_TOLERANCE = 1e-3
UNLIMITED_ITERATIONS = 2**31 - 1

SHAPE_FEATURES = [
    "length",
    "silence",
    "level",
    "swing",
    "drift",
    "roughness",
    "largest_step",
    "repetition",
]
QUARTILE_ACCURACY = 1_000
# Interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349
# Lower bound on a feature's scale within a peer group, so that near-zero variance doesn't inflate z-scores.
MIN_FEATURE_SCALE = 0.01


def _mean(values: Column) -> Column:
    return try_divide(array_sum(values), array_size(values))


def with_profile(shipments: DataFrame) -> DataFrame:
    """Add ``profile``, which is null unless the range is valid and the log has at least two usable readings."""
    min_c = col("min_c")
    range_width = col("max_c") - col("min_c")

    def build_profile(temperatures: Column, mean: Column) -> Column:
        sum_of_squares = array_sum(
            temperatures, lambda temp_c: F.pow(temp_c - mean, 2.0)
        )
        return struct(
            ((mean - min_c) / range_width).alias("mean_level"),
            (sqrt(sum_of_squares / array_size(temperatures)) / range_width).alias(
                "spread"
            ),
            ((array_min(temperatures) - min_c) / range_width).alias("lowest"),
            ((array_max(temperatures) - min_c) / range_width).alias("highest"),
        )

    def profile_or_null(temperatures: Column) -> Column:
        is_measurable = (range_width > 0) & (array_size(temperatures) >= 2)
        return when(
            is_measurable,
            bind_once(
                _mean(temperatures), lambda mean: build_profile(temperatures, mean)
            ),
        )

    return shipments.withColumn(
        "profile",
        bind_once(usable_readings(col("temperature_log"))["temp_c"], profile_or_null),
    )


def _fit_best_kmeans(features_df: DataFrame, num_clusters: int) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        estimator = KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=UNLIMITED_ITERATIONS,
            tol=CLUSTER_TOLERANCE,
        )
        return estimator.setPredictionCol("cluster_id").fit(features_df)

    return min(
        run_concurrently(features_df.sparkSession, fit, CLUSTER_SEEDS),
        key=lambda model: model.summary.trainingCost,
    )


def cluster_profiles(
    warehouse: Warehouse, shipments: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Cluster the output of :func:`with_profile` with k-means, and store each cluster's centroid and size."""
    profiles = checkpoint(
        shipments.filter("profile IS NOT NULL").select("shipment_id", "profile.*")
    )
    if profiles.isEmpty():
        clustered = profiles.withColumn("cluster_id", lit(0))
    else:
        features_df = VectorAssembler(
            inputCols=PROFILE_FEATURES, outputCol="features"
        ).transform(profiles)
        clustered = (
            _fit_best_kmeans(features_df, num_clusters)
            .transform(features_df)
            .drop("features")
        )
    centroids = clustered.groupBy("cluster_id").agg(
        count("*").alias("shipments"),
        *[avg(name).alias(name) for name in PROFILE_FEATURES],
    )
    warehouse.store("thermal_clusters", centroids)
    return clustered


def with_shape_features(shipments: DataFrame) -> DataFrame:
    """Add ``shape``, an array of the curve's :data:`SHAPE_FEATURES`. Features with too few readings are null.

    Temperatures are left unscaled when the required range is missing or invalid.
    """
    has_valid_range = col("min_c") < col("max_c")
    min_c = when(has_valid_range, col("min_c")).otherwise(0.0)
    range_width = when(has_valid_range, col("max_c") - col("min_c")).otherwise(1.0)

    def log_scale(degrees: Column) -> Column:
        """Log-transform a magnitude. These vary by factors, so on a linear scale one spike would dominate the score."""
        return ln(degrees / range_width + MIN_FEATURE_SCALE)

    def build_features(
        temperatures: Column, steps: Column, intervals: Column
    ) -> Column:
        quarter_size = greatest(shiftright(array_size(temperatures), 2), lit(1))
        head = F.slice(temperatures, 1, quarter_size)
        tail = F.slice(temperatures, -quarter_size, quarter_size)
        features = {
            "length": log1p(zeroifnull(array_size(temperatures))),
            "silence": try_divide(array_max(intervals), array_sum(intervals)),
            "level": (_mean(temperatures) - min_c) / range_width,
            "swing": log_scale(array_max(temperatures) - array_min(temperatures)),
            "drift": (_mean(tail) - _mean(head)) / range_width,
            "roughness": log_scale(_mean(steps)),
            "largest_step": log_scale(array_max(steps)),
            "repetition": 1
            - try_divide(array_size(array_remove(steps, 0.0)), array_size(steps)),
        }
        return array(*[features[name] for name in SHAPE_FEATURES])

    def extract_shape(readings: Column) -> Column:
        steps = map_adjacent_pairs(
            readings["temp_c"], lambda prev, curr: F.abs(curr - prev)
        )
        intervals = map_adjacent_pairs(readings["timestamp"], minutes_between)
        series = struct(
            readings["temp_c"].alias("temperatures"),
            steps.alias("steps"),
            intervals.alias("pauses"),
        )
        return bind_once(
            series,
            lambda bound: build_features(
                bound["temperatures"], bound["steps"], bound["pauses"]
            ),
        )

    return shipments.withColumn(
        "shape", bind_once(sorted_valid_readings(col("temperature_log")), extract_shape)
    )


def rank_anomalous_logs(shipments: DataFrame) -> DataFrame:
    """Rank the non-breach shipments from :func:`with_shape_features` by anomaly score within their peer group.

    Peers share a required range, or all lack one. Each feature is converted to a robust z-score using the peer
    median and IQR, with missing values scored as 0. The anomaly score is the L2 norm of the z-scores, and
    ``leading_trait`` names the largest contributor, e.g. ``length`` for a logger that stopped early.
    """
    non_breach = shipments.filter("is_breach IS NOT TRUE")
    non_breach = checkpoint(
        non_breach.select(
            "shipment_id", "carrier", struct("min_c", "max_c").alias("peers"), "shape"
        )
    )
    features = [col("shape")[i] for i in range(len(SHAPE_FEATURES))]
    quartile_aggs = [
        percentile_approx(feature, [0.25, 0.5, 0.75], QUARTILE_ACCURACY)
        for feature in features
    ]
    peer_quartiles = non_breach.groupBy("peers").agg(
        array(*quartile_aggs).alias("norms")
    )

    def robust_z_score(value: Column, quartiles: Column) -> Column:
        return zeroifnull(
            (value - quartiles[1])
            / greatest(
                (quartiles[2] - quartiles[0]) / NORMAL_IQR, lit(MIN_FEATURE_SCALE)
            )
        )

    abs_z_scores = transform("deviations", lambda z: F.abs(z))
    top_feature_index = (
        array_position(abs_z_scores, array_max(abs_z_scores)) - 1
    ).cast("int")
    scored = (
        salted_join(non_breach, peer_quartiles, ["peers"])
        .withColumn("deviations", zip_with("shape", "norms", robust_z_score))
        .select(
            "shipment_id",
            "carrier",
            "peers",
            "peers.*",
            sqrt(array_sum(col("deviations"), lambda z: z * z)).alias("unusual_score"),
            get(lit(SHAPE_FEATURES), top_feature_index).alias("leading_trait"),
            get("deviations", top_feature_index).alias("leading_deviation"),
        )
    )
    return with_row_number(
        scored, ["peers"], [desc("unusual_score"), "shipment_id"], "peer_rank"
    ).drop("peers")
