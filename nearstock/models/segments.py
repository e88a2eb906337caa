"""Cluster destination pincodes by delivery SLA, cancellation rate and return rate."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    isnotnull,
    lit,
    stddev_pop,
    struct,
)

from nearstock.config import SETTLED_STATUSES
from nearstock.functions.numbers import EPSILON
from nearstock.operators.joins import join_dimension
from nearstock.session import checkpoint_dataframe, run_in_parallel

FEATURE_COLUMNS = ("mean_sla", "cancel_share", "return_share")


def build_pincode_features(orders: DataFrame, geo: DataFrame) -> DataFrame:
    """Aggregate features per pincode from settled order rows with a non-null SLA."""
    status = col("unit_status")
    settled_df = orders.filter(isnotnull("sla") & status.isin(*SETTLED_STATUSES))
    return (
        join_dimension(settled_df, geo.select("geo_key", "pincode"), "geo_key", "inner")
        .groupBy("pincode")
        .agg(
            count("*").alias("row_count"),
            avg("sla").alias("mean_sla"),
            avg((status == "cancelled").cast("int")).alias("cancel_share"),
            avg((status == "returned").cast("int")).alias("return_share"),
        )
    )


def assign_segments(
    features_df: DataFrame, num_segments: int = 4, num_runs: int = 3
) -> DataFrame:
    """Add ``segment`` by k-means on the standardised features, using the lowest-cost model of several seeded runs."""
    features_df = checkpoint_dataframe(features_df.sortWithinPartitions("pincode"))
    stats = features_df.agg(
        *[struct(avg(name), stddev_pop(name)) for name in FEATURE_COLUMNS]
    ).first()
    scaled_cols = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, stats)
        if (stddev or 0) > EPSILON
    ]
    if not scaled_cols:
        return features_df.withColumn("segment", lit(0))
    vectors_df = features_df.withColumn(
        "features", array_to_vector(array(*scaled_cols))
    )
    estimators = [
        KMeans(
            k=num_segments, seed=seed, maxIter=200, tol=5e-3, predictionCol="segment"
        )
        for seed in range(num_runs)
    ]
    models = run_in_parallel(
        vectors_df.sparkSession,
        lambda estimator: estimator.fit(vectors_df),
        estimators,
        num_runs,
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors_df).drop("features")
