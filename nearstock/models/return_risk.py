"""Predict the probability that an order item will be cancelled or returned."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log10,
    rint,
    when,
)

from nearstock.config import SETTLED_STATUSES
from nearstock.functions.dates import date_from_key
from nearstock.operators.joins import join_dimension
from nearstock.operators.reshape import union_by_name
from nearstock.plans.common import with_segment
from nearstock.session import checkpoint_dataframe

CATEGORICAL_FEATURES = [
    "bu",
    "city_tier",
    "service_profile",
    "seller",
    "price_band",
    "promise_known",
]
FEATURES = ["promised_weeks", *CATEGORICAL_FEATURES]
NUM_HASHED_FEATURES = 1 << 14

# Ridge penalty, as the inverse variance of a normal prior on each coefficient.
PRIOR_STRENGTH = 4.0
MIN_RISK = 1e-6


def order_items(orders: DataFrame) -> DataFrame:
    """Return the first approval date, ``failed`` label and attributes of each item with a dated, settled row.

    Attributes are aggregated over all of an item's rows regardless of status, to avoid target leakage.
    """
    status = col("unit_status")
    attribute_cols = [
        "sla",
        "selling_price",
        "service_profile",
        "product_key",
        "seller_key",
        "geo_key",
    ]
    return (
        orders.withColumns(
            {
                "settled_on": when(
                    status.isin(*SETTLED_STATUSES), date_from_key("approve_date_key")
                ),
                # Categorical values are hashed later anyway, and a numeric column avoids a sort-based aggregation.
                "service_profile": F.hash("service_profile"),
            }
        )
        .groupBy("order_item_id")
        .agg(
            F.min("settled_on").alias("first_approved"),
            F.max(when(isnotnull("settled_on"), status != "delivered"))
            .cast("int")
            .alias("failed"),
            *[F.max(name).alias(name) for name in attribute_cols],
        )
        .filter(isnotnull("first_approved"))
    )


def with_features(
    items: DataFrame, products: DataFrame, geo: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Add the features available at order time. Null categorical values get their own category."""
    features_df = join_dimension(
        with_segment(items, products, geo), sellers, "seller_key"
    ).withColumns(
        {
            # Round to a tenth of a day to bound the number of distinct training rows.
            "promised_weeks": coalesce(rint(col("sla") * 10) / 70, lit(0.0)),
            "promise_known": isnotnull("sla"),
            "seller": col("is_first_party"),
            "price_band": floor(log10("selling_price")),
        }
    )
    return features_df.withColumns(
        {
            name: coalesce(col(name).cast("string"), lit("?"))
            for name in CATEGORICAL_FEATURES
        }
    )


def _hash_features(items: DataFrame) -> DataFrame:
    return FeatureHasher(
        inputCols=FEATURES, outputCol="features", numFeatures=NUM_HASHED_FEATURES
    ).transform(items)


def train(items: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression. Identical examples are aggregated into weighted rows to keep iterations cheap."""
    # One synthetic example per class, with null categorical features, keeps the fit defined even on empty input.
    prior_df = items.sparkSession.range(0, 2, 1, 1).select(
        col("id").alias("failed"), lit(0.0).alias("promised_weeks")
    )
    weighted_df = (
        union_by_name(items, prior_df)
        .groupBy("failed", *FEATURES)
        .agg(count("*").alias("items"))
    )
    training_df = checkpoint_dataframe(_hash_features(weighted_df))
    (item_count,) = training_df.agg(F.sum("items")).first()
    return LogisticRegression(
        labelCol="failed",
        weightCol="items",
        regParam=PRIOR_STRENGTH / item_count,
        standardization=False,
        tol=1e-4,
    ).fit(training_df)


def score(model: LogisticRegressionModel, items: DataFrame) -> DataFrame:
    """Return each item's outcome and predicted ``risk``, clipped to lie strictly between 0 and 1."""
    probability = vector_to_array(col("probability"))[1]
    risk = least(greatest(probability, lit(MIN_RISK)), lit(1 - MIN_RISK))
    return model.transform(_hash_features(items)).select(
        "order_item_id", "failed", risk.alias("risk")
    )
