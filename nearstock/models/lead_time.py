"""Supplier lead time prediction, in days.

The model is a table of counts and sums of log lead times at several hierarchy levels. A prediction
starts at the global mean and is blended with the category, brand and SKU means in turn, weighted by
their counts. It is then offset by the fulfilment centre's deviation from the global mean.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expm1,
    inline,
    lit,
    log1p,
    struct,
    to_json,
)

from nearstock.config import LossRules
from nearstock.functions.aggregates import sums
from nearstock.functions.dates import date_from_key, key_of
from nearstock.functions.numbers import at_least_zero
from nearstock.operators.joins import join_skewed_fact, join_dimension
from nearstock.plans.common import (
    get_delivered_lines,
    filter_issued_lines,
    labels_by_sku,
    observed_lead_days,
)

PRODUCT_LEVELS = ("category", "brand", "sku")
CENTRE_LEVEL, OVERALL_LEVEL = "fc", "overall"

# Weight of the parent level's estimate, as a pseudo-count of purchase-order lines.
PRIOR_LINES = 2


def _level_key(level: str) -> Column:
    """Return the grouping key for ``level``. Brand keys include the category, as suppliers differ by category."""
    key_overrides = {
        OVERALL_LEVEL: lit(""),
        "brand": to_json(array("category", "brand")),
    }
    return key_overrides.get(level, col(level))


def _with_labels(df: DataFrame, products: DataFrame) -> DataFrame:
    return join_dimension(df, labels_by_sku(products, "category", "brand"), "sku")


def train(po_lines: DataFrame, products: DataFrame, cutoff: date) -> DataFrame:
    """Build the model table from the lines received before ``cutoff``."""
    received_df = get_delivered_lines(
        po_lines.filter(col("updated_date_key") < key_of(cutoff))
    )
    sku_fc_stats_df = received_df.groupBy("sku", "fc").agg(
        count("*").alias("lines"), F.sum(log1p("observed_days")).alias("log_days")
    )
    level_keys = [
        struct(lit(level).alias("level"), _level_key(level).alias("member"))
        for level in (OVERALL_LEVEL, CENTRE_LEVEL, *PRODUCT_LEVELS)
    ]
    return (
        _with_labels(sku_fc_stats_df, products)
        .select(inline(array(*level_keys)), "lines", "log_days")
        .groupBy("level", "member")
        .agg(*sums("lines", "log_days"))
    )


def _refine_estimate(
    df: DataFrame, model_df: DataFrame, level: str, estimate_col: str
) -> DataFrame:
    """Update ``estimate_col`` to the smoothed group mean at ``level``, using its current value as the prior."""
    level_stats_df = model_df.filter(col("level") == level).drop("level")
    smoothed_mean = (col("log_days") + col(estimate_col) * PRIOR_LINES) / (
        col("lines") + PRIOR_LINES
    )
    joined_df = join_dimension(
        df.withColumn("member", _level_key(level)), level_stats_df, "member"
    )
    return joined_df.withColumn(
        estimate_col, coalesce(smoothed_mean, estimate_col)
    ).select(*df.columns)


def score(
    model_df: DataFrame, po_lines: DataFrame, products: DataFrame, cutoff: date
) -> DataFrame:
    """Return predicted and, if known, observed lead days for issued lines initiated on or after ``cutoff``."""
    initiated_key = col("initiated_date_key")
    issued_df = filter_issued_lines(po_lines).filter(
        (initiated_key >= key_of(cutoff)) & date_from_key(initiated_key).isNotNull()
    )
    totals = model_df.filter(col("level") == OVERALL_LEVEL).first()
    global_mean = lit(
        totals.log_days / totals.lines
        if totals
        else math.log1p(LossRules.default_lead_days)
    )

    sku_df = _with_labels(issued_df.select("sku").distinct(), products).withColumn(
        "for_product", global_mean
    )
    for level in PRODUCT_LEVELS:
        sku_df = _refine_estimate(sku_df, model_df, level, "for_product")
    estimates_df = join_skewed_fact(
        issued_df, sku_df.select("sku", "for_product"), "sku"
    ).withColumn("for_centre", global_mean)
    log_days = coalesce("for_product", global_mean) + col("for_centre") - global_mean
    return _refine_estimate(estimates_df, model_df, CENTRE_LEVEL, "for_centre").select(
        "po_line_id",
        observed_lead_days().alias("observed_days"),
        at_least_zero(expm1(log_days)).alias("predicted_days"),
    )
