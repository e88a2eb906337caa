"""Reporting views of the loss waterfall: labelled detail, summaries, percentages and rankings."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count_distinct,
    grouping_id,
    isnotnull,
    lit,
)

from nearstock.functions.numbers import percent_of, without_dust
from nearstock.operators.joins import join_dimension, merge_join
from nearstock.operators.reshape import union_by_name, unpivot_matrix
from nearstock.operators.windows import top_n_per_group
from nearstock.plans.common import labels_by_sku
from nearstock.plans.waterfall.attribution import BUCKETS, FRACTIONAL_MEASURES, MEASURES
from nearstock.plans.week import ReportingWeek


def _sum_measures() -> list[Column]:
    return [
        (
            without_dust(F.sum(name)) if name in FRACTIONAL_MEASURES else F.sum(name)
        ).alias(name)
        for name in MEASURES
    ]


def with_report_week(report: DataFrame, week: ReportingWeek) -> DataFrame:
    """Prepend a ``week_start`` column so that the output file identifies its reporting week."""
    return report.select(lit(week.start).alias("week_start"), "*")


def product_titles(snapshot: DataFrame) -> DataFrame:
    """Return one title per sku, with the sku's count of distinct titles."""
    return (
        snapshot.filter(isnotnull("sku"))
        .groupBy("sku")
        .agg(
            F.min("title").alias("title"), count_distinct("title").alias("title_count")
        )
    )


def with_report_labels(
    waterfall: DataFrame, products: DataFrame, destinations: DataFrame
) -> DataFrame:
    """Add the product title, destination zone and serving centres, preserving the row count."""
    with_titles = merge_join(waterfall, labels_by_sku(products, "title"), on="sku")
    return join_dimension(with_titles, destinations.drop("centres"), "pincode").select(
        *waterfall.columns, "title", "geo_zone", "serving_centres"
    )


def summarise_by_business_unit(waterfall: DataFrame) -> DataFrame:
    """Sum the fifteen measures per business unit, excluding products with a null business unit."""
    summary = waterfall.groupBy("bu").agg(*_sum_measures())
    return summary.filter(isnotnull("bu"))


def convert_to_percentages(summary: DataFrame) -> DataFrame:
    """Express each measure as a percentage of the business unit's regional plus national units."""
    total_units = col("regional_units") + col("national_units")
    pct_cols = [
        percent_of(name, total_units).alias(re.sub("_units$|_loss$", "", name) + "_pct")
        for name in MEASURES
    ]
    return summary.select("bu", *pct_cols)


def rollup_by_zone(waterfall: DataFrame, destinations: DataFrame) -> DataFrame:
    """Roll up measures by zone, business unit and category; ``depth`` is the number of active grouping columns."""
    levels = ["geo_zone", "bu", "category"]
    measures = _sum_measures()
    # Pre-aggregate so that the rollup does not duplicate every detail row once per level.
    aggregated = (
        join_dimension(waterfall, destinations.select("pincode", "geo_zone"), "pincode")
        .groupBy(*levels)
        .agg(*measures)
    )
    # A placeholder row ensures a grand total is produced even for a week with no sales.
    placeholder = waterfall.sparkSession.range(0, 1, 1, 1)
    return (
        union_by_name(aggregated, placeholder)
        .rollup(*levels)
        .agg((len(levels) - bit_count(grouping_id())).alias("depth"), *measures)
        .filter((col("depth") == 0) | isnotnull("national_units"))
        .select("depth", *levels, *MEASURES)
    )


def top_loss_products(waterfall: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` skus with the largest loss per business unit and bucket.

    Losses are rounded to six decimal places so that floating-point summation order cannot affect ties.
    """
    by_product = waterfall.groupBy("bu", "sku").agg(
        *[F.sum(name).alias(name) for name in (*BUCKETS, "residual")]
    )
    loss = col("loss_units")
    losses = (
        unpivot_matrix(
            by_product.filter(isnotnull("bu")), ["bu", "sku"], "bucket", "loss_units"
        )
        .filter(loss > 0)
        .withColumn("loss_units", F.round(loss, 6))
        .filter(loss > 0)
    )
    ranked = top_n_per_group(losses, ["bu", "bucket"], [loss.desc(), "sku"], top_n)
    return ranked.select("bu", "bucket", "place", "sku", "loss_units")
