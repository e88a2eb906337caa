"""Consistency checks for the loss waterfall."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from nearstock.functions.aggregates import sums, total, totals
from nearstock.functions.columns import first_match, row_sum
from nearstock.functions.numbers import at_least_zero, without_dust
from nearstock.operators.joins import join_dimension, flag_distinct_keys, merge_join
from nearstock.plans.waterfall.attribution import (
    BUCKETS,
    CASCADE_BUCKETS,
    attribute_losses,
)
from nearstock.plans.waterfall.caps import CENTRE_CAUSES
from nearstock.plans.waterfall.policy import lead_days

# Differences up to this many units are treated as floating-point error.
TOLERANCE = 1e-6

CAPPED_CAUSES = (*CENTRE_CAUSES, "promotion")


def waterfall_reconciliation(waterfall: DataFrame, geo: DataFrame) -> DataFrame:
    """Reconcile attributed and residual units with national units and report anomalies, per business unit."""
    explained = row_sum(BUCKETS)
    national = col("national_units")
    return (
        join_dimension(
            waterfall, flag_distinct_keys(geo, "pincode", "mapped"), "pincode"
        )
        .groupBy("bu")
        .agg(
            isnotnull("bu").alias("in_summary"),
            count("*").alias("pairs"),
            *sums("national_units"),
            without_dust(F.sum(explained)).alias("explained_units"),
            without_dust(F.sum("residual")).alias("residual"),
            count_if(F.abs(explained + col("residual") - national) > TOLERANCE).alias(
                "unbalanced_pairs"
            ),
            count_if(least(*BUCKETS) < -TOLERANCE).alias("negative_pairs"),
            total(national, isnull("mapped")).alias("unmapped_units"),
        )
    )


def _centre_cap_aggregates() -> list[Column]:
    return [F.max(f"{cause}_cap").alias(f"{cause}_cap") for cause in CAPPED_CAUSES]


def cap_overrun_audit(attributed: DataFrame) -> DataFrame:
    """Find causes whose attributed loss exceeds their cap because each destination may use the full cap."""
    loss_aggregates = sums(*[f"{cause}_loss" for cause in CAPPED_CAUSES])
    centre_totals = attributed.groupBy("sku", "fc").agg(
        *loss_aggregates, *_centre_cap_aggregates()
    )
    # The promotion cap applies at product level, so report it only for the product's first centre.
    sku_window = Window.partitionBy("sku")
    promotion_loss = when(
        col("fc") == F.min("fc").over(sku_window),
        F.sum("promotion_loss").over(sku_window),
    )

    def build_cause_struct(cause: str) -> Column:
        return struct(
            lit(cause).alias("cause"),
            "sku",
            (col("fc") if cause in CENTRE_CAUSES else lit(None)).alias("fc"),
            col(f"{cause}_cap").alias("cap_units"),
            col(f"{cause}_loss").alias("attributed_units"),
        )

    return (
        centre_totals.withColumn("promotion_loss", promotion_loss)
        .select(inline(array(*map(build_cause_struct, CAPPED_CAUSES))))
        .withColumn("overrun_units", col("attributed_units") - col("cap_units"))
        .filter((col("cap_units") > 0) & (col("overrun_units") > TOLERANCE))
    )


def shared_cap_losses(attributed: DataFrame, cause_order: Sequence[str]) -> DataFrame:
    """Compare all reported allocations with the result of applying each cap only once, per centre and bucket.

    In that scenario a centre's destinations share its caps, and a product's centres share its promotion
    cap in proportion to their positive allocations, or equally if none is positive.
    """
    buckets = (*CASCADE_BUCKETS, "unexplained_units")
    weight = at_least_zero(without_dust("allocated_units"))
    sku_window = Window.partitionBy("sku")
    centre_share = coalesce(
        try_divide(weight, F.sum(weight).over(sku_window)),
        1 / count("*").over(sku_window),
    )
    centre_totals = (
        attributed.groupBy("sku", "fc")
        .agg(
            *sums("allocated_units"),
            *_centre_cap_aggregates(),
            F.max("excluded").alias("excluded"),
            array(*map(F.sum, buckets)).alias("reported_units"),
        )
        .withColumn("promotion_cap", col("promotion_cap") * centre_share)
    )
    zipped = arrays_zip(
        lit(list(buckets)).alias("bucket"),
        "reported_units",
        array(*buckets).alias("shared_units"),
    )
    comparison = attribute_losses(centre_totals, cause_order).select(
        "fc", inline(zipped)
    )
    return comparison.groupBy("fc", "bucket").agg(
        *sums("reported_units", "shared_units")
    )


def forecast_coverage_audit(
    sales: DataFrame, lead_times: DataFrame, forecast: DataFrame, snapshot_weeks: int
) -> DataFrame:
    """Count shipped products by centre and forecast coverage. A missing forecast counts as 0 and inflates forecast loss."""
    shipped = sales.groupBy("sku", "fc").agg(*totals("units"))
    coverage_conditions = {
        "matched": isnotnull("horizon"),
        "no_policy": col("origin_by_centre")[col("fc")].isNull(),
        "no_floor": lead_days().isNull(),
        "beyond_history": lead_days() > 7 * snapshot_weeks,
    }
    return (
        merge_join(
            merge_join(shipped, forecast, on=["sku", "fc"]), lead_times, on="sku"
        )
        .groupBy(
            "fc", first_match(coverage_conditions, "no_snapshot_row").alias("coverage")
        )
        .agg(count("*").alias("products"), *sums("units"))
    )
