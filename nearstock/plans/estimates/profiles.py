"""Distinct counts, quantiles and heavy hitters from mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    xxhash64,
)

from nearstock.config import PENDING_STATUSES
from nearstock.functions.columns import is_non_empty
from nearstock.operators.joins import join_skewed_fact
from nearstock.operators.sketches import (
    build_hll_sketch,
    estimate_distinct,
    estimate_group_quantiles,
    find_heavy_hitters,
)
from nearstock.plans.common import (
    SEGMENT_KEYS,
    get_delivered_lines,
    labels_by_sku,
    filter_uncancelled,
    with_geo_labels,
    with_product_labels,
    with_segment,
    with_week_start,
)


def distinct_units(
    fulfilment: DataFrame, products: DataFrame, geo: DataFrame
) -> DataFrame:
    """Estimate distinct units and products per week, business unit and destination zone."""
    units = with_week_start(filter_uncancelled(fulfilment), "reserve_date_key")
    return (
        with_geo_labels(
            with_product_labels(units, products, "bu", "sku"),
            geo,
            col("geo_zone").alias("dest_zone"),
        )
        .groupBy("week_start", "bu", "dest_zone")
        .agg(
            count("*").alias("row_count"),
            estimate_distinct("unit_id").alias("units"),
            # The sketch ignores empty strings, so add a prefix to count an empty SKU too.
            estimate_distinct(concat(lit("sku "), "sku")).alias("products"),
        )
    )


def daily_demand_sketches(sales: DataFrame) -> DataFrame:
    """Return the row count and an HLL sketch of distinct (sku, pincode) pairs per business unit and day."""
    return (
        sales.filter(is_non_empty("sku"))
        .dropna(subset=["pincode", "date_serial"])
        .groupBy("bu", "date_serial")
        .agg(
            count("*").alias("row_count"),
            build_hll_sketch(xxhash64("sku", "pincode")).alias("pairs"),
        )
    )


def demand_reach(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct pairs using only the daily sketches."""
    cumulative_window = Window.partitionBy("bu").orderBy("date_serial")
    return sketches.select(
        "bu",
        "date_serial",
        "row_count",
        hll_sketch_estimate("pairs").alias("day_pairs"),
        hll_sketch_estimate(hll_union_agg("pairs").over(cumulative_window)).alias(
            "pairs_to_date"
        ),
    )


def sla_quantiles(orders: DataFrame, products: DataFrame, geo: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p95 SLA days for approved order rows, per business unit and city tier."""
    approved = orders.filter(
        isnotnull("sla") & ~col("unit_status").isin(*PENDING_STATUSES)
    )
    quantiles = {"sla_p50": 0.5, "sla_p90": 0.9, "sla_p95": 0.95}
    return estimate_group_quantiles(
        with_segment(approved, products, geo),
        SEGMENT_KEYS,
        "sla",
        "row_count",
        quantiles,
    )


def lead_time_quantiles(po_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate p10, p50 and p90 of observed supplier lead times per category and centre."""
    delivered_lines = join_skewed_fact(
        get_delivered_lines(po_lines), labels_by_sku(products, "category"), "sku"
    )
    quantiles = {"days_p10": 0.1, "days_p50": 0.5, "days_p90": 0.9}
    return estimate_group_quantiles(
        delivered_lines, ["category", "fc"], "observed_days", "line_count", quantiles
    )


def heavy_national_lanes(fulfilment: DataFrame, min_share: float) -> DataFrame:
    """Find (product, centre) pairs that account for at least ``min_share`` of national shipment rows."""
    lane_keys = ["product_key", "fc"]
    national_rows = (
        filter_uncancelled(fulfilment)
        .filter(col("movement_type") == "national")
        .dropna(subset=lane_keys)
    )
    return find_heavy_hitters(national_rows, lane_keys, min_share).withColumnRenamed(
        "key_rows", "estimated_rows"
    )
