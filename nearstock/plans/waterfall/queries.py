"""Queries for the loss waterfall's stages and views, covering the last complete week before ``as_of``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from nearstock.config import AS_OF, LossRules
from nearstock.functions.numbers import without_dust
from nearstock.plans import week
from nearstock.plans.waterfall import (
    caps,
    depth,
    network,
    placement,
    policy,
    replenishment,
    views,
)
from nearstock.plans.waterfall.analysis import build_loss_analysis
from nearstock.plans.waterfall.attribution import CASCADE_BUCKETS
from nearstock.sources.warehouse import Warehouse

LANE_KEYS = ("sku", "pincode", "fc")


def reporting_calendar(spark: SparkSession, location: str) -> DataFrame:
    """Return the reporting week and lookback dates for a run on each order load date."""
    run_dates = Warehouse(spark, location)["order_unit"].select(
        col("loaded_at").cast("date").alias("as_of")
    )
    return week.reporting_calendar(run_dates.distinct())


def title_snapshot_lookup(spark: SparkSession, location: str) -> DataFrame:
    """Return one title per product from the product snapshot, to prevent fan-out when joining titles."""
    return views.product_titles(
        *Warehouse(spark, location).require({"product_dim": ["sku", "title"]})
    )


def pincode_serviceability(spark: SparkSession, location: str) -> DataFrame:
    """Return each destination's serviceability and its local and zonal centres."""
    return network.pincode_serviceability(Warehouse(spark, location)["geo_dim"])


def service_edges(spark: SparkSession, location: str) -> DataFrame:
    """Unpivot the service map to one row per destination, slot and centre."""
    return network.service_edges(Warehouse(spark, location)["geo_dim"])


def sourcing_gates(spark: SparkSession, location: str) -> DataFrame:
    """Return the vendor and u2s flags per brand, vertical and centre."""
    return policy.sourcing_gates(Warehouse(spark, location)["policy_sheet"])


def tax_restrictions(
    spark: SparkSession, location: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the centres blocked by tax rules for each product sold in the week."""
    analysis = build_loss_analysis(spark, location, as_of)
    return policy.tax_restrictions(analysis.sheets, analysis.sales)


def demand_by_destination(
    spark: SparkSession, location: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the week's total, regional and national units per product and destination."""
    return build_loss_analysis(spark, location, as_of).demand


def placement_feasibility(
    spark: SparkSession, location: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the gate flags of every serving centre for each product and destination with sales."""
    return placement.placement_feasibility(
        build_loss_analysis(spark, location, as_of).placed
    )


def blocking_reason(
    spark: SparkSession, location: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the responsible gate where a product is blocked from all of a destination's centres."""
    return placement.blocking_reason(build_loss_analysis(spark, location, as_of).placed)


def structural_losses(
    spark: SparkSession, location: str, as_of: date = AS_OF
) -> DataFrame:
    """Return national units lost because a destination is unserviceable or all its centres are blocked."""
    return placement.structural_losses(
        build_loss_analysis(spark, location, as_of).placed
    )


def allocated_loss(
    spark: SparkSession, location: str, as_of: date = AS_OF
) -> DataFrame:
    """Allocate national units equally across eligible centres."""
    allocated = placement.allocate_national_units(
        build_loss_analysis(spark, location, as_of).placed
    )
    return allocated.select(*LANE_KEYS, "centre_count", "share", "allocated_units")


def trailing_sales_depth(
    spark: SparkSession, location: str, as_of: date = AS_OF
) -> DataFrame:
    """Return listings whose trailing four-week first-party units are below the depth ceiling."""
    return build_loss_analysis(spark, location, as_of).sales_depth


def low_depth_products(
    spark: SparkSession, location: str, as_of: date = AS_OF
) -> DataFrame:
    """Return listings with sales below their category's threshold for regional stocking."""
    return build_loss_analysis(spark, location, as_of).low_depth


def rolling_sales_depth(
    spark: SparkSession, location: str, ceiling: int = LossRules.depth_ceiling
) -> DataFrame:
    """Return each product's rolling four-week sales depth for every Saturday in its history."""
    tables = Warehouse(spark, location).tables(
        "fulfilment_unit", "product_dim", "seller_dim"
    )
    return depth.rolling_sales_depth(*tables, ceiling)


def policy_lead_time(
    spark: SparkSession, location: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the planned lead time per product and centre, with defaults and floors applied."""
    return policy.policy_lead_time(
        build_loss_analysis(spark, location, as_of).lead_times
    )


def horizon_forecast(
    spark: SparkSession, location: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the forecast and order quantities used to stock each centre for the week."""
    return build_loss_analysis(spark, location, as_of).forecast


def forecast_gap(spark: SparkSession, location: str, as_of: date = AS_OF) -> DataFrame:
    """Return the units each centre shipped in excess of its forecast."""
    analysis = build_loss_analysis(spark, location, as_of)
    return replenishment.forecast_gap(analysis.sales, analysis.forecast)


def ndoh_gap(spark: SparkSession, location: str, as_of: date = AS_OF) -> DataFrame:
    """Return the units removed from each centre's replenishment by the national days-on-hand limit."""
    return replenishment.ndoh_gap(build_loss_analysis(spark, location, as_of).forecast)


def po_adherence(spark: SparkSession, location: str, as_of: date = AS_OF) -> DataFrame:
    """Compare purchase order quantities with recommended quantities."""
    return build_loss_analysis(spark, location, as_of).adherence.filter(
        isnotnull("qty_recommended")
    )


def unrecommended_orders(
    spark: SparkSession, location: str, as_of: date = AS_OF
) -> DataFrame:
    """Return quantities ordered for the week without a recommendation, which adherence metrics exclude."""
    unrecommended = build_loss_analysis(spark, location, as_of).unrecommended
    return unrecommended.select(
        "sku", "fc", col("reco_week").alias("order_week"), "qty_raised"
    )


def po_due_shortfall(
    spark: SparkSession, location: str, as_of: date = AS_OF
) -> DataFrame:
    """Return ordered units that were due by the end of the week but not received."""
    return replenishment.po_due_shortfall(
        build_loss_analysis(spark, location, as_of).due_lines
    )


def promise_excess_inventory(
    spark: SparkSession, location: str, as_of: date = AS_OF
) -> DataFrame:
    """Return national units covered by each centre's daily surplus stock, summed over the week."""
    return caps.promise_excess_inventory(
        build_loss_analysis(spark, location, as_of).centre_days
    )


def promotion_units(
    spark: SparkSession, location: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the week's first-party units sold on promotion per product."""
    return build_loss_analysis(spark, location, as_of).promotions


def loss_caps(spark: SparkSession, location: str, as_of: date = AS_OF) -> DataFrame:
    """Return each allocated loss with the caps for the seven operational causes."""
    cap_cols = [
        "promise_cap",
        "forecast_cap",
        "ndoh_cap",
        "excluded",
        "adherence_cap",
        "lead_time_cap",
        "promotion_cap",
    ]
    return build_loss_analysis(spark, location, as_of).capped.select(
        *LANE_KEYS, "allocated_units", *cap_cols
    )


def loss_cascade(spark: SparkSession, location: str, as_of: date = AS_OF) -> DataFrame:
    """Attribute each allocated loss to the seven operational causes."""
    measure_cols = ("allocated_units", *CASCADE_BUCKETS, "unexplained_units")
    attributed = build_loss_analysis(spark, location, as_of).attributed
    return attributed.select(
        *LANE_KEYS, *[without_dust(name).alias(name) for name in measure_cols]
    )


def loss_waterfall(
    spark: SparkSession, location: str, as_of: date = AS_OF
) -> DataFrame:
    """Break down the loss per product and destination into twelve causes and a residual."""
    return build_loss_analysis(spark, location, as_of).waterfall()


def loss_summary(spark: SparkSession, location: str, as_of: date = AS_OF) -> DataFrame:
    """Summarise the waterfall by business unit without publishing it."""
    analysis = build_loss_analysis(spark, location, as_of)
    return views.with_report_week(
        views.summarise_by_business_unit(analysis.waterfall(["bu"])), analysis.week
    )


def waterfall_percent(
    spark: SparkSession, location: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the loss per cause as a percentage of each business unit's total units."""
    return views.convert_to_percentages(loss_summary(spark, location, as_of))


def loss_rollup_by_zone(
    spark: SparkSession, location: str, as_of: date = AS_OF
) -> DataFrame:
    """Roll up losses by destination zone, business unit and category, with subtotals."""
    analysis = build_loss_analysis(spark, location, as_of)
    return views.rollup_by_zone(
        analysis.waterfall(["bu", "category"]), analysis.destinations
    )


def top_loss_products(
    spark: SparkSession, location: str, as_of: date = AS_OF, count: int = 10
) -> DataFrame:
    """Return the top ``count`` products by loss per business unit and cause, for planners to prioritise."""
    return views.top_loss_products(
        build_loss_analysis(spark, location, as_of).waterfall(["bu"]), count
    )
