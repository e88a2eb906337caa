"""Upper bounds (caps) on the units attributable to each operational loss cause."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    isnotnull,
    least,
    lit,
    map_from_entries,
    struct,
)

from nearstock.functions.aggregates import total, totals
from nearstock.functions.columns import all_equal
from nearstock.functions.numbers import at_least_zero
from nearstock.operators.reshape import union_by_name
from nearstock.plans.common import unit_total_aggregates
from nearstock.plans.waterfall import replenishment
from nearstock.plans.week import ReportingWeek

# Causes capped per (sku, fc). Promotion and exclusion apply at sku level.
CENTRE_CAUSES = ("promise", "forecast", "ndoh", "adherence", "lead_time")


def centre_days(
    sales: DataFrame, inventory: DataFrame, week: ReportingWeek
) -> DataFrame:
    """Aggregate ``units`` and ``excess_units`` for each (sku, fc, day) with sales.

    ``excess_units`` is the number of national units covered by surplus stock. Sales and inventory are
    unioned and aggregated to avoid join fan-out. Zero-stock rows do not affect the sum, so they are
    filtered out before the shuffle.
    """
    group_keys = ["sku", "fc", "date_serial"]
    nonzero_stock = inventory.filter(col("stock") != 0).select(*group_keys, "stock")
    combined = union_by_name(
        sales.select(*group_keys, "units", "regional_units", lit(True).alias("sold")),
        nonzero_stock,
    )
    surplus_stock = at_least_zero(col("stock") - col("regional_units"))
    return (
        combined.filter(week.has_serial())
        .groupBy(*group_keys)
        .agg(*unit_total_aggregates(), *totals("stock"), F.max("sold").alias("sold"))
        .filter("sold")
        .select(
            *group_keys,
            "units",
            least(surplus_stock, "national_units").alias("excess_units"),
        )
    )


def promise_excess_inventory(daily_totals: DataFrame) -> DataFrame:
    """Sum national units covered by surplus stock per (sku, fc), the cap on promise engine loss."""
    return daily_totals.groupBy("sku", "fc").agg(*totals("excess_units"))


def promotion_units(offers: DataFrame, week: ReportingWeek) -> DataFrame:
    """Sum first-party units sold on promotion per sku in the reporting week."""
    promotion_sales = offers.filter(
        all_equal(["offer_flag", "is_first_party"], 1) & week.has_key("date_key")
    )
    return promotion_sales.groupBy("sku").agg(F.sum("gross_units").alias("offer_units"))


def centre_caps(daily_totals: DataFrame, supply: DataFrame) -> DataFrame:
    """Build ``centre_caps`` per sku: a map from each centre to its caps for :data:`CENTRE_CAUSES`.

    The inputs have at most a few rows per centre and day, so a single repartition by sku is reused by
    both aggregations and the downstream join to demand.
    """
    cap_exprs = {
        "promise": total("excess_units"),
        "forecast": replenishment.units_beyond_forecast(),
        "ndoh": replenishment.units_cut_by_ndoh(),
        "adherence": replenishment.units_not_ordered(),
        "lead_time": replenishment.units_not_delivered(),
    }
    return (
        union_by_name(daily_totals, supply)
        .filter(isnotnull("fc"))
        .repartition("sku")
        .groupBy("sku", "fc")
        .agg(
            struct(
                *[
                    cap_exprs[cause].cast("double").alias(cause)
                    for cause in CENTRE_CAUSES
                ]
            ).alias("caps")
        )
        .groupBy("sku")
        .agg(map_from_entries(collect_list(struct("fc", "caps"))).alias("centre_caps"))
    )


def with_centre_caps(allocated: DataFrame) -> DataFrame:
    """Add the centre's full (not prorated) caps to each allocated row. Missing caps default to 0."""
    caps = col("centre_caps")[col("fc")]
    zero = lit(0.0)
    return allocated.withColumns(
        {
            **{f"{cause}_cap": coalesce(caps[cause], zero) for cause in CENTRE_CAUSES},
            "promotion_cap": coalesce("offer_units", zero),
            "excluded": coalesce("excluded", lit(False)),
        }
    )
