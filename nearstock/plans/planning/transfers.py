"""Plan transfers of spare stock between centres so that national demand can be served regionally."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    col,
    flatten,
    greatest,
    isnotnull,
    least,
    map_keys,
    map_values,
    struct,
    transform,
    when,
    zip_with,
)

from nearstock.functions.aggregates import total
from nearstock.functions.dates import to_serial_day
from nearstock.functions.numbers import array_sum
from nearstock.operators.flow import with_max_flow
from nearstock.operators.reshape import union_by_name
from nearstock.plans.planning.coverage import build_supply_networks
from nearstock.plans.week import ReportingWeek
from nearstock.sources.schemas import INVENTORY_FILE, POLICY_SHEET, SALES_FILE

INPUT_COLUMNS = {
    "sales_day": SALES_FILE.names,
    "geo_dim": ["pincode", "geo_zone"],
    "policy_sheet": POLICY_SHEET.names,
    "inventory": INVENTORY_FILE.names,
}


def spare_stock(
    inventory: DataFrame, sales: DataFrame, week: ReportingWeek
) -> DataFrame:
    """Return ``spare``, the closing stock in excess of the week's regional shipments, per (sku, fc)."""
    closing_stock = inventory.filter(col("date_serial") == to_serial_day(week.end))
    return (
        union_by_name(
            closing_stock.select("sku", "fc", "stock"),
            sales.select("sku", "fc", "regional_units"),
        )
        .filter(isnotnull("fc"))
        .groupBy("sku", "fc")
        .agg((total("stock") - total("regional_units")).alias("spare"))
        .filter(col("spare") > 0)
    )


def stock_transfer_plan(placements: DataFrame, supply: DataFrame) -> DataFrame:
    """Plan each product's minimal ``moves`` that maximise demand coverage, and report coverage before and after.

    A maximum flow identifies leftover stock and unmet demand. Each leftover unit moved to a centre allowed to
    serve unmet demand increases coverage by one, which is the most that any transferred unit can add.
    """
    demand = placements.filter(col("national_units") > 0)
    demand = demand.select(
        "sku", col("open_centres").alias("centres"), col("national_units").alias("need")
    )
    receivers = transform("demands.members", array_min)

    def sum_unmet_demand(centre: Column) -> Column:
        return array_sum(
            zip_with(
                receivers,
                "flow.unmet",
                lambda fc, units: when(fc == centre, units).otherwise(0),
            )
        )

    # Prefix sums turn leftover stock and unmet demand into intervals; each overlap is a transfer.
    def build_transfers(from_fc: Column, i: Column) -> Column:
        def build_transfer(to_fc: Column, j: Column) -> Column:
            start = greatest(
                array_sum(F.slice("flow.left", 1, i)),
                array_sum(F.slice("wanted", 1, j)),
            )
            end = least(
                array_sum(F.slice("flow.left", 1, i + 1)),
                array_sum(F.slice("wanted", 1, j + 1)),
            )
            return struct(
                from_fc.alias("from_fc"),
                to_fc.alias("to_fc"),
                (end - start).alias("units"),
            )

        return F.filter(
            transform("receivers", build_transfer), lambda transfer: transfer.units > 0
        )

    moved_units = least(array_sum("flow.left"), array_sum("wanted"))
    return (
        with_max_flow(build_supply_networks(demand, supply, ["sku"]))
        .withColumn("receivers", array_distinct(receivers))
        .withColumn("wanted", transform("receivers", sum_unmet_demand))
        .select(
            "sku",
            "need_units",
            array_sum(map_values("supplies")).alias("spare_units"),
            col("flow.met").alias("reach_before"),
            (col("flow.met") + moved_units).alias("reach_after"),
            moved_units.alias("moved_units"),
            flatten(transform(map_keys("supplies"), build_transfers)).alias("moves"),
        )
    )
