"""Stock cover and stock-outs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lead,
    lit,
    when,
)

from nearstock.functions.aggregates import sums, total, totals
from nearstock.functions.columns import is_non_empty
from nearstock.functions.dates import date_from_serial, is_date_serial, to_serial_day
from nearstock.operators.reshape import union_by_name
from nearstock.operators.windows import with_consecutive_run_ids
from nearstock.plans.common import week_sales
from nearstock.plans.week import ReportingWeek


def closing_stock(inventory: DataFrame, week: ReportingWeek) -> DataFrame:
    """Return stock per (sku, fc) on the week's last day. Earlier snapshots are not forward-filled."""
    closing_snapshot = inventory.filter(
        (col("date_serial") == to_serial_day(week.end)) & is_non_empty("sku")
    )
    return closing_snapshot.groupBy("sku", "fc").agg(*totals("stock"))


def stock_days_on_hand(
    inventory: DataFrame, sales: DataFrame, week: ReportingWeek
) -> DataFrame:
    """Compute days on hand per product from closing stock and the week's sales rate; null if it had no sales."""
    product_totals = (
        union_by_name(
            closing_stock(inventory, week),
            week_sales(sales, week).select("sku", "units"),
        )
        .groupBy("sku")
        .agg(
            *totals("stock"),
            count_if(isnotnull("fc") & (col("stock") > 0)).alias("stocked_centres"),
            total("units").alias("week_units"),
        )
    )
    units_sold = col("week_units")
    return product_totals.withColumn(
        "days_on_hand", when(units_sold > 0, col("stock") * 7.0 / units_sold)
    )


def stockout_spells(inventory: DataFrame) -> DataFrame:
    """Return each run of consecutive out-of-stock days per (sku, fc). A missing daily snapshot ends a run."""
    group_keys = ["sku", "fc"]
    valid_inventory = inventory.dropna(subset=["fc", "stock"]).filter(
        is_non_empty("sku") & is_date_serial("date_serial")
    )
    date_window = Window.partitionBy(*group_keys).orderBy("date_serial")
    is_reported_next_day = (
        lead("date_serial").over(date_window) == col("date_serial") + 1
    )
    is_stocked_next_day = is_reported_next_day & (lead("stock").over(date_window) > 0)
    stockout_days = (
        valid_inventory.groupBy(*group_keys, "date_serial")
        .agg(*sums("stock"))
        .withColumn("restocked", coalesce(is_stocked_next_day, lit(False)))
        .filter(col("stock") <= 0)
    )
    return (
        with_consecutive_run_ids(stockout_days, group_keys, "date_serial")
        .groupBy(*group_keys, "run")
        .agg(
            date_from_serial(F.min("date_serial")).alias("first_date"),
            date_from_serial(F.max("date_serial")).alias("last_date"),
            count("*").cast("int").alias("day_count"),
            F.max("restocked").alias("restocked"),
        )
        .drop("run")
    )
