"""Data quality checks for the exported sales and stock feeds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    datediff,
    isnotnull,
    lead,
    lit,
)

from nearstock.functions.aggregates import sums, total, totals
from nearstock.functions.columns import is_non_empty
from nearstock.functions.dates import date_from_key, date_from_serial, is_date_serial
from nearstock.operators.joins import join_dimension
from nearstock.operators.reshape import union_by_name
from nearstock.plans.common import national_units, unit_total_aggregates


def late_arrival_profile(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and cumulative share of rows per feed and arrival delay in days."""
    delay_days = datediff(
        col("loaded_at").cast("date"), date_from_serial("date_serial")
    )
    delay_dfs = [
        df.filter(is_date_serial("date_serial")).select(
            lit(name).alias("feed"), delay_days.alias("days_after")
        )
        for name, df in feeds.items()
    ]
    feed_window = Window.partitionBy("feed")
    cumulative_share = F.sum("row_count").over(
        feed_window.orderBy("days_after")
    ) / F.sum("row_count").over(feed_window)
    counts = (
        union_by_name(*delay_dfs)
        .groupBy("feed", "days_after")
        .agg(count("*").alias("row_count"))
    )
    return counts.withColumn("arrived_share", cumulative_share)


def regional_flag_audit(sales: DataFrame, destinations: DataFrame) -> DataFrame:
    """Validate the export's regional and national units against the service map, per shipping centre.

    The waterfall takes the loss from the export and its causes from the map, so the two must agree.
    """
    is_served = array_contains("centres", col("fc"))
    return (
        join_dimension(sales, destinations.select("pincode", "centres"), "pincode")
        .groupBy("fc")
        .agg(
            *unit_total_aggregates(),
            total("regional_units", ~is_served).alias("regional_but_unserved"),
            total(national_units(), is_served).alias("national_but_served"),
            total("units", is_served.isNull()).alias("unchecked_units"),
        )
    )


def stock_movement_reconciliation(
    inventory: DataFrame, sales: DataFrame, po_lines: DataFrame
) -> DataFrame:
    """Reconcile consecutive stock snapshots against receipts and shipments, per product and centre.

    Stock is counted at the start of the day, so a day's movements belong to the interval starting on that day.
    """
    day = date_from_serial("date_serial").alias("day")
    completed_lines = po_lines.filter(col("line_status") == "completed")
    events = union_by_name(
        inventory.select("sku", "fc", day, "stock"),
        sales.select("sku", "fc", day, "units"),
        completed_lines.select(
            "sku", "fc", date_from_key("updated_date_key").alias("day"), "qty_received"
        ),
    )
    daily_groups = (
        events.filter(is_non_empty("sku"))
        .dropna(subset=["fc", "day"])
        .groupBy("sku", "fc", "day")
    )
    window = Window.partitionBy("sku", "fc").orderBy("day")
    movement_cols = ("qty_received", "units")
    snapshots = (
        daily_groups.agg(*sums("stock"), *totals(*movement_cols))
        .withColumns(
            {name: F.sum(name).over(window) - col(name) for name in movement_cols}
        )
        .filter(isnotnull("stock"))
    )
    stock_change, received, shipped = (
        lead(name).over(window) - col(name) for name in ("stock", *movement_cols)
    )
    intervals = snapshots.select(
        "sku",
        "fc",
        col("day").alias("from_date"),
        lead("day").over(window).alias("to_date"),
        col("stock").alias("from_stock"),
        lead("stock").over(window).alias("to_stock"),
        received.alias("received_units"),
        shipped.alias("shipped_units"),
        (stock_change - received + shipped).alias("unexplained_units"),
    )
    return intervals.filter(isnotnull("to_date"))
