"""Streaming inventory metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, least

from nearstock.functions.aggregates import sums, totals
from nearstock.functions.columns import is_non_empty
from nearstock.functions.dates import date_from_serial, week_floor_sunday
from nearstock.operators.reshape import union_by_name
from nearstock.operators.windows import first_per_group
from nearstock.plans.common import unit_total_aggregates
from nearstock.sinks.stored_table import ChangeLog, StoredTable, upsert_by_key
from nearstock.streaming.live_table import LiveTable

CENTRE_DAY_KEYS = ["sku", "fc", "date_serial"]


def _drop_missing_keys(df: DataFrame) -> DataFrame:
    return df.filter(is_non_empty("sku")).dropna(subset=CENTRE_DAY_KEYS)


def promise_excess(
    sales: DataFrame, inventory: DataFrame, table_path: str
) -> LiveTable:
    """Build a live table of days on which a fulfilment centre had excess stock of a SKU while shipping national units of it.

    Both streams are unioned into one running aggregate per key, so arrival order does not matter. A key
    is deleted from the table when later rows eliminate its excess.
    """
    events = union_by_name(
        sales.select(*CENTRE_DAY_KEYS, "units", "regional_units"),
        inventory.select(*CENTRE_DAY_KEYS, "stock"),
    )
    daily_totals = (
        _drop_missing_keys(events)
        .groupBy(*CENTRE_DAY_KEYS)
        .agg(*totals("stock"), *unit_total_aggregates())
        .drop("units")
        .withColumn(
            "excess_units",
            least("national_units", col("stock") - col("regional_units")),
        )
    )
    week = week_floor_sunday(date_from_serial("date_serial"))
    table = StoredTable(
        sales.sparkSession, table_path, daily_totals.schema, "week", week
    )

    def upsert_or_delete(target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return upsert_by_key(CENTRE_DAY_KEYS)(target_df, updates_df).filter(
            col("excess_units") > 0
        )

    return LiveTable(
        table,
        daily_totals,
        lambda batch_df, marks: table.merge(batch_df, upsert_or_delete, marks),
    )


def latest_day(reports: DataFrame) -> DataFrame:
    """Return the total stock on the latest day for each (sku, fc)."""
    daily_stock = reports.groupBy(*CENTRE_DAY_KEYS).agg(
        *sums("stock"), F.max("last_loaded_at").alias("last_loaded_at")
    )
    return first_per_group(daily_stock, ["sku", "fc"], [desc("date_serial")])


def latest_stock(inventory: DataFrame, table_path: str) -> LiveTable:
    """Build a live table of the stock for each (sku, fc) on its latest reported day.

    All state lives in the table, so no state store is needed. Each batch appends one row per (sku, fc) it contains.
    """
    reports = _drop_missing_keys(inventory).filter(isnotnull("stock"))
    reports = reports.select(
        *CENTRE_DAY_KEYS, "stock", col("loaded_at").alias("last_loaded_at")
    )
    table = ChangeLog(inventory.sparkSession, table_path, reports.schema, latest_day)
    return LiveTable(table, reports, table.append)
