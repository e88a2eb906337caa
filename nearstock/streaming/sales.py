"""Streaming sales and shipment aggregations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, trunc, try_divide

from nearstock.functions.aggregates import money_sum, sums
from nearstock.functions.columns import is_non_empty
from nearstock.functions.dates import date_from_key, date_from_serial, is_date_serial
from nearstock.plans.common import (
    filter_uncancelled,
    unit_total_aggregates,
    with_product_labels,
    with_week_start,
)
from nearstock.plans.sales.orders import apply_sales_filters
from nearstock.sinks.stored_table import (
    HighWaterMarks,
    StoredTable,
    sum_by_key,
    upsert_by_key,
)
from nearstock.streaming.live_table import LiveTable


def regional_share(sales: DataFrame, table_path: str) -> LiveTable:
    """Build a live table of regional and national units per day, business unit and fulfilment centre."""
    key_columns = ["sale_date", "bu", "fc"]
    daily_totals = (
        sales.filter(is_non_empty("sku") & is_date_serial("date_serial"))
        .withColumn("sale_date", date_from_serial("date_serial"))
        .groupBy(*key_columns)
        .agg(*unit_total_aggregates())
        .withColumn("regional_share", try_divide("regional_units", "units"))
    )
    table = StoredTable(
        sales.sparkSession,
        table_path,
        daily_totals.schema,
        "month",
        trunc("sale_date", "month"),
    )
    upsert = upsert_by_key(key_columns)
    return LiveTable(
        table,
        daily_totals,
        lambda batch_df, marks: table.merge(batch_df, upsert, marks),
        state_partitions=4,
    )


def weekly_sales(
    orders: DataFrame, products: DataFrame, sellers: DataFrame, table_path: str
) -> LiveTable:
    """Build a live table of first-party units and GMV per week and category. Only ``orders`` is a stream.

    Each batch is pre-aggregated by listing before the product join, then added to the stored weekly totals.
    The streaming query itself can aggregate only once, so it would have to join every row of a hot product key.
    """
    key_columns = ["week_start", "bu", "category"]
    schema = (
        "week_start date, bu string, category string, units bigint, gmv decimal(38,2)"
    )
    table = StoredTable(
        orders.sparkSession, table_path, schema, "month", trunc("week_start", "month")
    )

    def write_batch(batch_df: DataFrame, marks: HighWaterMarks) -> bool:
        listing_totals = batch_df.groupBy("week_start", "product_key").agg(
            F.sum("quantity").alias("units"), money_sum("sales_amount").alias("gmv")
        )
        weekly_totals = (
            with_product_labels(listing_totals, products, "bu", "category")
            .groupBy(*key_columns)
            .agg(*sums("units", "gmv"))
        )
        return table.merge(weekly_totals, sum_by_key(key_columns), marks)

    sales = with_week_start(
        apply_sales_filters(orders, sellers, any_date=True), "approve_date_key"
    )
    return LiveTable(
        table,
        sales.select("week_start", "product_key", "quantity", "sales_amount"),
        write_batch,
    )


def distinct_units(fulfilment: DataFrame, since: date, table_path: str) -> LiveTable:
    """Build a live table with the exact distinct count of reserved units per day and fulfilment centre.

    A unit is new if it was first and last seen in the same batch. Unlike ``dropDuplicates``, this
    deduplicates with a partial aggregation before the shuffle, so heavily duplicated rows do not cause skew.
    """
    key_columns = ["reserve_date_key", "fc"]
    deduplicated_units = (
        filter_uncancelled(fulfilment, since)
        .withColumn("batch_time", current_timestamp())
        .groupBy(*key_columns, "unit_id")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )
    month = trunc(date_from_key("reserve_date_key"), "month")
    table = StoredTable(
        fulfilment.sparkSession,
        table_path,
        "reserve_date_key int, fc string, units bigint",
        "month",
        month,
    )

    def write_batch(batch_df: DataFrame, marks: HighWaterMarks) -> bool:
        return table.merge(
            batch_df.filter("is_new")
            .groupBy(*key_columns)
            .agg(count("*").alias("units")),
            sum_by_key(key_columns),
            marks,
        )

    return LiveTable(table, deduplicated_units, write_batch)
