"""Audit for overcounted revenue in the fulfilment report."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct

from nearstock.functions.aggregates import money_total
from nearstock.operators.joins import merge_join
from nearstock.plans.common import filter_uncancelled
from nearstock.plans.sales.shipments import SHIPMENT_ITEM_KEYS


def shipment_revenue_overcount(
    fulfilment: DataFrame, orders: DataFrame, start: date
) -> DataFrame:
    """Find shipped items with multiple fulfilment rows, each of which reports the item's full amount."""
    multi_row_items = (
        filter_uncancelled(fulfilment, start)
        .groupBy(*SHIPMENT_ITEM_KEYS)
        .agg(
            count("*").alias("fulfilment_rows"),
            count_distinct("unit_id").alias("units"),
        )
        .filter(col("fulfilment_rows") > 1)
    )
    order_totals = orders.groupBy(*SHIPMENT_ITEM_KEYS).agg(
        count("*").alias("order_rows"),
        money_total("sales_amount").alias("order_amount"),
    )
    amount = col("order_amount")
    row_count = col("fulfilment_rows")
    return merge_join(
        multi_row_items, order_totals, on=SHIPMENT_ITEM_KEYS, how="inner"
    ).withColumns(
        {
            "reported_amount": amount * row_count,
            "excess_amount": amount * (row_count - 1),
        }
    )
