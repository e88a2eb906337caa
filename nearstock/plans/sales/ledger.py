"""Order lifecycle ledger with one row per order item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, isnotnull, lit, when

from nearstock.functions.aggregates import money_total, total
from nearstock.functions.dates import date_from_key
from nearstock.operators.reshape import union_by_name

ITEM_KEY = "order_item_id"

# Fulfilment statuses of a unit that has left its centre.
SHIPPED_STATUSES = ("dispatched", "delivered", "returned")


def order_item_ledger(
    orders: DataFrame, units: DataFrame, pickups: DataFrame, offers: DataFrame
) -> DataFrame:
    """Aggregate orders, fulfilment, pickups and offers per item. ``units`` holds each fulfilment unit's latest record.

    The four fact tables are unioned and aggregated rather than joined, to avoid join fan-out.
    """
    status = col("unit_status")
    is_shipped = status.isin(*SHIPPED_STATUSES)
    units_by_centre = units.groupBy(
        ITEM_KEY, when(is_shipped, col("fc")).alias("shipped_from")
    ).agg(count("*").alias("reserved"), count_if(is_shipped).alias("shipped"))
    combined_facts = union_by_name(
        orders.select(
            ITEM_KEY,
            date_from_key("approve_date_key").alias("day"),
            status,
            "quantity",
            "sales_amount",
        ).withColumn("is_order", lit(True)),
        units_by_centre,
        pickups.select(ITEM_KEY, "rvp_qty", "rvp_val"),
        offers.select(ITEM_KEY, "offer_flag"),
    )
    return (
        combined_facts.filter(isnotnull(ITEM_KEY))
        .groupBy(ITEM_KEY)
        .agg(
            F.min("day").alias("approve_date"),
            count("is_order").alias("order_rows"),
            total("quantity").alias("units"),
            money_total("sales_amount").alias("gmv"),
            total("quantity", status == "cancelled").alias("cancelled_units"),
            total("quantity", status == "returned").alias("returned_units"),
            total("reserved").alias("reserved_units"),
            total("shipped").alias("shipped_units"),
            count("shipped_from").alias("shipping_centres"),
            total("rvp_qty").alias("rvp_units"),
            money_total("rvp_val").alias("rvp_gmv"),
            bool_or(col("offer_flag").eqNullSafe(1)).alias("on_offer"),
        )
    )
