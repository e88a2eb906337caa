"""Shipment flows by source and destination."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, date_format, when

from nearstock.functions.aggregates import money_sum, sums
from nearstock.functions.dates import date_from_key, week_number
from nearstock.operators.joins import join_skewed_fact, join_dimension
from nearstock.plans.common import (
    filter_uncancelled,
    with_geo_labels,
    with_product_labels,
    with_source_zone,
    with_week_start,
)
from nearstock.sources.schemas import PRODUCT_LABELS

SHIPMENT_ITEM_KEYS = ("order_item_id", "shipment_id")

# Report labels for first-party sellers and all other sellers.
OWN_SELLER, OTHER_SELLER = "Alpha", "Non-Alpha"


def fulfilment_flow(
    fulfilment: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
    geo: DataFrame,
    start: date,
) -> DataFrame:
    """Aggregate distinct units and revenue by product, carrier class, seller type, centre, destination and day.

    Each fulfilment row gets the full amount for its (item, shipment) key, so revenue is overcounted when
    units share a key; ``audits.revenue`` measures this. Orders are pre-aggregated, which gives the same
    result without a many-to-many join, and the wide product labels are joined last.
    """
    fulfilment_columns = [
        "service_profile",
        "movement_type",
        "new_movement_type",
        "unit_status",
        "seller_type",
        "fc",
    ]
    amounts = orders.groupBy(*SHIPMENT_ITEM_KEYS).agg(*sums("sales_amount"))
    units_with_amounts = join_skewed_fact(
        filter_uncancelled(fulfilment, start), amounts, SHIPMENT_ITEM_KEYS
    )
    flows = (
        with_geo_labels(
            join_dimension(units_with_amounts, sellers, "seller_key"),
            geo,
            "pincode",
            col("geo_zone").alias("dest_zone"),
        )
        .withColumns(
            {
                "seller_type": when(col("is_first_party") == 1, OWN_SELLER).otherwise(
                    OTHER_SELLER
                ),
                "sales_date": date_from_key("reserve_date_key"),
            }
        )
        .groupBy(
            "product_key", *fulfilment_columns, "dest_zone", "pincode", "sales_date"
        )
        .agg(
            count_distinct("unit_id").alias("units"),
            money_sum("sales_amount").alias("revenue"),
        )
    )
    product_columns = ["sku", *PRODUCT_LABELS, "title"]
    return with_product_labels(
        with_source_zone(flows, geo), products, *product_columns
    ).select(
        "product_key",
        *product_columns,
        *fulfilment_columns,
        "source_zone",
        "dest_zone",
        "pincode",
        "sales_date",
        week_number("sales_date").alias("week_num"),
        date_format("sales_date", "MMMM").alias("month_name"),
        "units",
        "revenue",
    )


def zone_flow_matrix(fulfilment: DataFrame, geo: DataFrame, start: date) -> DataFrame:
    """Count weekly distinct units by source and destination zone, with each source's share of the destination total."""
    units_with_week = with_week_start(
        filter_uncancelled(fulfilment, start), "reserve_date_key"
    )
    flows = (
        with_source_zone(
            with_geo_labels(units_with_week, geo, col("geo_zone").alias("dest_zone")),
            geo,
        )
        .groupBy("week_start", "source_zone", "dest_zone")
        .agg(count_distinct("unit_id").alias("units"))
    )
    dest_total = F.sum("units").over(Window.partitionBy("week_start", "dest_zone"))
    return flows.withColumn("dest_share", col("units") / dest_total)
