"""First-party sales reports from the order fact table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    inline,
    lit,
    month,
    upper,
)

from nearstock.config import SalesFilters
from nearstock.functions.aggregates import money_sum, money_total, sums, total
from nearstock.functions.columns import all_of, first_match, is_none_of
from nearstock.functions.dates import date_from_key, key_of, week_number
from nearstock.operators.joins import join_dimension
from nearstock.plans.common import filter_first_party, with_product_labels

REPORTED_LABELS = ("bu", "super_category", "category", "vertical", "cms_vertical")

FILTER_COLUMNS = (
    "approve_date_key",
    "seller_key",
    "category_id",
    "unit_status",
    "item_type",
)
REPORTED_COLUMNS = (
    "product_key",
    "sku",
    "service_profile",
    "quantity",
    "sales_amount",
    "selling_price",
)

DAILY_SALES_STATEMENT = """
SELECT approve_date_key,
       unit_status,
       count(DISTINCT order_item_id) AS order_items,
       sum(quantity) AS units,
       CAST(sum(sales_amount) AS DECIMAL(38, 2)) AS gmv
FROM order_unit
WHERE approve_date_key > :after_key
  AND approve_date_key <= :through_key
  AND seller_key IN (SELECT seller_key FROM seller_dim WHERE is_first_party = 1)
GROUP BY approve_date_key, unit_status
"""


def _build_filter_conditions(
    filters: SalesFilters, seller_counts: Column
) -> dict[str, Column]:
    """Return the filter conditions keyed by name, in the order the funnel applies them."""
    approve_date_key = col("approve_date_key")
    flag_conditions = {
        flag.removeprefix("is_"): col(flag) == 0 for flag in filters.zero_flags
    }
    return {
        "date": (approve_date_key >= key_of(filters.start))
        & (approve_date_key < key_of(filters.end)),
        "seller": (
            seller_counts
            if filters.seller_keys is None
            else col("seller_key").isin(*filters.seller_keys)
        ),
        "category": is_none_of("category_id", filters.dropped_category_ids),
        **{
            name: flag_conditions.pop(name)
            for name in ("pre_order", "back_order")
            if name in flag_conditions
        },
        "status": is_none_of("unit_status", filters.dropped_statuses),
        **flag_conditions,
        "item_type": upper("item_type") == filters.item_type.upper(),
    }


def apply_sales_filters(
    orders: DataFrame,
    sellers: DataFrame,
    filters: SalesFilters = SalesFilters(),
    any_date: bool = False,
) -> DataFrame:
    """Return the order rows that pass the filters: by default first-party, approved, physical and with no exclusion flag."""
    conditions = _build_filter_conditions(filters, seller_counts=lit(True))
    filtered_orders = orders.filter(
        all_of(
            condition
            for name, condition in conditions.items()
            if not (any_date and name == "date")
        )
    )
    return (
        filter_first_party(filtered_orders, sellers)
        if filters.seller_keys is None
        else filtered_orders
    )


def sales_filter_funnel(
    orders: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
    filter_sets: Mapping[str, SalesFilters],
) -> DataFrame:
    """Aggregate order rows by filter set, business unit and first failed filter, or ``kept`` if they pass all.

    All filter sets are evaluated in one pass, and rows are pre-aggregated per listing before being exploded by set.
    """

    def build_outcome(filters: SalesFilters) -> Column:
        conditions = _build_filter_conditions(
            filters, seller_counts=col("is_first_party") == 1
        )
        return first_match(
            {
                name: ~condition.eqNullSafe(True)
                for name, condition in conditions.items()
            },
            "kept",
        )

    per_listing = (
        join_dimension(
            orders, sellers.select("seller_key", "is_first_party"), "seller_key"
        )
        .groupBy(
            "product_key",
            array(*map(build_outcome, filter_sets.values()))
            .cast("array<string>")
            .alias("outcome"),
        )
        .agg(
            count("*").alias("row_count"),
            total("quantity").alias("units"),
            money_total("sales_amount").alias("gmv"),
        )
    )
    outcomes_by_set = arrays_zip(
        lit(list(filter_sets)).cast("array<string>").alias("filter_set"), "outcome"
    )
    return (
        with_product_labels(per_listing, products, "bu")
        .select("bu", inline(outcomes_by_set), "row_count", "units", "gmv")
        .groupBy("filter_set", "bu", "outcome")
        .agg(*sums("row_count", "units", "gmv"))
    )


def weekly_product_sales(
    orders: DataFrame, products: DataFrame, sellers: DataFrame, filters: SalesFilters
) -> DataFrame:
    """Aggregate the filtered orders' units, GMV and value at selling price by product and week.

    Orders are pre-aggregated per listing before the product dimension join, so best sellers cannot skew it.
    """
    group_keys = ["service_profile", "sku", "week_num", "month_num"]
    per_listing = (
        apply_sales_filters(orders, sellers, filters)
        .withColumn("day", date_from_key("approve_date_key"))
        .withColumns({"week_num": week_number("day"), "month_num": month("day")})
        .groupBy("product_key", *group_keys)
        .agg(
            F.sum("quantity").alias("units"),
            money_sum("sales_amount").alias("gmv"),
            money_sum(col("quantity") * col("selling_price")).alias("fsp_sales"),
        )
    )
    enriched = with_product_labels(per_listing, products, *REPORTED_LABELS)
    return enriched.groupBy(*REPORTED_LABELS, *group_keys).agg(
        *sums("units", "gmv", "fsp_sales")
    )
