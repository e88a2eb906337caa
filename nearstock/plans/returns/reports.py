"""Cancellation and return reports by business unit, city tier and delivery SLA in days.

An *rvp* is a reverse pickup from the customer. Every other return is an *rto*, a return to origin.
"""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, col, count, lit

from nearstock.config import PENDING_STATUSES, SETTLED_STATUSES
from nearstock.functions.aggregates import (
    money_sum,
    money_total,
    sums,
    total,
    weighted_mean,
)
from nearstock.functions.columns import all_equal, row_sum
from nearstock.functions.dates import date_from_key, key_of
from nearstock.operators.joins import join_skewed_fact
from nearstock.operators.logistic import fit_logistic_curves
from nearstock.operators.regression import fit_linear_regression
from nearstock.operators.windows import ratio_of_sums
from nearstock.plans.common import (
    SEGMENT_KEYS,
    with_geo_labels,
    with_product_labels,
    with_segment,
)

# Orders with any of these flags do not count as purchases. Pre-orders and back orders do.
NO_PURCHASE_FLAGS = ("is_replacement", "is_exchange", "is_duplicate", "is_freebie")

GEO_COLUMNS = ("city", "state_name", "geo_zone", "city_tier")

GEOGRAPHY_INPUTS = {
    "order_unit": (
        *(
            "order_item_id",
            "product_key",
            "geo_key",
            "approve_max_date_key",
            "item_type",
            "unit_status",
        ),
        *("quantity", "sales_amount", "sla", *NO_PURCHASE_FLAGS),
    ),
    "return_fact": ("order_item_id", "rvp_qty", "rvp_val", "order_qty", "order_val"),
    "product_dim": ("product_key", "bu"),
    "geo_dim": ("geo_key", *GEO_COLUMNS),
}


def returns_by_geography(
    orders: DataFrame,
    returns: DataFrame,
    products: DataFrame,
    geo: DataFrame,
    year: int,
    month: int,
) -> DataFrame:
    """Aggregate a month's units, GMV, mean SLA and pickups by day, business unit, status and geography.

    An order row counts once per pickup of its item. Pickups are pre-aggregated per item and their count
    is used as a row weight, which avoids a many-to-many join.
    """
    month_start = date(year, month, 1)
    month_end = date(year, month, monthrange(year, month)[1])
    purchases = orders.filter(
        col("approve_max_date_key").between(key_of(month_start), key_of(month_end))
        & (col("item_type") == "physical")
        & ~col("unit_status").isin(*PENDING_STATUSES)
        & all_equal(NO_PURCHASE_FLAGS, 0)
    )
    pickups = returns.groupBy("order_item_id").agg(
        count("*").alias("pickups"),
        *sums("rvp_qty", "rvp_val", "order_qty", "order_val"),
    )
    enriched = with_geo_labels(
        with_product_labels(
            join_skewed_fact(purchases, pickups, "order_item_id"), products, "bu"
        ),
        geo,
        *GEO_COLUMNS,
    )
    row_weight = coalesce("pickups", lit(1))
    weighted_units = col("quantity") * row_weight
    return enriched.groupBy(
        date_from_key("approve_max_date_key").alias("approve_date"),
        "bu",
        "unit_status",
        *GEO_COLUMNS,
    ).agg(
        F.sum(weighted_units).alias("units"),
        money_sum(col("sales_amount") * row_weight).alias("gmv"),
        weighted_mean("sla", weighted_units).alias("avg_sla"),
        F.sum("rvp_qty").alias("rvp_qty"),
        money_sum("rvp_val").alias("rvp_val"),
        F.sum("order_qty").alias("rvp_order_qty"),
        money_sum("order_val").alias("rvp_order_val"),
    )


def returns_by_sla(by_geography: DataFrame) -> DataFrame:
    """Aggregate uncancelled, cancelled, RTO and RVP units and GMV by segment and SLA, rounded half-even to whole days."""
    status = col("unit_status")
    is_uncancelled = status != "cancelled"
    is_cancelled = status == "cancelled"
    is_returned = status == "returned"
    sla = bround(coalesce("avg_sla", lit(0.0))).cast("bigint")
    return (
        by_geography.groupBy(*SEGMENT_KEYS, sla.alias("sla"))
        .agg(
            total("units", is_uncancelled).alias("total_units"),
            total("units", is_cancelled).alias("cancelled_units"),
            (total("units", is_returned) - total("rvp_qty", is_returned)).alias(
                "rto_units"
            ),
            total("rvp_qty").alias("rvp_units"),
            money_total("gmv", is_uncancelled).alias("total_gmv"),
            money_total("gmv", is_cancelled).alias("cancelled_gmv"),
            (
                money_total("gmv", is_returned) - money_total("rvp_val", is_returned)
            ).alias("rto_gmv"),
            money_total("rvp_val").alias("rvp_gmv"),
        )
        .withColumn("total_ret_gmv", row_sum(["cancelled_gmv", "rto_gmv", "rvp_gmv"]))
    )


def rto_rate(by_sla: DataFrame, keys: Sequence[str] = SEGMENT_KEYS) -> DataFrame:
    """Compute the return-to-origin rate per group of ``keys`` and attach it to each SLA row."""
    rate = ratio_of_sums("rto_units", "total_units", keys)
    return by_sla.select(
        *SEGMENT_KEYS, "sla", "rto_units", "total_units", rate.alias("rto_rate")
    )


def returns_sla_model(by_sla: DataFrame) -> DataFrame:
    """Fit a linear regression of cancelled and returned GMV on SLA for each city tier and business unit."""
    return fit_linear_regression(
        by_sla, ["city_tier", "bu"], y="total_ret_gmv", x="sla"
    )


def conversion_sla(conversion: DataFrame) -> DataFrame:
    """Compute the unit-weighted mean SLA per business unit and city tier."""
    return conversion.groupBy(*SEGMENT_KEYS).agg(
        *sums("units"), weighted_mean("sla", "units").alias("avg_sla")
    )


def order_failure_sla_curve(
    orders: DataFrame, products: DataFrame, geo: DataFrame
) -> DataFrame:
    """Fit a logistic regression of cancellation or return on SLA for each business unit and city tier."""
    status = col("unit_status")
    settled_orders = orders.filter(status.isin(*SETTLED_STATUSES)).withColumn(
        "failed", status != "delivered"
    )
    curves = fit_logistic_curves(
        with_segment(settled_orders, products, geo),
        SEGMENT_KEYS,
        event="failed",
        x="sla",
    )
    return curves.withColumnRenamed("events", "failures")
