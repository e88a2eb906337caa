"""Entry points that run the sales, shipment and offer reports against a warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nearstock.config import (
    AS_OF,
    FULFILMENT_START,
    OFFER_CUTOFF,
    OFFER_WEEK,
    SALES_FILTER_SETS,
    SalesFilters,
)
from nearstock.functions.dates import key_of
from nearstock.plans.common import week_sales
from nearstock.plans.sales import offers, orders, shipments, trends
from nearstock.plans.week import ReportingWeek
from nearstock.sources.warehouse import Warehouse


def weekly_product_sales(
    spark: SparkSession, location: str, filters: SalesFilters = SalesFilters()
) -> DataFrame:
    """Return sales per product and week; by default, first-party sales of physical goods."""
    required_columns = {
        "order_unit": [
            *orders.FILTER_COLUMNS,
            *filters.zero_flags,
            *orders.REPORTED_COLUMNS,
        ],
        "product_dim": ["product_key", *orders.REPORTED_LABELS],
        "seller_dim": ["seller_key", "is_first_party"],
    }
    return orders.weekly_product_sales(
        *Warehouse(spark, location).require(required_columns), filters
    )


def sales_filter_funnel(
    spark: SparkSession,
    location: str,
    filter_sets: Mapping[str, SalesFilters] = SALES_FILTER_SETS,
) -> DataFrame:
    """Return the row count, units and GMV that each sales filter removes from the full order table."""
    tables = Warehouse(spark, location).tables(
        "order_unit", "product_dim", "seller_dim"
    )
    return orders.sales_filter_funnel(*tables, filter_sets)


def daily_sales_by_statement(
    spark: SparkSession, location: str, as_of: date = AS_OF
) -> DataFrame:
    """Query four weeks of first-party orders by day and status using a parameterised SQL statement."""
    week = ReportingWeek.before(as_of)
    date_bounds = {
        "after_key": key_of(week.depth_start),
        "through_key": key_of(week.end),
    }
    return Warehouse(spark, location).sql(
        orders.DAILY_SALES_STATEMENT, date_bounds, ["order_unit", "seller_dim"]
    )


def fulfilment_flow(
    spark: SparkSession, location: str, start: date = FULFILMENT_START
) -> DataFrame:
    """Return units and revenue by shipping centre, destination, product, day and seller type."""
    tables = Warehouse(spark, location).tables(
        "fulfilment_unit", "order_unit", "product_dim", "seller_dim", "geo_dim"
    )
    return shipments.fulfilment_flow(*tables, start)


def zone_flow_matrix(
    spark: SparkSession, location: str, start: date = FULFILMENT_START
) -> DataFrame:
    """Return weekly units by source and destination zone."""
    return shipments.zone_flow_matrix(
        *Warehouse(spark, location).tables("fulfilment_unit", "geo_dim"), start
    )


def offer_active_dates(
    spark: SparkSession,
    location: str,
    week_num: int = OFFER_WEEK,
    since: date = OFFER_CUTOFF,
) -> DataFrame:
    """Return the dates covered by the offer report, as a completeness check."""
    report = offers.offer_performance(
        Warehouse(spark, location)["offer_fact"], week_num
    )
    return offers.offer_active_dates(report, since)


def offer_return_rates(spark: SparkSession, location: str) -> DataFrame:
    """Compare each offer type's return rate with the no-offer baseline."""
    return offers.offer_return_rates(Warehouse(spark, location)["offer_fact"])


def offer_uplift(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the sales uplift from offers, controlling for product and day fixed effects."""
    return offers.offer_uplift(Warehouse(spark, location)["offer_fact"])


def regional_share_trend(spark: SparkSession, location: str) -> DataFrame:
    """Return the weekly share of each category's units fulfilled from within the region."""
    return trends.regional_share_trend(Warehouse(spark, location)["sales_day"])


def national_loss_pareto(
    spark: SparkSession, location: str, as_of: date = AS_OF
) -> DataFrame:
    """Return a Pareto analysis of the week's national units by product."""
    return trends.national_loss_pareto(
        week_sales(Warehouse(spark, location)["sales_day"], ReportingWeek.before(as_of))
    )
