"""Queries for the returns analysis, run against a warehouse. ``jobs.reports`` publishes the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearstock.config import RETURNS_MONTH, RETURNS_YEAR
from nearstock.plans.returns import reports
from nearstock.sources.warehouse import Warehouse


def returns_by_geography(
    spark: SparkSession,
    location: str,
    year: int = RETURNS_YEAR,
    month: int = RETURNS_MONTH,
) -> DataFrame:
    """Aggregate a month's orders and pickups by day, business unit, status and geography."""
    return reports.returns_by_geography(
        *Warehouse(spark, location).require(reports.GEOGRAPHY_INPUTS), year, month
    )


def rto_rate(
    spark: SparkSession,
    location: str,
    year: int = RETURNS_YEAR,
    month: int = RETURNS_MONTH,
) -> DataFrame:
    """Compute the share of units returned to origin (RTO), per business unit and city tier."""
    return reports.rto_rate(
        reports.returns_by_sla(returns_by_geography(spark, location, year, month))
    )


def order_failure_sla_curve(spark: SparkSession, location: str) -> DataFrame:
    """Compute the probability of a cancellation or return as a function of SLA days."""
    return reports.order_failure_sla_curve(
        *Warehouse(spark, location).tables("order_unit", "product_dim", "geo_dim")
    )
