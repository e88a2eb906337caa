"""Approximate queries that run against a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearstock.plans.estimates import profiles
from nearstock.session import new_work_path
from nearstock.sinks.reports import publish_table
from nearstock.sources.warehouse import Warehouse


def approx_distinct_units(spark: SparkSession, location: str) -> DataFrame:
    """Estimate distinct fulfilled units and products by week, business unit and zone, to within a few percent."""
    return profiles.distinct_units(
        *Warehouse(spark, location).tables("fulfilment_unit", "product_dim", "geo_dim")
    )


def approx_demand_reach(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write sketches to ``output`` and estimate cumulative distinct (product, destination) pairs per business unit."""
    sketches = profiles.daily_demand_sketches(Warehouse(spark, location)["sales_day"])
    published_sketches = publish_table(
        sketches, output or new_work_path(spark, "demand-reach"), "demand_sketches"
    )
    return profiles.demand_reach(published_sketches)


def approx_sla_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the median and upper quantiles of the delivery SLA, which the reported means do not show."""
    return profiles.sla_quantiles(
        *Warehouse(spark, location).tables("order_unit", "product_dim", "geo_dim")
    )


def approx_lead_time_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate supplier lead time quantiles to inform the category lead time floors."""
    return profiles.lead_time_quantiles(
        *Warehouse(spark, location).tables("po_fact", "product_dim")
    )


def approx_heavy_national_lanes(
    spark: SparkSession, location: str, share: float = 0.002
) -> DataFrame:
    """Find the most frequent (product, centre) pairs among national shipments."""
    return profiles.heavy_national_lanes(
        Warehouse(spark, location)["fulfilment_unit"], share
    )
