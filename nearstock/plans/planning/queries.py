"""Stock planning queries that run against a warehouse, for the last week that ended before ``as_of``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nearstock.config import AS_OF
from nearstock.plans.planning import coverage
from nearstock.plans.supply.stock import closing_stock
from nearstock.plans.waterfall.analysis import build_loss_analysis


def gate_relief_gain(
    spark: SparkSession, location: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the demand that lifting each gate would unblock at each centre."""
    return coverage.gate_relief_gain(build_loss_analysis(spark, location, as_of).placed)


def stock_pools(spark: SparkSession, location: str, as_of: date = AS_OF) -> DataFrame:
    """Group the centres whose stock of a product should be planned together."""
    analysis = build_loss_analysis(spark, location, as_of)
    return coverage.stock_pools(analysis.sales, analysis.destinations)


def centre_cover_plan(
    spark: SparkSession, location: str, as_of: date = AS_OF
) -> DataFrame:
    """Rank the centres in which to stock each product by additional demand covered."""
    return coverage.centre_cover_plan(
        build_loss_analysis(spark, location, as_of).placed
    )


def recoverable_units(
    spark: SparkSession, location: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the national units that optimal routing of existing stock would have served regionally."""
    analysis = build_loss_analysis(spark, location, as_of)
    inventory = analysis.warehouse["inventory"].filter(analysis.week.has_serial())
    return coverage.recoverable_units(analysis.sales, inventory, analysis.destinations)


def stranded_stock(
    spark: SparkSession, location: str, as_of: date = AS_OF
) -> DataFrame:
    """Find the top transfer candidates: closing stock that can serve none of the week's demand regionally."""
    analysis = build_loss_analysis(spark, location, as_of)
    stock = closing_stock(analysis.warehouse["inventory"], analysis.week)
    return coverage.stranded_stock(stock, analysis.demand, analysis.destinations)
