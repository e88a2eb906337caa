"""Entry points that run the purchasing, stock and forecast reports against a warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nearstock.config import AS_OF, MATRIX_CENTRES, PURCHASES_SINCE
from nearstock.plans.common import filter_created_since
from nearstock.plans.supply import forecasts, stock
from nearstock.plans.waterfall.analysis import build_loss_analysis
from nearstock.plans.week import ReportingWeek
from nearstock.sources.warehouse import Warehouse


def stock_days_on_hand(
    spark: SparkSession, location: str, as_of: date = AS_OF
) -> DataFrame:
    """Return nationwide days of stock on hand per product at the end of the week."""
    tables = Warehouse(spark, location).tables("inventory", "sales_day")
    return stock.stock_days_on_hand(*tables, ReportingWeek.before(as_of))


def stockout_spells(spark: SparkSession, location: str) -> DataFrame:
    """Return runs of consecutive days on which a centre reported a product out of stock."""
    return stock.stockout_spells(Warehouse(spark, location)["inventory"])


def forecast_accuracy(
    spark: SparkSession, location: str, as_of: date = AS_OF, weeks: int = 3
) -> DataFrame:
    """Return the replenishment forecast error over the last ``weeks`` weeks."""
    last_week = ReportingWeek.before(as_of)
    tables = Warehouse(spark, location).tables("recommendation", "sales_day")
    return forecasts.forecast_accuracy(*tables, last_week.shifted(1 - weeks), last_week)
