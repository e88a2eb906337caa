"""Streaming queries that maintain live tables over a warehouse.

Each call processes the files added since the last call with the same ``output`` and returns
the updated table. ``files_per_batch`` limits the size of a micro-batch.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nearstock.config import FULFILMENT_START
from nearstock.files import join_path
from nearstock.session import new_work_path
from nearstock.sources.warehouse import Warehouse
from nearstock.streaming import returns, sales, stock


def _root(spark: SparkSession, output: str | None, name: str) -> str:
    return join_path(output or new_work_path(spark, "live"), name)


def stream_regional_share(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Aggregate daily regional and national units per business unit and fulfilment centre."""
    sales_stream = Warehouse(spark, location).stream("sales_day", files_per_batch)
    return sales.regional_share(
        sales_stream, _root(spark, output, "regional_share")
    ).catch_up()


def stream_distinct_units(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    since: date = FULFILMENT_START,
) -> DataFrame:
    """Count distinct reserved units per day and fulfilment centre, handling duplicate and late-arriving records."""
    fulfilment_stream = Warehouse(spark, location).stream(
        "fulfilment_unit", files_per_batch
    )
    return sales.distinct_units(
        fulfilment_stream, since, _root(spark, output, "distinct_units")
    ).catch_up()


def stream_weekly_sales(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Aggregate weekly first-party sales per category."""
    warehouse = Warehouse(spark, location)
    orders_stream = warehouse.stream("order_unit", files_per_batch)
    dimensions = warehouse.tables("product_dim", "seller_dim")
    return sales.weekly_sales(
        orders_stream, *dimensions, _root(spark, output, "weekly_sales")
    ).catch_up()


def stream_return_matching(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Classify returned order rows as customer pickups or returns to origin."""
    streams = [
        Warehouse(spark, location).stream(name, files_per_batch)
        for name in ("order_unit", "return_fact")
    ]
    return returns.return_matching(
        *streams, _root(spark, output, "return_matching")
    ).catch_up()


def stream_promise_excess(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Find the days on which a fulfilment centre had excess stock while shipping national units."""
    streams = [
        Warehouse(spark, location).stream(name, files_per_batch)
        for name in ("sales_day", "inventory")
    ]
    return stock.promise_excess(
        *streams, _root(spark, output, "promise_excess")
    ).catch_up()


def stream_latest_stock(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return the latest known stock of each product at each fulfilment centre."""
    inventory_stream = Warehouse(spark, location).stream("inventory", files_per_batch)
    return stock.latest_stock(
        inventory_stream, _root(spark, output, "latest_stock")
    ).catch_up()
