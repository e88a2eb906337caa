"""CLI wrappers for jobs that need arguments beyond a warehouse location."""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from nearstock.config import PURCHASES_SINCE, LossRules
from nearstock.jobs import (
    file_loads,
    incremental,
    loss_comparisons,
    purchase_orders,
    reports,
    weekly_files,
    weekly_loss,
)
from nearstock.plans.week import ReportingWeek
from nearstock.sinks import stored_table
from nearstock.sources.database import Database
from nearstock.sources.warehouse import Warehouse, read_snapshot
from nearstock.streaming.returns import current_matches
from nearstock.streaming.stock import latest_day


def weekly_loss_from_files(
    spark: SparkSession,
    location: str,
    exports: str,
    output: str,
    as_of: date,
    elsewhere: str = "{}",
    order_items: str | None = None,
    rules: LossRules = LossRules(),
) -> DataFrame:
    """Run the weekly loss job on a directory of exports and an optional table of extracted purchase orders.

    To override input locations, pass ``elsewhere`` as a JSON object mapping input names to paths.
    """
    paths = weekly_files.WeeklyExports.in_folder(
        spark, exports, **json.loads(elsewhere)
    )
    required_columns = ["sku", "fc", "po_status", "created_date", "qty_raised"]
    items_df = (
        read_snapshot(spark, order_items, required_columns) if order_items else None
    )
    return weekly_files.publish_week_from_files(
        Warehouse(spark, location), paths, as_of, output, rules, items_df
    )


def backfill(
    spark: SparkSession,
    location: str,
    output: str,
    first_as_of: date,
    last_as_of: date,
    rules: LossRules = LossRules(),
    weeks_at_once: int = 1,
) -> DataFrame:
    """Backfill loss reports for a range of run dates, skipping weeks already completed with the same rules."""
    return weekly_loss.backfill(
        Warehouse(spark, location),
        first_as_of,
        last_as_of,
        output,
        rules,
        weeks_at_once,
    )


def publish_weekly_demand(
    spark: SparkSession, location: str, output: str, as_of: date, weeks: int = 1
) -> DataFrame:
    """Publish or overwrite the most recent weeks of the demand report, leaving other weeks unchanged."""
    last_week = ReportingWeek.before(as_of)
    sales_df = Warehouse(spark, location)["sales_day"]
    return reports.publish_weekly_demand(
        sales_df, last_week.shifted(1 - weeks).through(last_week), output
    )


def load_recommendations(
    spark: SparkSession,
    source: str,
    output: str,
    anchor: date,
    weeks: int = LossRules.snapshot_weeks,
) -> DataFrame:
    """Load the weekly replenishment files up to the anchor date, logging missing files and unparseable dates."""
    return file_loads.load_recommendation_snapshots(
        spark, source, anchor, weeks, output
    ).rows


def pull_purchase_orders(
    spark: SparkSession, connection: str, output: str, since: date = PURCHASES_SINCE
) -> DataFrame:
    """Extract purchase orders over JDBC. ``connection`` is a local JSON file with "url" and optional "properties"."""
    database = Database(**json.loads(Path(connection).read_text(encoding="utf-8")))
    return purchase_orders.pull_purchase_orders(spark, database, output, since)


def upsert_fulfilment_status(
    spark: SparkSession, location: str, output: str, until: date
) -> DataFrame:
    """Upsert pending rows loaded before ``until`` into the fulfilment status table."""
    table = incremental.fulfilment_status_table(spark, output)
    df = Warehouse(spark, location)["fulfilment_unit"]
    return incremental.upsert_fulfilment_status(
        table, incremental.get_pending_loads(table, df, until)
    )


def merge_offer_totals(
    spark: SparkSession, location: str, output: str, until: date
) -> DataFrame:
    """Merge pending rows loaded before ``until`` into the daily offer totals."""
    table = incremental.offer_totals_table(spark, output)
    df = Warehouse(spark, location)["offer_fact"]
    return incremental.merge_offer_totals(
        table, incremental.get_pending_loads(table, df, until)
    )


def read_stored_table(spark: SparkSession, root: str) -> DataFrame:
    """Read the current state of the incremental or streaming table at ``root``."""
    return stored_table.read_stored_table(
        spark, root, [incremental.latest_status, latest_day, current_matches]
    )


def sql(
    spark: SparkSession, location: str, statement: str, parameters: str = "{}"
) -> DataFrame:
    """Run a SQL statement on the warehouse tables, binding its :name parameters from a JSON object."""
    return Warehouse(spark, location).sql(statement, json.loads(parameters))


JOBS = (
    weekly_loss_from_files,
    backfill,
    loss_comparisons.compare_weeks,
    publish_weekly_demand,
    reports.conversion_report,
    file_loads.load_sales_files,
    file_loads.load_inventory_files,
    file_loads.load_policy_matrices,
    load_recommendations,
    pull_purchase_orders,
    upsert_fulfilment_status,
    merge_offer_totals,
    read_stored_table,
    sql,
)
