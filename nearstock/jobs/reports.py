"""Report jobs. Each publishes under ``output``, overwrites its previous version and returns what it wrote."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from nearstock.config import AS_OF, OFFER_WEEK, RETURNS_MONTH, RETURNS_YEAR
from nearstock.files import join_path
from nearstock.jobs.incremental import latest_status
from nearstock.plans.common import week_sales
from nearstock.plans.planning import transfers
from nearstock.plans.returns import reports as returns
from nearstock.plans.returns.queries import returns_by_geography
from nearstock.plans.sales import ledger, offers
from nearstock.plans.waterfall.analysis import build_loss_analysis
from nearstock.plans.waterfall.placement import demand_by_destination
from nearstock.plans.waterfall.views import with_report_week
from nearstock.plans.week import ReportingWeek
from nearstock.session import new_work_path, written
from nearstock.sinks.reports import (
    Publication,
    publish_report,
    publish_table,
    read_report,
    weekly_report_name,
)
from nearstock.sources.checks import require_columns
from nearstock.sources.exports import read_export
from nearstock.sources.schemas import CONVERSION_FILE, FULFILMENT_UNIT
from nearstock.sources.warehouse import Warehouse

OFFERS_REPORT = "offer_performance"
RETURNS_REPORT = "returns_by_sla"
RETURNS_MODEL_REPORT = "returns_sla_model"
CONVERSION_REPORT = "conversion_sla"
DEMAND_REPORT = "weekly_demand"
TRANSFERS_REPORT = "stock_transfers"
LEDGER_REPORT = "order_item_ledger"

DEMAND_SCHEMA = "week_start date, sku string, pincode string, units bigint, regional_units bigint, national_units bigint"


def offer_performance(
    spark: SparkSession,
    location: str,
    week_num: int = OFFER_WEEK,
    year: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Publish a week's first-party sales and returns by product, offer type and day."""
    required_columns = {
        "offer_fact": [
            "is_first_party",
            "week_num",
            *offers.REPORT_KEYS,
            *offers.REPORT_MEASURES,
        ]
    }
    report_df = offers.offer_performance(
        *Warehouse(spark, location).require(required_columns), week_num, year
    )
    return publish_report(
        report_df, output or new_work_path(spark, "offers"), OFFERS_REPORT
    )


def returns_by_sla(
    spark: SparkSession,
    location: str,
    year: int = RETURNS_YEAR,
    month: int = RETURNS_MONTH,
    output: str | None = None,
) -> DataFrame:
    """Publish a month's cancellations and returns by business unit, city tier and SLA days."""
    report_df = returns.returns_by_sla(
        returns_by_geography(spark, location, year, month)
    )
    return publish_report(
        report_df, output or new_work_path(spark, "returns"), RETURNS_REPORT
    )


def returns_sla_model(
    spark: SparkSession,
    location: str,
    year: int = RETURNS_YEAR,
    month: int = RETURNS_MONTH,
    output: str | None = None,
) -> DataFrame:
    """Publish the monthly returns report and its linear regressions of lost value on SLA. Return the regressions."""
    output = output or new_work_path(spark, "returns")
    report_df = returns.returns_by_sla(
        returns_by_geography(spark, location, year, month)
    )
    with Publication(spark, output) as publication:
        model_df = returns.returns_sla_model(
            read_report(
                spark, publication.csv(RETURNS_REPORT, report_df), report_df.schema
            )
        )
        publication.csv(RETURNS_MODEL_REPORT, model_df)
    return read_report(spark, join_path(output, RETURNS_MODEL_REPORT), model_df.schema)


def stock_transfer_plan(
    spark: SparkSession, location: str, as_of: date = AS_OF, output: str | None = None
) -> DataFrame:
    """Plan the fewest spare stock transfers that cover the most demand per product, and publish the transfers."""
    analysis = build_loss_analysis(spark, location, as_of)
    *_, inventory_df = analysis.warehouse.require(transfers.INPUT_COLUMNS)
    spare_stock_df = transfers.spare_stock(inventory_df, analysis.sales, analysis.week)
    plan_df = written(
        transfers.stock_transfer_plan(analysis.placed, spare_stock_df), "transfer-plan"
    )
    transfers_df = with_report_week(
        plan_df.select("sku", inline("moves")), analysis.week
    )
    publish_report(
        transfers_df,
        output or new_work_path(spark, "transfers"),
        weekly_report_name(TRANSFERS_REPORT, analysis.week.start),
    )
    return plan_df


def order_item_ledger(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Publish a Parquet table with one row per order item, combining its orders, fulfilment, pickups and offers."""
    required_columns = {
        "order_unit": [
            "order_item_id",
            "approve_date_key",
            "unit_status",
            "quantity",
            "sales_amount",
        ],
        "fulfilment_unit": FULFILMENT_UNIT.names,
        "return_fact": ["order_item_id", "rvp_qty", "rvp_val"],
        "offer_fact": ["order_item_id", "offer_flag"],
    }
    orders_df, fulfilment_df, *fact_dfs = Warehouse(spark, location).require(
        required_columns
    )
    ledger_df = ledger.order_item_ledger(
        orders_df, latest_status(fulfilment_df), *fact_dfs
    )
    return publish_table(
        ledger_df, output or new_work_path(spark, "ledger"), LEDGER_REPORT
    )


def conversion_report(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Publish the unit-weighted mean SLA by business unit and city tier from an exported conversion file."""
    return publish_report(
        returns.conversion_sla(read_export(spark, source, CONVERSION_FILE)),
        output,
        CONVERSION_REPORT,
    )


def publish_weekly_demand(
    sales_df: DataFrame, weeks: Iterable[ReportingWeek], output: str
) -> DataFrame:
    """Publish demand per product and destination for the given weeks, and return all weeks published so far.

    Rerunning a week picks up late-arriving rows. It overwrites that week's partition, even if the new
    result is empty, and leaves other partitions unchanged.
    """
    require_columns(
        "sales_day",
        sales_df.columns,
        ["sku", "pincode", "date_serial", "units", "regional_units"],
    )
    with Publication(sales_df.sparkSession, output) as publication:
        for week in sorted(set(weeks)):
            publication.csv(
                weekly_report_name(DEMAND_REPORT, week.start),
                with_report_week(
                    demand_by_destination(week_sales(sales_df, week)), week
                ),
            )
    return read_report(
        sales_df.sparkSession, join_path(output, DEMAND_REPORT), DEMAND_SCHEMA
    )
