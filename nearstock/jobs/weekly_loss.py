"""The weekly loss job and its backfill.

Reports are written to ``<output>/loss_detail/week=<Sunday>`` and ``<output>/loss_summary/week=<Sunday>``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nearstock.config import AS_OF, LossRules
from nearstock.files import Files, join_path
from nearstock.plans.waterfall import views
from nearstock.plans.waterfall.analysis import LossAnalysis, build_loss_analysis
from nearstock.plans.waterfall.attribution import FRACTIONAL_MEASURES, MEASURES
from nearstock.plans.week import ReportingWeek
from nearstock.session import run_in_parallel, new_work_path, written
from nearstock.sinks.reports import (
    Publication,
    publish_report,
    read_report,
    weekly_report_name,
)
from nearstock.sources.schemas import BIGINT, DATE, DOUBLE, TEXT, build_schema
from nearstock.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DETAIL = "loss_detail"
SUMMARY = "loss_summary"
FINISHED = "_finished"

SUMMARY_SCHEMA = build_schema(
    week_start=DATE,
    bu=TEXT,
    **{name: DOUBLE if name in FRACTIONAL_MEASURES else BIGINT for name in MEASURES},
)


def _build_summary(waterfall_df: DataFrame, week: ReportingWeek) -> DataFrame:
    return views.with_report_week(
        views.summarise_by_business_unit(waterfall_df), week
    ).orderBy("bu")


def publish_week(
    analysis: LossAnalysis,
    output: str,
    titles: DataFrame | None = None,
    pincode_labels: DataFrame | None = None,
) -> DataFrame:
    """Publish the week's detail and summary reports, then a completion marker recording the rules used.

    Both reports come from one materialised waterfall. ``titles`` (by SKU) and ``pincode_labels`` (zone and
    serving centres by pincode) override the warehouse's labels. Returns the published detail report.
    """
    analysis.check_inputs()
    spark = analysis.warehouse.spark
    week = analysis.week
    waterfall_df = written(analysis.waterfall(), "waterfall")
    titles = analysis.warehouse["product_dim"] if titles is None else titles
    detail_df = views.with_report_week(
        views.with_report_labels(
            waterfall_df,
            titles,
            analysis.destinations if pincode_labels is None else pincode_labels,
        ),
        week,
    )
    reports = {
        weekly_report_name(DETAIL, week.start): detail_df,
        weekly_report_name(SUMMARY, week.start): _build_summary(waterfall_df, week),
    }
    with Publication(spark, output) as publication:
        run_in_parallel(
            spark,
            lambda name: publication.csv(name, reports[name]),
            reports,
            len(reports),
        )
        Files(spark).write_line(
            publication.stage(weekly_report_name(FINISHED, week.start)),
            repr(analysis.rules),
        )
    log.info("Published the loss reports for the week of %s in %s", week.start, output)
    return read_report(
        spark,
        join_path(output, weekly_report_name(DETAIL, week.start)),
        detail_df.schema,
    )


def weekly_loss_report(
    spark: SparkSession,
    location: str,
    as_of: date = AS_OF,
    output: str | None = None,
    rules: LossRules = LossRules(),
) -> DataFrame:
    """Run the full weekly job: attribute all national units to causes, label the result and publish both reports."""
    return publish_week(
        build_loss_analysis(spark, location, as_of, rules),
        output or new_work_path(spark, "weekly-loss"),
    )


def loss_by_business_unit(
    spark: SparkSession,
    location: str,
    as_of: date = AS_OF,
    output: str | None = None,
    rules: LossRules = LossRules(),
) -> DataFrame:
    """Publish only the weekly summary, which avoids writing a row per product and destination."""
    analysis = build_loss_analysis(spark, location, as_of, rules)
    analysis.check_inputs()
    summary_df = _build_summary(analysis.waterfall(["bu"]), analysis.week)
    return publish_report(
        summary_df,
        output or new_work_path(spark, "weekly-loss"),
        weekly_report_name(SUMMARY, analysis.week.start),
    )


def backfill(
    warehouse: Warehouse,
    first_as_of: date,
    last_as_of: date,
    output: str,
    rules: LossRules = LossRules(),
    max_concurrent_weeks: int = 1,
    after_week: Callable[[ReportingWeek], None] | None = None,
) -> DataFrame:
    """Publish the reporting weeks for all run dates in the inclusive range, and return their summaries.

    A week is marked complete once both its reports are published. On restart, the backfill skips weeks
    completed with the same rules and reprocesses the rest. ``after_week`` is called with each week it publishes.
    """
    if last_as_of < first_as_of:
        raise ValueError(f"The range from {first_as_of} to {last_as_of} is empty")
    fs = Files(warehouse.spark)
    weeks = ReportingWeek.before(first_as_of).through(ReportingWeek.before(last_as_of))

    def is_finished(week: ReportingWeek) -> bool:
        marker_path = join_path(output, weekly_report_name(FINISHED, week.start))
        return fs.exists(marker_path) and fs.first_line(marker_path) == repr(rules)

    def process_week(week: ReportingWeek) -> None:
        publish_week(LossAnalysis(warehouse, week, rules), output)
        if after_week:
            after_week(week)

    pending_weeks = [week for week in weeks if not is_finished(week)]
    log.info("%d of %d weeks remain to be published", len(pending_weeks), len(weeks))
    run_in_parallel(warehouse.spark, process_week, pending_weeks, max_concurrent_weeks)
    summary_paths = [
        join_path(output, weekly_report_name(SUMMARY, week.start)) for week in weeks
    ]
    return read_report(warehouse.spark, summary_paths, SUMMARY_SCHEMA)
