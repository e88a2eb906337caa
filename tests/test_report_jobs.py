"""Tests for the jobs that publish reports."""

from dataclasses import fields
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from nearstock.check_sql import SqlStatementRegistry
from nearstock.config import AS_OF, LossRules
from nearstock.jobs import loss_comparisons, reports, weekly_loss
from nearstock.jobs.loss_comparisons import (
    compare_weeks,
    loss_rule_scenarios,
    loss_week_over_week,
)
from nearstock.plans.sales.queries import weekly_product_sales
from nearstock.plans.waterfall.analysis import STAGE_RULES, build_loss_analysis
from nearstock.plans.waterfall.comparisons import compare_rule_scenarios
from nearstock.plans.week import ReportingWeek
from nearstock.session import written
from nearstock.sinks.reports import read_report
from nearstock.sources.checks import InputError
from nearstock.sources.warehouse import Warehouse
from tests.compare import assert_matches_duckdb, assert_rows_equal, get_executed_plan
from tests.example_week import WEEK_START, build_example_tables
from tests.warehouses import write_warehouse

WEEK_BEFORE = WEEK_START - timedelta(weeks=1)


def list_files(directory):
    mtimes = {file: file.stat().st_mtime_ns for file in directory.rglob("*.csv")}
    assert mtimes
    return mtimes


def test_weekly_loss_report_publishes_sorted_summary(spark, messy, tmp_path):
    weekly_loss.weekly_loss_report(spark, messy, output=str(tmp_path))
    summary_df = read_report(
        spark,
        str(tmp_path / "loss_summary" / "week=2017-05-28"),
        weekly_loss.SUMMARY_SCHEMA,
    )
    assert_matches_duckdb(summary_df, SqlStatementRegistry()["loss_summary"], messy)
    business_units = [row.bu for row in summary_df.collect()]
    assert business_units == sorted(business_units)


def test_weekly_loss_report_writes_nothing_when_column_or_table_is_missing(
    spark, tmp_path
):
    location = write_warehouse(tmp_path, **build_example_tables())
    inventory_path = tmp_path / "inventory.parquet"
    pq.write_table(pq.read_table(inventory_path).drop_columns("stock"), inventory_path)
    with pytest.raises(InputError, match="inventory lacks the columns stock"):
        weekly_loss.weekly_loss_report(spark, location, output=str(tmp_path / "output"))
    with pytest.raises(InputError, match="does not exist"):
        weekly_loss.weekly_loss_report(
            spark, str(tmp_path / "nowhere"), output=str(tmp_path / "output")
        )
    assert not (tmp_path / "output").exists()


@pytest.mark.parametrize(
    "job, table, column",
    [
        (reports.offer_performance, "offer_fact", "week_num"),
        (reports.returns_by_sla, "return_fact", "rvp_val"),
        (reports.returns_sla_model, "order_unit", "is_freebie"),
        (reports.stock_transfer_plan, "inventory", "stock"),
        (reports.order_item_ledger, "fulfilment_unit", "fc"),
        (weekly_loss.loss_by_business_unit, "po_fact", "created_at"),
        (
            lambda spark, location, output: weekly_product_sales(spark, location),
            "order_unit",
            "is_freebie",
        ),
    ],
)
def test_job_reports_missing_column_before_writing(spark, tmp_path, job, table, column):
    location = write_warehouse(tmp_path)
    table_path = tmp_path / f"{table}.parquet"
    pq.write_table(pq.read_table(table_path).drop_columns(column), table_path)
    with pytest.raises(InputError, match=f"{table} lacks the columns {column}"):
        job(spark, location, output=str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()
    assert column not in Warehouse(spark, location)[table].columns


def test_backfill_reprocesses_completed_week_when_rules_change(spark, tmp_path):
    args = (
        Warehouse(spark, write_warehouse(tmp_path, **build_example_tables())),
        AS_OF,
        AS_OF,
        str(tmp_path / "output"),
    )
    reversed_rules = LossRules(cause_order=LossRules.cause_order[::-1])
    processed_weeks = []
    for rules, expected_loss in (
        (LossRules(), 2.0),
        (reversed_rules, 4.0),
        (reversed_rules, 4.0),
    ):
        summary_df = weekly_loss.backfill(
            *args, rules, after_week=processed_weeks.append
        )
        assert_rows_equal(
            summary_df.select("bu", "exclusion_loss"),
            [("Garden", expected_loss), ("Home", 0.0)],
        )
    assert len(processed_weeks) == 2


def test_week_over_week_compares_published_weeks_by_bucket(spark, tmp_path):
    tables = build_example_tables()
    output_dir = str(tmp_path / "output")
    tables["sales_day"] += build_example_tables(WEEK_BEFORE)["sales_day"][1:3]
    changes = loss_week_over_week(
        spark, write_warehouse(tmp_path, **tables), output=output_dir
    ).collect()
    assert len(changes) == 2 * 13 and {row[:2] for row in changes} == {
        (WEEK_BEFORE, WEEK_START)
    }
    metrics = {(row.bu, row.bucket): row[4:] for row in changes}
    assert metrics["Home", "serviceability_loss"] == pytest.approx(
        (5, 5, 0, 500 / 8, 500 / 71, 500 / 71 - 500 / 8)
    )
    assert metrics["Home", "residual"][:3] == pytest.approx((3, 24, 21))
    assert metrics["Garden", "u2s_loss"] == pytest.approx(
        (0, 8, 8, None, 800 / 21, None)
    )
    swapped_df = compare_weeks(spark, output_dir, WEEK_START, WEEK_BEFORE).select(
        "bu", "bucket", "change_units"
    )
    assert_rows_equal(
        swapped_df, [(row.bu, row.bucket, -row.change_units) for row in changes]
    )
    with pytest.raises(InputError, match="week=2017-01-01 does not exist"):
        compare_weeks(spark, output_dir, date(2017, 1, 1), WEEK_START)


def test_rule_scenarios_reattribute_loss_to_expected_buckets(spark, tmp_path):
    tables = build_example_tables()
    # With a 10-day lead time, this makes the open PO line due 48 days before the reporting week.
    tables["po_fact"][1]["initiated_date_key"] = 20170331
    scenarios = {
        "short memory": LossRules(overdue_days=47, depth_ceiling=1),
        "long enough": LossRules(overdue_days=48),
        "not delivered": LossRules(depth_dropped_statuses=("delivered",)),
    }
    results = loss_rule_scenarios(
        spark, write_warehouse(tmp_path, **tables), scenarios=scenarios
    ).collect()
    assert len(results) == 3 * 2 * 13
    depth_changes = [
        ("Garden", "low_depth_loss", 9.0, 0.0, -9.0, 1),
        ("Garden", "vendor_loss", 0.0, 9.0, 9.0, 1),
    ]
    overdue_changes = [
        ("Home", "lead_time_loss", 5.0, 0.0, -5.0, 1),
        ("Home", "residual", 24.0, 29.0, 5.0, 1),
    ]
    assert_rows_equal(
        [row for row in results if row.changed_pairs or row.change_units],
        [
            *(("short memory", *row) for row in depth_changes + overdue_changes),
            *(("not delivered", *row) for row in depth_changes),
        ],
    )


def test_scenarios_rescan_table_only_when_rule_changes_its_filter(
    spark, tmp_path, monkeypatch, setting
):
    setting("spark.sql.maxMetadataStringLength", 2000)
    plans = []

    def capture_plan_and_write(df, purpose):
        plans.append(get_executed_plan(df))
        return written(df, purpose)

    monkeypatch.setattr(loss_comparisons, "written", capture_plan_and_write)
    scenarios = {
        "patient": LossRules(overdue_days=99),
        "shallow": LossRules(depth_ceiling=2),
        "usual": LossRules(),
    }
    loss_rule_scenarios(
        spark, write_warehouse(tmp_path, **build_example_tables()), scenarios=scenarios
    )
    expected_scans = dict(
        recommendation=1,
        inventory=1,
        offer_fact=1,
        fulfilment_unit=1,
        sales_day=3,
        po_fact=3,
    )
    assert {
        table: "".join(plans).count(f"/{table}.parquet") for table in expected_scans
    } == expected_scans


def test_stage_rules_cover_all_rules_except_cause_order():
    assert {"cause_order"}.union(*STAGE_RULES.values()) == {
        rule.name for rule in fields(LossRules)
    }


def test_shared_stages_match_independent_runs_on_edge_cases(spark, messy, monkeypatch):
    monkeypatch.setattr(loss_comparisons, "PLANS_PER_JOB", 1)
    rules = LossRules(
        default_lead_days=14.0,
        depth_ceiling=2,
        snapshot_weeks=1,
        purchases_since=date(2017, 5, 1),
    )
    baseline_df, scenario_df = (
        written(
            build_loss_analysis(spark, messy, AS_OF, rule_set).waterfall(["bu"]), "test"
        )
        for rule_set in (LossRules(), rules)
    )
    expected = compare_rule_scenarios(baseline_df, scenario_df).collect()
    assert any(row.changed_pairs for row in expected)
    result_df = loss_rule_scenarios(
        spark, messy, scenarios={"one": rules, "again": rules}
    )
    assert_rows_equal(
        result_df, [(name, *row) for name in ("one", "again") for row in expected]
    )


def test_restarted_backfill_skips_completed_weeks_and_reprocesses_partially_published_week(
    spark, tmp_path, failing
):
    tables = build_example_tables()
    tables["sales_day"] += build_example_tables(WEEK_BEFORE)["sales_day"][:2]
    output_dir = tmp_path / "output"
    processed_weeks = []
    args = (
        Warehouse(spark, write_warehouse(tmp_path, **tables)),
        AS_OF - timedelta(weeks=1),
        AS_OF,
        str(output_dir),
    )

    with failing(moves_to=f"loss_summary/week={WEEK_START}"):
        weekly_loss.backfill(*args)
    assert list_files(output_dir / "loss_detail" / f"week={WEEK_START}")
    first_week_files = list_files(output_dir / "loss_detail" / f"week={WEEK_BEFORE}")
    summary_df = weekly_loss.backfill(*args, after_week=processed_weeks.append)

    assert processed_weeks == [ReportingWeek(WEEK_START)]
    assert (
        list_files(output_dir / "loss_detail" / f"week={WEEK_BEFORE}")
        == first_week_files
    )
    assert (
        spark.read.csv(
            str(output_dir / "loss_detail"), header=True, multiLine=True, escape='"'
        ).count()
        == 2 + 8
    )
    assert_rows_equal(
        summary_df.select("week_start", "bu", "national_units", "serviceability_loss"),
        [
            (WEEK_BEFORE, "Home", 45, 5),
            (WEEK_START, "Home", 61, 5),
            (WEEK_START, "Garden", 21, 0),
        ],
    )


def test_returns_sla_model_overwrites_both_reports(spark, sample, tmp_path):
    assert reports.returns_sla_model(spark, sample, output=str(tmp_path)).count() > 0
    assert (
        spark.read.csv(str(tmp_path / reports.RETURNS_REPORT), header=True).count() > 0
    )
    assert (
        reports.returns_sla_model(
            spark, sample, year=1999, output=str(tmp_path)
        ).count()
        == 0
    )
    assert (
        spark.read.csv(str(tmp_path / reports.RETURNS_REPORT), header=True).count() == 0
    )


def test_conversion_report_weights_sla_by_units(spark, tmp_path):
    (tmp_path / "conversion.csv").write_text(
        "units,sla,bu,city_tier\n1,2,Home,NA\n3,6,Home,NA\n0,4,,Metro\n"
    )
    report_df = reports.conversion_report(
        spark, str(tmp_path / "conversion.csv"), str(tmp_path)
    )
    assert_rows_equal(report_df, [("Home", None, 4, 5.0), ("", "Metro", 0, None)])


def test_rerun_overwrites_only_target_week_partition(spark, tmp_path):
    def publish(rows, *weeks):
        schema = "sku string, pincode string, date_serial int, units long, regional_units long"
        sales_df = spark.createDataFrame(rows, schema)
        published_df = reports.publish_weekly_demand(
            sales_df, map(ReportingWeek, weeks), str(tmp_path)
        )
        return published_df.select("week_start", "units")

    first_week = date(2017, 5, 14)
    second_week = date(2017, 5, 21)
    rows = [("a", "1", 42869, 1, 0), ("a", "1", 42876, 2, 0)]
    publish(rows, first_week, second_week)
    first_week_files = list_files(
        tmp_path / reports.DEMAND_REPORT / f"week={first_week}"
    )
    assert_rows_equal(
        publish(rows * 2, second_week), [(first_week, 1), (second_week, 4)]
    )
    assert_rows_equal(publish([], second_week), [(first_week, 1)])
    assert (
        list_files(tmp_path / reports.DEMAND_REPORT / f"week={first_week}")
        == first_week_files
    )
