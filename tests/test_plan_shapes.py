"""Tests for physical plan properties that matter at scale but are not visible in results on small data."""

import inspect

import pytest

from nearstock.catalog import discover_queries
from nearstock.operators.joins import BROADCAST_LIMIT_SETTING
from tests.compare import get_physical_plan
from tests.example_week import build_example_tables
from tests.warehouses import write_warehouse

QUERIES = discover_queries()
PLAN_QUERIES = [
    name
    for name, function in QUERIES.items()
    if ".plans." in function.__module__
    and "output" not in inspect.signature(function).parameters
]

PYTHON_UDF_QUERIES = {
    "product_trends",
    "worst_receipts",
    "recoverable_units",
    "offer_uplift",
}
# A single partition is safe here because the final stage handles at most 1,000 candidates.
BOUNDED_SINGLE_PARTITION_QUERIES = {"approx_heavy_national_lanes"}


@pytest.fixture(autouse=True)
def as_if_everything_were_large(setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting(BROADCAST_LIMIT_SETTING, 0)
    setting("spark.sql.maxMetadataStringLength", 2000)


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_plan_avoids_cartesian_product_broadcast_and_unbounded_single_partition(
    spark, sample, name
):
    plan = get_physical_plan(QUERIES[name](spark, sample))
    assert "CartesianProduct" not in plan
    assert "Broadcast" not in plan
    assert ("SinglePartition" in plan) == (name in BOUNDED_SINGLE_PARTITION_QUERIES)
    assert "BatchEvalPython" not in plan
    assert ("Arrow" in plan) == (name in PYTHON_UDF_QUERIES)


@pytest.mark.parametrize(
    "name, table, pushed, unread",
    [
        (
            "loss_waterfall",
            "sales_day",
            "GreaterThanOrEqual(date_serial,42883)",
            "loaded_at",
        ),
        (
            "loss_waterfall",
            "inventory",
            "LessThanOrEqual(date_serial,42889)",
            "loaded_at",
        ),
        (
            "loss_waterfall",
            "offer_fact",
            "GreaterThanOrEqual(date_key,20170528)",
            "gross_amount",
        ),
        (
            "loss_waterfall",
            "fulfilment_unit",
            "GreaterThan(reserve_date_key,20170506)",
            "movement_type",
        ),
        ("ndoh_gap", "recommendation", "In(file_date", "forecast_1"),
        (
            "weekly_product_sales",
            "order_unit",
            "LessThan(approve_date_key,20170901)",
            "shipment_id",
        ),
        (
            "returns_by_geography",
            "order_unit",
            "LessThanOrEqual(approve_max_date_key,20170331)",
            "selling_price",
        ),
        (
            "fulfilment_flow",
            "fulfilment_unit",
            "GreaterThanOrEqual(reserve_date_key,20170326)",
            "loaded_at",
        ),
    ],
)
def test_scans_use_date_predicate_pushdown_and_column_pruning(
    spark, sample, name, table, pushed, unread
):
    scans = [
        line
        for line in get_physical_plan(QUERIES[name](spark, sample)).splitlines()
        if f"/{table}.parquet" in line
    ]
    assert scans
    assert all(pushed in scan and unread not in scan for scan in scans)


def test_waterfall_does_not_shuffle_after_exploding_centres(spark, sample):
    plan = get_physical_plan(QUERIES["loss_waterfall"](spark, sample))
    assert "Exchange" not in plan[: plan.index("Generate explode(open_centres")]
    assert all(
        plan.count(f"/{table}.parquet") == 1
        for table in ("recommendation", "inventory", "fulfilment_unit")
    )


def test_waterfall_bounds_po_scans_by_lead_time_and_does_not_sort_sales(
    spark, tmp_path
):
    waterfall_df = QUERIES["loss_waterfall"](
        spark, write_warehouse(tmp_path, **build_example_tables())
    )
    waterfall_df.collect()
    plan_lines = (
        get_physical_plan(waterfall_df).split("== Initial Plan ==")[0].splitlines()
    )
    # Lead times in the example data range from the 5-day floor to a policy sheet value of 10 days.
    raised_scan, due_scan = [line for line in plan_lines if "/po_fact.parquet" in line]
    assert (
        "GreaterThanOrEqual(created_at,2017-05-14" in raised_scan
        and "LessThan(created_at,2017-05-28" in raised_scan
    )
    assert (
        "GreaterThanOrEqual(initiated_date_key,20170309)" in due_scan
        and "LessThan(initiated_date_key,20170530)" in due_scan
    )
    sales_scan_indices = [
        index for index, line in enumerate(plan_lines) if "/sales_day.parquet" in line
    ]
    assert len(sales_scan_indices) == 3
    assert all(
        "Sort" not in "".join(plan_lines[:index]).rpartition("Exchange")[2]
        for index in sales_scan_indices
    )


def test_cap_overrun_audit_filters_rows_before_shuffle(spark, sample):
    plan = get_physical_plan(QUERIES["cap_overrun_audit"](spark, sample))
    # The semi join to lead times reuses the weekly aggregation's partitioning, avoiding another shuffle.
    for table in ("recommendation", "po_fact"):
        semi_join_split = plan[: plan.index(f"/{table}.parquet")].rpartition("LeftSemi")
        assert semi_join_split[1] and semi_join_split[2].count("Exchange") == 1
    assert "NOT (qty_ordered" in plan and "Not(EqualTo(stock,0))" in plan


def test_top_loss_products_applies_partial_window_limit_before_shuffle(spark, sample):
    assert "row_number(), 10, Partial" in get_physical_plan(
        QUERIES["top_loss_products"](spark, sample)
    )
