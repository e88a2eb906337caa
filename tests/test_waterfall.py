"""Tests for the loss waterfall: a worked example, individual business rules and invariants."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from nearstock.config import AS_OF, LossRules
from nearstock.functions.columns import row_sum
from nearstock.operators.joins import BROADCAST_LIMIT_SETTING
from nearstock.plans.waterfall import network, queries
from nearstock.plans.waterfall.analysis import LossAnalysis, build_loss_analysis
from nearstock.plans.waterfall.attribution import BUCKETS
from nearstock.plans.week import ReportingWeek
from nearstock.sources.warehouse import Warehouse
from tests.compare import assert_rows_equal
from tests.example_week import (
    EXPECTED_CAUSES,
    WEEK_START,
    get_nonzero_causes,
    build_example_tables,
)
from tests.warehouses import write_warehouse


@pytest.mark.parametrize(
    "start",
    [WEEK_START, date(2019, 1, 6)],
    ids=["mid-year", "looking back over new year"],
)
def test_waterfall_matches_worked_example(spark, tmp_path, start):
    warehouse = Warehouse(
        spark, write_warehouse(tmp_path, **build_example_tables(start))
    )
    assert (
        get_nonzero_causes(LossAnalysis(warehouse, ReportingWeek(start)).waterfall())
        == EXPECTED_CAUSES
    )


def test_duplicate_lookup_rows_do_not_affect_waterfall(spark, tmp_path):
    tables = build_example_tables()
    tables["policy_sheet"] *= 3
    tables["geo_dim"] += [
        {**row, "geo_key": row["geo_key"] + 10} for row in tables["geo_dim"]
    ]
    tables["product_dim"] += [
        {**tables["product_dim"][0], "product_key": 2, "title": "another"}
    ]
    assert (
        get_nonzero_causes(
            queries.loss_waterfall(spark, write_warehouse(tmp_path, **tables))
        )
        == EXPECTED_CAUSES
    )


def test_cause_order_is_configurable_and_validated(spark, tmp_path):
    warehouse = Warehouse(spark, write_warehouse(tmp_path, **build_example_tables()))
    week = ReportingWeek(WEEK_START)
    reversed_rules = LossRules(cause_order=LossRules.cause_order[::-1])
    assert get_nonzero_causes(
        LossAnalysis(warehouse, week, reversed_rules).waterfall()
    )["E", "100"] == {"exclusion": 4}
    with pytest.raises(ValueError, match="order of causes"):
        LossAnalysis(warehouse, week, LossRules(cause_order=("promise",))).waterfall()


def test_lead_time_floor_applies_only_to_zero_values(spark, tmp_path):
    tables = build_example_tables()
    tables["policy_sheet"] += [
        dict(sheet="lead_time", sku=sku, fc02="0", fc03="2") for sku in ("B", "unsold")
    ]
    lead_times_df = queries.policy_lead_time(spark, write_warehouse(tmp_path, **tables))
    assert_rows_equal(
        lead_times_df.filter(
            "sku = 'B' AND fc <= 'fc03' OR sku = 'unsold' AND fc = 'fc02'"
        ).drop("fc"),
        [
            ("B", 7.0, "default"),
            ("B", 5.0, "floor"),
            ("B", 2.0, "sheet"),
            ("unsold", None, "floor"),
        ],
    )


def test_lead_time_determines_snapshot_and_forecast_horizon(spark, tmp_path):
    forecasts = dict(forecast_1=1.0, forecast_2=2.0, forecast_3=3.0, forecast_4=10.0)
    file_dates = [
        date(2017, 5, 23),
        date(2017, 5, 16),
        date(2017, 5, 2),
        date(2017, 4, 25),
        date(2017, 3, 28),
    ]
    lead_times = dict(fc01="7", fc02="8", fc03="28", fc04="29", fc05="21", fc06="60")
    location = write_warehouse(
        tmp_path,
        policy_sheet=[dict(sheet="lead_time", sku="A", **lead_times)],
        recommendation=[
            dict(
                file_date=day, reco_date=f"{day:%d/%m/%Y}", sku="A", fc=fc, **forecasts
            )
            for day in file_dates
            for fc in lead_times
        ],
    )
    assert_rows_equal(
        queries.horizon_forecast(spark, location).select(
            "fc", "horizon", "forecast_units"
        ),
        [("fc01", 1, 1.0), ("fc02", 2, 2.0), ("fc03", 4, 10.0), ("fc04", 5, 4.0)],
    )


def test_loss_caps_handle_nulls_duplicates_and_fully_received_orders(spark, tmp_path):
    tables = build_example_tables()
    (stock_row, _), (snapshot,), (_, po_line) = (
        tables["inventory"],
        tables["recommendation"],
        tables["po_fact"],
    )
    tables["inventory"] += [{**stock_row, "stock": units} for units in (0, None, -1)]
    tables["recommendation"] += [
        snapshot,
        *({**snapshot, key: None} for key in ("sku", "fc", "reco_date")),
    ]
    tables["policy_sheet"] += [
        dict(sheet="lead_time", sku=sku, fc01="10") for sku in ("A", None)
    ]
    quantities = [(8, 8), (None, None), (4, None), (None, 1), (1, 3)]
    tables["po_fact"] += [
        {**po_line, "qty_ordered": ordered, "qty_received": received}
        for ordered, received in quantities
    ]
    tables["po_fact"] += [
        {**po_line, "fc": "fc02", "qty_received": 27},
        {**po_line, "sku": None},
    ]
    location = write_warehouse(tmp_path, **tables)
    caps_df = queries.loss_caps(spark, location).filter("sku = 'A'")
    assert_rows_equal(
        caps_df.select(
            "fc", "promise_cap", "ndoh_cap", "adherence_cap", "lead_time_cap"
        ),
        [("fc01", 2.0, 4.0, 33.0, 6.0), ("fc02", 0.0, 0.0, 0.0, 0.0)],
    )
    assert_rows_equal(
        queries.po_due_shortfall(spark, location),
        [("A", "fc01", 40, 34, 6), ("A", "fc02", 27, 27, 0), (None, "fc01", 27, 22, 5)],
    )


def test_low_depth_products_require_nonzero_sales_below_ceiling(spark, tmp_path):
    base_sale = dict(seller_key=1, reserve_date_key=20170601, unit_status="delivered")
    units_sold = [
        dict(unit_id=unit_id, product_key=units, **base_sale)
        for units in (29, 30)
        for unit_id in range(units)
    ]
    location = write_warehouse(
        tmp_path,
        fulfilment_unit=units_sold * 2,
        product_dim=[
            dict(product_key=units, sku=f"sold {units}", category="Lamps")
            for units in (0, 29, 30)
        ],
        seller_dim=[dict(seller_key=1, is_first_party=1)],
        policy_sheet=[dict(sheet="min_depth", category="Lamps", setting="40")],
    )
    assert_rows_equal(
        queries.low_depth_products(spark, location).select("sku", "units"),
        [("sold 29", 29)],
    )


def test_slot_columns_are_detected_by_prefix(spark):
    geo_df = spark.createDataFrame(
        [("1", "b", "a", "0", "far")], ["pincode", "L1", "Z2_40", "l2x", "n1"]
    )
    assert_rows_equal(
        network.pincode_serviceability(geo_df), [("1", 2, 1, True, "a,b")]
    )


def test_queries_pick_up_new_slot_and_centre_columns(spark, tmp_path):
    tables = build_example_tables()
    tables["geo_dim"][1]["z2_13"] = "fc14"
    tables["policy_sheet"].append(dict(sheet="tax", sku="A", fc14="0"))
    location = write_warehouse(tmp_path, **tables)
    predicate = "pincode = '200'"
    assert_rows_equal(
        queries.pincode_serviceability(spark, location).filter(predicate),
        [("200", 1, 35, True, "fc14")],
    )
    assert_rows_equal(
        queries.service_edges(spark, location).filter(predicate),
        [("200", "z2_13", "fc14", "zonal")],
    )
    assert_rows_equal(
        queries.placement_feasibility(spark, location)
        .filter(predicate)
        .select("fc", "eligible"),
        [("fc14", False)],
    )
    assert get_nonzero_causes(queries.loss_waterfall(spark, location)) == {
        **EXPECTED_CAUSES,
        ("A", "200"): dict(tax=5),
    }


def test_causes_and_residual_sum_to_national_units(spark, location):
    analysis = build_loss_analysis(spark, location, AS_OF)
    rows = (
        analysis.waterfall()
        .withColumn("accounted", row_sum([*BUCKETS, "residual"]))
        .collect()
    )
    assert_rows_equal(
        [(row.sku, row.pincode) for row in rows],
        analysis.demand.select("sku", "pincode").collect(),
    )
    assert all(
        row.accounted == pytest.approx(row.national_units, abs=1e-8)
        for row in rows
        if row.national_units >= 0
    )
    assert all(any(row[bucket] for row in rows) for bucket in BUCKETS)


def test_allocated_shares_sum_to_one_and_exclude_structural_losses(spark, location):
    share_totals = (
        queries.allocated_loss(spark, location)
        .groupBy("sku", "pincode")
        .agg(F.sum("share"))
        .collect()
    )
    assert all(share == pytest.approx(1) for _, _, share in share_totals)
    assert not {row[:2] for row in share_totals} & {
        row[:2] for row in queries.structural_losses(spark, location).collect()
    }


def test_waterfall_is_independent_of_partition_and_broadcast_settings(
    spark, messy, setting
):
    expected = queries.loss_waterfall(spark, messy).collect()
    setting("spark.sql.shuffle.partitions", 3)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting(BROADCAST_LIMIT_SETTING, 0)
    assert_rows_equal(queries.loss_waterfall(spark, messy), expected)
