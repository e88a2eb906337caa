"""Boundary tests for each query's rules, using small synthetic warehouses and hand-calculated results."""

import math
from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest

from nearstock.catalog import discover_queries
from nearstock.config import SalesFilters
from nearstock.sources.schemas import ORDER_FLAGS
from tests.compare import assert_rows_equal, run_duckdb_query
from tests.example_week import build_example_tables
from tests.warehouses import write_warehouse

QUERIES = discover_queries()
MAY_14 = date(2017, 5, 14)
MAY_21 = date(2017, 5, 21)
MAY_28 = date(2017, 5, 28)
NEW_YEAR = datetime(2017, 1, 1)


def rows(columns, *values, **defaults):
    return [dict(defaults, **dict(zip(columns.split(), row))) for row in values]


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, *args, **tables: QUERIES[name](
        spark, write_warehouse(tmp_path, **tables), *args
    )


def test_zone_flow_matrix_counts_distinct_units_from_start_date(run):
    units = rows(
        "unit_id reserve_date_key fc unit_status",
        *[
            (1, 20170326, "fc01", "reserved"),
            (1, 20170401, "fc01", "delivered"),
            (2, 20170326, "fc01", "returned"),
        ],
        *[
            (3, 20170326, "dropship", "reserved"),
            (4, 20170325, "fc01", "reserved"),
            (5, 20170431, "fc01", "reserved"),
        ],
        *[(6, 20170326, "fc01", "seller_cancelled"), (7, 20170326, "fc01", None)],
        geo_key=1,
    )
    geo = rows("geo_key geo_zone hosted_fc", (1, "West", "fc01"), (2, "East", "fc01"))
    expected = [
        (date(2017, 3, 26), "East", "West", 2, 2 / 3),
        (date(2017, 3, 26), None, "West", 1, 1 / 3),
    ]
    assert_rows_equal(
        run("zone_flow_matrix", fulfilment_unit=units, geo_dim=geo), expected
    )


def test_offer_return_rates_use_business_unit_baseline(run):
    offers = rows(
        "bu offer_flag gross_units rto_units rvp_units gross_amount rto_amount",
        *[
            (None, 1, 8, 1, None, Decimal(50), Decimal(7)),
            (None, 1, 2, None, 2, None, None),
        ],
        *[(None, 0, 20, 1, 1), (None, 2, 99, 99), ("Home", 1, 0, 1)],
        is_first_party=1,
    )
    rates_df = run("offer_return_rates", offer_fact=offers).drop(
        "offer_format", "offer_class"
    )
    assert_rows_equal(
        rates_df,
        [
            (None, 10, 3, Decimal("43.00"), 0.3, 0.1),
            ("Home", 0, 1, Decimal("0.00"), None, None),
        ],
    )


def test_share_change_compares_only_consecutive_weeks(run):
    sales = rows(
        "date_serial units regional_units",
        (42861, 1, 1),
        (42875, 4, 1),
        (42876, 5, 3),
        (42883, 0, 0),
        sku="a",
    )
    trend_df = run("regional_share_trend", sales_day=sales).select(
        "week_start", "regional_share", "share_change"
    )
    assert_rows_equal(
        trend_df,
        [
            (date(2017, 4, 30), 1.0, None),
            (MAY_14, 0.25, None),
            (MAY_21, 0.6, 0.35),
            (MAY_28, None, None),
        ],
    )


def test_days_on_hand_uses_only_closing_stock(run):
    stock = rows(
        "sku fc date_serial stock",
        *[
            ("a", "fc01", 42889, 9),
            ("a", "fc02", 42889, -1),
            ("a", None, 42889, 2),
            ("a", "fc03", 42888, 50),
        ],
        ("b", "fc01", 42889, 1),
    )
    sales = rows(
        "sku date_serial units", ("a", 42883, 14), ("a", 42882, 99), ("c", 42889, 2)
    )
    expected = [("a", 10, 1, 14, 5.0), ("b", 1, 1, 0, None), ("c", 0, 0, 2, 0.0)]
    assert_rows_equal(
        run("stock_days_on_hand", inventory=stock, sales_day=sales), expected
    )


def test_forecast_accuracy_sums_absolute_errors_across_products(run):
    forecasts = rows(
        "sku forecast_1", ("a", 8.0), ("b", 3.0), fc="fc01", file_date=date(2017, 5, 23)
    )
    sales = rows("sku units", ("a", 10), ("c", 6), fc="fc01", date_serial=42889)
    no_forecast_rows = [
        (MAY_28, horizon, "fc01", 2, 16, 0.0, 16.0, 1.0) for horizon in (2, 3, 4)
    ]
    result_df = run("forecast_accuracy", recommendation=forecasts, sales_day=sales)
    assert_rows_equal(
        result_df, [(MAY_28, 1, "fc01", 3, 16, 11.0, 11.0, 11 / 16), *no_forecast_rows]
    )


def test_lookup_key_audit_distinguishes_duplicates_from_conflicts(run):
    products = rows(
        "product_key sku title",
        (1, "a", "x"),
        (2, "a", "x"),
        (3, None, ""),
        (4, None, None),
        (5, "b", "x"),
    )
    sheets = rows(
        "sheet fc01",
        ("u2s", "1"),
        ("u2s", "1.0"),
        ("u2s", "1"),
        ("vendor", "1"),
        brand="Acme",
        vertical="Desk",
    )
    expected = [
        ("product_dim", "a", None, 2, 1),
        ("product_dim", None, None, 2, 2),
        ("u2s", "Acme", "Desk", 3, 2),
    ]
    assert_rows_equal(
        run("lookup_key_audit", product_dim=products, policy_sheet=sheets), expected
    )


def test_revenue_overcount_scales_with_join_fanout(run):
    shipment = dict(order_item_id=1, reserve_date_key=20170326, unit_status="delivered")
    units = rows(
        "unit_id shipment_id",
        (1, 1),
        (1, 1),
        (2, 1),
        (3, 2),
        (4, 3),
        (5, 3),
        **shipment,
    )
    orders = rows(
        "shipment_id sales_amount",
        (1, Decimal(10)),
        (1, None),
        (2, Decimal(7)),
        order_item_id=1,
    )
    assert_rows_equal(
        run("shipment_revenue_overcount", fulfilment_unit=units, order_unit=orders),
        [(1, 1, 3, 2, 2, 10, 30, 20)],
    )


@pytest.mark.parametrize(
    "name, expected",
    [
        (
            "gate_relief_gain",
            [
                ("tax", "fc01", 3, 3, 21),
                ("tax", "fc02", 1, 1, 6),
                ("vendor", "fc01", 1, 1, 9),
                ("vendor", "fc02", 2, 2, 16),
            ],
        ),
        ("cap_overrun_audit", [("promotion", "A", None, 1.0, 2.0, 1.0)]),
        (
            "forecast_coverage_audit",
            [("fc01", "matched", 1, 58), ("fc01", "no_policy", 5, 34)],
        ),
        (
            "waterfall_reconciliation",
            [
                ("Home", True, 5, 61, 37.0, 24.0, 0, 0, 3),
                ("Garden", True, 3, 21, 21.0, 0.0, 0, 0, 0),
            ],
        ),
        ("regional_flag_audit", [("fc01", 92, 10, 82, 0, 74, 3)]),
    ],
)
def test_audit_queries_match_example_week(run, name, expected):
    assert_rows_equal(run(name, **build_example_tables()), expected)


def test_stock_is_stranded_only_when_centre_serves_no_destination(run):
    stock = rows(
        "sku fc stock",
        ("A", "fc02", 5),
        ("A", "fc03", 6),
        ("A", "fc04", 0),
        ("Z", "fc03", 7),
        date_serial=42889,
    )
    assert_rows_equal(
        run("stranded_stock", **{**build_example_tables(), "inventory": stock}),
        [("A", "fc03", 6, 48)],
    )


def test_late_arrival_lag_is_measured_in_calendar_days(run):
    load_times = [
        (datetime(2017, 5, 29),),
        (datetime(2017, 5, 29, 23, 59),),
        (datetime(2017, 6, 7),),
    ]
    result_df = run(
        "late_arrival_profile",
        sales_day=rows("loaded_at", *load_times, date_serial=42883),
    )
    assert_rows_equal(
        result_df, [("sales_day", 1, 2, 2 / 3), ("sales_day", 10, 1, 1.0)]
    )


def test_shared_cap_losses_include_rows_with_zero_and_negative_units(run):
    # Two units were recommended but neither generated nor ordered. The rows with 10, 0 and -3 units each use both caps.
    tables = dict(
        sales_day=rows(
            "pincode units regional_units",
            ("1", 10, 0),
            ("2", 1, 1),
            ("3", 0, 3),
            sku="a",
            date_serial=42883,
        ),
        geo_dim=rows("geo_key pincode", (1, "1"), (2, "2"), (3, "3"), l1_1="fc01"),
        policy_sheet=[dict(sheet="lead_time", sku="a")],
        recommendation=rows(
            "file_date reco_date qty_recommended",
            (date(2017, 5, 23), "23/5/2017", 2.0),
            sku="a",
            fc="fc01",
        ),
    )
    result_df = (
        run("shared_cap_losses", **tables)
        .filter("reported_units != 0 OR shared_units != 0")
        .drop("fc")
    )
    capped_losses = [("ndoh_loss", -6.0, -2.0), ("adherence_loss", 6.0, 2.0)]
    assert_rows_equal(
        result_df,
        [("promise_loss", -3.0, 0.0), *capped_losses, ("unexplained_units", 10.0, 7.0)],
    )


def test_unrecommended_orders_checks_snapshots_beyond_weekly_lookback(run):
    order = dict(
        sku="a",
        po_status="approved",
        created_at=datetime(2017, 3, 29),
        qty_ordered=5,
        qty_cancelled=1,
    )
    tables = dict(
        po_fact=rows("fc", ("fc01",), ("fc02",), **order),
        policy_sheet=[dict(sheet="lead_time", sku="a", fc01="63", fc02="63")],
        recommendation=[
            dict(file_date=date(2017, 3, 28), reco_date="28/3/2017", sku="a", fc="fc01")
        ],
    )
    assert_rows_equal(
        run("unrecommended_orders", **tables), [("a", "fc02", date(2017, 3, 26), 4)]
    )


def test_sales_funnel_reports_first_failed_filter_and_matches_weekly_sales(run):
    sale = dict(
        approve_date_key=20170301,
        seller_key=9,
        category_id=1,
        unit_status="shipped",
        item_type="Physical",
    )
    overrides = [
        {},
        dict(approve_date_key=20170901, seller_key=2),
        dict(is_back_order=1, unit_status=None),
    ]
    overrides += [dict(unit_status=None, is_exchange=1), dict(is_freebie=None)]
    orders = [
        {**sale, **dict.fromkeys(ORDER_FLAGS, 0), **override, "quantity": 2**i}
        for i, override in enumerate(overrides)
    ]
    filters = SalesFilters(seller_keys=(9,), dropped_statuses=())
    funnel_df = run("sales_filter_funnel", {"own": filters}, order_unit=orders).select(
        "outcome", "units"
    )
    assert_rows_equal(
        funnel_df,
        [("kept", 1), ("date", 2), ("back_order", 4), ("status", 8), ("freebie", 16)],
    )
    assert_rows_equal(
        run("weekly_product_sales", filters, order_unit=orders).select("units"), [(1,)]
    )


def test_stock_movements_use_half_open_interval_between_snapshots(run):
    keys = dict(sku="a", fc="fc01")
    result_df = run(
        "stock_movement_reconciliation",
        inventory=rows(
            "date_serial stock",
            (42883, 6),
            (42883, 4),
            (42884, None),
            (42886, 12),
            **keys,
        ),
        sales_day=rows(
            "date_serial units",
            (42882, 50),
            (42883, 1),
            (42885, 2),
            (42886, 70),
            **keys,
        ),
        po_fact=rows(
            "line_status qty_received",
            ("completed", 7),
            ("approved", 90),
            updated_date_key=20170529,
            **keys,
        ),
    )
    assert_rows_equal(
        result_df, [("a", "fc01", MAY_28, date(2017, 5, 31), 10, 12, 7, 3, -2)]
    )


def test_uplift_is_difference_in_differences_or_null_when_collinear(run):
    observations = [
        ("Home", "a", 1, 0, 1),
        ("Home", "a", 2, 1, 6),
        ("Home", "b", 1, 0, 2),
        ("Home", "b", 2, 0, 4),
    ]
    observations += [
        (None, "a", 1, 0, 1),
        (None, "a", 2, 1, 3),
        (None, "b", 1, 0, 1),
        (None, "b", 2, 1, 2),
        ("Tech", "a", 1, 1, 1),
    ]
    offers = [
        dict(
            bu=bu,
            sku=sku,
            date_key=20170500 + day,
            offer_flag=flag,
            order_item_id=item_id,
            is_first_party=1,
        )
        for bu, sku, day, flag, item_count in observations
        for item_id in range(item_count)
    ]
    expected = [
        ("Home", 4, 1, 2, math.log(3)),
        (None, 4, 2, 2, None),
        ("Tech", 1, 1, 1, None),
    ]
    assert_rows_equal(run("offer_uplift", offer_fact=offers * 2), expected)


def test_uplift_matches_two_way_fixed_effects_regression(spark, location):
    query = """
        SELECT bu, sku, date_key, count(DISTINCT order_item_id) FILTER (offer_flag = 1) / count(DISTINCT order_item_id),
               ln(count(DISTINCT order_item_id))
        FROM offer_fact
        WHERE is_first_party = 1 AND offer_flag IN (0, 1) AND sku <> '' AND date_key >= 10000101
          AND try_strptime(date_key::VARCHAR, '%Y%m%d') IS NOT NULL
        GROUP BY ALL"""
    panels, expected = defaultdict(list), []
    for bu, *observation in run_duckdb_query(location, query):
        panels[bu].append(observation)
    for bu, observations in panels.items():
        skus, days, x, y = map(np.array, zip(*observations))
        design_matrix = np.column_stack(
            [x, skus[:, None] == np.unique(skus), days[:, None] == np.unique(days)]
        )
        slope = np.linalg.lstsq(design_matrix, y, rcond=1e-10)[0][0]
        is_identified = np.linalg.matrix_rank(design_matrix) > np.linalg.matrix_rank(
            design_matrix[:, 1:]
        )
        expected.append(
            (
                bu,
                len(observations),
                int((x > 0).sum()),
                len(set(skus)),
                float(slope) if is_identified else None,
            )
        )
    assert_rows_equal(QUERIES["offer_uplift"](spark, location), expected)
