"""Tests for error-prone business rules in the sales and returns reports."""

from datetime import date
from decimal import Decimal

from nearstock.config import SalesFilters
from nearstock.plans.returns import queries as returns_queries
from nearstock.plans.returns import reports as returns
from nearstock.plans.sales import offers
from nearstock.plans.sales import queries as sales
from nearstock.sources.schemas import ORDER_FLAGS
from nearstock.sources.warehouse import Warehouse
from tests import brute_force
from tests.compare import assert_rows_equal, run_duckdb_query
from tests.warehouses import write_warehouse

PURCHASE_DEFAULTS = dict(
    item_type="physical",
    category_id=1,
    seller_key=1,
    quantity=1,
    **dict.fromkeys(ORDER_FLAGS, 0)
)


def test_sales_period_includes_start_and_excludes_end(spark, tmp_path):
    orders = [
        dict(PURCHASE_DEFAULTS, unit_status="shipped", approve_date_key=date_key)
        for date_key in (20171231, 20180101, 20180108)
    ]
    location = write_warehouse(
        tmp_path, order_unit=orders, seller_dim=[dict(seller_key=1, is_first_party=1)]
    )
    report_df = sales.weekly_product_sales(
        spark, location, SalesFilters(date(2018, 1, 1), date(2018, 1, 8))
    )
    assert_rows_equal(
        report_df.select("week_num", "month_num", "units", "gmv"), [(1, 1, 1, None)]
    )


def test_fulfilment_flow_assigns_full_shipment_revenue_to_each_unit(spark, tmp_path):
    unit_defaults = dict(
        order_item_id=1,
        shipment_id=1,
        reserve_date_key=20170401,
        unit_status="delivered",
    )
    location = write_warehouse(
        tmp_path,
        fulfilment_unit=[
            dict(unit_defaults, unit_id=key, seller_key=key) for key in (1, 2, 3)
        ],
        order_unit=[dict(order_item_id=1, shipment_id=1, sales_amount=Decimal(5))] * 2,
        seller_dim=[
            dict(seller_key=1, is_first_party=1),
            dict(seller_key=2, is_first_party=0),
        ],
    )
    report_df = sales.fulfilment_flow(spark, location).select(
        "seller_type", "month_name", "units", "revenue"
    )
    assert_rows_equal(
        report_df,
        [("Alpha", "April", 1, Decimal(10)), ("Non-Alpha", "April", 2, Decimal(20))],
    )


def test_offer_performance_filters_by_optional_year(spark, tmp_path):
    rows = [
        dict(is_first_party=1, week_num=18, date_key=date_key)
        for date_key in (20160502, 20170502)
    ]
    offers_df = Warehouse(spark, write_warehouse(tmp_path, offer_fact=rows))[
        "offer_fact"
    ]
    assert offers.offer_performance(offers_df, 18).count() == 2
    assert_rows_equal(
        offers.offer_performance(offers_df, 18, 2016).select("date_key"), [(20160502,)]
    )


def test_sla_buckets_round_half_to_even_and_share_rto_rate(spark, tmp_path):
    def make_order(date_key, sla, status, quantity):
        return dict(
            PURCHASE_DEFAULTS,
            approve_max_date_key=date_key,
            sla=sla,
            unit_status=status,
            quantity=quantity,
        )

    orders = [
        make_order(20160201, 2.5, "returned", 1),
        make_order(20160201, 2.5, "delivered", 9),
        make_order(20160229, 3.5, "returned", 3),
        make_order(20160229, 3.5, "Cancelled", 7),
        make_order(20160229, 3.5, "cancelled", 50),
        make_order(20160230, 3.5, "returned", 50),
    ]
    rates_df = returns_queries.rto_rate(
        spark, write_warehouse(tmp_path, order_unit=orders), 2016, 2
    )
    assert_rows_equal(
        rates_df.drop("bu", "city_tier"), [(2, 1, 10, 0.2), (4, 3, 10, 0.2)]
    )


def test_null_sla_rows_count_towards_weighted_mean_denominator(spark):
    rows = [("a", None, 4.0, 1), ("a", None, None, 3)]
    df = spark.createDataFrame(
        rows, "bu string, city_tier string, sla double, units int"
    )
    assert_rows_equal(returns.conversion_sla(df), [("a", None, 4, 1.0)])


def test_failure_curves_maximise_likelihood(spark, location):
    sql = """
        SELECT bu, city_tier, list((sla, unit_status <> 'delivered')) FROM dated_orders
        WHERE sla IS NOT NULL AND unit_status IN ('delivered', 'cancelled', 'returned') GROUP BY ALL"""
    points_by_group = {
        (bu, tier): points
        for bu, tier, points in run_duckdb_query(location, sql, "dated_orders")
    }
    curves = returns_queries.order_failure_sla_curve(spark, location).collect()
    assert_rows_equal([curve[:2] for curve in curves], points_by_group)
    for curve in curves:
        sla_values, failure_flags = zip(*points_by_group[curve.bu, curve.city_tier])
        assert (curve.points, curve.failures) == (len(sla_values), sum(failure_flags))
        brute_force.assert_logistic_fit(
            sla_values, failure_flags, curve.intercept, curve.slope
        )
