"""Tests comparing approximate queries with exact results."""

import math

import numpy as np
import pytest

from nearstock.plans.estimates import profiles, queries
from tests.compare import assert_rows_equal, run_duckdb_query


@pytest.fixture(params=["large_sample", "messy"])
def location(request):
    """Return a warehouse path. The large sample has groups too big for a sketch to represent exactly."""
    return request.getfixturevalue(request.param)


def assert_counts_close(estimated, exact, key_width):
    """Assert that keys and row counts match exactly and the remaining columns match approximately.

    In each approximate column, at most 1% of estimates (rounded up) may be off by more than both 5% and 2.
    """
    assert_rows_equal(
        [row[: key_width + 1] for row in estimated],
        [row[: key_width + 1] for row in exact],
    )
    exact_by_key = {row[:key_width]: row for row in exact}
    for column_index in range(key_width + 1, len(exact[0])):
        pairs = [
            (row[column_index], exact_by_key[row[:key_width]][column_index])
            for row in estimated
        ]
        assert sum(
            abs(estimate - expected) > max(0.05 * expected, 2)
            for estimate, expected in pairs
        ) <= math.ceil(len(pairs) / 100)


def assert_quantiles_close(estimated, groups, quantiles):
    values_by_key = {row[:2]: np.array(row[2]) for row in groups}
    assert_rows_equal(
        [row[:3] for row in estimated],
        [(*key, len(values)) for key, values in values_by_key.items()],
    )
    for row in estimated:
        values = values_by_key[row[:2]]
        assert list(row[3:]) == sorted(row[3:])
        for estimate, quantile in zip(row[3:], quantiles, strict=True):
            assert estimate in values
            assert (values < estimate).mean() <= quantile + 0.01
            assert (values <= estimate).mean() >= quantile - 0.01


def test_approx_distinct_units_and_products_within_tolerance(spark, location):
    statement = """
        SELECT day - dayofweek(day)::INT, bu, dest_zone, count(*), count(DISTINCT unit_id), count(DISTINCT sku)
        FROM uncancelled_units WHERE day IS NOT NULL GROUP BY ALL"""
    exact = run_duckdb_query(location, statement, "uncancelled_units")
    assert_counts_close(
        queries.approx_distinct_units(spark, location).collect(), exact, key_width=3
    )


def test_approx_demand_reach_uses_compact_stored_sketches(spark, location, tmp_path):
    statement = """
        WITH kept AS (SELECT * FROM sales_day WHERE sku <> '' AND pincode IS NOT NULL AND date_serial IS NOT NULL)
        SELECT bu, date_serial, count(*), count(DISTINCT (sku, pincode)),
               (SELECT count(DISTINCT (e.sku, e.pincode)) FROM kept e
                WHERE e.bu IS NOT DISTINCT FROM k.bu AND e.date_serial <= k.date_serial)
        FROM kept k GROUP BY bu, date_serial"""
    reach_rows = queries.approx_demand_reach(spark, location, str(tmp_path)).collect()
    assert_counts_close(reach_rows, run_duckdb_query(location, statement), key_width=2)
    sketches_df = spark.read.parquet(str(tmp_path / "demand_sketches"))
    assert max(len(row.pairs) for row in sketches_df.collect()) < 20_000
    assert_rows_equal(profiles.demand_reach(sketches_df), reach_rows)


def test_approx_sla_quantiles_within_tolerance(spark, location):
    statement = """
        SELECT bu, city_tier, list(sla) FROM dated_orders
        WHERE sla IS NOT NULL AND unit_status NOT IN ('created', 'on_hold') GROUP BY ALL"""
    groups = run_duckdb_query(location, statement, "dated_orders")
    assert_quantiles_close(
        queries.approx_sla_quantiles(spark, location).collect(),
        groups,
        [0.5, 0.9, 0.95],
    )


def test_approx_lead_time_quantiles_within_tolerance(spark, location):
    statement = """
        SELECT category, fc, list(updated - initiated)
        FROM dated_po_lines LEFT JOIN (SELECT sku, min(category) AS category FROM product_dim GROUP BY sku) USING (sku)
        WHERE line_status = 'completed' AND updated >= initiated GROUP BY ALL"""
    groups = run_duckdb_query(location, statement, "dated_po_lines")
    assert_quantiles_close(
        queries.approx_lead_time_quantiles(spark, location).collect(),
        groups,
        [0.1, 0.5, 0.9],
    )


def test_approx_heavy_national_lanes_match_exact_counts(spark, location):
    statement = """
        SELECT product_key, fc, count(*), (sum(count(*)) OVER ())::BIGINT AS total_rows FROM uncancelled_units
        WHERE movement_type = 'national' AND product_key IS NOT NULL AND fc IS NOT NULL
        GROUP BY product_key, fc QUALIFY count(*) * 500 >= total_rows"""
    expected = run_duckdb_query(location, statement, "uncancelled_units")
    assert expected
    assert_rows_equal(queries.approx_heavy_national_lanes(spark, location), expected)
