"""Test every built-in query against its DuckDB reference SQL, if any, and on an empty warehouse."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from nearstock.catalog import discover_queries
from nearstock.check_sql import SqlStatementRegistry
from tests.compare import assert_matches_duckdb

QUERIES = discover_queries()
STATEMENTS = SqlStatementRegistry()
QUERIES_WITH_SQL = [name for name in QUERIES if name in STATEMENTS]


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Run the selected cases concurrently, since query planning dominates Spark's runtime on small tables."""

    def run_query(name, location):
        result_df = QUERIES[name](spark, location)
        if name in STATEMENTS:
            return assert_matches_duckdb(result_df, STATEMENTS[name], location)
        return len(result_df.collect())

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    cases = [(params["name"], params["warehouse"]) for params in selected_params]
    pool = ThreadPoolExecutor(3)
    yield {
        (name, warehouse): pool.submit(
            run_query, name, request.getfixturevalue(warehouse)
        )
        for name, warehouse in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("warehouse", ["sample", "messy"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(outcomes, name, warehouse):
    assert outcomes[name, warehouse].result() > 0


@pytest.mark.parametrize("warehouse", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(outcomes, name, warehouse):
    expected_row_counts = {"dimension_orphan_audit": 9, "loss_rollup_by_zone": 1}
    assert outcomes[name, warehouse].result() == expected_row_counts.get(name, 0)
