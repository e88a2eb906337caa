"""Live tables give the batch answer whatever the arrival order, batch size and stops."""

import random
import shutil
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from nearstock.check_sql import SqlStatementRegistry
from nearstock.sources.checks import InputError
from nearstock.sources.warehouse import Warehouse
from nearstock.streaming import queries
from nearstock.streaming.live_table import STATE_STORE_DEFAULTS
from nearstock.streaming.returns import find_new_matches
from nearstock.streaming.sales import regional_share
from tests.compare import assert_matches_duckdb, assert_rows_equal
from tests.warehouses import generate_edge_case_tables, write_rows

STREAMED_TABLES = {
    queries.stream_regional_share: ["sales_day"],
    queries.stream_distinct_units: ["fulfilment_unit"],
    queries.stream_weekly_sales: ["order_unit"],
    queries.stream_return_matching: ["order_unit", "return_fact"],
    queries.stream_promise_excess: ["sales_day", "inventory"],
    queries.stream_latest_stock: ["inventory"],
}


@pytest.fixture(autouse=True)
def few_state_partitions(setting):
    setting("spark.sql.shuffle.partitions", 2)


def write_micro_batch(folder, table, number, rows):
    write_rows(folder / f"{table}.parquet" / f"{number}.parquet", table, rows)


@pytest.mark.parametrize("stream", STREAMED_TABLES, ids=lambda stream: stream.__name__)
def test_shuffled_arrival_with_stops_on_both_sides_of_a_commit(
    spark, tmp_path, failing, stream
):
    tables = generate_edge_case_tables(seed=3)
    streamed = STREAMED_TABLES[stream]
    for name, rows in tables.items():
        random.Random(0).shuffle(rows)
        write_micro_batch(tmp_path, name, 0, rows[0::3] if name in streamed else rows)

    def run():
        return stream(
            spark, str(tmp_path), output=str(tmp_path / "live"), files_per_batch=1
        )

    run()
    # Without its own record of the batch, Spark replays one that the table has already taken.
    for record in tmp_path.glob("live/*/checkpoint/commits/*0*"):
        record.unlink()
    for name in streamed:
        write_micro_batch(tmp_path, name, 1, tables[name][1::3])
        write_micro_batch(tmp_path, name, 2, tables[name][2::3])
    with failing(
        moves_to=f"{stream.__name__.removeprefix('stream_')}/commits/{2:012}.json"
    ):
        run()
    assert (
        assert_matches_duckdb(
            run(), SqlStatementRegistry()[stream.__name__], str(tmp_path)
        )
        > 0
    )
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_DEFAULTS)


def test_a_return_to_origin_becomes_a_pickup_when_one_arrives_in_time(spark, tmp_path):
    def kinds():
        return queries.stream_return_matching(
            spark, str(tmp_path), str(tmp_path)
        ).select("order_item_id", "kind")

    ordered = datetime(2017, 3, 1)
    delays = [
        timedelta(days=-30),
        timedelta(days=60),
        timedelta(days=60, microseconds=1),
    ]
    orders = [
        dict(order_item_id=item, unit_status="returned", loaded_at=ordered)
        for item in range(3)
    ]
    pickups = [
        dict(order_item_id=item, loaded_at=ordered + delay)
        for item, delay in enumerate(delays)
    ]
    write_micro_batch(tmp_path, "order_unit", 0, orders)
    write_micro_batch(tmp_path, "return_fact", 0, [])
    assert_rows_equal(kinds(), [(0, "rto"), (1, "rto"), (2, "rto")])
    write_micro_batch(tmp_path, "return_fact", 1, pickups)
    assert_rows_equal(kinds(), [(0, "rvp"), (1, "rvp"), (2, "rto")])


def test_a_busy_items_pairs_are_spread_over_the_tasks_and_old_pairs_are_not_redone(
    spark, setting
):
    setting("spark.sql.shuffle.partitions", 16)
    arrivals = spark.range(3000).selectExpr(
        *(
            f"1L AS {name}"
            for name in (
                "order_item_id",
                "shipment_id",
                "quantity",
                "rvp_qty",
                "rvp_val",
            )
        ),
        "id AS arrival",
        "if(id < 1500, TIMESTAMP_NTZ '2017-03-01', NULL) AS order_loaded_at",
        "if(id >= 1500, TIMESTAMP_NTZ '2017-03-09', NULL) AS pickup_loaded_at",
    )
    per_task = (
        find_new_matches(arrivals.withColumn("is_new", lit(True)))
        .groupBy(spark_partition_id())
        .count()
    )
    pairs = [row["count"] for row in per_task.collect()]
    assert sum(pairs) == 1500**2 > 3 * max(pairs)
    assert (
        find_new_matches(arrivals.withColumn("is_new", col("arrival") == 2999)).count()
        == 1500
    )


def test_an_excess_disappears_when_later_sales_use_the_stock(spark, tmp_path):
    def excess():
        return queries.stream_promise_excess(
            spark, str(tmp_path), str(tmp_path)
        ).select("excess_units")

    day = dict(sku="a", fc="fc01", date_serial=42884)
    write_micro_batch(
        tmp_path, "inventory", 0, [dict(day, stock=4), dict(day, stock=5)]
    )
    write_micro_batch(tmp_path, "sales_day", 0, [dict(day, units=16, regional_units=6)])
    assert_rows_equal(excess(), [(3,)])
    write_micro_batch(tmp_path, "sales_day", 1, [dict(day, units=3, regional_units=3)])
    assert_rows_equal(excess(), [])


def test_a_table_that_lost_its_checkpoint_is_not_continued(spark, messy, tmp_path):
    queries.stream_latest_stock(spark, messy, str(tmp_path / "original"))
    shutil.copytree(
        tmp_path / "original",
        tmp_path / "copy",
        ignore=shutil.ignore_patterns("checkpoint"),
    )
    with pytest.raises(InputError, match="cannot be continued"):
        queries.stream_latest_stock(spark, messy, str(tmp_path / "copy"))


def test_a_running_stream_takes_in_new_files(spark, tmp_path):
    sale = dict(sku="a", date_serial=42884, units=4, regional_units=1)
    write_micro_batch(tmp_path, "sales_day", 0, [sale])
    live = regional_share(
        Warehouse(spark, str(tmp_path)).stream("sales_day"), str(tmp_path / "live")
    )
    running = live.start(every="200 milliseconds")
    try:
        running.processAllAvailable()
        assert_rows_equal(live.table.read().select("regional_share"), [(0.25,)])
        # A stream must never see a half-written file, so this one is written aside and then linked in.
        write_rows(
            tmp_path / "next.parquet", "sales_day", [{**sale, "regional_units": 3}]
        )
        (tmp_path / "sales_day.parquet" / "1.parquet").hardlink_to(
            tmp_path / "next.parquet"
        )
        running.processAllAvailable()
    finally:
        running.stop()
    assert_rows_equal(live.table.read().select("regional_share"), [(0.5,)])
