"""Tests that two-pass operations stay consistent when executor loss forces recomputation between passes."""

from datetime import date

import pytest

from nearstock.operators.windows import with_running_totals
from nearstock.sinks.stored_table import StoredTable, sum_by_key
from nearstock.streaming.queries import stream_distinct_units
from tests.compare import assert_rows_equal
from tests.warehouses import write_rows


@pytest.fixture
def loss_within_every_merge(monkeypatch, lose_executor):
    original_partitions_of = StoredTable.partitions_of

    def get_partitions_then_lose_executor(table, df):
        affected_partitions = original_partitions_of(table, df)
        lose_executor()
        return affected_partitions

    monkeypatch.setattr(StoredTable, "partitions_of", get_partitions_then_lose_executor)


def test_running_total_offsets_remain_valid_after_executor_loss(
    spark, setting, lose_executor
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ranked_df = with_running_totals(spark.range(20_000).repartition(5), ["id"], "id")
    lose_executor()
    assert (
        ranked_df.filter("place = id + 1 AND running_total = id * (id + 1) / 2").count()
        == 20_000
    )


@pytest.mark.usefixtures("loss_within_every_merge")
def test_merge_recomputes_changes_after_executor_loss(spark, tmp_path):
    changes_df = (
        spark.range(100).selectExpr("DATE '2017-05-29' AS day").groupBy("day").count()
    )
    table = StoredTable(spark, str(tmp_path), changes_df.schema, "day")
    for batch_id in range(2):
        table.merge(changes_df, sum_by_key(["day"]), {"feed": batch_id})
    assert_rows_equal(table.read(), [(date(2017, 5, 29), 200)])


@pytest.mark.usefixtures("loss_within_every_merge")
def test_recomputed_micro_batch_deduplicates_units_consistently(
    spark, tmp_path, setting
):
    setting("spark.sql.shuffle.partitions", 2)
    for batch_id, unit_ids in enumerate([range(0, 10), range(5, 20)]):
        rows = [
            dict(unit_id=unit_id, reserve_date_key=20170401, unit_status="reserved")
            for unit_id in unit_ids
        ]
        write_rows(
            tmp_path / "fulfilment_unit.parquet" / f"{batch_id}.parquet",
            "fulfilment_unit",
            rows,
        )
    assert_rows_equal(
        stream_distinct_units(spark, str(tmp_path), str(tmp_path), files_per_batch=1),
        [(20170401, None, 20)],
    )
