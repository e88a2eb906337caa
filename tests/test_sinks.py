"""Tests for report and stored table sinks, including reruns and failure recovery."""

import csv
from datetime import date
from decimal import Decimal
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, trunc

from nearstock.session import (
    CHECKPOINT_SETTING,
    checkpoint_dataframe,
    get_shared_dir,
    new_work_path,
)
from nearstock.sinks.reports import Publication, publish_report
from nearstock.sinks.stored_table import (
    COMPACTION_FAN_IN,
    SMALL_WRITER_COUNT,
    ChangeLog,
    StoredTable,
    sum_by_key,
    read_stored_table,
    upsert_by_key,
)
from nearstock.sources.checks import InputError
from tests.compare import assert_rows_equal
from tests.warehouses import EDGE_CASE_STRINGS

SCHEMA = "day date, sku string, units bigint"
MONDAY = date(2017, 5, 29)
TUESDAY = date(2017, 5, 30)
SUM_BY_KEY = sum_by_key(["day", "sku"])


def test_report_round_trip_preserves_values(spark, tmp_path):
    rows = [
        (text, 1 / 3, Decimal("-0.10"), MONDAY, text)
        for text in [*EDGE_CASE_STRINGS, "\r", '""', "#"]
    ] + [(None,) * 5]
    df = spark.createDataFrame(
        rows, "first string, share double, amount decimal(38,2), day date, last string"
    )
    assert_rows_equal(publish_report(df, str(tmp_path), "report [1]"), rows)


def test_report_is_standard_csv(spark, tmp_path):
    publish_report(
        spark.sql("""SELECT 'a "b",\nc' AS title, 2 AS units"""),
        str(tmp_path),
        "report",
    )
    (csv_path,) = (tmp_path / "report").glob("*.csv")
    with csv_path.open(newline="") as file:
        assert list(csv.reader(file)) == [["title", "units"], ['a "b",\nc', "2"]]


def test_rerun_overwrites_report_and_archives_previous_version(spark, tmp_path):
    publish_report(spark.range(5), str(tmp_path), "report")
    assert_rows_equal(
        publish_report(spark.range(7, 8), str(tmp_path), "report"), [(7,)]
    )
    (archive_dir,) = tmp_path.glob("_history/*/report")
    assert (
        spark.read.csv(list(map(str, archive_dir.glob("*.csv"))), header=True).count()
        == 5
    )


def test_failed_run_publishes_nothing(spark, tmp_path):
    published_df = publish_report(spark.range(1), str(tmp_path), "first")
    with pytest.raises(Exception, match="made to fail"), Publication(
        spark, str(tmp_path)
    ) as publication:
        publication.csv("first", spark.range(9))
        publication.csv(
            "second", spark.range(1).select(raise_error("made to fail").cast("string"))
        )
    assert_rows_equal(published_df, [(0,)])
    assert not (tmp_path / "second").exists()


@pytest.fixture
def table(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path), SCHEMA, "day")
    stored_table.merge(
        spark.createDataFrame(
            [(MONDAY, "a", 1), (TUESDAY, None, 2), (None, "a", 4)], SCHEMA
        ),
        SUM_BY_KEY,
        {"one": 0},
    )
    return stored_table


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, table):
    monday_files = table.read({f"day={MONDAY}"}).inputFiles()
    batch_df = spark.createDataFrame([(TUESDAY, None, 10), (None, "b", 20)], SCHEMA)
    assert [table.merge(batch_df, SUM_BY_KEY, {"two": 0}) for _ in range(2)] == [
        True,
        False,
    ]
    assert_rows_equal(
        table.read(),
        [(MONDAY, "a", 1), (TUESDAY, None, 12), (None, "a", 4), (None, "b", 20)],
    )
    assert monday_files
    assert set(monday_files) < set(table.read().inputFiles())
    assert len(table.unused_folders()) == 2


def test_merge_supports_upserts_and_deletes(spark, table):
    def upsert_or_delete(existing_df, changes_df):
        return upsert_by_key(["day", "sku"])(existing_df, changes_df).filter(
            "units > 0"
        )

    table.merge(
        spark.createDataFrame([(MONDAY, "a", 0), (TUESDAY, None, 9)], SCHEMA),
        upsert_or_delete,
        {"feed": 5},
    )
    batch_df = spark.createDataFrame([(None, "a", 4)], SCHEMA)
    assert [
        table.merge(batch_df, SUM_BY_KEY, {"feed": batch_id}) for batch_id in (4, 6, 6)
    ] == [False, True, False]
    assert_rows_equal(table.read(), [(TUESDAY, None, 9), (None, "a", 8)])


def test_change_log_appends_incrementally_and_compacts_periodically(spark, tmp_path):
    def summed(df):
        return df.groupBy("id").agg(F.sum("units").alias("units"))

    def count_rows_on_disk():
        return sum(
            pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
        )

    initial_df = spark.range(20_000).selectExpr("id", "1L AS units")
    change_log = ChangeLog(spark, str(tmp_path), initial_df.schema, summed)
    change_log.append(initial_df, {"feed": 1})
    for batch_id in range(2, COMPACTION_FAN_IN + 1):
        assert count_rows_on_disk() == 20_000 + 10 * (batch_id - 2)
        assert [
            change_log.append(initial_df.filter("id % 2000 = 0"), {"feed": batch_id})
            for _ in range(2)
        ] == [True, False]
    assert (
        len(change_log.latest_commit().folders(change_log.root)),
        len(change_log.unused_folders()),
    ) == (1, COMPACTION_FAN_IN - 1)
    assert_rows_equal(
        read_stored_table(spark, change_log.root, [summed]).groupBy("units").count(),
        [(1, 19_990), (COMPACTION_FAN_IN, 10)],
    )
    with pytest.raises(InputError, match="has to be read with summed"):
        read_stored_table(spark, change_log.root)


def test_failure_before_commit_preserves_previous_state(spark, table, failing):
    original_rows = table.read().collect()
    batch_df = spark.createDataFrame([(MONDAY, "a", 10)], SCHEMA)
    with failing(moves_to="commits"):
        table.merge(batch_df, SUM_BY_KEY, {"two": 0})
    reopened_table = StoredTable(spark, table.root, SCHEMA, "day")
    assert_rows_equal(reopened_table.read(), original_rows)
    assert reopened_table.merge(batch_df, SUM_BY_KEY, {"two": 0})
    assert_rows_equal(
        reopened_table.read().filter(col("day") == MONDAY), [(MONDAY, "a", 11)]
    )


def test_read_stored_table_requires_only_root_path(spark, tmp_path, setting):
    setting("spark.sql.shuffle.partitions", SMALL_WRITER_COUNT + 1)
    root = str(tmp_path / "stock [daily]")
    with pytest.raises(InputError, match="no stored table"):
        read_stored_table(spark, root)
    for batch_id in range(6):
        stored_table = StoredTable(spark, root, "id bigint", "block", col("id") % 2)
        stored_table.merge(
            spark.range(1),
            lambda existing_df, changes_df: existing_df.union(changes_df),
            {"feed": batch_id},
        )
        assert_rows_equal(read_stored_table(spark, root), [(0,)] * (batch_id + 1))


def test_stored_table_rejects_mismatched_partitioning(spark, table):
    with pytest.raises(ValueError, match="not divided by month"):
        StoredTable(spark, table.root, SCHEMA, "month", trunc("day", "month")).read()


def test_work_paths_are_unique_and_under_shared_dir(spark):
    shared_dir = get_shared_dir(spark)
    assert shared_dir == spark.conf.get(CHECKPOINT_SETTING, shared_dir)
    assert new_work_path(spark, "trial").startswith(shared_dir)
    assert new_work_path(spark, "trial") != new_work_path(spark, "trial")
    assert checkpoint_dataframe(spark.range(3)).count() == 3


def test_shared_dir_falls_back_to_temp_dir_only_in_local_mode():
    def make_mock_session(master):
        return Mock(
            conf={}, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
        )

    local_session = make_mock_session("local[2]")
    get_shared_dir(local_session)
    local_session.sparkContext.setCheckpointDir.assert_called_once()
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
            get_shared_dir(make_mock_session(master))
