"""Tests for reading warehouse tables and CSV exports."""

import csv
import gzip
import random
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from nearstock.plans.waterfall.policy import sourcing_gates
from nearstock.plans.waterfall.queries import title_snapshot_lookup
from nearstock.sources import exports
from nearstock.sources.checks import InputError
from nearstock.sources.schemas import BIGINT, TEXT, build_schema
from nearstock.sources.warehouse import Warehouse, read_snapshot
from tests.compare import assert_rows_equal

SCHEMA = build_schema(sku=TEXT, units=BIGINT)


def test_reads_na_as_null_and_preserves_empty_strings(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'sku,units\nNA,NA\n,\n"", 2\n 007 ,3\n"a,""b""\nc\\",4\n'
    )
    expected = [(None, None), ("", None), ("", 2), (" 007 ", 3), ('a,"b"\nc\\', 4)]
    assert_rows_equal(exports.read_export(spark, str(tmp_path), SCHEMA), expected)


def test_columns_are_matched_by_name_in_every_file(spark, tmp_path):
    (tmp_path / "more").mkdir()
    (tmp_path / "week [22] 100%.csv").write_text("sku,units\na,1\n")
    (tmp_path / "more" / "spreadsheet.csv").write_bytes(
        '\N{BYTE ORDER MARK}"Units",note,SKU\r\n2,x,b\r\n'.encode()
    )
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"units,sku\n3,c\n"))
    (tmp_path / "_SUCCESS").write_text("no data")
    assert_rows_equal(
        exports.read_export(spark, str(tmp_path), SCHEMA),
        [("a", 1), ("b", 2), ("c", 3)],
    )


@pytest.mark.parametrize(
    "last_sku, split",
    [('12", white', True), ("two\nlines", False), ("old\rmac", False)],
)
def test_large_file_is_split_unless_it_has_multiline_fields(
    spark, tmp_path, setting, last_sku, split
):
    setting("spark.sql.files.maxPartitionBytes", 1000)
    rows = [*[("a", i) for i in range(1000)], (last_sku, 0)]
    with (tmp_path / "large.csv").open("w", newline="") as file:
        csv.writer(file, quoting=csv.QUOTE_NONNUMERIC, lineterminator="\n").writerows(
            [SCHEMA.names, *rows]
        )
    assert_rows_equal(exports.read_export(spark, str(tmp_path), SCHEMA), rows)
    (tmp_path / "small.csv").write_text('sku,units\n"b\nc",1\n')
    combined_df = exports.read_export(spark, str(tmp_path), SCHEMA)
    assert combined_df.rdd.getNumPartitions() > 3 or not split
    assert_rows_equal(combined_df, [*rows, ("b\nc", 1)])


@pytest.mark.parametrize("bytes_per_task", [16, 1 << 27])
def test_irregular_lines_parse_consistently_across_partition_sizes_and_multiline_files(
    spark, tmp_path, setting, bytes_per_task
):
    setting("spark.sql.files.maxPartitionBytes", bytes_per_task)
    irregular_csv = b'units,sku\n1,a\r\n   \n\r\n2,24" tv\n3,"b,"\r4,c\r\n'
    rows = [("a", 1), ('24" tv', 2), ("b,", 3), ("c", 4)]
    (tmp_path / "plain.csv").write_bytes(irregular_csv)
    (tmp_path / "with breaks 100%.csv").write_bytes(
        irregular_csv + b'5,"x\r\n\n ""y"",\n"\r\n6,7" pad\n8,"\n"'
    )
    extra_rows = [('x\r\n\n "y",\n', 5), ('7" pad', 6), ("\n", 8)]
    assert_rows_equal(
        exports.read_export(spark, str(tmp_path), SCHEMA), [*rows, *rows, *extra_rows]
    )


def test_multiline_file_is_distributed_across_partitions(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", 250)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    # Synthetic edge-case fields; the last two each span several blocks.
    rng = random.Random(0)
    skus = [
        "".join(rng.choices(["a", ",", '"', "\n", "\r\n"], k=6)) for _ in range(998)
    ]
    rows = [(sku, i) for i, sku in enumerate([*skus, "a,1\n" * 300, "b" * 900 + "\nc"])]
    with (tmp_path / "titles.csv").open("w", newline="") as file:
        csv.writer(file).writerows([SCHEMA.names, *rng.sample(rows, len(rows))])
    partitions = exports.read_export(spark, str(tmp_path), SCHEMA).rdd.glom().collect()
    assert_rows_equal([row for partition in partitions for row in partition], rows)
    assert max(map(len, partitions)) < len(rows) / 4


def test_quote_in_unquoted_field_does_not_prevent_file_splitting(
    spark, tmp_path, setting
):
    setting("spark.sql.files.maxPartitionBytes", 1000)
    (tmp_path / "a.csv").write_text("sku,units\n" + "a,1\n" * 2000 + '24" tv,1\n')
    assert exports.read_export(spark, str(tmp_path), SCHEMA).rdd.getNumPartitions() > 5


def test_infers_types_when_schema_is_omitted(spark, tmp_path):
    (tmp_path / "a.csv").write_text("sku,Qty.Generated\na,1.5\nb,NA\n")
    assert_rows_equal(
        exports.read_export(spark, str(tmp_path / "a.csv")), [("a", 1.5), ("b", None)]
    )


def test_error_identifies_missing_file_or_column(spark, tmp_path):
    (tmp_path / "good.csv").write_text("sku,units\na,1\n")
    (tmp_path / "short.csv").write_text("sku\na\n")
    with pytest.raises(InputError, match="short.csv lacks the columns units"):
        exports.read_export(spark, str(tmp_path), SCHEMA)
    with pytest.raises(InputError, match="absent does not exist"):
        exports.read_export(spark, str(tmp_path / "absent"), SCHEMA)


# These rows are intentionally malformed.
@pytest.mark.parametrize(
    "row, complaint",
    [
        ("a,many", "unreadable value many"),
        ("a,1,2", "MALFORMED"),
        ("a", "MALFORMED"),
        ('a,"1', "inside a quoted"),
    ],
)
def test_read_fails_on_malformed_row(spark, tmp_path, row, complaint):
    (tmp_path / "a.csv").write_text(f"sku,units\n{row}\n")
    with pytest.raises(Exception, match=complaint):
        exports.read_export(spark, str(tmp_path), SCHEMA).collect()


def test_snapshots_are_selected_by_filename_date(spark, tmp_path):
    (tmp_path / "plan_2017-05-23.csv").write_text("sku,units\na,1\n")
    (tmp_path / "plan_2017-05-09.csv").write_text("units,sku\n2,b\n")
    for ignored_file in (
        "plan_2017-05-30.csv",
        "plan_2017-05-17.csv",
        "plan_2017-05-02.csv",
        "notes.txt",
    ):
        (tmp_path / ignored_file).write_text("something else\n")
    snapshots = exports.read_weekly_snapshots(
        spark, str(tmp_path), date(2017, 5, 23), 3, SCHEMA
    )
    assert snapshots.absent == [date(2017, 5, 16)]
    assert_rows_equal(
        snapshots.rows, [(date(2017, 5, 23), "a", 1), (date(2017, 5, 9), "b", 2)]
    )


def test_multiline_detection_checks_all_snapshots_in_one_scan(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "plan_2017-05-23.csv").write_text("sku,units\nNA,1\nNA,1\n")
    (tmp_path / "plan_2017-05-16.csv").write_text('units,sku\n2,"b\nc"\n')
    (tmp_path / "plan_2017-05-09.csv").write_text("sku,units\n")
    reader_cls = type(spark.read)
    original_read_text = type(spark.read).text
    scans = []

    def spy_read_text(self, paths, **options):
        scans.extend([] if options else [paths])
        return original_read_text(self, paths, **options)

    monkeypatch.setattr(reader_cls, "text", spy_read_text)
    snapshots = exports.read_weekly_snapshots(
        spark, str(tmp_path), date(2017, 5, 23), 3, SCHEMA
    )
    assert [len(paths) for paths in scans] == [3]
    assert_rows_equal(
        snapshots.rows,
        [(date(2017, 5, 23), None, 1)] * 2 + [(date(2017, 5, 16), "b\nc", 2)],
    )


def test_read_snapshot_validates_required_columns(spark, sample):
    with pytest.raises(InputError, match="lacks the columns title"):
        read_snapshot(
            spark, Warehouse(spark, sample).address("inventory"), ["sku", "title"]
        )


def test_streaming_missing_table_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="does not exist"):
        Warehouse(spark, str(tmp_path)).stream("sales_day")


def test_sql_parameters_are_required_and_bound_as_literals(spark, messy):
    warehouse = Warehouse(spark, messy)
    sql = "SELECT * FROM inventory WHERE sku = :sku"
    assert warehouse.sql(sql, {"sku": "P1"}).count() > 0
    # Synthetic SQL injection payloads.
    for payload in ("P1' OR '1' = '1", "P1\\' OR true --"):
        assert warehouse.sql(sql, {"sku": payload}, ["inventory"]).count() == 0
    for incomplete_params in ({}, {"other": 1}):
        with pytest.raises(AnalysisException, match="UNBOUND_SQL_PARAMETER"):
            warehouse.sql(sql, incomplete_params, ["inventory"])


def test_warehouse_reads_tables_from_catalog(spark):
    spark.sql(
        "SELECT 1 AS is_first_party, 7 AS seller_key, 'x' AS extra"
    ).createOrReplaceGlobalTempView("seller_dim")
    warehouse = Warehouse(spark, "catalog:global_temp")
    assert warehouse["seller_dim"].dtypes == [
        ("seller_key", "bigint"),
        ("is_first_party", "int"),
    ]
    assert_rows_equal(warehouse["seller_dim"], [(7, 1)])
    with pytest.raises(InputError, match="global_temp.inventory does not exist"):
        warehouse.require({"seller_dim": ["seller_key"], "inventory": ["sku"]})


def test_title_lookup_reads_from_catalog(spark):
    spark.sql("SELECT 'a' AS sku, 'Lamp' AS title").createOrReplaceGlobalTempView(
        "product_dim"
    )
    assert_rows_equal(
        title_snapshot_lookup(spark, "catalog:global_temp"), [("a", "Lamp", 1)]
    )


def test_policy_sheet_supports_new_fulfilment_centre_columns(spark, tmp_path):
    source_df = spark.sql(
        "SELECT 'u2s' AS sheet, string(NULL) AS brand, string(NULL) AS vertical, '0' AS `north hub`"
    )
    source_df.write.parquet(str(tmp_path / "policy_sheet.parquet"))
    policy_df = Warehouse(spark, str(tmp_path))["policy_sheet"]
    assert_rows_equal(sourcing_gates(policy_df), [(None, None, "north hub", 1.0, 0.0)])
