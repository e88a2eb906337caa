"""Tests that the file-based weekly job avoids redundant shuffles of its loaded data."""

from dataclasses import fields

import pytest

from nearstock.config import AS_OF
from nearstock.jobs import file_loads, weekly_files
from nearstock.operators.reshape import pivot_min
from nearstock.sources.schemas import SALES_FILE, SHEET_KEYS
from nearstock.sources.warehouse import Warehouse
from tests.compare import assert_rows_equal, get_physical_plan
from tests.warehouses import write_csv_export

CELL_SCHEMA = "sku string, fc string, cell double"


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            ("A", "x", 2.0),
            ("A", "x", 1.0),
            ("A", "x", 1.0),
            (None, "y", 3.0),
            ("B", None, 4.0),
            ("", "x", None),
        ],
    ],
    ids=["empty", "nulls and repeats"],
)
def test_pivot_min_matches_builtin_pivot_with_single_shuffle(spark, rows):
    cells_df = spark.createDataFrame(rows, CELL_SCHEMA)
    pivoted_df = pivot_min(cells_df, ["sku"], "fc", "cell", ["x", "y", "z.1"])
    assert get_physical_plan(pivoted_df).count("Exchange") == 1
    assert pivoted_df.columns == ["sku", "x", "y", "z.1"]
    assert_rows_equal(
        pivoted_df,
        cells_df.groupBy("sku").pivot("fc", ["x", "y", "z.1"]).min("cell").collect(),
    )


def test_analysis_reads_policy_sheets_without_reshuffling(spark, tmp_path, monkeypatch):
    export_dir = tmp_path / "exports"
    matrix_sheets = file_loads.MATRIX_SHEETS
    all_columns = dict.fromkeys(
        [*SALES_FILE.names, "stock", "setting", "title", "geo_zone", "serving_centres"]
    )
    for name in {field.name for field in fields(weekly_files.WeeklyExports)} - {
        *matrix_sheets
    }:
        write_csv_export(export_dir / name / "empty.csv", list(all_columns), [])
    rows = [
        dict(sku="A", fc01="9"),
        dict(sku="A", fc01="4", fc02="#N/A"),
        dict(sku=None, fc02="0"),
        dict(sku="B"),
    ]
    for name in matrix_sheets:
        write_csv_export(
            export_dir / f"{name}.csv",
            [*SHEET_KEYS, "fc01", "fc02"],
            rows if name == "lead_time" else [],
        )

    def fake_publish_week(analysis, *_):
        return (
            get_physical_plan(analysis.sheets),
            analysis.sheets.select("sheet", "sku", "fc01", "fc02").collect(),
        )

    monkeypatch.setattr(weekly_files, "publish_week", fake_publish_week)
    exports = weekly_files.WeeklyExports.in_folder(spark, str(export_dir))
    plan, sheets = weekly_files.publish_week_from_files(
        Warehouse(spark, tmp_path), exports, AS_OF, str(tmp_path / "out")
    )

    assert "Exchange" not in plan
    assert_rows_equal(
        sheets,
        [
            ("lead_time", *row)
            for row in [("A", 4.0, None), (None, None, 0.0), ("B", None, None)]
        ],
    )
