"""Tests for the command-line interface."""

import json
from datetime import date

import pytest

from nearstock.cli import main
from nearstock.plans.waterfall.policy import KEYS_BY_SHEET
from nearstock.sources.schemas import (
    INVENTORY_FILE,
    RECOMMENDATION_FILE,
    SALES_FILE,
    WEEKLY_SALES_FILE,
)
from tests.compare import assert_rows_equal
from tests.example_week import EXPECTED_CAUSES, get_nonzero_causes, build_example_tables
from tests.warehouses import write_csv_export, write_warehouse


def run_cli(command, **options):
    return main(
        [
            command,
            *[f"--{name.replace('_', '-')}={value}" for name, value in options.items()],
        ]
    )


def test_query_accepts_parameters_as_cli_options(spark, tmp_path):
    location = write_warehouse(tmp_path, **build_example_tables(date(2020, 3, 1)))
    assert (
        run_cli(
            "promotion_units",
            location=location,
            as_of="2020-03-09",
            save_parquet=tmp_path,
        )
        == 0
    )
    assert_rows_equal(spark.read.parquet(str(tmp_path / "promotion_units")), [("A", 1)])


def test_weekly_job_runs_on_csv_exports_and_extracted_orders(spark, tmp_path):
    tables = build_example_tables()
    exports_dir = tmp_path / "exports"
    # The daily file has only the row that surplus stock could have covered; the rest must come from the weekly file.
    write_csv_export(
        exports_dir / "daily_sales.csv", SALES_FILE.names, tables["sales_day"][:1]
    )
    write_csv_export(
        tmp_path / "week 22.csv", WEEKLY_SALES_FILE.names[::-1], tables.pop("sales_day")
    )
    write_csv_export(
        exports_dir / "titles.csv",
        ["sku", "title"],
        [dict(sku="B", title='12"\nlamp')] * 2,
    )
    write_csv_export(
        exports_dir / "zones.csv",
        ["pincode", "geo_zone"],
        [dict(pincode="100", geo_zone="Far East")],
    )
    write_csv_export(
        exports_dir / "inventory" / "monday.csv",
        INVENTORY_FILE.names,
        tables.pop("inventory"),
    )
    snapshot_path = exports_dir / "recommendations" / "2017-05-16.csv"
    write_csv_export(
        snapshot_path, RECOMMENDATION_FILE.names, tables.pop("recommendation")
    )
    write_csv_export(
        exports_dir / "service_map.csv",
        ["pincode", "l1_1", "z1_1", "n1_1"],
        tables.pop("geo_dim"),
    )
    policy_rows = tables.pop("policy_sheet")
    for sheet, key_columns in KEYS_BY_SHEET.items():
        value_columns = {
            "exclusion": [],
            "lead_floor": ["setting"],
            "min_depth": ["setting"],
        }.get(sheet, ["fc01", "fc02"])
        rows = [row for row in policy_rows if row["sheet"] == sheet]
        write_csv_export(
            exports_dir / f"{sheet}.csv", [*key_columns, *value_columns], rows
        )
    order_items_sql = "SELECT 'A' sku, 'fc01' fc, 'approved' po_status, DATE '2017-05-17' created_date, 26L qty_raised"
    spark.sql(order_items_sql).write.parquet(str(tmp_path / "pulled"))

    options = dict(
        exports=exports_dir,
        order_items=tmp_path / "pulled",
        output=tmp_path,
        as_of="2017-06-05",
    )
    path_overrides = json.dumps({"weekly_sales": str(tmp_path / "week 22.csv")})
    options.update(
        location=write_warehouse(tmp_path, **tables),
        elsewhere=path_overrides,
        rules='{"depth_ceiling": 1}',
    )
    assert run_cli("weekly_loss_from_files", **options) == 1
    assert not (tmp_path / "loss_detail").exists()
    write_csv_export(
        exports_dir / "centre_labels.csv",
        ["pincode", "serving_centres"],
        [dict(pincode="100", serving_centres="x")],
    )
    assert run_cli("weekly_loss_from_files", **options) == 0
    assert (
        spark.read.parquet(
            str(tmp_path / "loaded" / "week=2017-05-28" / "weekly_sales")
        ).count()
        == 8
    )

    detail_df = spark.read.csv(
        str(tmp_path / "loss_detail"),
        header=True,
        multiLine=True,
        escape='"',
        inferSchema=True,
    )
    causes_with_one_less_unit_raised = {
        **EXPECTED_CAUSES["A", "100"],
        "adherence": 4,
        "residual": 20,
    }
    assert get_nonzero_causes(
        detail_df.withColumn("pincode", detail_df.pincode.cast("string"))
    ) == {
        **EXPECTED_CAUSES,
        ("A", "100"): causes_with_one_less_unit_raised,
        ("G", "100"): dict(vendor=9),
    }
    labels_df = detail_df.filter("sku = 'B'").select(
        "title", "geo_zone", "serving_centres"
    )
    assert_rows_equal(labels_df, [('12"\nlamp', "Far East", "x")])


def test_sql_with_parameters(spark, messy, capsys):
    statement = (
        "SELECT count(*) * 111 AS own FROM seller_dim WHERE is_first_party = :flag"
    )
    assert (
        run_cli("sql", location=messy, statement=statement, parameters='{"flag": 1}')
        == 0
    )
    assert "333" in capsys.readouterr().out


def test_invalid_input_exits_with_error_message(spark, tmp_path, capsys):
    for command in ("weekly_loss_report", "stockout_spells"):
        assert run_cli(command, location=tmp_path) == 1
        assert "does not exist" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        run_cli("weekly_loss_report", location=tmp_path, as_of="yesterday")
