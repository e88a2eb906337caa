"""Load CSV exports into typed Parquet tables."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, trim

from nearstock.files import Files, join_path
from nearstock.functions.aggregates import totals
from nearstock.functions.columns import first_match, is_non_empty
from nearstock.functions.dates import date_from_dmy, date_from_serial, week_floor_sunday
from nearstock.functions.numbers import cell_number
from nearstock.operators.reshape import union_by_name, unpivot_matrix
from nearstock.plans.common import national_units
from nearstock.plans.waterfall.policy import KEYS_BY_SHEET
from nearstock.sinks.reports import Publication, publish_table, read_table
from nearstock.sinks.stored_table import StoredTable, sum_by_key
from nearstock.sources import exports
from nearstock.sources.checks import InputError
from nearstock.sources.schemas import (
    INVENTORY_FILE,
    PRODUCT_LABELS,
    RECOMMENDATION_FILE,
    SALES_FILE,
    SHEET_KEYS,
)

log = logging.getLogger(__name__)

SALES = "sales"
QUARANTINE = "sales_quarantine"
LOADED_FILES = "_files.json"
STOCK_TABLE = "daily_stock"
RECOMMENDATIONS_TABLE = "recommendations"
POLICY_CELLS = "policy_cells"
UNREADABLE_CELLS = "unreadable_cells"

MATRIX_SHEETS = ("tax", "vendor", "u2s", "lead_time")
# Prefix of the fulfilment centre column headers in the lead-time sheet.
LEAD_TIME_PREFIX = "lead_days_for_"

STOCK_KEY = ("sku", "fc", "stock_date")
STOCK_SCHEMA = (
    "sku string, fc string, stock_date date, stock bigint, source_rows bigint"
)


def normalise_sales(raw_df: DataFrame) -> DataFrame:
    """Decode the date of each exported sales row and derive its national units."""
    return raw_df.select(
        "sku",
        "pincode",
        "fc",
        date_from_serial("date_serial").alias("sale_date"),
        *PRODUCT_LABELS,
        "units",
        "regional_units",
        national_units().alias("national_units"),
    )


def load_sales_files(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Append new files under ``source`` to ``<output>/sales`` and return the table.

    Rows without a SKU are written to ``<output>/sales_quarantine`` in the same pass. Each load is a directory
    partitioned by sale date, with a manifest of its source files, and is committed with a single atomic rename.
    """
    fs = Files(spark)
    table_path = join_path(output, SALES)
    loads = fs.names(table_path)
    loaded = {
        path
        for load in loads
        for path in json.loads(fs.first_line(join_path(table_path, load, LOADED_FILES)))
    }
    new_paths = [
        path for path in exports.list_exports(spark, source) if path not in loaded
    ]
    sales_df = normalise_sales(exports.read_export_files(spark, new_paths, SALES_FILE))
    if new_paths:
        last_load_id = max(
            (int(name.removeprefix("load=")) for name in loads), default=0
        )
        load = f"load={last_load_id + 1}"
        with Publication(spark, output) as publication:
            temp_path = publication.draft("rows")
            rebalanced_df = sales_df.withColumn("kept", is_non_empty("sku")).hint(
                "rebalance", "kept", "sale_date"
            )
            rebalanced_df.write.partitionBy("kept", "sale_date").parquet(temp_path)
            fs.write_line(
                join_path(temp_path, "kept=true", LOADED_FILES), json.dumps(new_paths)
            )
            for partition, name in {
                "kept=false": QUARANTINE,
                "kept=true": SALES,
            }.items():
                if fs.exists(join_path(temp_path, partition)):
                    fs.move(
                        join_path(temp_path, partition),
                        publication.stage(join_path(name, load)),
                    )
    elif not loads:
        return sales_df
    log.info(
        "Loaded %d new sales files; %d were loaded before", len(new_paths), len(loaded)
    )
    return read_table(spark, table_path, sales_df.schema)


def load_inventory_files(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Merge new inventory files into the stock totals per SKU, fulfilment centre and day, and return the table."""
    table = StoredTable(
        spark, join_path(output, STOCK_TABLE), STOCK_SCHEMA, "stock_date"
    )
    loaded = table.latest_commit().marks
    new_paths = [
        path for path in exports.list_exports(spark, source) if path not in loaded
    ]
    daily_stock_df = (
        exports.read_export_files(spark, new_paths, INVENTORY_FILE)
        .withColumn("stock_date", date_from_serial("date_serial"))
        .groupBy(*STOCK_KEY)
        .agg(*totals("stock"), count("*").alias("source_rows"))
    )
    table.merge(
        daily_stock_df, sum_by_key(STOCK_KEY), marks=dict.fromkeys(new_paths, 0)
    )
    log.info(
        "Loaded %d new stock files; %d were loaded before", len(new_paths), len(loaded)
    )
    return table.read()


@dataclass(frozen=True)
class SnapshotLoad:
    """Result of a snapshot load: the table, missing snapshot dates, and the count of rows with unparseable dates."""

    rows: DataFrame
    absent_snapshots: list[date]
    unreadable_dates: int


def load_recommendation_snapshots(
    spark: SparkSession, source: str, anchor: date, weeks: int, output: str
) -> SnapshotLoad:
    """Load the replenishment snapshots for ``anchor`` and the preceding weeks into one table with parsed dates."""
    snapshots = exports.read_weekly_snapshots(
        spark, source, anchor, weeks, RECOMMENDATION_FILE
    )
    value_columns = [name for name in RECOMMENDATION_FILE.names if name != "reco_date"]
    parsed_df = snapshots.rows.withColumn(
        "reco_day", date_from_dmy("reco_date")
    ).select(
        "file_date",
        "reco_day",
        week_floor_sunday("reco_day").alias("reco_week"),
        *value_columns,
    )
    observation = Observation()
    observed_df = parsed_df.observe(
        observation, count_if(isnull("reco_day")).alias("undated")
    )
    published_df = publish_table(observed_df, output, RECOMMENDATIONS_TABLE)
    result = SnapshotLoad(published_df, snapshots.absent, observation.get["undated"])
    if result.unreadable_dates:
        log.warning(
            "%d replenishment rows have no readable date", result.unreadable_dates
        )
    return result


def read_policy_sheet(
    spark: SparkSession, sheet: str, path: str, *value_columns: str
) -> DataFrame:
    """Read a planning sheet as strings, requiring its key columns and ``value_columns``."""
    df = exports.read_sheet(
        spark, path, [*KEYS_BY_SHEET[sheet], *value_columns], optional=SHEET_KEYS
    )
    return df.toDF(
        *[name.removeprefix(LEAD_TIME_PREFIX) for name in df.columns]
    ).withColumn("sheet", lit(sheet))


def unpivot_policy_sheets(*sheet_dfs: DataFrame) -> DataFrame:
    """Unpivot wide sheets to one row per cell, with its raw text, parsed value and ``cell_state``."""
    state_rules = {
        "numeric": isnotnull("cell_value"),
        "unreadable": trim("cell_text") != "",
    }
    return (
        union_by_name(
            *[
                unpivot_matrix(df, ["sheet", *SHEET_KEYS], "fc", "cell_text")
                for df in sheet_dfs
            ]
        )
        .withColumn("cell_value", cell_number("cell_text"))
        .withColumn("cell_state", first_match(state_rules, "missing"))
    )


def load_policy_matrices(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Unpivot the four planning sheets to one row per cell and publish them with a report of unparseable cells."""
    paths = {
        sheet: exports.find_export(spark, source, sheet) for sheet in MATRIX_SHEETS
    }
    for sheet, path in paths.items():
        if path is None:
            raise InputError(f"{source} has no {sheet} sheet")
    return publish_policy_cells(
        [read_policy_sheet(spark, sheet, path) for sheet, path in paths.items()], output
    )


def publish_policy_cells(sheet_dfs: Sequence[DataFrame], output: str) -> DataFrame:
    """Publish the typed cells of wide sheets and a report of unparseable cells, and return the typed table."""
    spark = sheet_dfs[0].sparkSession
    cells_df = unpivot_policy_sheets(*sheet_dfs)
    typed_df = cells_df.drop("cell_text")
    unparseable_df = cells_df.filter(col("cell_state") == "unreadable").drop(
        "cell_value", "cell_state"
    )
    with Publication(spark, output) as publication:
        publication.parquet(POLICY_CELLS, typed_df, divided_by=["sheet"])
        publication.csv(UNREADABLE_CELLS, unparseable_df)
    return read_table(spark, join_path(output, POLICY_CELLS), typed_df.schema)
