"""Run the weekly loss job from exported files and publish its reports.

Each export is parsed once into a Parquet table under ``<output>/loaded/week=<Sunday>``, and the reports
are computed from those staging tables. Purchase orders, offers and sales depth come from the warehouse.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass, fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nearstock.config import LossRules
from nearstock.files import join_path
from nearstock.functions.dates import date_to_serial
from nearstock.jobs import file_loads
from nearstock.jobs.weekly_loss import publish_week
from nearstock.operators.reshape import pivot_min, union_by_name
from nearstock.plans.waterfall.analysis import LossAnalysis
from nearstock.plans.waterfall.policy import centre_columns
from nearstock.plans.week import ReportingWeek
from nearstock.session import run_in_parallel, new_work_path
from nearstock.sinks.reports import Publication, publish_table, weekly_report_name
from nearstock.sources.checks import require_path
from nearstock.sources.exports import find_export, read_export, read_sheet
from nearstock.sources.schemas import SHEET_KEYS, TEXT, WEEKLY_SALES_FILE, build_schema
from nearstock.sources.warehouse import Warehouse

STAGING_FOLDER = "loaded"
MAX_CONCURRENT_LOADS = 5

# Sheets without per-centre columns, mapped to their non-key columns.
LIST_SHEETS = {"exclusion": (), "lead_floor": ("setting",), "min_depth": ("setting",)}


@dataclass(frozen=True)
class WeeklyExports:
    """Input paths, each a CSV file or a folder of CSV files. ``recommendations`` is the folder of dated snapshots."""

    weekly_sales: str
    daily_sales: str
    inventory: str
    recommendations: str
    tax: str
    vendor: str
    u2s: str
    lead_time: str
    exclusion: str
    lead_floor: str
    min_depth: str
    service_map: str
    titles: str
    zones: str
    centre_labels: str

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: str, **elsewhere: str
    ) -> WeeklyExports:
        """Resolve each input to ``<name>.csv`` or the subfolder ``<name>``, unless overridden in ``elsewhere``."""
        names = [field.name for field in fields(cls)]
        return cls(
            **{
                name: find_export(spark, folder, name) or join_path(folder, name)
                for name in names
            }
            | elsewhere
        )


def publish_week_from_files(
    warehouse: Warehouse,
    exports: WeeklyExports,
    as_of: date,
    output: str,
    rules: LossRules = LossRules(),
    order_items: DataFrame | None = None,
) -> DataFrame:
    """Load the exports, publish both reports and return the detail report. A rerun overwrites only that week.

    A missing input or column raises ``InputError`` before anything is published; a missing snapshot is logged.
    """
    spark = warehouse.spark
    week = ReportingWeek.before(as_of)
    for path in astuple(exports):
        require_path(spark, path)
    with Publication(spark, output) as publication:
        staged = _load_exports(
            spark,
            exports,
            week,
            rules,
            publication.stage(weekly_report_name(STAGING_FOLDER, week.start)),
        )
        pincode_labels = union_by_name(
            staged["zones"], staged["centre_labels"]
        ).groupBy("pincode")
        pincode_labels = pincode_labels.agg(
            *[F.min(label).alias(label) for label in ("geo_zone", "serving_centres")]
        )
        table_overrides = {
            "sales_day": staged["daily_sales"].withColumn(
                "date_serial", date_to_serial("sale_date")
            ),
            "inventory": staged["inventory"].withColumn(
                "date_serial", date_to_serial("stock_date")
            ),
            "recommendation": staged["recommendations"],
            "policy_sheet": union_by_name(staged["matrices"], staged["lists"]),
            "geo_dim": staged["service_map"],
        }
        staged_warehouse = Warehouse(
            spark, warehouse.location, warehouse.replaced | table_overrides
        )
        analysis = LossAnalysis(
            staged_warehouse, week, rules, order_items, staged["weekly_sales"]
        )
        return publish_week(analysis, output, staged["titles"], pincode_labels)


def _load_exports(
    spark: SparkSession,
    exports: WeeklyExports,
    week: ReportingWeek,
    rules: LossRules,
    folder: str,
) -> dict[str, DataFrame]:
    def load_export(name: str, schema: StructType) -> DataFrame:
        return publish_table(
            read_export(spark, getattr(exports, name), schema), folder, name
        )

    def read_policy_sheet(name: str, *value_columns: str) -> DataFrame:
        return file_loads.read_policy_sheet(
            spark, name, getattr(exports, name), *value_columns
        )

    def load_snapshots() -> DataFrame:
        snapshot_window = week.snapshot_anchor, rules.snapshot_weeks
        return file_loads.load_recommendation_snapshots(
            spark, exports.recommendations, *snapshot_window, folder
        ).rows

    def load_matrix_sheets() -> DataFrame:
        sheet_dfs = [
            read_policy_sheet(name).drop("setting") for name in file_loads.MATRIX_SHEETS
        ]
        cells_df = file_loads.publish_policy_cells(sheet_dfs, folder)
        pivoted_df = pivot_min(
            cells_df,
            ["sheet", *SHEET_KEYS],
            "fc",
            "cell_value",
            centre_columns(union_by_name(*sheet_dfs)),
        )
        # Materialise the pivot, as several downstream steps read it and each would otherwise recompute it.
        return publish_table(
            pivoted_df, new_work_path(spark, "policy"), "matrices", divided_by=["sheet"]
        )

    def load_list_sheets() -> DataFrame:
        sheet_dfs = [
            read_policy_sheet(name, *columns).select("sheet", *SHEET_KEYS, *columns)
            for name, columns in LIST_SHEETS.items()
        ]
        return publish_table(union_by_name(*sheet_dfs), folder, "policy_lists")

    def load_service_map() -> DataFrame:
        return publish_table(
            read_sheet(spark, exports.service_map, ["pincode"], ["geo_zone"]),
            folder,
            "service_map",
        )

    loaders = {
        "daily_sales": lambda: file_loads.load_sales_files(
            spark, exports.daily_sales, folder
        ),
        "inventory": lambda: file_loads.load_inventory_files(
            spark, exports.inventory, folder
        ),
        "recommendations": load_snapshots,
        "matrices": load_matrix_sheets,
        "lists": load_list_sheets,
        "service_map": load_service_map,
        "weekly_sales": lambda: load_export("weekly_sales", WEEKLY_SALES_FILE),
        "titles": lambda: load_export("titles", build_schema(sku=TEXT, title=TEXT)),
        "zones": lambda: load_export(
            "zones", build_schema(pincode=TEXT, geo_zone=TEXT)
        ),
        "centre_labels": lambda: load_export(
            "centre_labels", build_schema(pincode=TEXT, serving_centres=TEXT)
        ),
    }
    return dict(
        zip(
            loaders,
            run_in_parallel(
                spark, lambda loader: loader(), loaders.values(), MAX_CONCURRENT_LOADS
            ),
        )
    )
