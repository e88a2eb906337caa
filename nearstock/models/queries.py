"""Run the models on warehouse tables: train on data before a cutoff, save under ``output``, and score later data."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nearstock.files import join_path
from nearstock.models import demand, lead_time, return_risk, segments
from nearstock.plans.week import ReportingWeek
from nearstock.session import checkpoint_dataframe, new_work_path, written
from nearstock.sinks.reports import Publication, publish_table
from nearstock.sources.warehouse import Warehouse

RISK_MODEL = "return_risk_model"
LEAD_TIME_MODEL = "lead_time_model"


def return_risk_model(
    spark: SparkSession,
    location: str,
    cutoff: date = date(2017, 7, 1),
    output: str | None = None,
) -> DataFrame:
    """Predict the cancellation or return risk of each item first approved on or after ``cutoff``."""
    warehouse = Warehouse(spark, location)
    output = output or new_work_path(spark, "models")
    dimensions = warehouse.tables("product_dim", "geo_dim", "seller_dim")
    items = return_risk.with_features(
        written(return_risk.order_items(warehouse["order_unit"]), "items"), *dimensions
    )
    before_cutoff = col("first_approved") < cutoff
    with Publication(spark, output) as publication:
        return_risk.train(items.filter(before_cutoff)).save(
            publication.stage(RISK_MODEL)
        )
    return return_risk.score(
        LogisticRegressionModel.load(join_path(output, RISK_MODEL)),
        items.filter(~before_cutoff),
    )


def weekly_demand_forecast(
    spark: SparkSession, location: str, week_start: date = date(2017, 9, 3)
) -> DataFrame:
    """Forecast SKU demand for the week starting on Sunday ``week_start``, for comparison with the planning system."""
    history_df = checkpoint_dataframe(
        demand.weekly_history(
            Warehouse(spark, location)["order_unit"], ReportingWeek(week_start)
        )
    )
    return demand.forecast(history_df, demand.train(history_df))


def lead_time_model(
    spark: SparkSession,
    location: str,
    cutoff: date = date(2017, 4, 1),
    output: str | None = None,
) -> DataFrame:
    """Predict the lead time of each purchase-order line initiated on or after ``cutoff``."""
    po_lines, products = Warehouse(spark, location).tables("po_fact", "product_dim")
    trained_df = lead_time.train(po_lines, products, cutoff)
    model_df = publish_table(
        trained_df,
        output or new_work_path(spark, "models"),
        LEAD_TIME_MODEL,
        divided_by=["level"],
    )
    return lead_time.score(model_df, po_lines, products, cutoff)


def pincode_segments(spark: SparkSession, location: str, count: int = 4) -> DataFrame:
    """Cluster destination pincodes into ``count`` segments, as a data-driven alternative to city tiers."""
    features_df = segments.build_pincode_features(
        *Warehouse(spark, location).tables("order_unit", "geo_dim")
    )
    return segments.assign_segments(features_df, count)
