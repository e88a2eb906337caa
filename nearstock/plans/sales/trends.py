"""Trend and Pareto analyses of the sales export."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from statistics import linear_regression

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, try_divide, unix_date

from nearstock.functions.aggregates import totals
from nearstock.functions.columns import is_non_empty
from nearstock.functions.dates import (
    date_from_serial,
    is_date_serial,
    week_floor_sunday,
)
from nearstock.functions.numbers import without_dust
from nearstock.operators.windows import with_running_totals
from nearstock.plans.common import national_units

TREND_SCHEMA = "date_serial int, units bigint, slope double, fitted_units double"
TREND_ZERO_TOLERANCE = 1e-6


def regional_share_trend(sales: DataFrame) -> DataFrame:
    """Compute each category's weekly share of regionally fulfilled units and its week-over-week change."""
    weekly_shares = (
        sales.filter(is_non_empty("sku") & is_date_serial("date_serial"))
        .groupBy(
            week_floor_sunday(date_from_serial("date_serial")).alias("week_start"),
            "bu",
            "category",
        )
        .agg(*totals("units", "regional_units"))
        .withColumn("regional_share", try_divide("regional_units", "units"))
    )
    previous_week_window = (
        Window.partitionBy("bu", "category")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return weekly_shares.withColumn(
        "share_change",
        col("regional_share") - F.max("regional_share").over(previous_week_window),
    ).withColumn("share_change", without_dust("share_change"))


def national_loss_pareto(sales: DataFrame) -> DataFrame:
    """Rank products with positive national units in descending order, with the running total and cumulative share."""
    product_losses = (
        sales.groupBy("sku")
        .agg(F.sum(national_units()).alias("national_units"))
        .filter("national_units > 0")
    )
    return with_running_totals(
        product_losses, [desc("national_units"), "sku"], "national_units"
    ).select(
        "sku",
        "national_units",
        "place",
        col("running_total").alias("running_units"),
        (col("running_total") / col("grand_total")).alias("running_share"),
    )


def daily_product_units(sales: DataFrame) -> DataFrame:
    """Sum units per sku and day, which bounds each product's row count by the number of calendar days."""
    valid_sales = sales.filter(is_non_empty("sku") & isnotnull("date_serial"))
    return valid_sales.groupBy("sku", "date_serial").agg(*totals("units"))


def fit_trend_line(group: Mapping[str, Sequence]) -> dict[str, Sequence]:
    """Fit a least-squares line to one product's daily units, as a grouped-map function returning ``TREND_SCHEMA``."""
    days, units = group["date_serial"], group["units"]
    if len(days) == 1:
        return {**group, "slope": [None], "fitted_units": [float(units[0])]}
    offsets = [day - days[0] for day in days]
    model = linear_regression(offsets, units)
    values = [
        model.slope,
        *(model.intercept + model.slope * offset for offset in offsets),
    ]
    slope, *fitted = [
        value if abs(value) >= TREND_ZERO_TOLERANCE else 0.0 for value in values
    ]
    return {**group, "slope": [slope] * len(days), "fitted_units": fitted}
