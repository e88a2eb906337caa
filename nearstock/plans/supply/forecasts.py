"""Accuracy of the planning system's forecasts against actual shipments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    isnotnull,
    lit,
    posexplode,
    try_divide,
    when,
)

from nearstock.functions.aggregates import sums
from nearstock.functions.columns import is_non_empty
from nearstock.functions.dates import (
    date_from_serial,
    to_serial_day,
    week_floor_sunday,
    weekly_dates,
)
from nearstock.operators.reshape import union_by_name
from nearstock.plans.week import SNAPSHOT_LAG_DAYS, ReportingWeek
from nearstock.sources.schemas import FORECASTS


def forecast_accuracy(
    recommendation: DataFrame,
    sales: DataFrame,
    first_week: ReportingWeek,
    last_week: ReportingWeek,
) -> DataFrame:
    """Compute absolute forecast error by week, centre and forecast ``horizon`` in weeks.

    A product is included if it has a forecast or sales. Its four horizons stay in one row, so sales are
    shuffled once rather than once per horizon.
    """
    has_valid_keys = is_non_empty("sku") & isnotnull("fc")
    file_dates = weekly_dates(
        last_week.snapshot_anchor,
        len(first_week.through(last_week)) + len(FORECASTS) - 1,
    )
    forecasts = (
        recommendation.filter(has_valid_keys & col("file_date").isin(file_dates))
        .select(
            "file_date",
            "sku",
            "fc",
            posexplode(array(*FORECASTS)).alias("later_weeks", "forecast"),
        )
        .select(
            date_add("file_date", col("later_weeks") * 7 + SNAPSHOT_LAG_DAYS).alias(
                "week_start"
            ),
            "sku",
            "fc",
            *[
                when(
                    col("later_weeks") == week_offset, coalesce("forecast", lit(0.0))
                ).alias(name)
                for week_offset, name in enumerate(FORECASTS)
            ],
        )
        .filter(col("week_start").between(first_week.start, last_week.start))
    )
    actuals = sales.filter(
        has_valid_keys
        & col("date_serial").between(
            to_serial_day(first_week.start), to_serial_day(last_week.end)
        )
    ).select(
        week_floor_sunday(date_from_serial("date_serial")).alias("week_start"),
        "sku",
        "fc",
        coalesce("units", lit(0)).alias("actual_units"),
    )
    forecast_vs_actual = (
        union_by_name(forecasts, actuals)
        .groupBy("week_start", "sku", "fc")
        .agg(*sums("actual_units", *FORECASTS))
        .select(
            "week_start",
            "fc",
            "actual_units",
            posexplode(array(*FORECASTS)).alias("later", "forecast_units"),
        )
        .dropna(how="all", subset=["actual_units", "forecast_units"])
        .fillna(0, ["actual_units", "forecast_units"])
    )
    return (
        forecast_vs_actual.groupBy(
            "week_start", (col("later") + 1).alias("horizon"), "fc"
        )
        .agg(
            count("*").alias("products"),
            *sums("actual_units", "forecast_units"),
            F.sum(F.abs(col("actual_units") - col("forecast_units"))).alias(
                "abs_error"
            ),
        )
        .withColumn("error_rate", try_divide("abs_error", "actual_units"))
    )
