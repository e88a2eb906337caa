"""Forecast, recommended, ordered and delivered quantities per product and centre.

Stock for the reporting week was ordered one lead time earlier. That lead time in whole weeks is the
``horizon``, which selects both the replenishment file and the purchase order week to use.

Each source is pre-aggregated per (sku, fc) and week or day, which bounds the row count of high-volume products.
:func:`filter_by_lead_time` then keeps the rows whose lead time maps them to the reporting week. Weekly rows are
joined to lead times on their grouping key, so only the matching rows are shuffled again.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_sub,
    datediff,
    equal_null,
    explode,
    get,
    isnotnull,
    lit,
    when,
)

from nearstock.functions.aggregates import sums, total, totals
from nearstock.functions.columns import ColumnOrName, row_mean
from nearstock.functions.dates import (
    ceil_weeks,
    date_from_dmy,
    date_from_key,
    key_of,
    weekly_dates,
)
from nearstock.functions.numbers import at_least_zero, without_dust
from nearstock.operators.joins import merge_join
from nearstock.operators.reshape import union_by_name
from nearstock.plans.common import filter_issued_lines
from nearstock.plans.waterfall.policy import lead_days
from nearstock.plans.week import ReportingWeek
from nearstock.sources.schemas import FORECASTS

PLANNING_KEYS = ("sku", "fc", "horizon")
FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(9998, 12, 31)


def _horizon_weeks(date_col: ColumnOrName, week: ReportingWeek) -> Column:
    """Return the number of weeks from the week containing ``date_col`` to the reporting week."""
    return ceil_weeks(datediff(lit(week.start), date_col))


def _week_at_horizon(week: ReportingWeek) -> Column:
    return date_sub(lit(week.start), col("horizon") * 7)


def days_since_initiation(as_of: date) -> Column:
    """Return a purchase order line's age in days at ``as_of``, or null if it has no initiation date."""
    return datediff(lit(as_of), date_from_key("initiated_date_key"))


def _subtract_days_clamped(base_date: date, days: float) -> date:
    """Subtract ``days``, clamping to the years 1900 to 9998 so that extreme lead times cannot overflow."""
    return date.fromordinal(
        int(
            min(
                max(base_date.toordinal() - days, FIRST_DAY.toordinal()),
                LAST_DAY.toordinal(),
            )
        )
    )


def _date_range_predicate(
    column: str, start: date, end: date, encode: Callable[[date], object]
) -> Column:
    """Build a ``[start, end)`` filter on the raw column to allow predicate pushdown.

    A start of ``FIRST_DAY`` or an end of ``LAST_DAY`` is treated as unbounded.
    """
    lower_bound = col(column) >= encode(start) if start > FIRST_DAY else lit(True)
    return lower_bound & (col(column) < encode(end) if end < LAST_DAY else lit(True))


def filter_raised_in_lead_time_range(
    po_lines: DataFrame, week: ReportingWeek, min_days: float, max_days: float
) -> DataFrame:
    """Filter to lines created in the horizon week of any lead time from ``min_days`` to ``max_days``."""
    start, end = (
        _subtract_days_clamped(week.start, 7 * math.ceil(days / 7))
        for days in (max_days, min_days - 7)
    )
    return po_lines.filter(
        _date_range_predicate(
            "created_at", start, end, lambda day: lit(day).cast("timestamp_ntz")
        )
    )


def filter_due_in_lead_time_range(
    po_lines: DataFrame,
    week: ReportingWeek,
    overdue_days: int,
    min_days: float,
    max_days: float,
) -> DataFrame:
    """Filter to lines that could be due in the week or up to ``overdue_days`` earlier, given the lead time range."""
    start = _subtract_days_clamped(
        week.start, max(overdue_days, 0) + math.ceil(max_days)
    )
    return po_lines.filter(
        _date_range_predicate(
            "initiated_date_key",
            start,
            _subtract_days_clamped(week.end, min_days - 1),
            key_of,
        )
    )


def filter_unsettled_lines(po_lines: DataFrame) -> DataFrame:
    """Drop lines whose received and ordered quantities match, since they cannot affect the shortfall."""
    return po_lines.filter(~equal_null("qty_ordered", "qty_received"))


def filter_recent_snapshots(
    recommendation: DataFrame, week: ReportingWeek, snapshot_weeks: int
) -> DataFrame:
    """Filter to the weekly replenishment snapshots used by the reporting week's analysis."""
    return recommendation.filter(
        col("file_date").isin(weekly_dates(week.snapshot_anchor, snapshot_weeks))
    )


def recommended_by_week(recommendation: DataFrame, week: ReportingWeek) -> DataFrame:
    """Sum recommendations per (sku, fc, horizon), deriving the horizon from each row's recommendation date.

    Uses ``reco_day`` if the date was already parsed on load. The forecast is the one for the reporting
    week, or the mean of the four forecasts if that week is outside their range.
    """
    reco_date = (
        col("reco_day")
        if "reco_day" in recommendation.columns
        else date_from_dmy("reco_date")
    )
    horizon = col("horizon")
    forecast = when(
        horizon.between(1, len(FORECASTS)), get(array(*FORECASTS), horizon - 1)
    )
    return (
        recommendation.withColumn("horizon", _horizon_weeks(reco_date, week))
        .groupBy(*PLANNING_KEYS)
        .agg(
            total(forecast.otherwise(row_mean(FORECASTS))).alias("forecast_units"),
            *totals("qty_generated", "qty_recommended"),
        )
    )


def raised_by_week(order_items: DataFrame, week: ReportingWeek) -> DataFrame:
    """Sum quantities raised on uncancelled purchase orders per (sku, fc, horizon)."""
    return (
        order_items.filter(col("po_status") != "cancelled")
        .withColumn("horizon", _horizon_weeks("created_date", week))
        .groupBy(*PLANNING_KEYS)
        .agg(*sums("qty_raised"))
    )


def issued_by_day(
    po_lines: DataFrame, week: ReportingWeek, overdue_days: int
) -> DataFrame:
    """Sum quantities of open and completed lines by sku, fc, ``age`` at the end of the week and ``lookback``.

    The lookback is the maximum number of days a line's due date may precede the end of the week. It
    spans the reporting week for completed lines, plus ``overdue_days`` for open lines.
    """
    lookback = (
        when(col("line_status") == "approved", overdue_days).otherwise(0)
        + (week.end - week.start).days
    )
    return (
        filter_issued_lines(po_lines)
        .withColumns({"age": days_since_initiation(week.end), "lookback": lookback})
        .groupBy("sku", "fc", "age", "lookback")
        .agg(*sums("qty_ordered", "qty_received"))
    )


def filter_by_lead_time(
    df: DataFrame, lead_times: DataFrame, default_days: float
) -> DataFrame:
    """Keep weekly rows whose horizon matches their lead time, and daily rows due within their lookback window.

    If the lead time is missing, weekly rows are dropped and daily rows fall back to ``default_days``.
    """
    filtered_dfs = []
    if "horizon" in df.columns:
        centre_lead_times = lead_times.select(
            "sku", explode("days_by_centre").alias("fc", "lead_days")
        )
        horizons = centre_lead_times.select(
            "sku", "fc", ceil_weeks("lead_days").alias("horizon")
        )
        filtered_dfs.append(merge_join(df, horizons, on=PLANNING_KEYS, how="left_semi"))
    if "age" in df.columns:
        days_past_due = col("age") - coalesce(lead_days(), lit(default_days))
        filtered_dfs.append(
            merge_join(df, lead_times, on="sku").filter(
                days_past_due.between(0, col("lookback"))
            )
        )
    return union_by_name(*filtered_dfs).select(*df.columns)


def horizon_forecast(recommended: DataFrame, week: ReportingWeek) -> DataFrame:
    """Return the recommendation used to stock each (sku, fc), with no fallback to another week if it is missing."""
    return recommended.select(
        *PLANNING_KEYS,
        _week_at_horizon(week).alias("reco_week"),
        "forecast_units",
        "qty_generated",
        "qty_recommended",
    )


def units_beyond_forecast() -> Column:
    """Build an aggregate for units sold above forecast. A missing forecast counts as 0; no sales rows yields 0."""
    return without_dust(at_least_zero(F.sum("units") - total("forecast_units")))


def units_cut_by_ndoh() -> Column:
    """Build an aggregate for units cut by the national days-on-hand limit; negative if recommended exceeds generated."""
    return without_dust(total("qty_generated") - total("qty_recommended"))


def units_not_ordered() -> Column:
    """Build an aggregate for units recommended but not ordered; 0 if there is no recommendation."""
    return without_dust(at_least_zero(F.sum("qty_recommended") - total("qty_raised")))


def units_not_delivered() -> Column:
    """Build an aggregate for units ordered but not received on due purchase order lines."""
    return at_least_zero(total("qty_ordered") - total("qty_received"))


def forecast_gap(sales: DataFrame, recommended: DataFrame) -> DataFrame:
    """Compute units sold above the replenishment forecast for each (sku, fc) with sales."""
    shipped = sales.select("sku", "fc", coalesce("units", lit(0)).alias("units"))
    return (
        union_by_name(shipped, recommended)
        .groupBy("sku", "fc")
        .agg(
            *sums("units"),
            *totals("forecast_units"),
            units_beyond_forecast().alias("gap_units"),
        )
        .filter(isnotnull("units"))
    )


def ndoh_gap(recommended: DataFrame) -> DataFrame:
    """Compare generated and recommended units per (sku, fc)."""
    return recommended.groupBy("sku", "fc").agg(
        *totals("qty_generated", "qty_recommended"),
        units_cut_by_ndoh().alias("gap_units"),
    )


def po_adherence(recommended_and_raised: DataFrame, week: ReportingWeek) -> DataFrame:
    """Compare recommended and raised units per (sku, fc). ``qty_recommended`` is null for unrecommended orders."""
    return recommended_and_raised.groupBy(
        "sku", "fc", _week_at_horizon(week).alias("reco_week")
    ).agg(
        *sums("qty_recommended"),
        *totals("qty_raised"),
        units_not_ordered().alias("shortfall_units"),
    )


def po_due_shortfall(due_lines: DataFrame) -> DataFrame:
    """Compute units due by the end of the week but not received, per (sku, fc)."""
    return due_lines.groupBy("sku", "fc").agg(
        *totals("qty_ordered", "qty_received"),
        units_not_delivered().alias("shortfall_units"),
    )
