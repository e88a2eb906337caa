"""Weekly demand forecast per SKU.

Several baseline methods are backtested on the weeks before the forecast week. The method with the
lowest absolute error is selected per sales volume band, since slow-moving SKUs are mostly noise while
fast-moving ones have trends worth following.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    element_at,
    explode,
    floor,
    get,
    lit,
    log,
    sort_array,
    when,
)

from nearstock.config import UNSOLD_STATUSES
from nearstock.functions.aggregates import total
from nearstock.functions.columns import is_non_empty, row_mean
from nearstock.functions.dates import ceil_weeks, date_from_key, key_of
from nearstock.functions.numbers import at_least_zero
from nearstock.plans.week import ReportingWeek

HISTORY_WEEKS = 12
BACKTEST_WEEKS = 6
DEFAULT_METHOD = "median_8"


def weekly_history(orders: DataFrame, week: ReportingWeek) -> DataFrame:
    """Return ``actual_units`` in ``week`` and prior weekly ``history`` (latest first) per previously sold SKU."""
    sales_df = orders.filter(
        is_non_empty("sku") & ~col("unit_status").isin(*UNSOLD_STATUSES)
    )
    weeks_back = col("weeks_back")
    lagged_units = [
        total("quantity", weeks_back == lag)
        for lag in range(1, HISTORY_WEEKS + BACKTEST_WEEKS + 1)
    ]
    return (
        sales_df.filter(col("approve_date_key") <= key_of(week.end))
        .withColumn(
            "weeks_back",
            ceil_weeks(datediff(lit(week.start), date_from_key("approve_date_key"))),
        )
        .groupBy("sku")
        .agg(
            F.max(weeks_back).alias("age"),
            total("quantity", weeks_back == 0).alias("actual_units"),
            array(*lagged_units).alias("history"),
        )
        .filter(col("age") > 0)
    )


def _mean(weeks: int) -> Column:
    return row_mean(get("history", offset) for offset in range(weeks))


def _median(weeks: int) -> Column:
    sorted_units = sort_array(F.slice("history", 1, weeks))
    return row_mean(
        [get(sorted_units, (weeks - 1) // 2), get(sorted_units, weeks // 2)]
    )


def _forecast_methods() -> dict[str, Column]:
    methods = {
        "median_12": _median(12),
        "median_8": _median(8),
        "median_4": _median(4),
        "mean_4": _mean(4),
        "last_week": _mean(1),
    }
    return {name: at_least_zero(units) for name, units in methods.items()}


def _volume_band() -> Column:
    return floor(log(4.0, at_least_zero(_mean(HISTORY_WEEKS)) + 1))


def train(history_df: DataFrame) -> dict[int, str]:
    """Select the best method for each volume band. Bands are on a base-4 log scale, so there are only a few."""
    backtest_df = history_df.select(
        "history", explode(lit(list(range(1, BACKTEST_WEEKS + 1)))).alias("back")
    ).select(
        element_at("history", col("back")).alias("outcome"),
        F.slice("history", col("back") + 1, HISTORY_WEEKS).alias("history"),
    )
    methods = _forecast_methods()
    errors_df = backtest_df.groupBy(_volume_band().alias("band")).agg(
        *[
            F.sum(F.abs(prediction - col("outcome"))).alias(name)
            for name, prediction in methods.items()
        ]
    )
    return {row.band: min(methods, key=row.__getitem__) for row in errors_df.collect()}


def forecast(history_df: DataFrame, method_by_band: Mapping[int, str]) -> DataFrame:
    """Return forecast, previous-week and actual units for each SKU."""
    methods, band = _forecast_methods(), col("band")
    band_forecasts = [
        when(band == band_id, methods[name]) for band_id, name in method_by_band.items()
    ]
    return history_df.withColumn("band", _volume_band()).select(
        "sku",
        get("history", 0).alias("last_week_units"),
        "actual_units",
        coalesce(*band_forecasts, methods[DEFAULT_METHOD]).alias("forecast_units"),
    )
