"""Univariate regression, fitted separately for each group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    regr_intercept,
    regr_slope,
    try_divide,
)
from pyspark.sql.types import DecimalType, IntegralType

from nearstock.functions.numbers import without_dust


def fit_linear_regression(
    df: DataFrame, keys: Sequence[str], y: str, x: str
) -> DataFrame:
    """Fit a least-squares line per group in one aggregation, returning ``points``, ``intercept`` and ``slope``.

    Rows missing either value are dropped. Where ``x`` is constant, the slope is null and the
    intercept is the mean of ``y``.
    """
    use_decimal = all(
        isinstance(df.schema[name].dataType, (IntegralType, DecimalType))
        for name in (y, x)
    )
    intercept, slope = (
        _compute_decimal_coefficients(y, x)
        if use_decimal
        else (regr_intercept(y, x), regr_slope(y, x))
    )
    return (
        df.dropna(subset=[y, x])
        .groupBy(*keys)
        .agg(
            count("*").alias("points"),
            without_dust(coalesce(intercept, avg(col(y).cast("double")))).alias(
                "intercept"
            ),
            without_dust(slope).alias("slope"),
        )
    )


def _compute_decimal_coefficients(y_col: str, x_col: str) -> tuple[Column, Column]:
    """Compute intercept and slope from decimal sums. Large double sums are too imprecise to detect a zero slope."""
    decimal_one = lit(1).cast("decimal(1,0)")
    y = col(y_col) * decimal_one
    x = col(x_col) * decimal_one
    row_count = count("*")
    sum_x = F.sum(x)
    sum_y = F.sum(y)
    sum_xx = F.sum(x * x)
    sum_xy = F.sum(x * y)
    denominator = (row_count * sum_xx - sum_x * sum_x).cast("double")
    intercept_numerator = sum_y * sum_xx - sum_x * sum_xy
    slope_numerator = row_count * sum_xy - sum_x * sum_y
    return try_divide(intercept_numerator.cast("double"), denominator), try_divide(
        slope_numerator.cast("double"), denominator
    )
