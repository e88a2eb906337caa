"""Aggregates with explicit null handling. All support partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, isnull, lit, struct, try_divide, when

from nearstock.functions.columns import ColumnOrName, as_column
from nearstock.functions.numbers import MONEY_TOTAL_TYPE


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum the non-null values in rows matching ``where``, returning 0 if there are none."""
    filtered_value = value if where is None else when(where, as_column(value))
    return coalesce(F.sum(filtered_value), lit(0))


def totals(*columns: str) -> list[Column]:
    """Apply :func:`total` to each column, preserving its name."""
    return [total(column).alias(column) for column in columns]


def sums(*columns: str) -> list[Column]:
    """Sum each column, preserving its name. Empty or all-null input yields null."""
    return [F.sum(column).alias(column) for column in columns]


def money_sum(amount: ColumnOrName) -> Column:
    """Sum amounts exactly as ``MONEY_TOTAL_TYPE``. Empty or all-null input yields null."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def money_total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum amounts in rows matching ``where`` exactly as ``MONEY_TOTAL_TYPE``. Empty or all-null input yields 0."""
    return total(amount, where).cast(MONEY_TOTAL_TYPE)


def strict_sum(value: ColumnOrName) -> Column:
    """Sum values, returning null if any input is null."""
    return when(count(value) == count("*"), F.sum(value))


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Compute ``sum(value * weight) / sum(weight)``, or null if the total weight is 0 or null.

    Weights of null values still count towards the denominator.
    """
    return try_divide(F.sum(as_column(value) * as_column(weight)), F.sum(weight))


def min_struct(columns: Sequence[str]) -> Column:
    """Return the group's lexicographic minimum over ``columns`` as a struct, ordering nulls last."""
    fields = [
        field
        for column in columns
        for field in (isnull(column).alias(f"no_{column}"), column)
    ]
    return F.min(struct(*fields))
