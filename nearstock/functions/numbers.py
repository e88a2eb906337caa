"""Numeric parsing, clamping and arithmetic helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, bround, greatest, lit, try_divide, when

from nearstock.functions.columns import ColumnOrName, as_column

MONEY_TOTAL_TYPE = "decimal(38,2)"

# Floating-point tolerance: fractions such as 1/3 leave rounding errors below this where the exact result is 0.
EPSILON = 1e-9

PLAIN_DECIMAL_PATTERN = r"\A *-?[0-9]+(\.[0-9]+)? *\z"


def cell_number(cell: ColumnOrName) -> Column:
    """Parse a manually entered cell as a double, returning null if it is invalid.

    Only plain decimals are accepted. A cast alone would also accept ``NaN``, ``1e3`` and ``7d``.
    """
    cell = as_column(cell)
    return when(cell.rlike(PLAIN_DECIMAL_PATTERN), cell.cast("double"))


def at_least_zero(value: ColumnOrName) -> Column:
    """Replace negative and null values with 0."""
    return greatest(value, lit(0))


def array_sum(amounts: ColumnOrName) -> Column:
    """Sum an array of integers, returning 0 for an empty array."""
    return aggregate(amounts, lit(0).cast("bigint"), lambda acc, amount: acc + amount)


def without_dust(value: ColumnOrName, below: float = EPSILON) -> Column:
    """Replace values whose magnitude is less than ``below`` with 0, preserving nulls."""
    value = as_column(value)
    return when(F.abs(value) < below, 0.0).otherwise(value)


def percent_of(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Compute a percentage rounded half-to-even to two decimal places; null if ``denominator`` is 0."""
    return bround(try_divide(as_column(numerator) * 100.0, denominator), 2)
