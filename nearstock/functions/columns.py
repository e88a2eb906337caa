"""Column reference helpers and row-wise expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning expressions unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Backtick-quote a column name, since file headers may contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with three-valued AND."""
    return reduce(operator.and_, conditions)


def all_equal(columns: Iterable[ColumnOrName], value: object) -> Column:
    """Check whether every column equals ``value``. Never true if any column is null."""
    return all_of(as_column(column) == value for column in columns)


def row_sum(columns: Iterable[ColumnOrName]) -> Column:
    """Sum across columns; null if any of them is null."""
    return reduce(operator.add, map(as_column, columns))


def row_mean(columns: Iterable[ColumnOrName]) -> Column:
    """Average across columns; null if any of them is null."""
    columns = list(columns)
    return row_sum(columns) / len(columns)


def row_count_matching(
    columns: Iterable[ColumnOrName], values: Iterable[object]
) -> Column:
    """Count the columns in each row whose value is in ``values``."""
    values = list(values)
    return row_sum(
        when(as_column(column).isin(values), 1).otherwise(0) for column in columns
    )


def first_match(rules: Mapping[object, Column], default: object = None) -> Column:
    """Return the label of the first matching rule, or ``default``. A null condition does not match."""
    (label, condition), *remaining_rules = rules.items()
    case_expr = when(condition, label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def is_non_empty(text: ColumnOrName) -> Column:
    """Check whether a string is neither null nor empty. Whitespace-only strings count as non-empty."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def is_none_of(name: str, values: Iterable[object]) -> Column:
    """Check whether a column's value is not in ``values``. Never true for null, even if ``values`` is empty."""
    values = list(values)
    return ~col(name).isin(values) if values else isnotnull(name)
