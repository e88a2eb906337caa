"""Reshape between wide format (one column per centre or slot) and long format."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, when
from pyspark.sql.types import StructType

from nearstock.functions.columns import quoted


def filter_by_prefix(names: Iterable[str], prefixes: Iterable[str]) -> list[str]:
    """Return the column names that start with any of the prefixes, ignoring case."""
    lowercase_prefixes = tuple(prefix.lower() for prefix in prefixes)
    return [name for name in names if name.lower().startswith(lowercase_prefixes)]


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it is pruned from unions and joins."""
    return spark.createDataFrame([], schema).limit(0)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_matrix(
    df: DataFrame, id_cols: Sequence[str], variable_col: str, value_col: str
) -> DataFrame:
    """Unpivot all columns except ``id_cols``, keeping nulls. If any is a string column, all are cast to string."""
    value_dtypes = {
        column: dtype for column, dtype in df.dtypes if column not in id_cols
    }
    if set(value_dtypes.values()) > {"string"}:
        df = df.withColumns(
            {column: col(quoted(column)).cast("string") for column in value_dtypes}
        )
    return df.unpivot(
        list(id_cols),
        [quoted(column) for column in value_dtypes],
        variable_col,
        value_col,
    )


def pivot_mean(
    df: DataFrame,
    id_cols: Sequence[str],
    pivot_col: str,
    value_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """Pivot to one row per ``id_cols`` with the mean ``value_col`` for each of ``columns``, or 0 if missing.

    Conditional aggregation needs one shuffle, whereas ``pivot`` needs two.
    """
    pivot_key = col(pivot_col)
    value = col(value_col)
    means = [
        coalesce(avg(when(pivot_key == column, value)), lit(0.0)).alias(column)
        for column in columns
    ]
    return df.filter(pivot_key.isin(list(columns))).groupBy(*id_cols).agg(*means)


def pivot_min(
    df: DataFrame,
    id_cols: Sequence[str],
    pivot_col: str,
    value_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """Pivot to one row per ``id_cols`` with the minimum ``value_col`` for each of ``columns``, or null if missing.

    Each output row is partially aggregated before a single shuffle, whereas ``pivot`` would shuffle each cell.
    """
    pivot_key = col(pivot_col)
    value = col(value_col)
    return df.groupBy(*id_cols).agg(
        *[F.min(when(pivot_key == column, value)).alias(column) for column in columns]
    )
