"""Window operations for rankings, running totals, consecutive runs and rolling distinct counts."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_count,
    bit_get,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    element_at,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    length,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    try_divide,
)

from nearstock.functions.aggregates import total
from nearstock.functions.columns import ColumnOrName
from nearstock.session import checkpoint_dataframe


def ratio_of_sums(
    numerator: ColumnOrName, denominator: ColumnOrName, keys: Sequence[str]
) -> Column:
    """Return the ratio of sums over a window partitioned by ``keys``. Intended for pre-aggregated rows."""
    window = Window.partitionBy(*keys)
    return try_divide(F.sum(numerator).over(window), F.sum(denominator).over(window))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit in every task before the shuffle, so even a large group shuffles only its top rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group, with all its columns."""
    return top_n_per_group(df, keys, order_by, 1).drop("place")


def with_running_totals(
    df: DataFrame, order_by: Sequence[ColumnOrName], value_col: str
) -> DataFrame:
    """Add ``place``, ``running_total`` and ``grand_total`` for an integer column over the entire DataFrame.

    ``order_by`` must have no ties. Rows are range-partitioned and processed in parallel, with each
    partition offset by the totals of the preceding ones. Range boundaries are sampled, so the
    partitions are checkpointed: a recomputed partition could otherwise be inconsistent with its offset.
    """
    ranged = checkpoint_dataframe(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    partition_totals = ranged.groupBy("_range").agg(
        count("*").alias("rows"), total(value_col).alias("amount")
    )
    stats = {row["_range"]: row for row in partition_totals.collect()}

    def build_partition_offsets(measure: str) -> Column:
        subtotals = [
            stats[i][measure] if i in stats else 0
            for i in range(max(stats, default=0) + 1)
        ]
        return expr(
            f"array({', '.join(f'{offset}L' for offset in accumulate(subtotals, initial=0))})"
        )

    row_offsets = build_partition_offsets("rows")
    amount_offsets = build_partition_offsets("amount")
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return ranged.select(
        *df.columns,
        (get(row_offsets, "_range") + F.row_number().over(window)).alias("place"),
        (
            get(amount_offsets, "_range")
            + F.sum(coalesce(value_col, lit(0))).over(window)
        ).alias("running_total"),
        element_at(amount_offsets, -1).alias("grand_total"),
    )


def with_consecutive_run_ids(
    df: DataFrame, keys: Sequence[str], index_col: str
) -> DataFrame:
    """Add a ``run`` ID for each run of consecutive ``index_col`` values, which must be distinct within a group."""
    return df.withColumn(
        "run",
        col(index_col)
        - F.row_number().over(Window.partitionBy(*keys).orderBy(index_col)),
    )


def rolling_distinct_count(
    df: DataFrame, keys: Sequence[str], value_col: str, period_col: str, width: int
) -> DataFrame:
    """Return the exact distinct count, as ``members``, per group and rolling window of ``width`` periods.

    ``period_col`` is an integer column, and each window is labelled by its last period. The windows that
    contain a row are encoded as bitmasks, which are combined per value with a bitwise OR. Each value is
    therefore shuffled about once rather than once per window.
    """
    mask_bits = 63
    if not 0 < width <= mask_bits:
        raise ValueError(f"A window spans 1 to {mask_bits} periods")
    offset = pmod(period_col, mask_bits).cast("int")
    window_mask = lit((1 << width) - 1).cast("bigint")
    base = col(period_col) - offset
    base_mask = call_function("shiftleft", window_mask, offset).bitwiseAND(
        (1 << mask_bits) - 1
    )
    overflow_mask = call_function("shiftright", window_mask, mask_bits - offset)
    masks = arrays_zip(
        array(base, base + mask_bits).alias("base"),
        array(base_mask, overflow_mask).alias("word"),
    )
    mask = col("word")
    lowest_bit = bit_count(mask.bitwiseAND(-mask) - 1)
    highest_bit = length(F.bin(mask)) - 1
    return (
        df.select(*keys, value_col, inline(masks))
        .filter(isnotnull(value_col) & (mask != 0))
        .groupBy(*keys, value_col, "base")
        .agg(bit_or(mask).alias("word"))
        .groupBy(*keys, "base", "word")
        .agg(count("*").alias("members"))
        .withColumn("bit", explode(sequence(lowest_bit, highest_bit)))
        .filter(bit_get(mask, "bit") == 1)
        .groupBy(*keys, (col("base") + col("bit")).alias(period_col))
        .agg(F.sum("members").alias("members"))
    )
