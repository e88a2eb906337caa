"""Approximate aggregations using bounded-size sketches, so that only the sketches are shuffled."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from nearstock.functions.columns import ColumnOrName

# 2**14 registers: at most 8 kB per sketch and a standard error of 0.8%.
HLL_PRECISION = 14

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def build_hll_sketch(column: ColumnOrName) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch that can be stored and merged."""
    return hll_sketch_agg(column, HLL_PRECISION)


def estimate_distinct(column: ColumnOrName) -> Column:
    """Aggregate to an approximate count of distinct non-null values. Small counts are exact."""
    return hll_sketch_estimate(build_hll_sketch(column))


def estimate_group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return the exact count and the named approximate quantiles per group. Quantiles are always observed values."""
    estimates = percentile_approx(
        value_col, list(quantiles.values()), QUANTILE_ACCURACY
    )
    summary_df = df.groupBy(*keys).agg(
        count(value_col).alias(count_col), estimates.alias("estimates")
    )
    return summary_df.select(
        *keys,
        count_col,
        *[get("estimates", i).alias(name) for i, name in enumerate(quantiles)],
    )


def find_heavy_hitters(
    df: DataFrame, keys: Sequence[str], min_share: float
) -> DataFrame:
    """Return the keys that account for at least ``min_share`` of the rows, with exact ``key_rows`` and ``total_rows``.

    The first pass keeps ``2 / min_share`` counters per task to find a bounded set of candidates that
    contains every such key (Karp, Shenker and Papadimitriou, 2003). The second pass counts only
    those candidates, so no other keys are shuffled, regardless of key cardinality.
    """
    key_hash = xxhash64(*keys)
    (candidate_hashes,) = (
        df.select(key_hash.alias("key"))
        .freqItems(["key"], support=min_share / 2)
        .first()
    )
    candidate_key = when(key_hash.isin(candidate_hashes), struct(*keys))
    counts_df = df.groupBy(candidate_key.alias("candidate")).agg(
        count("*").alias("key_rows")
    )
    candidate_counts = collect_list(
        when(isnotnull("candidate"), struct("candidate.*", "key_rows"))
    )
    return (
        counts_df.agg(
            candidate_counts.alias("listed"), F.sum("key_rows").alias("total_rows")
        )
        .select(inline("listed"), "total_rows")
        .filter(col("key_rows") / col("total_rows") >= min_share)
    )
