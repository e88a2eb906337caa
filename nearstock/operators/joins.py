"""Join helpers that choose a strategy by input type, so that query plans scale as the data grows.

* :func:`join_dimension` enriches rows from a dimension: broadcast join if it is small, shuffle join otherwise.
* :func:`merge_join` sort-merge joins large, pre-aggregated tables.
* :func:`join_skewed_fact` joins raw fact rows to aggregates of another fact, handling skewed keys separately.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    equal_null,
    lit,
    octet_length,
    xxhash64,
)

from nearstock.functions.columns import all_of

MEGABYTE = 1024 * 1024

# The limit applies to in-memory size. Measurement is skipped if a table fits even at the maximum compression ratio.
BROADCAST_LIMIT_SETTING = "spark.nearstock.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 128 * MEGABYTE
MAX_COMPRESSION_RATIO = 64

# For fact tables below this size, skew detection costs more than the join itself.
SKEW_DETECTION_THRESHOLD_SETTING = "spark.nearstock.skewSearchFromBytes"
DEFAULT_SKEW_DETECTION_THRESHOLD = 4 * MEGABYTE
SAMPLE_BYTES_PER_PARTITION = 16 * 1024

Keys = str | Sequence[str]

_MEASURED_BYTES_CACHE: dict[tuple[int, int], int] = {}


def _as_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes or table statistics. No data is read."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def measure_size_bytes(df: DataFrame) -> int:
    """Scan ``df`` to approximate its in-memory size. The result is cached by query plan and estimated size."""
    cache_key = df.semanticHash(), estimate_size_bytes(df)
    if cache_key in _MEASURED_BYTES_CACHE:
        return _MEASURED_BYTES_CACHE[cache_key]
    row_bytes = lit(8 * (len(df.columns) + 1))
    for name, dtype in df.dtypes:
        if dtype.startswith(("string", "binary", "array", "map", "struct")):
            row_bytes += coalesce(octet_length(col(name).cast("string")), lit(0))
    return _MEASURED_BYTES_CACHE.setdefault(
        cache_key, df.agg(F.sum(row_bytes)).first()[0] or 0
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Keys, how: str = "left"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti equi-join. The join keys appear once in the result."""
    aliases = {key: f"_right_{key}" for key in _as_list(on)}
    join_condition = all_of(equal_null(key, alias) for key, alias in aliases.items())
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def join_dimension(
    df: DataFrame,
    dim_df: DataFrame,
    on: Keys,
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join ``df`` to a dimension with one row per key.

    The dimension is broadcast only if its in-memory size is within the broadcast limit. That size is
    measured when the optimizer's estimate is inconclusive.

    Otherwise this is a shuffle join that relies on adaptive query execution (AQE) to split skewed partitions.
    AQE only does so when both sides are freshly shuffled, so the key's hash is added to the join keys.
    Without it, a dimension just aggregated by the key would keep its partitioning and the skew would remain.
    """
    keys = _as_list(on)
    limit_bytes = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    estimated_bytes = estimate_size_bytes(dim_df)
    if estimated_bytes * MAX_COMPRESSION_RATIO <= limit_bytes or (
        estimated_bytes <= limit_bytes and measure_size_bytes(dim_df) <= limit_bytes
    ):
        dim_df = broadcast(dim_df)
    else:
        if estimated_bytes <= limit_bytes:
            # Force a sort-merge join: Spark sees only the on-disk size and might still broadcast the dimension.
            dim_df = dim_df.hint("merge")
        df, dim_df = (
            side.withColumn("_key_hash", F.hash(*keys)) for side in (df, dim_df)
        )
        keys = ["_key_hash", *keys]
    joined_df = (
        join_null_safe(df, dim_df, keys, how)
        if null_safe
        else df.join(dim_df, keys, how)
    )
    return joined_df.drop("_key_hash")


def merge_join(
    left: DataFrame, *others: DataFrame, on: Keys, how: str = "left"
) -> DataFrame:
    """Chain sort-merge joins on one key, reusing each side's partitioning.

    Nothing is broadcast: size estimates for unpivoted and exploded tables are far too low to be trusted.
    """
    for other in others:
        left = left.join(other.hint("merge"), _as_list(on), how)
    return left


def flag_distinct_keys(df: DataFrame, on: Keys, flag_col: str) -> DataFrame:
    """Return the distinct keys with ``flag_col`` set to true, for use as a membership flag in a left join."""
    return df.select(*_as_list(on)).distinct().withColumn(flag_col, lit(True))


def find_skewed_key_hashes(df: DataFrame, on: Keys) -> list[int]:
    """Return hashes of the keys that have more rows than the average shuffle partition.

    There are always fewer such keys than partitions. Detection is based on a sample, so it may
    influence the query plan but must never affect results.
    """
    conf = df.sparkSession.conf
    estimated_bytes = estimate_size_bytes(df)
    if estimated_bytes <= int(
        conf.get(
            SKEW_DETECTION_THRESHOLD_SETTING, str(DEFAULT_SKEW_DETECTION_THRESHOLD)
        )
    ):
        return []
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    fraction = min(1.0, SAMPLE_BYTES_PER_PARTITION * num_partitions / estimated_bytes)
    sample_df = df.select(xxhash64(*_as_list(on)).alias("key")).sample(fraction, seed=0)
    key_counts = dict(
        sample_df.rollup("key")
        .count()
        .orderBy(desc("count"))
        .limit(num_partitions + 1)
        .collect()
    )
    avg_partition_rows = key_counts.pop(None, 0) / num_partitions
    return [
        key_hash
        for key_hash, row_count in key_counts.items()
        if row_count > avg_partition_rows
    ]


def join_skewed_fact(fact_df: DataFrame, totals_df: DataFrame, on: Keys) -> DataFrame:
    """Left-join raw ``fact_df`` rows to ``totals_df``, which has one row per key and may be just as large.

    Rows with a skewed key, including null, are broadcast-joined to their few matching totals; only the
    remaining rows are shuffled. Unlike :func:`join_dimension`, this never reshuffles ``totals_df``.
    """
    keys = _as_list(on)
    skewed_hashes = find_skewed_key_hashes(fact_df, keys)
    if not skewed_hashes:
        return merge_join(fact_df, totals_df, on=keys)
    is_skewed = xxhash64(*keys).isin(skewed_hashes)
    skewed_df = fact_df.filter(is_skewed).join(
        broadcast(totals_df.filter(is_skewed)), keys, "left"
    )
    return merge_join(
        fact_df.filter(~is_skewed), totals_df.filter(~is_skewed), on=keys
    ).unionByName(skewed_df)
