"""Column expressions and DataFrame helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    call_function,
    coalesce,
    col,
    crc32,
    get,
    length,
    lit,
    md5,
    regexp_count,
    sequence,
    size,
    struct,
    transform,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nearstock.files import join_path
from nearstock.session import register_pickle_by_value

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read the table stored at ``<location>/<name>.parquet``."""
    return spark.read.parquet(join_path(location, f"{name}.parquet"))


def map_batches(
    df: DataFrame, schema: str, func: Callable[..., Iterator[list]], *args
) -> DataFrame:
    """Run ``func(batches, *args)`` on each partition. It must yield lists of columns in ``schema`` order."""
    register_pickle_by_value()
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches):
        for columns in func(batches, *args):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_texts(
    text: Column, result_type: str, func: Callable[..., Iterator], *args
) -> Column:
    """Apply ``func(text_batches, *args)`` as an Arrow UDF. It must yield one result array per input batch."""
    register_pickle_by_value()

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(pa.array, func(batches, *args))

    return arrow_udf(run, result_type)(text)


def repartition_for_tasks(
    df: DataFrame, num_tasks: int, *keys: str | Column
) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` into ``num_tasks`` partitions, or the default parallelism if that is higher.

    Use this for small rows that are expensive to process, which adaptive execution would coalesce into a few tasks.
    """
    return df.repartition(
        max(num_tasks, df.sparkSession.sparkContext.defaultParallelism), *keys
    )


def in_fold(fold_index: int, num_folds: int = 5) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as text, modulo ``num_folds``, is ``fold_index``. Null IDs never match."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold_index
    )


def text_or_empty(column_name: str = "text") -> Column:
    """Return the column with nulls replaced by empty strings."""
    return coalesce(col(column_name), lit(""))


def word_count(column_name: str = "text") -> Column:
    """Count the words separated by ASCII whitespace."""
    return regexp_count(text_or_empty(column_name), lit(WORD_PATTERN)).cast("bigint")


def row_key() -> Column:
    """Build a composite key of ``doc_id`` and a text digest, to distinguish documents with duplicate or null IDs."""
    return struct("doc_id", unhex(md5(text_or_empty())).alias("digest"))


def to_keyed_rows(docs_df: DataFrame) -> DataFrame:
    """Pack each document into a ``key`` and a ``row`` struct to avoid name collisions with intermediate columns."""
    return docs_df.select(row_key().alias("key"), struct("*").alias("row"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it on each use in a lambda."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def prefix_sums(numbers: Column) -> Column:
    """Compute an array's prefix sums with a Hillis-Steele scan: O(n log n), compared with O(n^2) for appending."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            sums,
            lambda total, index: total + coalesce(get(sums, index - stride), lit(0)),
        )

    def build_levels(values: Column) -> Column:
        return sequence(lit(0), length(F.bin(size(values))) - 1)

    return let(
        numbers, lambda values: aggregate(build_levels(values), values, scan_step)
    )
