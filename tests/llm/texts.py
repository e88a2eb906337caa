"""Synthetic text generators and DataFrame helpers for the text operator tests."""

from __future__ import annotations

import random
import re
import string
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nearstock.check_sql import SqlStatementRegistry
from tests.compare import assert_rows_equal

SYLLABLES = (
    "ba co da en fi go hu in ja ke lo mi no or pa qu re si tu ve wa ção ür".split()
)
LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(num_words: int, seed: object) -> str:
    """Generate ``num_words`` synthetic words, deterministically for a given seed."""
    rng = random.Random(repr(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_words(text: str, num_edits: int, seed: object) -> str:
    """Replace ``num_edits`` randomly chosen words with new random tokens."""
    rng = random.Random(repr(seed))
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"x{rng.getrandbits(40)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing ASCII letters only."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_ASCII))


def table(
    spark: SparkSession, schema: str, rows: list[tuple], **constant_columns: str
) -> DataFrame:
    """Create a DataFrame with up to three partitions, appending ``constant_columns`` as string columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    for name, value in constant_columns.items():
        arrow_table = arrow_table.append_column(
            name, pa.array([value] * len(rows), pa.string())
        )
    return spark.createDataFrame(arrow_table).coalesce(3)


def create_documents_df(
    spark: SparkSession, rows: list[tuple], **constant_columns: str
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return table(spark, "doc_id bigint, text string", rows, **constant_columns)


def read_sample_table(data_dir: str, table_name: str) -> list[dict]:
    """Read a sample Parquet table as a list of dicts."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def assert_query_matches_duckdb(
    query, spark: SparkSession, data_dir: str, *table_names: str
) -> None:
    """Assert that the query matches the non-empty result of the DuckDB statement with the same name."""
    with duckdb.connect() as connection:
        for table_name in table_names:
            connection.read_parquet(
                str(Path(data_dir, f"{table_name}.parquet"))
            ).create_view(table_name)
        expected = connection.sql(SqlStatementRegistry()[query.__name__]).fetchall()
    assert expected
    assert_rows_equal(query(spark, data_dir), expected)
