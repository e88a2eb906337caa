"""Build a training mixture: toxicity filtering, deduplication, decontamination, secret redaction and source mixing.

Each stage takes a session, the previous stage's output, and the corpus directory containing ``labels``
and ``benchmark``. See each operator for its handling of nulls, empty text and duplicate rows.
Additional document columns are passed through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from nearstock.llm.decontamination import drop_leaks
from nearstock.llm.frames import read_table
from nearstock.llm.mixing import mix_sources
from nearstock.llm.near_duplicates import drop_near_duplicates
from nearstock.llm.secret_scan import (
    build_training_samples,
    redact_secrets,
    train_randomness_model,
)
from nearstock.llm.toxicity import drop_toxic, train_toxicity_model
from nearstock.session import written


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop every document it flags."""
    return drop_toxic(
        docs, train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def with_secrets_masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No documents are dropped."""
    redacted_df = redact_secrets(
        docs, train_randomness_model(build_training_samples(docs))
    )
    return redacted_df.withColumn("n_chars", length("text").cast("bigint"))


def as_training_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources using the remaining word count as the budget; adds ``weight``, ``epoch`` and ``position``."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_leaks),
    ("secret_scan", with_secrets_masked),
    ("source_mixing", as_training_mixture),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result in the shared directory for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
