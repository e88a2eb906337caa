"""Run each text operator on a corpus: a directory of Parquet tables such as ``documents`` and ``pages``."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lit,
    octet_length,
    sha2,
    transform,
)

from nearstock.llm.decontamination import find_leaks
from nearstock.llm.frames import in_fold, read_table, word_count
from nearstock.llm.hamming_search import nearest_codes, sign_code
from nearstock.llm.language_model import score_texts, train_language_model
from nearstock.llm.main_text import extract_main_text
from nearstock.llm.mixing import mix_sources
from nearstock.llm.near_duplicates import SimilarityConfig, near_duplicate_classes
from nearstock.llm.secret_scan import (
    PATTERN_KINDS,
    build_training_samples,
    scan_secrets,
    train_randomness_model,
)
from nearstock.llm.token_counts import Vocabulary, count_tokens
from nearstock.llm.toxicity import score_toxicity, train_toxicity_model
from nearstock.llm.warc import fetch_records, write_archive
from nearstock.session import new_work_path, written

DEFAULT_VOCABULARY = "piece_bpe_32k.model"
# Pages have no capture timestamp, but WARC records require one.
UNKNOWN_CAPTURE_TIME = datetime(1970, 1, 1, tzinfo=timezone.utc)


def hamming_neighbours(
    spark: SparkSession, location: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Find the ``k`` nearest sign codes (self included) per embedding whose id is a multiple of ``query_every``."""
    embeddings = read_table(spark, location, "embeddings")
    n_bits = max(embeddings.agg(F.max(F.size("embedding"))).first()[0] or 1, 1)
    codes = embeddings.select(
        col("vec_id").alias("id"), sign_code(col("embedding")).alias("code")
    )
    return nearest_codes(codes.filter(col("id") % query_every == 0), codes, n_bits, k)


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """Pair each document with every benchmark item it contains."""
    return find_leaks(
        read_table(spark, location, "documents"),
        read_table(spark, location, "benchmark"),
    )


def source_mixture(spark: SparkSession, location: str) -> DataFrame:
    """Sample a corpus-sized mixture, returning each sample's document, epoch and position in training."""
    doc_sizes = read_table(spark, location, "documents").select(
        "doc_id", "source", word_count().alias("n_tokens")
    )
    return mix_sources(written(doc_sizes, "token-counts"), tokens=col("n_tokens"))


def archived_pages(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    captured_at: datetime = UNKNOWN_CAPTURE_TIME,
) -> DataFrame:
    """Archive all pages, read every URL back through the index, and return the metadata of those records."""
    pages = read_table(spark, location, "pages")
    archive_dir = output or new_work_path(spark, "archive")
    write_archive(pages, archive_dir, captured_at)
    size = octet_length("payload").cast("bigint").alias("payload_bytes")
    return fetch_records(pages, archive_dir).select(
        "page_id", size, "payload_digest", "record_type", "refers_to", "url"
    )


def duplicate_classes(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's near-duplicate class, using an 85% Jaccard threshold on three-word shingles."""
    return near_duplicate_classes(
        read_table(spark, location, "documents"),
        SimilarityConfig(shingle_words=3, percent=85),
    )


def language_model_scores(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on an 80% split and under a unigram baseline."""
    docs = read_table(spark, location, "documents")
    held_out = in_fold(1)
    model = train_language_model(docs.filter(~held_out))
    train_tokens = lit(model.tokens).cast("bigint").alias("train_tokens")
    scores = score_texts(docs, model)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def token_counts(
    spark: SparkSession, location: str, vocabulary: str | None = None
) -> DataFrame:
    """Count each document's tokens with a SentencePiece model, loaded from ``TOKENIZER_DIR`` by default."""
    vocab = Vocabulary.from_sentencepiece(
        vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return count_tokens(read_table(spark, location, "documents"), vocab).select(
        "doc_id", "n_tokens"
    )


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels of an 80% split."""
    docs = read_table(spark, location, "documents")
    held_out = in_fold(0)
    score = col("toxicity")
    model = train_toxicity_model(
        docs, read_table(spark, location, "labels").filter(~held_out)
    )
    predicted = (score >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), score.alias("score"), predicted
    )


def secret_report(spark: SparkSession, location: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, with counts and a digest of the pattern matches."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    docs = read_table(spark, location, "documents")
    return scan_secrets(
        docs, train_randomness_model(build_training_samples(docs))
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """Return each page's main text and its length in characters."""
    texts = extract_main_text(read_table(spark, location, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))
