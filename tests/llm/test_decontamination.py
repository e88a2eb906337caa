"""Test the containment search against a brute-force comparison of all document-item pairs."""

import re

import pytest

from nearstock.llm.decontamination import ContainmentConfig, drop_leaks, find_leaks
from nearstock.llm.queries import benchmark_leaks
from nearstock.operators.joins import BROADCAST_LIMIT_SETTING
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.texts import (
    assert_query_matches_duckdb,
    create_documents_df,
    replace_words,
    generate_text,
    table,
)

SHORT = generate_text(14, "short")
MEDIUM = generate_text(54, "medium")
LONG = generate_text(400, "long")
BENCHMARK_ITEMS = [
    (1, SHORT),
    (2, MEDIUM),
    (2, MEDIUM),
    (3, LONG),
    (4, "Three rare words"),
    (5, None),
    (6, "?!"),
    (None, SHORT),
]
DOCS = [
    (1, f"{generate_text(30_000, 1)} {SHORT}"),
    (2, f"{generate_text(50, 2)}\n{MEDIUM.upper().replace(' ', ',  ')}"),
    (3, " ".join(MEDIUM.split()[:44])),
    (4, " ".join(MEDIUM.split()[:43])),
    (
        5,
        " ".join(
            [*LONG.split()[200:], generate_text(900, 5), *LONG.split()[:200], SHORT]
        ),
    ),
    (6, replace_words(LONG, 10, 6)),
    (7, replace_words(LONG, 40, 7)),
    (8, "just three rare words, here"),
    (9, "three words that are rare"),
    (10, None),
    (11, ""),
    (12, SHORT),
    (12, SHORT),
    (12, generate_text(40, 12)),
    (None, MEDIUM),
    (None, generate_text(40, 13)),
]


def create_benchmark_df(spark, rows=BENCHMARK_ITEMS):
    return table(
        spark, "item_id bigint, text string", rows, doc_id="clash", width="clash"
    )


def compute_expected_overlaps(min_percent):
    def get_shingles(text, width):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return set(zip(*(words[start:] for start in range(width))))

    for item_id, item_text in set(BENCHMARK_ITEMS):
        width = next(
            (width for width in range(5, 0, -1) if get_shingles(item_text, width)), None
        )
        for doc_id, text in set(DOCS) if width else ():
            item_shingles = get_shingles(item_text, width)
            overlap = len(item_shingles & get_shingles(text, width))
            if 100 * overlap >= min_percent * len(item_shingles):
                yield text, (
                    doc_id,
                    item_id,
                    overlap,
                    len(item_shingles),
                    overlap / len(item_shingles),
                )


@pytest.mark.parametrize("percent, broadcast_limit", [(80, 1 << 27), (50, 0)])
def test_find_leaks_matches_brute_force(spark, setting, percent, broadcast_limit):
    setting(BROADCAST_LIMIT_SETTING, broadcast_limit)
    leaks_df = find_leaks(
        create_documents_df(spark, DOCS, item_id="clash"),
        create_benchmark_df(spark),
        ContainmentConfig(percent=percent),
    )
    expected = [leak for _, leak in compute_expected_overlaps(percent)]
    assert (3, 2, 40, 50, 0.8) in expected
    assert_rows_equal(leaks_df, expected)
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(leaks_df))


def test_drop_leaks_preserves_clean_rows_and_all_columns(spark):
    contaminated_texts = {text for text, _ in compute_expected_overlaps(80)}
    clean_df = drop_leaks(
        create_documents_df(spark, DOCS, key="a", row="b"), create_benchmark_df(spark)
    )
    assert_rows_equal(
        clean_df, [(*row, "a", "b") for row in DOCS if row[1] not in contaminated_texts]
    )


def test_empty_tables_have_no_leaks(spark):
    assert (
        find_leaks(create_documents_df(spark, []), create_benchmark_df(spark)).count()
        == 0
    )
    assert (
        drop_leaks(
            create_documents_df(spark, DOCS[1:]), create_benchmark_df(spark, [])
        ).count()
        == len(DOCS) - 1
    )


def test_query_matches_duckdb(spark, sample):
    assert_query_matches_duckdb(
        benchmark_leaks, spark, sample, "documents", "benchmark"
    )
