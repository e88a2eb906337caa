"""Test multi-index hashing against a brute-force scan of all codes."""

import random

import pytest
from pyspark.sql.functions import col

from nearstock.llm import hamming_search
from nearstock.llm.hamming_search import nearest_codes, plan_segments, sign_code
from nearstock.llm.queries import hamming_neighbours
from tests.compare import assert_rows_equal
from tests.llm.texts import assert_query_matches_duckdb, table


def create_codes_df(spark, rows, **constants):
    def to_int64_words(code):
        return [
            (code >> shift) % 2**64 - ((code >> shift + 63) % 2 << 64)
            for shift in range(0, code.bit_length(), 64)
        ]

    return table(
        spark,
        "id bigint, code array<bigint>",
        [(i, None if c is None else to_int64_words(c)) for i, c in rows],
        **constants
    )


def brute_force_top_k(queries, corpus, k):
    for query_id, query_code in queries:
        if query_code is not None:
            candidates = [
                ((query_code ^ code).bit_count(), code_id)
                for code_id, code in corpus
                if code is not None
            ]
            candidates.sort(key=lambda pair: (pair[0], pair[1] is not None, pair[1]))
            yield from (
                (query_id, rank, code_id, distance)
                for rank, (distance, code_id) in enumerate(candidates[:k], 1)
            )


def test_matches_brute_force_with_duplicates_ties_nulls_and_multiword_codes(spark):
    rng = random.Random(1)
    base_code = rng.getrandbits(80)
    corpus = [(code_id, rng.getrandbits(80)) for code_id in range(300)]
    corpus += [(1000 - i, base_code) for i in range(200)]
    corpus += [(2000 + bit, base_code ^ 1 << bit) for bit in range(80)]
    corpus += [(None, base_code), (3000, None), (3001, 0), corpus[0], corpus[0]]
    queries = [
        *corpus[::37],
        (1, base_code ^ 7),
        (2, base_code ^ 7),
        (3, None),
        (None, 2**80 - 1),
    ]
    actual_df = nearest_codes(
        create_codes_df(spark, queries, distance="x"),
        create_codes_df(spark, corpus, query="x", place="x"),
        80,
        k=5,
    )
    assert_rows_equal(actual_df, brute_force_top_k(queries, corpus, 5))


def test_returns_all_codes_when_corpus_is_smaller_than_k(spark):
    queries = [(1, 0b000)]
    corpus = [(7, 0b111), (8, 0b001)]
    assert_rows_equal(
        nearest_codes(
            create_codes_df(spark, queries), create_codes_df(spark, corpus), 3
        ),
        [(1, 1, 8, 1), (1, 2, 7, 3)],
    )


def test_empty_inputs_return_no_rows(spark):
    non_empty_df = create_codes_df(spark, [(1, 1)])
    empty_df = create_codes_df(spark, [])
    assert (
        nearest_codes(non_empty_df, empty_df, 1).count()
        == nearest_codes(empty_df, non_empty_df, 1).count()
        == 0
    )


@pytest.mark.parametrize(
    "bits, entries", [(1, 0), (64, 500), (64, 10**9), (100, 10**6), (256, 10**12)]
)
def test_segments_cover_every_bit_once(bits, entries):
    covered_bits = [
        64 * word + shift + bit
        for word, shift, width in plan_segments(bits, entries)
        for bit in range(width)
    ]
    assert covered_bits == list(range(bits))


def test_sign_code_sets_bits_only_for_positive_values(spark):
    vectors = [
        (1, [1.0, -1.0, 0.0, None, float("nan"), 2.0]),
        (2, [0.0] * 63 + [1.0, 1.0]),
        (3, []),
        (4, None),
    ]
    actual_df = table(spark, "id int, vector array<float>", vectors).select(
        "id", sign_code(col("vector"))
    )
    assert_rows_equal(
        actual_df, [(1, [0b100001]), (2, [-(2**63), 1]), (3, None), (4, None)]
    )


def test_query_matches_duckdb(spark, large_sample):
    assert_query_matches_duckdb(hamming_neighbours, spark, large_sample, "embeddings")


def test_skewed_segment_value_is_split_into_small_buckets(spark, monkeypatch):
    rng = random.Random(5)
    original_hits = hamming_search._hits
    captured_indexes = []
    codes = [
        rng.getrandbits(12) << 6 | (rng.getrandbits(6) if code_id % 4 == 0 else 0)
        for code_id in range(400)
    ]
    corpus_df = table(
        spark,
        "id bigint, code array<bigint>",
        [(code_id, [code]) for code_id, code in enumerate(codes)],
    )
    monkeypatch.setattr(
        hamming_search,
        "_hits",
        lambda *args: captured_indexes.append(args[1]) or original_hits(*args),
    )

    def get_expected_neighbours(query_id):
        nearest = sorted(
            ((codes[query_id] ^ code).bit_count(), code_id)
            for code_id, code in enumerate(codes)
        )[:3]
        return [
            (query_id, rank, code_id, distance)
            for rank, (distance, code_id) in enumerate(nearest, start=1)
        ]

    actual_df = nearest_codes(
        corpus_df.filter("id < 30"), corpus_df, bits=18, k=3, part_size=10
    )
    assert_rows_equal(
        actual_df,
        [row for query_id in range(30) for row in get_expected_neighbours(query_id)],
    )
    assert (
        captured_indexes[0]
        .groupBy("segment", "value", "part")
        .count()
        .filter("count > 30")
        .isEmpty()
    )
