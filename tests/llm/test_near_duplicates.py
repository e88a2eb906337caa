"""Test SetSketch properties, and near-duplicate classes against a brute-force all-pairs comparison."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from nearstock.llm import near_duplicates
from nearstock.llm.components import connected_components
from nearstock.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from nearstock.llm.queries import duplicate_classes
from nearstock.llm.setsketch import BASE, RATE, JointEstimate, merge, sketch
from tests.compare import assert_rows_equal
from tests.llm.texts import (
    create_documents_df,
    replace_words,
    generate_text,
    read_sample_table,
    table,
    split_words,
)


def brute_force_duplicates(rows, shingle_words, threshold_percent):
    def hash_shingles(text):
        words = split_words(text)
        return {
            hash(tuple(words[i : i + shingle_words]))
            for i in range(max(len(words) - shingle_words + 1, bool(words)))
        }

    shingle_sets = [hash_shingles(text) for _, text in rows]
    classes = [{i} for i in range(len(rows))]
    for left, right in combinations(
        sorted(range(len(rows)), key=lambda i: len(shingle_sets[i])), 2
    ):
        if shingle_sets[left] and 100 * len(
            shingle_sets[left]
        ) >= threshold_percent * len(shingle_sets[right]):
            overlap = len(shingle_sets[left] & shingle_sets[right])
            if 100 * overlap >= threshold_percent * (
                len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
            ):
                for i in (merged := classes[left] | classes[right]):
                    classes[i] = merged
    for (doc_id, _), shingles, members in zip(rows, shingle_sets, classes):
        min_doc_id = min(
            (rows[i][0] for i in members if rows[i][0] is not None), default=None
        )
        yield doc_id, len(shingles), min_doc_id, min_doc_id == doc_id


def build_edge_case_corpus():
    original = generate_text(150, "original")
    passage = generate_text(120, "passage")
    long_text = generate_text(40_000, "long")
    sliding_text = generate_text(260, "slide")
    numbered_words = [f"w{i}" for i in range(22)]
    texts = [
        *[original] * 20,
        *(replace_words(original, 1 + i % 7, i) for i in range(90)),
        *(f"{passage} {generate_text(5 + i % 30, i)}" for i in range(60)),
        *(
            " ".join(sliding_text.split()[start : start + 100])
            for start in range(0, 160, 6)
        ),
        *(" ".join(numbered_words[:length]) for length in (22, 19, 16)),
        *(
            long_text,
            replace_words(long_text, 50, 1),
            f"{long_text[: len(long_text) // 2]} {generate_text(20_000, 2)}",
        ),
        *(
            None,
            None,
            "",
            " \n",
            "one",
            "ONE\t",
            "one two",
            "two one",
            "É a",
            "é a",
            "a a a a a a",
            "a a a",
        ),
    ]
    random.Random(0).shuffle(texts)
    duplicate_row = (900, generate_text(30, "twice"))
    return [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (900, original),
        (None, original),
        (None, generate_text(30, "nameless")),
    ]


@pytest.mark.parametrize("tile_size", [128, 6])
def test_classes_match_brute_force_regardless_of_tile_size(spark, tile_size):
    rows = build_edge_case_corpus()
    config = SimilarityConfig(shingle_words=3, percent=85, tile_size=tile_size)
    assert_rows_equal(
        near_duplicate_classes(
            create_documents_df(spark, rows, node="clash", kept="clash"), config
        ),
        brute_force_duplicates(rows, 3, 85),
    )


def test_large_similar_groups_compare_only_members_that_could_link_them(
    spark, monkeypatch
):
    words = generate_text(320, "families").split()
    original_tiles = near_duplicates._tiles
    tile_dfs = []

    def build_variant(start, suffix=""):
        return " ".join([*words[start : start + 200], suffix])

    # The base texts start 35 words apart, too far to match. Variants at offsets 9 and 26 link the first two groups.
    texts = [
        build_variant(start, f"x{start}y{i}")
        for start in (0, 35, 70)
        for i in range(120)
    ]
    rows = list(enumerate([*texts, build_variant(9), build_variant(26)]))
    monkeypatch.setattr(
        near_duplicates,
        "_tiles",
        lambda *args: tile_dfs.append(original_tiles(*args)) or tile_dfs[0],
    )
    classes_df = near_duplicate_classes(
        create_documents_df(spark, rows), SimilarityConfig(tile_size=4)
    )

    expected = list(brute_force_duplicates(rows, 5, 80))
    assert {component for _, _, component, _ in expected} == {0, 240}
    assert_rows_equal(classes_df, expected)
    assert tile_dfs[0].count() < 10 * len(rows)


def test_each_unconnected_similar_pair_is_compared_in_exactly_one_cell(spark):
    config = SimilarityConfig(tile_size=2)
    rng = random.Random(2)
    pooled_group = near_duplicates.POOLED_GROUP
    group_ids = [*[pooled_group] * 30, *[1] * 30, *[2] * 30, *[3] * 5]
    starts = [rng.randrange(20) + 10 * (group_id % 3) for group_id in group_ids]
    shingle_sets = [set(range(start, start + rng.randint(38, 44))) for start in starts]
    rows = [
        (0, node, len(shingles), len(shingles), group_ids[node])
        for node, shingles in enumerate(shingle_sets)
    ]
    members_df = table(
        spark,
        "hub bigint, node bigint, size bigint, shareable bigint, party bigint",
        rows,
    )
    shingles_df = table(
        spark,
        "node bigint, shingles array<bigint>",
        list(enumerate(map(list, shingle_sets))),
    )

    group_pairs_df = near_duplicates._prefilter_group_pairs(
        near_duplicates._build_group_pairs(members_df, config), shingles_df, config
    )
    cells_by_node = defaultdict(set)
    for cell, _, node, side in near_duplicates._tiles(group_pairs_df, config).collect():
        cells_by_node[node].add((cell, side))
    expected_pairs = [
        (left, right)
        for left, right in combinations(range(len(shingle_sets)), 2)
        if (group_ids[left] != group_ids[right] or group_ids[left] == pooled_group)
        and 100 * len(shingle_sets[left] & shingle_sets[right])
        >= 80 * len(shingle_sets[left] | shingle_sets[right])
    ]
    assert len(expected_pairs) > 200
    assert all(
        sum((cell, -side) in cells_by_node[right] for cell, side in cells_by_node[left])
        == 1
        for left, right in expected_pairs
    )


def test_deduplication_keeps_one_row_per_class(spark):
    text = generate_text(200, 1)
    other_text = generate_text(50, 2)
    rows = [
        (5, text),
        (3, replace_words(text, 2, 1)),
        (None, text),
        (7, other_text),
        (7, other_text),
        (7, "else"),
        (8, None),
        (9, None),
    ]
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, rows, key="a", row="b")
    )
    assert_rows_equal(deduplicated_df, [(*rows[i], "a", "b") for i in (1, 3, 5, 6, 7)])


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).count() == 0


def test_connected_components_of_shuffled_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (900, 900),
    ]
    expected = [
        *((node, 0) for node in range(1, 40)),
        *((node, 100) for node in (*range(101, 200), 500)),
    ]
    assert_rows_equal(
        connected_components(table(spark, "one bigint, other bigint", edges)), expected
    )


def generate_random_hashes(size, seed=0):
    return np.random.default_rng(seed).integers(0, 2**64, size, np.uint64)


def test_merged_sketches_equal_sketch_of_union():
    hashes = generate_random_hashes(300_000)
    parts = [hashes, hashes[:3], hashes[2:], hashes[:0]]
    union, head, tail, empty = sketch(
        np.concatenate(parts), np.array([len(part) for part in parts]), 64
    )
    assert (merge(head, tail) == union).all() and head.all() and not empty.any()


@pytest.mark.parametrize("size", [1, 30, 5000])
def test_registers_estimate_set_cardinality(size):
    (registers,) = sketch(generate_random_hashes(size), np.array([size]), 4096)
    assert 1 / (RATE * np.mean(BASE ** -registers.astype(float))) == pytest.approx(
        size, rel=0.06
    )


@pytest.mark.parametrize("shared, plausible", [(100, False), (850, True), (1000, True)])
def test_joint_estimate_approximates_jaccard_similarity(shared, plausible):
    unions = generate_random_hashes((200, 1000))
    sizes = np.full(200, (1000 + shared) // 2)
    left, right = (
        sketch(part.ravel(), sizes, 120)
        for part in (unions[:, : sizes[0]], unions[:, -sizes[0] :])
    )
    estimate = JointEstimate(left, right, sizes, sizes)
    assert estimate.jaccard().mean() == pytest.approx(shared / 1000, abs=0.01)
    assert (estimate.may_reach(0.85, 1e-6) == plausible).all()


def test_query_matches_brute_force(spark, sample):
    rows = [
        (row["doc_id"], row["text"]) for row in read_sample_table(sample, "documents")
    ]
    assert_rows_equal(
        duplicate_classes(spark, sample), brute_force_duplicates(rows, 3, 85)
    )
