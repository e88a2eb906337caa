"""Test the mixing exponent against its entropy target and epoch limit, and sampling against token budgets."""

import math
from collections import Counter, defaultdict

import pytest

from nearstock.llm.mixing import MixTarget, mix_sources, solve_exponent
from nearstock.llm.queries import source_mixture
from tests.compare import assert_rows_equal
from tests.llm.texts import read_sample_table, table, split_words

SCHEMA = "doc_id bigint, source string, text string"
ROWS = [
    *((i, "web", "w " * (5 + i % 40)) for i in range(900)),
    *((1000 + i, "books", "b " * 20) for i in range(60)),
    *((2000 + i, None, "n " * 10) for i in range(30)),
    (3000, "one long text", "l " * 3000),
    (3001, "web", None),
    (3002, "only blanks", " \n"),
    (None, "books", "b b b"),
    (1000, "books", "b " * 20),
]
SIZES = {1_000_000: 1, 10_000: 3, 100: 2}


def weights(sizes, exponent):
    powers = [size**exponent for size in sizes]
    return [power / sum(powers) for power in powers]


def test_exponent_meets_target_entropy():
    exponent = solve_exponent(SIZES, MixTarget(evenness=0.7, max_epochs=1e9))
    entropy = -sum(
        weight * math.log(weight)
        for weight in weights(Counter(SIZES).elements(), exponent)
    )
    assert entropy == pytest.approx(0.7 * math.log(6))


@pytest.mark.parametrize("evenness", [None, 0.99])
def test_max_epochs_takes_precedence_over_evenness(evenness):
    exponent = solve_exponent(
        SIZES, MixTarget(evenness=evenness, max_epochs=3, budget_tokens=500_000)
    )
    assert weights(Counter(SIZES).elements(), exponent)[
        -1
    ] * 500_000 / 100 == pytest.approx(3)


def test_balanced_sources_keep_original_proportions():
    assert (
        solve_exponent({100: 5, 101: 5}, MixTarget())
        == solve_exponent({7: 1}, MixTarget())
        == 1
    )


def test_rejects_infeasible_budget():
    with pytest.raises(ValueError, match="cannot fill"):
        solve_exponent({100: 2}, MixTarget(max_epochs=2, budget_tokens=401))


def test_sampling_fills_source_budgets_by_epoch_regardless_of_partitioning(spark):
    target = MixTarget(evenness=0.9, max_epochs=3.5, block_tokens=100)
    sampled_rows = mix_sources(
        table(spark, SCHEMA, ROWS, tokens="kept", epoch="replaced"), target
    ).collect()
    assert {row.tokens for row in sampled_rows} == {"kept"}

    docs_by_source = defaultdict(list)
    sampled_by_source = defaultdict(list)
    for doc_id, source, text in ROWS:
        if split_words(text):
            docs_by_source[source].append((doc_id, len(split_words(text))))
    for row in sorted(sampled_rows, key=lambda row: row.position):
        sampled_by_source[row.source].append(row)
    token_totals = {
        source: sum(size for _, size in docs) for source, docs in docs_by_source.items()
    }
    source_weights = weights(
        token_totals.values(), solve_exponent(Counter(token_totals.values()), target)
    )
    for (source, docs), weight in zip(docs_by_source.items(), source_weights):
        budget = round(weight * sum(token_totals.values()))
        used_tokens = 0
        for row in sampled_by_source[source]:
            assert (row.weight, row.position) == pytest.approx(
                (weight, used_tokens / budget)
            )
            assert row.epoch == used_tokens // token_totals[source]
            used_tokens += len(split_words(row.text))
        assert budget - max(size for _, size in docs) < used_tokens <= budget
        for epoch in range(budget // token_totals[source]):
            assert Counter(
                row.doc_id for row in sampled_by_source[source] if row.epoch == epoch
            ) == Counter(i for i, _ in docs)

    null_source_ids = [row.doc_id for row in sampled_by_source[None]]
    assert (
        len(null_source_ids) == 105 and null_source_ids[:30] != null_source_ids[30:60]
    )
    assert len(sampled_by_source["web"]) < 900
    assert_rows_equal(
        mix_sources(
            table(spark, SCHEMA, ROWS[::-1], tokens="kept", epoch="x").repartition(5),
            target,
        ),
        sampled_rows,
    )


def test_sampling_with_null_ids_is_independent_of_partitioning(spark):
    rows = [(None, "web", f"text {i}") for i in range(100)]
    target = MixTarget(budget_tokens=100, block_tokens=20)
    sampled_rows = mix_sources(table(spark, SCHEMA, rows), target).collect()
    assert len(sampled_rows) == 50
    assert_rows_equal(
        mix_sources(table(spark, SCHEMA, rows[::-1]).repartition(5), target),
        sampled_rows,
    )


def test_empty_input_returns_empty_mixture(spark):
    assert mix_sources(table(spark, SCHEMA, [])).count() == 0


def test_query_token_total_approximates_corpus_size(spark, sample):
    total_words = sum(
        len(split_words(row["text"])) for row in read_sample_table(sample, "documents")
    )
    assert sum(
        row.n_tokens for row in source_mixture(spark, sample).collect()
    ) == pytest.approx(total_words, rel=0.05)
