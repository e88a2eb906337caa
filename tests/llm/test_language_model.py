"""Test token counts against a Python reference, probability normalization, and held-out scores."""

import math
import pickle
import random
import zlib
from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest

from nearstock.llm.language_model import (
    TrainingConfig,
    score_texts,
    train_language_model,
)
from nearstock.llm.maxent import (
    BATCH_TOKENS,
    LEARNING_RATE,
    CONTEXT_TEMPLATES,
    WIDTH,
    Events,
    MaxEnt,
)
from nearstock.llm.queries import language_model_scores
from tests.compare import assert_rows_equal
from tests.llm.texts import (
    create_documents_df,
    generate_text,
    read_sample_table,
    split_words,
)


def compute_expected_scores(train_texts, rows):
    counts = Counter(
        token for text in train_texts for token in [*split_words(text), None]
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text in rows:
        freqs = [counts[token] for token in [*split_words(text), None]]
        yield doc_id, len(freqs), sum(map(bool, freqs)), math.fsum(
            math.log10((count + 0.5) / total) for count in freqs
        )


def test_counts_are_exact_when_most_words_are_outside_head_vocabulary(spark):
    train_texts = [
        *(generate_text(80, i) for i in range(50)),
        None,
        "",
        "END end </s> É",
        generate_text(80, 0),
    ]
    rows = [
        *enumerate(train_texts),
        (0, train_texts[0]),
        (None, "é unseen BA"),
        (77, generate_text(200_000, "long")),
    ]
    model = train_language_model(
        create_documents_df(spark, list(enumerate(train_texts)), count="clash"),
        TrainingConfig(head_words=20),
    )
    assert len(model.head.keys) <= 20
    scores = score_texts(
        create_documents_df(spark, rows, score="clash", row="clash"), model
    ).collect()
    assert_rows_equal(
        [row[:4] for row in scores], compute_expected_scores(train_texts, rows)
    )
    assert all(-math.inf < row.score < 0 for row in scores)


def test_empty_training_set_treats_all_words_as_unknown(spark):
    model = train_language_model(
        create_documents_df(spark, []), TrainingConfig(rounds=1)
    )
    assert_rows_equal(
        score_texts(create_documents_df(spark, [(1, "a b")]), model),
        [(1, 3, 0, 0.0, 0.0)],
    )
    assert score_texts(create_documents_df(spark, []), model).count() == 0


def test_skip_features_learn_non_adjacent_dependencies(spark):
    def build_text(seed, shift):
        rng = random.Random(seed)
        triples = (
            (rng.randrange(6), rng.randrange(40), rng.randrange(40)) for _ in range(200)
        )
        return " ".join(
            f"open{kind} a{first} b{second} close{(kind + shift) % 6}"
            for kind, first, second in triples
        )

    model = train_language_model(
        create_documents_df(spark, [(i, build_text(i, 0)) for i in range(150)])
    )
    scores_df = score_texts(
        create_documents_df(
            spark, [(shift, build_text("new", shift)) for shift in (0, 1)]
        ),
        model,
    )
    matching, mismatched = sorted(scores_df.collect())
    assert matching.base_score == pytest.approx(mismatched.base_score, rel=0.01)
    assert matching.score > max(matching.base_score, mismatched.score) + 150


def test_distinguishes_rare_context_words_with_same_suffix(spark):
    def build_text(seed, shift):
        kinds = random.Random(seed).choices(range(40), k=100)
        return " ".join(f"cue{kind}ing reply{(kind + shift) % 4}" for kind in kinds)

    filler_text = " ".join(f"filler{i}" for i in range(TrainingConfig().context_words))
    model = train_language_model(
        create_documents_df(
            spark,
            list(
                enumerate([filler_text] * 200 + [build_text(i, 0) for i in range(40)])
            ),
        )
    )
    matching, mismatched = sorted(
        score_texts(
            create_documents_df(spark, [(i, build_text("new", i)) for i in (0, 1)]),
            model,
        ).collect()
    )
    assert matching.base_score == pytest.approx(mismatched.base_score, rel=0.01)
    assert matching.score - mismatched.score > 50


def test_probabilities_sum_to_one_after_training():
    rng = np.random.default_rng(0)
    outputs = rng.integers(0, 100, 20_000).astype(np.int32)
    model = MaxEnt.untrained(np.bincount(outputs, minlength=WIDTH**2) + 0.5, 64)
    events = Events.of(outputs, outputs.astype(np.uint64), np.array([len(outputs)]))
    model.learn(events)
    all_outputs = Events(
        np.arange(WIDTH**2), np.repeat(events.features[:, 9:10], WIDTH**2, axis=1)
    )
    assert np.abs(model.gains(all_outputs)).max() > 0.01
    assert model.shares.ravel() @ 10 ** model.gains(all_outputs) == pytest.approx(
        1, abs=1e-5
    )


@pytest.mark.parametrize(
    "words, rows_per_template", [(1, 64), (100, 61), (100_000, 1 << 15)]
)
def test_vectorized_updates_match_sequential_updates(words, rows_per_template):
    tokens = np.random.default_rng(0).integers(0, words, 2 * BATCH_TOKENS + 1)
    events = Events.of(
        (tokens % WIDTH**2).astype(np.int32),
        tokens.astype(np.uint64),
        np.array([len(tokens)]),
    )
    model, reference = (
        MaxEnt.untrained(np.ones(WIDTH**2), rows_per_template) for _ in range(2)
    )
    model.learn(events)
    template_offsets = np.arange(len(CONTEXT_TEMPLATES))[:, None] * rows_per_template
    for batch in events.scrambled().batches():
        for shift, (rows, gradient, target_indices) in zip(
            (0, batch.outputs // WIDTH + 1), reference._softmaxes(batch)
        ):
            assert np.array_equal(
                rows, (batch.features + shift) % rows_per_template + template_offsets
            )
            gradient.ravel()[target_indices] -= 1
            for template_rows in rows:
                np.add.at(
                    reference.energy,
                    template_rows,
                    np.einsum("ij,ij->i", gradient, gradient),
                )
                for row, row_gradient in zip(template_rows, gradient):
                    reference.weights[row] += row_gradient * (
                        -LEARNING_RATE / np.sqrt(reference.energy[row])
                    )
    assert np.array_equal(model.weights, reference.weights)
    assert np.array_equal(model.energy, reference.energy)


def test_unshared_weight_rows_skip_elementwise_updates():
    model = MaxEnt.untrained(np.ones(WIDTH**2), 1000)
    events = Events(
        np.zeros(500, np.int32),
        np.tile(np.arange(0, 1000, 2, np.int32), (len(CONTEXT_TEMPLATES), 1)),
    )
    with patch.object(np, "add", wraps=np.add) as mock_add:
        model.learn(events)
    assert model.weights.all()
    assert (
        sum(
            len(call.args[1])
            for call in mock_add.at.call_args_list
            if call.args[0] is not model.energy
        )
        == 0
    )


def test_copy_has_equal_independent_cache_aligned_weights():
    model = MaxEnt.untrained(np.ones(WIDTH**2), 1 << 12)
    model.weights[:] = np.random.default_rng(0).random(model.weights.shape)
    for copy in [model.copy() for _ in range(8)]:
        assert copy.weights.ctypes.data % 64 == 0
        assert np.array_equal(copy.weights, model.weights) and not np.shares_memory(
            copy.weights, model.weights
        )


def test_copy_of_unpickled_model_shares_dtype_object_for_fast_updates():
    copy = pickle.loads(pickle.dumps(MaxEnt.untrained(np.ones(WIDTH**2), 64))).copy()
    assert copy.energy.dtype is copy.weights.dtype


def test_query_counts_exactly_and_beats_unigram_baseline_on_held_out_texts(
    spark, sample
):
    rows = [
        (row["doc_id"], row["text"]) for row in read_sample_table(sample, "documents")
    ]
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    train_texts = [text for doc_id, text in rows if doc_id not in held_out_ids]
    scores = language_model_scores(spark, sample).collect()
    assert_rows_equal(
        [(row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in scores],
        compute_expected_scores(train_texts, rows),
    )
    assert {row.train_tokens for row in scores} == {
        sum(len(split_words(text)) + 1 for text in train_texts)
    }
    assert {row.doc_id for row in scores if row.held_out} == held_out_ids
    assert np.mean([row.score > row.base_score for row in scores if row.held_out]) > 0.9
