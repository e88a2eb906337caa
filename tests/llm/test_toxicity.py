"""Test the toxicity model's gradients, sliding windows, and accuracy on unseen texts."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from nearstock.llm.queries import toxicity_scores
from nearstock.llm.recurrent import ForwardPass, initial_weights
from nearstock.llm.toxicity import (
    SampleLimit,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from nearstock.llm.toxicity_model import NetworkConfig, WordFeatures
from tests.compare import assert_rows_equal
from tests.llm.texts import create_documents_df, generate_text, read_sample_table, table

LABEL_SCHEMA = "doc_id bigint, toxic int"


def generate_toxic_text(seed):
    # Words starting with "grump" are synthetic placeholders for insults.
    return f"{generate_text(seed % 90, seed)} grump{generate_text(1, seed)} {generate_text(9, -seed)} Grump{generate_text(1, -seed)}!"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_toxic_text(i) if i % 4 == 0 else generate_text(i % 150, i))
        for i in range(600)
    ]
    labels = [
        *((i, int(i % 4 == 0)) for i in range(600)),
        (0, 1),
        (700, None),
        (701, 0),
        (None, 1),
    ]
    docs = create_documents_df(
        spark,
        [*rows, rows[0], (700, "unlabelled"), (701, None), (None, "nameless")],
        toxic="clash",
        lot="x",
    )
    return train_toxicity_model(
        docs,
        table(spark, LABEL_SCHEMA, labels, text="clash"),
        SampleLimit(texts_per_label=300),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=values.shape)
        for name, values in initial_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 3))
    mask = np.arange(5)[:, None] < [5, 2, 1]
    logit_gradients = rng.normal(size=3)
    weight_gradients, input_gradients = ForwardPass(weights, inputs, mask).gradients(
        logit_gradients
    )
    for values, gradient in [
        *((weights[name], weight_gradients[name]) for name in weights),
        (inputs, input_gradients),
    ]:
        for index in np.ndindex(values.shape):
            baseline = ForwardPass(weights, inputs, mask).logits @ logit_gradients
            values[index] += 1e-7
            numerical_gradient = (
                ForwardPass(weights, inputs, mask).logits @ logit_gradients - baseline
            ) / 1e-7
            values[index] -= 1e-7
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-5)


@pytest.mark.parametrize("length, windows", [(0, 1), (4, 1), (5, 2), (7, 2), (8, 3)])
def test_windows_overlap_and_cover_every_word(length, windows):
    text = " ".join(f"w{i}" for i in range(length))
    word_indices, window_counts = WordFeatures.of(pa.array([text])).windows(
        NetworkConfig(window=4, stride=3)
    )
    assert window_counts.tolist() == [windows]
    assert word_indices.T.tolist() == [
        [w if w < length else -1 for w in range(3 * n, 3 * n + 4)]
        for n in range(windows)
    ]


def test_detects_unseen_inflections_anywhere_in_long_text(spark, model):
    long_text = generate_text(60_000, "long")
    insult = "grumpzzt and GRUMPYX"
    clean_rows = [
        (1, long_text),
        (2, None),
        (3, ""),
        (4, "😀" * 5000),
        (None, "ba co"),
        (5, "ba"),
        (5, "ba"),
    ]
    docs = create_documents_df(
        spark,
        [
            *clean_rows,
            (6, f"{long_text} {insult}"),
            (7, f"{long_text} {insult} {long_text}"),
        ],
        toxicity="kept",
    )
    assert_rows_equal(drop_toxic(docs, model), [(*row, "kept") for row in clean_rows])
    scores = dict(score_toxicity(docs, model).select("doc_id", "toxicity").collect())
    assert scores[2] == scores[3] and all(0 <= score <= 1 for score in scores.values())


def test_score_is_independent_of_other_texts_in_batch(model):
    texts = [generate_toxic_text(8), None, generate_text(300, 1), "ba"]
    assert model.scores(pa.array(texts)) == pytest.approx(
        [model.scores(pa.array([t], pa.string()))[0] for t in texts], rel=1e-3
    )


def test_model_trained_without_labels_flags_nothing(spark):
    docs = create_documents_df(spark, [(1, "grump"), (2, None)])
    untrained_model = train_toxicity_model(
        create_documents_df(spark, []), table(spark, LABEL_SCHEMA, [])
    )
    assert drop_toxic(docs, untrained_model).count() == 2
    assert (
        score_toxicity(create_documents_df(spark, []), untrained_model).collect() == []
    )


def test_query_is_accurate_on_held_out_labels(spark, large_sample):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_table(large_sample, "labels")
    }
    scores = toxicity_scores(spark, large_sample).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scores
    )
    assert all(row.predicted == (row.score >= 0.5) for row in scores)
    positive_rates = [
        np.mean(
            [
                r.predicted
                for r in scores
                if r.held_out and labels.get(r.doc_id) == label
            ]
        )
        for label in (0, 1)
    ]
    assert positive_rates[0] < 0.01 and positive_rates[1] > 0.85
