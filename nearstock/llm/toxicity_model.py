"""Feature extraction, windowing and training for the toxicity classifier.

Each word is represented by a whole-word feature and by its character n-grams, so that unseen inflections
of an insult are recognised. Both have a learned embedding and an *evidence* score estimated from labelled
counts, which makes a few hundred labelled texts enough for training.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from nearstock.llm.arrays import (
    GOLDEN_RATIO_64,
    WHITE_SPACE,
    TokenizedTexts,
    offsets,
    parent_indices,
    positions_in_group,
    text_slices,
)
from nearstock.llm.recurrent import Adam, ForwardPass, Weights, initial_weights, sigmoid

SEPARATORS = WHITE_SPACE + string.punctuation.encode()

# A word's n-grams are its prefixes of 3 to 8 bytes, and every 5-byte substring that starts after its first byte.
SHORTEST_BEGINNING = 3
LONGEST_BEGINNING = 8
INNER_GRAM = 5

# Pseudocount of clean texts per feature, and the noisy-OR leak probability of toxicity that no feature explains.
PRIOR_TEXTS = 4.0
LEAK_PROBABILITY = 0.1
EM_ITERATIONS = 150
# Scales the evidence to the range in which the recurrent gates are sensitive.
EVIDENCE_SCALE = 4.0

WINDOW_BATCH_SIZE = 512
SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class NetworkConfig:
    """Network and training hyperparameters. Windows of ``window`` words start every ``stride`` words."""

    window: int = 64
    stride: int = 56
    embedding: int = 4
    hidden: int = 8
    steps: int = 80
    texts_per_label_and_step: int = 12
    learning_rate: float = 0.03
    embedding_rate: float = 0.02
    weight_decay: float = 0.2
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.stride <= self.window:
            raise ValueError("Windows must leave no word out")


class WordFeatures(NamedTuple):
    """Texts encoded as word ids. Each distinct word has ``sizes`` feature ``keys``, with the whole-word key first."""

    tokens: np.ndarray
    per_text: np.ndarray
    keys: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordFeatures:
        words = TokenizedTexts.of(texts, SEPARATORS)
        tokens, hashes = pd.factorize(words.hashes())
        representatives = np.zeros(len(hashes), np.int64)
        representatives[tokens] = np.arange(len(tokens))
        starts = words.starts[representatives]
        lengths = words.lengths[representatives]
        prefix_counts = np.maximum(
            np.minimum(lengths, LONGEST_BEGINNING) - SHORTEST_BEGINNING + 1, 0
        )
        inner_counts = np.maximum(lengths - INNER_GRAM, 0)
        key_offsets = offsets(1 + prefix_counts + inner_counts)

        keys = np.empty(key_offsets[-1], np.uint64)
        keys[key_offsets[:-1]] = hashes
        word_ids = parent_indices(prefix_counts)
        pos = positions_in_group(prefix_counts)
        keys[key_offsets[word_ids] + 1 + pos] = (
            words.load(starts[word_ids], pos + SHORTEST_BEGINNING) * GOLDEN_RATIO_64
        )
        word_ids = parent_indices(inner_counts)
        pos = positions_in_group(inner_counts) + 1
        keys[key_offsets[word_ids + 1] - pos] = (
            ~words.load(starts[word_ids] + pos, INNER_GRAM) * GOLDEN_RATIO_64
        )
        return cls(tokens, words.per_text, keys, np.diff(key_offsets))

    def keys_by_text(self) -> Iterator[np.ndarray]:
        """Yield the distinct feature keys of each text."""
        key_offsets = offsets(self.sizes)
        for words in map(
            pd.unique, np.split(self.tokens, offsets(self.per_text)[1:-1])
        ):
            yield pd.unique(
                self.keys[
                    np.repeat(key_offsets[words], self.sizes[words])
                    + positions_in_group(self.sizes[words])
                ]
            )

    def rotated(self, rng: np.random.Generator) -> WordFeatures:
        """Return a copy with a random circular shift of each text, so that the model cannot learn word positions."""
        text_ids = parent_indices(self.per_text)
        shifted = (
            positions_in_group(self.per_text)
            + rng.integers(self.per_text + 1)[text_ids]
        ) % self.per_text[text_ids]
        return self._replace(
            tokens=self.tokens[offsets(self.per_text)[text_ids] + shifted]
        )

    def windows(self, config: NetworkConfig) -> tuple[np.ndarray, np.ndarray]:
        """Return word ids indexed by (step, window), padded with -1, and the number of windows per text."""
        counts = 1 + np.maximum(-((config.window - self.per_text) // config.stride), 0)
        bounds = offsets(self.per_text)
        text_ids = parent_indices(counts)
        positions = (
            bounds[text_ids]
            + positions_in_group(counts) * config.stride
            + np.arange(config.window)[:, None]
        )
        return (
            np.append(self.tokens, -1)[
                np.where(positions < bounds[text_ids + 1], positions, -1)
            ],
            counts,
        )


@dataclass
class ToxicityModel:
    """Classifier with one ``embeddings`` and ``evidence`` row per known feature, plus a last row for unknown ones."""

    network: NetworkConfig
    features: pd.Index
    embeddings: np.ndarray
    evidence: np.ndarray
    weights: Weights

    def _inputs(self, rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Build an input vector for each distinct word, followed by a zero vector for padding."""
        key_offsets = offsets(sizes)[:-1]
        dim = self.network.embedding
        embedded = self.embeddings.take(rows, axis=0)
        scaled_evidence = EVIDENCE_SCALE * self.evidence[rows]
        inputs = np.zeros((len(sizes) + 1, 2 * dim + 2), np.float32)
        inputs[:-1, :dim] = embedded[key_offsets]
        inputs[:-1, dim:-2] = np.add.reduceat(embedded, key_offsets) / sizes[:, None]
        inputs[:-1, -2], inputs[:-1, -1] = scaled_evidence[
            key_offsets
        ], np.add.reduceat(scaled_evidence, key_offsets)
        return inputs

    def _logits(self, inputs: np.ndarray, windows: np.ndarray) -> np.ndarray:
        batches = np.array_split(
            windows, math.ceil(windows.shape[1] / WINDOW_BATCH_SIZE), axis=1
        )
        return np.concatenate(
            [
                ForwardPass(self.weights, inputs.take(batch, axis=0), batch >= 0).logits
                for batch in batches
            ]
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum toxicity probability over its windows."""
        logits = np.zeros(len(texts))
        for chunk in text_slices(texts, SLICE_BYTES):
            word_features = WordFeatures.of(texts[chunk])
            windows, counts = word_features.windows(self.network)
            inputs = self._inputs(
                self.features.get_indexer(word_features.keys), word_features.sizes
            )
            logits[chunk] = np.maximum.reduceat(
                self._logits(inputs, windows), offsets(counts)[:-1]
            )
        return sigmoid(logits)

    def learn(self, word_features: WordFeatures, label: int) -> Weights:
        """Update the embeddings for a batch of texts with ``label``, and return the gradients of the other weights.

        Labels do not say where a text is toxic, so the loss uses only each text's highest-scoring window.
        """
        dim = self.network.embedding
        rows, (windows, counts) = self.features.get_indexer(
            word_features.keys
        ), word_features.windows(self.network)
        inputs = self._inputs(rows, word_features.sizes)
        top_windows = windows[
            :,
            np.lexsort([self._logits(inputs, windows), parent_indices(counts)])[
                offsets(counts)[1:] - 1
            ],
        ]
        forward = ForwardPass(self.weights, inputs[top_windows], top_windows >= 0)
        weight_grads, input_grads = forward.gradients(
            (sigmoid(forward.logits) - label) / len(counts)
        )

        word_updates = np.zeros_like(inputs)
        np.add.at(word_updates, top_windows, -self.network.embedding_rate * input_grads)
        word_ids = np.unique(top_windows[top_windows >= 0])
        key_offsets = offsets(word_features.sizes)[word_ids]
        sizes = word_features.sizes[word_ids]
        np.add.at(self.embeddings, rows[key_offsets], word_updates[word_ids, :dim])
        feature_updates = np.repeat(
            word_updates[word_ids, dim:-2] / sizes[:, None], sizes, axis=0
        )
        np.add.at(
            self.embeddings,
            rows[np.repeat(key_offsets, sizes) + positions_in_group(sizes)],
            feature_updates,
        )
        self.embeddings[-1] = 0
        return weight_grads


def _feature_keys_by_text(texts: pa.Array) -> Iterator[list[np.ndarray]]:
    """Yield the distinct feature keys of each text, one chunk of texts at a time."""
    for chunk in text_slices(texts):
        yield list(WordFeatures.of(texts[chunk]).keys_by_text())


def _fit_noisy_or(clean: pa.Array, toxic: pa.Array) -> tuple[pd.Index, np.ndarray]:
    """Fit a noisy-OR model by expectation maximisation.

    Returns the features that occur in at least two texts and the probability that each alone makes a text
    toxic, with a trailing 0 for unknown features. Unlike a count ratio, this explains away words that
    merely co-occur with an insult.
    """
    counts = pd.Series(0, np.zeros(0, np.uint64))
    for keys in chain(_feature_keys_by_text(clean), _feature_keys_by_text(toxic)):
        unique_keys, key_counts = np.unique(np.concatenate(keys), return_counts=True)
        counts = counts.add(pd.Series(key_counts, unique_keys), fill_value=0)
    features = counts.index[counts > 1]
    doc_freqs = counts[counts > 1].to_numpy()
    rows = [
        features.get_indexer(keys).astype(np.int32)
        for keys in chain.from_iterable(_feature_keys_by_text(toxic))
    ]
    feature_ids = np.concatenate([np.zeros(0, np.int32), *rows])
    text_ids = parent_indices(np.fromiter(map(len, rows), np.int64))
    feature_ids, text_ids = feature_ids[feature_ids >= 0], text_ids[feature_ids >= 0]
    probs = np.full(len(features), 0.01)
    for _ in range(EM_ITERATIONS):
        p_toxic = 1 - (1 - LEAK_PROBABILITY) * np.exp(
            np.bincount(text_ids, np.log1p(-probs[feature_ids]))
        )
        probs = np.bincount(
            feature_ids, probs[feature_ids] / p_toxic[text_ids], len(features)
        ) / (doc_freqs + PRIOR_TEXTS)
        is_active = probs[feature_ids] > 1e-9
        feature_ids = feature_ids[is_active]
        text_ids = text_ids[is_active]
    return features, np.append(probs, 0).astype(np.float32)


def fit(
    clean: pa.Array, toxic: pa.Array, toxic_prior: float, config: NetworkConfig
) -> ToxicityModel:
    """Train on class-balanced batches, then adjust the output bias to the true class prior, ``toxic_prior``.

    If either class has no examples, the model predicts that prior for every text.
    """
    rng = np.random.default_rng(config.seed)
    features, evidence = _fit_noisy_or(clean, toxic)
    embeddings = np.zeros((len(evidence), config.embedding), np.float32)
    weights = initial_weights(2 * config.embedding + 2, config.hidden, rng)
    # Initialise one hidden unit per direction to track the evidence, and the attention to focus on those units.
    weights["input"][:, 2 * config.hidden, -2:] = 0.2
    weights["attention"][:: config.hidden] = weights["output"][:: config.hidden] = 3.0
    model = ToxicityModel(config, features, embeddings, evidence, weights)

    def sample_batch(label: int) -> WordFeatures:
        texts = toxic if label else clean
        return WordFeatures.of(
            texts.take(rng.choice(len(texts), config.texts_per_label_and_step))
        ).rotated(rng)

    if len(clean) and len(toxic):
        optimiser = Adam(weights, config.weight_decay)
        for step in range(config.steps):
            clean_grads, toxic_grads = (
                model.learn(sample_batch(label), label) for label in (0, 1)
            )
            learning_rate = config.learning_rate * min(
                1.0, 2 * (1 - step / config.steps)
            )
            optimiser.step(
                {name: clean_grads[name] + toxic_grads[name] for name in weights},
                learning_rate,
            )
    else:
        weights["output"][:] = 0
    weights["offset"] += math.log(toxic_prior / (1 - toxic_prior))
    return model
