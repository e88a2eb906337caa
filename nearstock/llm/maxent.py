"""NumPy implementation of a hashed maximum-entropy language model with a class-factored softmax (Goodman, 2001).

The model predicts one of ``WIDTH`` classes and then one of that class's ``WIDTH`` outputs. Each softmax
adjusts the unigram prior with one weight row per feature, selected by feature hashing. With all weights
at zero it reduces to the unigram model, so scores are expressed as a *gain* over that baseline.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np

from nearstock.llm.arrays import GOLDEN_RATIO_64, mix64, positions_in_group

WIDTH = 32

# Backward offsets of each feature's context words: a bigram, a trigram and two skip-grams.
CONTEXT_TEMPLATES = ((1,), (1, 2), (2,), (3,))

LEARNING_RATE = 0.5
# Initial sum of squared gradients for each row. Keeps the weights of rare features near zero.
ADAGRAD_INITIAL_ACCUMULATOR = 8.0
MAX_LOGIT = 30.0
BATCH_TOKENS = 2048

# Represents a weight row as a single element so that NumPy copies it in one operation.
ROW_DTYPE = np.dtype((np.void, WIDTH * np.float32().itemsize))


class Events(NamedTuple):
    """Tokens to predict: their target ``outputs``, and one array of feature hashes per view and template."""

    outputs: np.ndarray
    features: np.ndarray

    @classmethod
    def of(
        cls,
        outputs: np.ndarray,
        context_hashes: np.ndarray,
        tokens_per_text: np.ndarray,
    ) -> Events:
        """Build events from the concatenated tokens of several texts. Features never cross text boundaries.

        ``context_hashes`` has one row of hashes for each *view* of the tokens, such as whole words or suffixes.
        """
        position = positions_in_group(tokens_per_text)
        views = np.atleast_2d(context_hashes)
        max_lag = max(map(max, CONTEXT_TEMPLATES))
        lagged = {
            lag: np.where(position >= lag, np.roll(views, lag, axis=1), 0)
            for lag in range(1, max_lag + 1)
        }
        features = np.zeros(
            (len(views) * len(CONTEXT_TEMPLATES), len(outputs)), np.uint64
        )
        for feature, (view, template) in zip(
            features, product(range(len(views)), CONTEXT_TEMPLATES)
        ):
            for lag in template:
                feature[:] = mix64(feature + GOLDEN_RATIO_64 + lagged[lag][view])
        return cls(outputs, (features >> np.uint64(34)).astype(np.int32))

    def scrambled(self) -> Events:
        order = np.random.default_rng(0).permutation(len(self.outputs))
        return Events(self.outputs.take(order), self.features.take(order, axis=1))

    def batches(self) -> Iterator[Events]:
        for start in range(0, len(self.outputs), BATCH_TOKENS):
            batch_slice = slice(start, start + BATCH_TOKENS)
            yield Events(self.outputs[batch_slice], self.features[:, batch_slice])


@dataclass
class MaxEnt:
    """Unigram priors by class and output (``shares``), ``weights``, and per-row AdaGrad accumulators (``energy``)."""

    shares: np.ndarray
    weights: np.ndarray
    energy: np.ndarray

    @classmethod
    def untrained(
        cls, output_counts: np.ndarray, rows_per_template: int, views: int = 1
    ) -> MaxEnt:
        num_rows = rows_per_template * views * len(CONTEXT_TEMPLATES)
        priors = (
            (output_counts / output_counts.sum())
            .reshape(WIDTH, WIDTH)
            .astype(np.float32)
        )
        return cls(
            priors,
            np.zeros((num_rows, WIDTH), np.float32),
            np.full(num_rows, ADAGRAD_INITIAL_ACCUMULATOR, np.float32),
        )

    def copy(self) -> MaxEnt:
        """Return a copy with cache-aligned weight rows, so reading a row touches two cache lines instead of three."""
        buffer = np.empty(self.weights.nbytes + ROW_DTYPE.itemsize, np.uint8)
        weights = np.ndarray(
            self.weights.shape,
            np.float32,
            buffer,
            -buffer.ctypes.data % ROW_DTYPE.itemsize,
        )
        weights[:] = self.weights
        # An unpickled array has its own dtype instance, and ``np.add.at`` is much slower when the instances differ.
        return MaxEnt(self.shares, weights, self.energy.astype(weights.dtype))

    def _softmaxes(
        self, events: Events
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield weight row indices, probabilities and flat target indices for the class softmax, then the output softmax."""
        class_idx, output_idx = np.divmod(events.outputs, WIDTH)
        num_buckets = len(self.weights) // len(events.features)
        feature_offsets = np.arange(len(events.features))[:, None] * num_buckets
        token_offsets = np.arange(len(class_idx)) * WIDTH
        class_level = events.features, self.shares.sum(axis=1), class_idx
        output_level = (
            events.features + (class_idx + 1),
            self.shares.take(class_idx, axis=0),
            output_idx,
        )
        for hashes, prior, targets in class_level, output_level:
            # Compute the modulo by hand: NumPy vectorises integer division, but not ``%``.
            rows = hashes - hashes // num_buckets * num_buckets + feature_offsets
            scores = self.weights.take(rows[0], axis=0)
            for feature_rows in rows[1:]:
                scores += self.weights.take(feature_rows, axis=0)
            np.exp(scores.clip(-MAX_LOGIT, MAX_LOGIT, out=scores), out=scores)
            scores *= prior
            scores /= scores @ np.ones((WIDTH, 1), np.float32)
            yield rows, scores, token_offsets + targets

    def gains(self, events: Events) -> np.ndarray:
        """Return the log10 ratio of each token's probability in context to its unigram probability."""
        log_probs = [
            sum(
                np.log10(probs.ravel()[targets].astype(float))
                for _, probs, targets in self._softmaxes(batch)
            )
            for batch in events.batches()
        ]
        return np.concatenate(log_probs) - np.log10(
            self.shares.ravel()[events.outputs].astype(float)
        )

    def learn(self, events: Events) -> None:
        """Run one pass of mini-batch gradient descent over the shuffled events, with a per-row AdaGrad step size."""
        for batch in events.scrambled().batches():
            for rows, gradient, targets in self._softmaxes(batch):
                gradient.ravel()[targets] -= 1
                squared_grads = np.einsum("ij,ij->i", gradient, gradient)
                # Features use disjoint rows, so iterate in reverse: the most recently read rows are likeliest to be cached.
                for feature_rows in rows[::-1]:
                    np.add.at(self.energy, feature_rows, squared_grads)
                    self._descend(feature_rows, gradient)

    def _descend(self, rows: np.ndarray, gradient: np.ndarray) -> None:
        """Apply a gradient step to each token's weight row. A row shared by several tokens gets all their steps, in order.

        ``np.add.at`` is slow because it works element by element, so each row's first step is a whole-row read and write.
        """
        order, num_unique = _order_first_occurrences(rows)
        rows = rows.take(order)
        steps = gradient.take(order, axis=0)
        steps *= (
            (-LEARNING_RATE / np.sqrt(self.energy.take(rows)))
            .repeat(WIDTH)
            .reshape(steps.shape)
        )
        first_steps = steps[:num_unique]
        remaining_steps = steps[num_unique:]
        first_steps += self.weights.take(rows[:num_unique], axis=0)
        self.weights.view(ROW_DTYPE).put(rows[:num_unique], first_steps.view(ROW_DTYPE))
        # View the weights as complex numbers to add two at a time.
        flat_indices = rows[num_unique:, None] * (WIDTH // 2) + np.arange(WIDTH // 2)
        np.add.at(
            self.weights.view(np.complex64).ravel(),
            flat_indices.ravel(),
            remaining_steps.view(np.complex64).ravel(),
        )


def _order_first_occurrences(rows: np.ndarray) -> tuple[np.ndarray, int]:
    """Return indices with first occurrences before duplicates, and the distinct count: [7, 7, 4] gives [2, 0, 1], 2."""
    # Packing each position into the low bits and sorting is much faster than a stable ``argsort``.
    index_bits = len(rows).bit_length()
    packed = np.sort(rows << index_bits | np.arange(len(rows)))
    sorted_rows = packed >> index_bits
    is_duplicate = np.zeros(len(rows), bool)
    is_duplicate[1:] = sorted_rows[1:] == sorted_rows[:-1]
    return packed.take(is_duplicate.argsort(kind="stable")) & (
        (1 << index_bits) - 1
    ), len(rows) - np.count_nonzero(is_duplicate)
