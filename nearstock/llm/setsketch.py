"""SetSketch (Ertl, 2021): small registers that can be merged like HyperLogLog's and compared like MinHash values.

Each element generates an increasing sequence of points with exponentially distributed spacings, and each
point is hashed to a register. A register stores the truncated logarithm of its minimum point. The sketch
of a union is the element-wise maximum, and the probability that two sketches match in a register is at
least the Jaccard similarity of their sets.
"""

from __future__ import annotations

import math

import numpy as np

from nearstock.llm.arrays import GOLDEN_RATIO_64, mix64, parent_indices

# With this base and rate, 16-bit registers support sets of up to 10^18 elements.
BASE = 1.001
RATE = 20.0
REGISTER = np.dtype("<u2")

ELEMENT_BATCH_SIZE = 1 << 18


def sketch(elements: np.ndarray, sizes: np.ndarray, num_registers: int) -> np.ndarray:
    """Compute one row of registers per set. ``elements`` holds the concatenated 64-bit hashes of all sets."""
    sketches = np.zeros((len(sizes), num_registers), REGISTER)
    set_ids = parent_indices(sizes)
    for start in range(0, len(elements), ELEMENT_BATCH_SIZE):
        batch = slice(start, start + ELEMENT_BATCH_SIZE)
        minima = _compute_register_minima(
            elements[batch], set_ids[batch], sketches.shape
        ) / (RATE * num_registers)
        levels = np.floor(1 - np.log(minima) / math.log(BASE))
        sketches = merge(
            sketches, np.clip(levels, 0, np.iinfo(REGISTER).max).astype(REGISTER)
        )
    return sketches


def merge(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(one, other)


def _compute_register_minima(
    elements: np.ndarray, set_ids: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Compute the minimum point per set and register.

    An element is dropped once its latest point reaches every minimum of its set, so most generate only one point.
    """
    minima = np.full(shape, np.inf)
    last_points = np.zeros(len(elements))
    num_drawn = 0
    while len(elements):
        counters = np.arange(num_drawn + 1, 2 * num_drawn + 2, dtype=np.uint64)
        draws = mix64(elements + counters[:, None] * GOLDEN_RATIO_64)
        spacings = -np.log(((draws >> np.uint64(32)).view(np.int64) + 0.5) / 2**32)
        spacings[0] += last_points
        points = np.cumsum(spacings, axis=0) if num_drawn else spacings
        register_ids = (draws.view(np.int64) & 0xFFFFFFFF) * shape[1] >> 32
        np.minimum.at(
            minima.ravel(), (set_ids * shape[1] + register_ids).ravel(), points.ravel()
        )
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_points = points[-1][active]
        num_drawn = 2 * num_drawn + 1
    return minima


class JointEstimate:
    """Maximum-likelihood Jaccard estimator for pairs of non-empty sets, given their sketches and cardinalities."""

    def __init__(
        self,
        one: np.ndarray,
        other: np.ndarray,
        one_size: np.ndarray,
        other_size: np.ndarray,
    ):
        self._higher = (one > other).sum(axis=1)
        self._lower = (one < other).sum(axis=1)
        self._equal = one.shape[1] - self._higher - self._lower
        self._share = one_size / (one_size + other_size)
        self._ceiling = np.minimum(one_size, other_size) / np.maximum(
            one_size, other_size
        )

    def log_likelihood(self, jaccard: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of the observed counts of higher, lower and equal registers."""

        def exceedance_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
            return np.clip(
                -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / math.log(BASE),
                1e-12,
                None,
            )

        p_higher = exceedance_probability(self._share - (1 - self._share) * jaccard)
        p_lower = exceedance_probability(1 - self._share - self._share * jaccard)
        p_equal = np.clip(1 - p_higher - p_lower, 1e-12, None)
        return (
            self._higher * np.log(p_higher)
            + self._lower * np.log(p_lower)
            + self._equal * np.log(p_equal)
        )

    def jaccard(self) -> np.ndarray:
        """Find the maximum-likelihood similarity to within 0.001, by bisection on the concave log-likelihood's slope."""
        estimate = self._ceiling / 2
        step = self._ceiling / 4
        for _ in range(9):
            is_increasing = self.log_likelihood(
                estimate * (1 + 1e-6)
            ) > self.log_likelihood(estimate)
            estimate = estimate + np.where(is_increasing, step, -step)
            step = step / 2
        return estimate

    def may_reach(self, threshold: float, false_negative_rate: float) -> np.ndarray:
        """Return False where a likelihood-ratio test rules out a similarity of at least ``threshold``."""
        estimate = self.jaccard()
        is_plausible = self.log_likelihood(threshold) - self.log_likelihood(
            estimate
        ) >= math.log(false_negative_rate)
        return (self._ceiling >= threshold - 1e-12) & (
            (estimate >= threshold) | is_plausible
        )
