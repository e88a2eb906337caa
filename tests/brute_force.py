"""Brute-force reference implementations used to verify the production algorithms."""

from itertools import chain, combinations

import numpy as np


def min_cut(demands, supplies):
    """Compute the maximum flow as the minimum cut over all supplier subsets.

    A cut's capacity is the subset's supply plus every demand that a supplier outside the subset can serve.
    """
    suppliers = list(supplies)
    subsets = chain.from_iterable(
        combinations(suppliers, size) for size in range(len(suppliers) + 1)
    )
    return min(
        sum(supplies[supplier] for supplier in subset)
        + sum(
            amount
            for eligible, amount in demands
            if set(eligible) & (set(suppliers) - set(subset))
        )
        for subset in subsets
    )


def greedy_set_cover(weighted_sets):
    """Return (member, gain) pairs in greedy selection order for a list of (members, weight) pairs."""
    selected = []
    while candidates := sorted(
        {member for members, _ in weighted_sets for member in members}
    ):
        gains = [
            sum(weight for members, weight in weighted_sets if candidate in members)
            for candidate in candidates
        ]
        best = candidates[gains.index(max(gains))]
        selected.append((best, max(gains)))
        weighted_sets = [
            (members, weight)
            for members, weight in weighted_sets
            if best not in members
        ]
    return selected


def assert_logistic_fit(x, labels, intercept, slope):
    """Assert that the log-likelihood gradient is zero if the classes overlap, and that the coefficients are None otherwise."""
    x, labels = np.array(x), np.array(labels)
    positives, negatives = x[labels], x[~labels]
    if not (
        len(positives)
        and len(negatives)
        and positives.max() > negatives.min()
        and negatives.max() > positives.min()
    ):
        assert (intercept, slope) == (None, None)
        return
    residuals = labels - np.exp(-np.logaddexp(0, -(intercept + slope * x)))
    assert abs(residuals.mean()) < 1e-9
    assert abs((residuals * (x - np.median(x))).mean()) < 1e-9
