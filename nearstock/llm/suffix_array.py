"""Find token n-grams shared across pages, using a suffix array over all pages."""

from __future__ import annotations

import numpy as np

from nearstock.llm.arrays import offsets, parent_indices, run_bounds


def suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return suffix positions sorted by their first ``depth`` tokens, and the bounds of each equal-prefix interval.

    Each prefix-doubling step (Manber and Myers, 1993) sorts by a pair of ranks from the previous step.
    Sorting beyond ``depth`` is unnecessary, because any longer repeat consists of repeats of this length.
    """
    keys, prefix_length = tokens, 1
    while True:
        order = np.argsort(keys)
        bounds = run_bounds(keys[order])
        if prefix_length >= depth:
            return order, bounds
        step = min(prefix_length, depth - prefix_length)
        ranks = np.zeros(len(tokens) + step, np.int64)
        ranks[order] = parent_indices(np.diff(bounds)) + 1
        keys = ranks[:-step] * (len(tokens) + 1) + ranks[step:]
        prefix_length = prefix_length + step


def within_one_page(page_ids: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the start positions whose n-gram of ``length`` tokens does not cross a page boundary."""
    return page_ids == np.append(page_ids, np.full(length, -1))[length - 1 : -1]


def count_pages_per_ngram(
    tokens: np.ndarray, page_ids: np.ndarray, length: int, *page_masks: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return one start position and the distinct page count for each distinct n-gram of ``length`` tokens.

    ``page_ids`` holds each token's page, in ascending order from 0. Each of ``page_masks`` adds an
    array of counts restricted to the pages it selects.
    """
    order, bounds = suffix_array(tokens, length)
    num_pages = page_ids.max(initial=0) + 1
    occurrences = np.sort(
        (parent_indices(np.diff(bounds)) * num_pages + page_ids[order])[
            within_one_page(page_ids, length)[order]
        ]
    )
    ngram_ids, ngram_pages = np.divmod(
        occurrences[run_bounds(occurrences)[:-1]], num_pages
    )
    ngram_bounds = run_bounds(ngram_ids)
    masked_counts = (
        np.diff(offsets(mask[ngram_pages])[ngram_bounds]) for mask in page_masks
    )
    return (
        order[bounds[ngram_ids[ngram_bounds[:-1]]]],
        np.diff(ngram_bounds),
        *masked_counts,
    )
