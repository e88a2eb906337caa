"""Vectorised helpers for Python tasks: hashing, ragged arrays, tokenization and size-bounded batching."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\x0b\x0c\r"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def hash_ngrams(token_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each n-gram of ``ngram_size`` consecutive token hashes."""
    hashes = token_hashes[: max(len(token_hashes) - ngram_size + 1, 0)]
    for offset in range(1, ngram_size):
        hashes = (
            mix64(hashes + GOLDEN_RATIO_64)
            + token_hashes[offset : offset + len(hashes)]
        )
    return hashes


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each group's start offset, followed by the final end offset: [2, 1] gives [0, 2, 3]."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the group index of each element: [2, 1] gives [0, 0, 1]."""
    return np.repeat(np.arange(len(sizes)), sizes)


def positions_in_group(sizes: np.ndarray) -> np.ndarray:
    """Return the position of each element within its group: [2, 1] gives [0, 1, 0]."""
    group_offsets = offsets(sizes)
    return np.arange(group_offsets[-1]) - np.repeat(group_offsets[:-1], sizes)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the :func:`offsets` of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and :func:`offsets` of a string or binary array, which must have no nulls."""
    values = values.cast(pa.large_binary())
    _, value_offsets, data = values.buffers()
    value_offsets = np.frombuffer(
        value_offsets, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[value_offsets[0] : value_offsets[-1]],
        value_offsets - value_offsets[0],
    )


def binary_array(data: np.ndarray, value_offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of :func:`flat_bytes`."""
    buffers = [
        None,
        pa.py_buffer(value_offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(value_offsets) - 1, buffers)


class TokenizedTexts(NamedTuple):
    """The ASCII-lowercased words of a batch of texts, stored as spans of ``data``. Null texts have no words."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> TokenizedTexts:
        lowercased = pc.ascii_lower(texts.cast(pa.string()).fill_null(""))
        # Space padding terminates each text's last word and keeps 8-byte reads from within it in bounds.
        data, text_offsets = flat_bytes(
            pc.binary_join_element_wise(lowercased, " " * 8, "")
        )
        is_word_byte = bytes(byte not in separators for byte in range(256))
        word_boundaries = np.flatnonzero(
            np.diff(
                np.frombuffer(data.tobytes().translate(is_word_byte), bool),
                prepend=False,
            )
        )
        starts = word_boundaries[::2].copy()
        return cls(
            data,
            starts,
            word_boundaries[1::2] - starts,
            np.diff(np.searchsorted(starts, text_offsets)),
        )

    def load(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read up to the first eight bytes of each span as a little-endian uint64."""
        sliding_view = np.ndarray(
            max(len(self.data) - 7, 0), "<u8", self.data, strides=(1,)
        )
        return sliding_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        hashes = mix64(
            mix64(self.load(self.starts, self.lengths)) + self.lengths.astype(np.uint64)
        )
        long_word_indices = np.flatnonzero(self.lengths > 8)
        extra_chunk_counts = (self.lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, extra_chunk_counts)
        chunk_offsets = 8 * (positions_in_group(extra_chunk_counts) + 1)
        chunk_hashes = mix64(
            self.load(
                self.starts[word_indices] + chunk_offsets,
                self.lengths[word_indices] - chunk_offsets,
            )
        )
        np.add.at(
            hashes,
            word_indices,
            mix64(chunk_hashes + chunk_offsets.astype(np.uint64) * GOLDEN_RATIO_64),
        )
        return hashes


def text_slices(texts: pa.Array, target_bytes: int = 1 << 20) -> Iterator[slice]:
    """Yield slices of whole texts totalling about ``target_bytes`` each, to limit a task's memory usage."""
    start_offsets = offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 256)[:-1]
    for start, end in pairwise(run_bounds(start_offsets // target_bytes)):
        yield slice(start, end)


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying :func:`text_slices` to its ``text`` column."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], target_bytes):
            yield batch[row_slice]


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch input sorted by a numeric ``key`` so that no group is split. Yield each table with its group offsets."""
    pending_batches = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch])
        group_offsets = run_bounds(table[key].to_numpy())
        if len(group_offsets) > 2:
            yield table[: group_offsets[-2]], group_offsets[:-1]
            table = table[group_offsets[-2] :]
        pending_batches = table.to_batches() if len(table) else []
    if pending_batches:
        table = pa.Table.from_batches(pending_batches)
        yield table, np.array([0, len(table)])
