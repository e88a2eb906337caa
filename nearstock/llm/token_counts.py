"""Count the pieces of a unigram tokenizer without materialising them.

An Aho-Corasick automaton finds the vocabulary matches, and a Viterbi pass tracks only the best
score and its piece count, with no back pointers. Texts are first split at boundaries that no piece
can span. The resulting segments are short and highly repetitive, so their counts are cached per task.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, replace, when

from nearstock.llm.arrays import binary_array, flat_bytes, offsets, text_slices
from nearstock.llm.frames import map_texts

# SentencePiece encodes a space as this marker, and scores an unknown character as its lowest score minus this penalty.
SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0

SEGMENT_CACHE_SIZE = 400_000
SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer pieces and their log scores, with literal spaces instead of ``SPACE_MARKER``.

    With ``byte_fallback``, an out-of-vocabulary character counts as one piece per UTF-8 byte. Without
    it, each run of such characters counts as one unknown piece.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = True

    @classmethod
    def from_sentencepiece(cls, path: str) -> Vocabulary:
        """Load the non-special pieces from a model file, which only needs to be readable on the driver.

        The model's normalisation rules are not applied. The scores of a BPE model are treated as unigram
        scores, so the counts only approximate those of BPE tokenization.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        piece_ids = range(model.get_piece_size())
        normal_ids = [
            i for i in piece_ids if not any(check(i) for check in special_checks)
        ]
        scores = {
            model.id_to_piece(i).replace(SPACE_MARKER, " "): model.get_score(i)
            for i in normal_ids
        }
        return cls(scores, any(map(model.is_byte, piece_ids)))


class PieceCounter:
    """Split texts into segments and count their pieces, using a per-task Aho-Corasick automaton."""

    def __init__(self, vocabulary: Vocabulary):
        self._byte_fallback = vocabulary.byte_fallback
        self._characters = {piece for piece in vocabulary.scores if len(piece) == 1}
        self._unknown_score = min(vocabulary.scores.values()) - UNKNOWN_PENALTY
        self._automaton = ahocorasick.Automaton()
        # It is safe to split a byte pair if the second byte is a known ASCII character and no piece contains the pair.
        self._may_cut = np.zeros((256, 256), bool)
        self._may_cut[:, [ord(char) for char in self._characters if char.isascii()]] = (
            True
        )
        for piece, score in vocabulary.scores.items():
            self._automaton.add_word(piece, (len(piece) - 1, score))
        self._automaton.make_automaton()
        piece_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in vocabulary.scores), np.uint8
        )
        self._may_cut[piece_bytes[:-1], piece_bytes[1:]] = False

    def count_segment(self, encoded: bytes) -> int:
        """Count the pieces on the Viterbi path, breaking ties at each position by the longest last piece.

        The automaton yields matches by end position, longest first, so only a strictly higher score replaces a match.
        """
        segment = encoded.decode(errors="replace")
        if not self._characters.issuperset(segment):
            return self._count_with_unknowns(segment)
        best_scores = [0.0] + [-math.inf] * len(segment)
        piece_counts = [0] * (len(segment) + 1)
        for end, (lookback, score) in self._automaton.iter(segment):
            score += best_scores[end - lookback]
            if score > best_scores[end + 1]:
                best_scores[end + 1], piece_counts[end + 1] = (
                    score,
                    piece_counts[end - lookback] + 1,
                )
        return piece_counts[-1]

    def _count_with_unknowns(self, segment: str) -> int:
        best_scores = [0.0]
        piece_counts = [0]
        prev_unknown = False
        matches = self._automaton.iter(segment)
        match = next(matches, None)
        for end, char in enumerate(segment):
            max_score, count = -math.inf, 0
            while match and match[0] == end:
                lookback, score = match[1]
                if best_scores[end - lookback] + score > max_score:
                    max_score = best_scores[end - lookback] + score
                    count = piece_counts[end - lookback] + 1
                match = next(matches, None)
            is_unknown = (
                char not in self._characters
                and best_scores[end] + self._unknown_score > max_score
            )
            if is_unknown:
                increment = (
                    len(char.encode()) if self._byte_fallback else int(not prev_unknown)
                )
                max_score = best_scores[end] + self._unknown_score
                count = piece_counts[end] + increment
            best_scores.append(max_score)
            piece_counts.append(count)
            prev_unknown = is_unknown
        return piece_counts[-1]

    def segments(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the dictionary-encoded segments of all texts, and each text's offsets into that array."""
        data, bounds = flat_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut.ravel()[
            (data[:-1].astype(np.uint16) << 8) | data[1:]
        ]
        is_boundary[bounds] = True
        split_points = np.flatnonzero(is_boundary)
        return binary_array(data, split_points).dictionary_encode(), np.searchsorted(
            split_points, bounds
        )


def _count_texts(
    batches: Iterable[pa.Array], vocabulary: Vocabulary
) -> Iterator[np.ndarray]:
    counter = PieceCounter(vocabulary)
    count_cached = lru_cache(SEGMENT_CACHE_SIZE)(counter.count_segment)
    for texts in batches:
        totals = np.zeros(len(texts), np.int64)
        for chunk in text_slices(texts, SLICE_BYTES):
            segments, bounds = counter.segments(texts[chunk])
            counts = np.fromiter(
                map(count_cached, segments.dictionary.to_numpy(zero_copy_only=False)),
                np.int64,
            )
            totals[chunk] = np.diff(
                offsets(counts[segments.indices.to_numpy()])[bounds]
            )
        yield totals


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add an ``n_tokens`` column with the piece count of the full ``text``, keeping all rows, including duplicates.

    As in SentencePiece, a space is prepended to the text, and special token names are treated as plain
    text. Null or empty text has 0 pieces. An existing ``n_tokens`` column is replaced.
    """
    if not vocabulary.scores:
        raise ValueError("The vocabulary has no pieces")
    prefixed = concat(lit(" "), replace("text", lit(SPACE_MARKER), lit(" ")))
    text = when(col("text") != "", prefixed).otherwise("")
    return docs.withColumn(
        "n_tokens", map_texts(text, "bigint", _count_texts, vocabulary)
    )
