"""Train a maximum-entropy language model on a corpus and score texts with it.

Texts are split on ASCII whitespace, lowercased (A to Z only) and terminated with an end token. Tokens are
identified by 64-bit hashes. The vocabulary grows with the corpus, so it stays in a DataFrame; only a
shortlist of the most frequent words (the *head*) and the fixed-size weights are sent to the executors.

The most frequent words each have their own softmax output. Other shortlist words are grouped into outputs
by suffix, and all remaining words share one output. A shared output's probability is split by smoothed
count, so the probabilities of all known words and the unknown word sum to 1 in every context.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
)

from nearstock.llm.arrays import (
    TokenizedTexts,
    mix64,
    offsets,
    parent_indices,
    run_bounds,
    split_batches,
)
from nearstock.llm.frames import map_batches
from nearstock.llm.maxent import WIDTH, Events, MaxEnt
from nearstock.session import written

END_TOKEN = 1
PSEUDO_COUNT = 0.5

NUM_OUTPUTS = WIDTH * WIDTH
NUM_SHORTLIST_OUTPUTS = NUM_OUTPUTS // 2
SUFFIX_BYTES = 3

COUNT_BATCH_BYTES = 8 << 20
ROWS_PER_BLOCK = 512


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and the number of parameter-averaging ``rounds`` in the single training epoch.

    Each worker trains on about ``tokens_per_worker`` tokens, which should amortise the cost of sending its update.
    Every feature is hashed twice: once from whole words, and once as a back-off for rare contexts, with
    words outside the ``context_words`` most frequent replaced by their suffixes.
    """

    head_words: int = 1 << 19
    context_words: int = 1 << 9
    rows_per_template: int = 1 << 15
    rounds: int = 3
    tokens_per_worker: int = 3_000_000


class TokenBatch(NamedTuple):
    """The concatenated tokens of several texts: token hashes, suffix hashes, and the token count per text."""

    keys: np.ndarray
    endings: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenBatch:
        words = TokenizedTexts.of(texts)
        suffix_lengths = np.minimum(words.lengths, SUFFIX_BYTES)
        suffixes = mix64(
            words.load(words.starts + words.lengths - suffix_lengths, suffix_lengths)
        ) >> np.uint64(49)
        end_offsets = offsets(words.per_text)[1:]
        keys = np.insert(words.hashes().view(np.int64), end_offsets, END_TOKEN)
        return cls(
            keys,
            np.insert(suffixes.astype(np.int16), end_offsets, 0),
            words.per_text + 1,
        )


@dataclass
class TokenShortlist:
    """The most frequent tokens, sorted by descending count."""

    keys: np.ndarray
    counts: np.ndarray
    context_words: int

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys)

    def ranks(self, tokens: TokenBatch) -> np.ndarray:
        """Return each token's index in the shortlist, or -1 if it is absent."""
        return self._index.get_indexer(tokens.keys)

    def events(self, tokens: TokenBatch, ranks: np.ndarray) -> Events:
        backoff_keys = np.where(
            (ranks >= 0) & (ranks < self.context_words), tokens.keys, ~tokens.endings
        )
        context_hashes = np.stack([tokens.keys, backoff_keys])
        return Events.of(
            _output_indices(ranks, tokens.endings),
            context_hashes.view(np.uint64),
            tokens.per_text,
        )


def _output_indices(ranks: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    suffix_outputs = NUM_SHORTLIST_OUTPUTS + suffixes % (
        NUM_OUTPUTS - NUM_SHORTLIST_OUTPUTS - 1
    )
    return np.where(
        ranks < 0,
        NUM_OUTPUTS - 1,
        np.where(ranks < NUM_SHORTLIST_OUTPUTS, ranks, suffix_outputs),
    ).astype(np.int32)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: vocabulary (``token``, ``count``), total and distinct token counts, shortlist and weights."""

    vocabulary: DataFrame
    tokens: int
    distinct: int
    head: TokenShortlist
    maxent: MaxEnt


def _smoothed_total(num_tokens: int, vocab_size: int) -> float:
    return num_tokens + PSEUDO_COUNT * (vocab_size + 1)


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on the full ``text`` of each row. Nulls are treated as empty, and duplicate rows count separately.

    Texts are assigned to rounds by hash. In each round, every task trains a local copy of the
    weights, and the updates are averaged row by row (McDonald, Hall and Mann, 2010). If ``docs`` is
    empty, the model contains only the unknown word.
    """
    texts = docs.select("text")
    partial_counts = map_batches(
        texts, "token bigint, ending smallint, count bigint", _count_tokens
    )
    vocabulary = written(
        partial_counts.groupBy("token", "ending").agg(F.sum("count").alias("count")),
        "vocabulary",
    )
    # Safe to collect: a corpus of N tokens has fewer than sqrt(2N) distinct counts.
    count_histogram = sorted(
        vocabulary.groupBy("count").agg(F.count("*")).collect(), reverse=True
    )
    num_tokens, vocab_size, min_count = 0, 0, math.inf
    for count, num_words in count_histogram:
        num_tokens = num_tokens + count * num_words
        vocab_size = vocab_size + num_words
        min_count = count if vocab_size <= config.head_words else min_count

    frequent_tokens = vocabulary.where(col("count") >= min_count).toArrow()
    keys, suffixes, counts = map(
        np.array,
        frequent_tokens.sort_by([("count", "descending"), ("token", "ascending")]),
    )
    head = TokenShortlist(keys, counts, config.context_words)
    output_counts = np.bincount(
        _output_indices(np.arange(len(keys)), suffixes),
        counts + PSEUDO_COUNT,
        NUM_OUTPUTS,
    ).astype(float)
    output_counts[-1] = _smoothed_total(num_tokens, vocab_size) - output_counts.sum()
    maxent = MaxEnt.untrained(output_counts, config.rows_per_template, views=2)

    num_workers = num_tokens // (config.rounds * config.tokens_per_worker) + 1
    for round_idx in range(config.rounds):
        round_texts = texts.where(pmod(xxhash64("text"), config.rounds) == round_idx)
        maxent = _train_round(round_texts.coalesce(num_workers), head, maxent)
    return LanguageModel(
        vocabulary.drop("ending"), num_tokens, vocab_size, head, maxent
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``n_known``, and two log10 probabilities of its full ``text``.

    ``base_score`` comes from the unigram model with add-0.5 smoothing, and ``score`` from the full
    model. A null or empty text consists of just the end token. Rows are scored independently, so ids may
    be null or duplicated. Other columns are ignored.
    """
    id_field = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"
    schema = f"{id_field}, n_tokens bigint, head_logs double, gain double, rare array<bigint>"
    scored = map_batches(
        docs.select("doc_id", "text"), schema, _score_batches, model.head, model.maxent
    )
    scored = written(
        scored.withColumn("row", monotonically_increasing_id()), "scored-texts"
    )

    tail_vocab = model.vocabulary.where(
        col("count") < model.head.counts.min(initial=model.tokens + 1).item()
    )
    tail_scores = (
        scored.select("row", explode("rare").alias("token"))
        .join(tail_vocab.hint("merge"), "token")
        .groupBy("row")
        .agg(
            F.count("*").alias("known"),
            F.sum(log10(col("count") / PSEUDO_COUNT + 1)).alias("tail_logs"),
        )
    )
    num_rare = col("rare")
    log_count_sum = (
        col("head_logs")
        + num_rare * math.log10(PSEUDO_COUNT)
        + coalesce("tail_logs", lit(0.0))
    )
    base_score = log_count_sum - col("n_tokens") * math.log10(
        _smoothed_total(model.tokens, model.distinct)
    )
    return (
        scored.withColumn("rare", size("rare"))
        .join(tail_scores.hint("merge"), "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            (col("n_tokens") - num_rare + coalesce("known", lit(0))).alias("n_known"),
            base_score.alias("base_score"),
            (base_score + col("gain")).alias("score"),
        )
    )


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
    for chunk in split_batches(batches, COUNT_BATCH_BYTES):
        token_batches = [
            TokenBatch.of(batch["text"]) for batch in split_batches([chunk])
        ]
        table = pa.concat_tables(
            pa.table({"token": tokens.keys, "ending": tokens.endings})
            for tokens in token_batches
        )
        counts = table.group_by("token", use_threads=False).aggregate(
            [("ending", "min"), ("token", "count")]
        )
        yield [
            counts[name].combine_chunks()
            for name in ("token", "ending_min", "token_count")
        ]


def _train_round(texts: DataFrame, head: TokenShortlist, maxent: MaxEnt) -> MaxEnt:
    schema = "block int, changes binary"
    # Broadcast explicitly: if captured in the task closure, stale weights would stay in memory and on disk on every node.
    broadcast_model = texts.sparkSession.sparkContext.broadcast(
        ((head.keys, head.counts, head.context_words), vars(maxent))
    )
    local_updates = map_batches(texts, schema, _compute_local_updates, broadcast_model)
    averaged_updates = map_batches(
        local_updates.repartition("block").sortWithinPartitions("block"),
        schema,
        _average_updates,
    )
    try:
        update_rows = averaged_updates.collect()
    finally:
        broadcast_model.destroy()
    updated_model = maxent.copy()
    for block, payload in update_rows:
        squared_grads, delta = _deserialise_update(payload, np.float32)
        updated_model.energy[block : block + ROWS_PER_BLOCK] += squared_grads[:, 0]
        updated_model.weights[block : block + ROWS_PER_BLOCK] += delta
    return updated_model


def _serialise_update(
    squared_grads: np.ndarray, delta: np.ndarray, dtype: type
) -> bytes:
    """Serialise each row of a block as the square root of its summed squared gradients, then its weight deltas."""
    return np.column_stack([np.sqrt(squared_grads), delta]).astype(dtype).tobytes()


def _deserialise_update(payload: bytes, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    values = np.frombuffer(payload, dtype).reshape(-1, WIDTH + 1).astype(float)
    return values[:, :1] ** 2, values[:, 1:]


def _compute_local_updates(
    batches: Iterable[pa.RecordBatch], sent: Broadcast
) -> Iterator[list]:
    head = TokenShortlist(*sent.value[0])
    global_model = MaxEnt(**sent.value[1])
    local_model = global_model.copy()
    for batch in split_batches(batches):
        tokens = TokenBatch.of(batch["text"])
        local_model.learn(head.events(tokens, head.ranks(tokens)))
    for block in range(0, len(global_model.energy), ROWS_PER_BLOCK):
        rows = slice(block, block + ROWS_PER_BLOCK)
        if (
            squared_grads := local_model.energy[rows] - global_model.energy[rows]
        ).any():
            yield [
                [block],
                [
                    _serialise_update(
                        squared_grads,
                        local_model.weights[rows] - global_model.weights[rows],
                        np.float16,
                    )
                ],
            ]


def _average_updates(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
    """Average the workers' deltas for each row, weighted by the squared gradient each worker accumulated for it."""
    rows = (
        (block.as_py(), update)
        for batch in batches
        for block, update in zip(*batch.columns)
    )
    for block, updates in groupby(rows, lambda row: row[0]):
        total_squared_grads, weighted_sum = 0.0, 0.0
        for _, payload in updates:
            squared_grads, delta = _deserialise_update(payload.as_py(), np.float16)
            total_squared_grads = total_squared_grads + squared_grads
            weighted_sum = weighted_sum + squared_grads * delta
        yield [
            [block],
            [
                _serialise_update(
                    total_squared_grads,
                    weighted_sum / np.maximum(total_squared_grads, 1e-30),
                    np.float32,
                )
            ],
        ]


def _score_batches(
    batches: Iterable[pa.RecordBatch], head: TokenShortlist, maxent: MaxEnt
) -> Iterator[list]:
    log_counts = np.append(np.log10(head.counts + PSEUDO_COUNT), 0.0)
    # Unpickled weights are not aligned to cache lines; copying realigns them.
    maxent = maxent.copy()
    for batch in split_batches(batches):
        tokens = TokenBatch.of(batch["text"])
        ranks = head.ranks(tokens)
        text_idx = parent_indices(tokens.per_text)
        rare_tokens = pa.ListArray.from_arrays(
            offsets(ranks < 0)[run_bounds(text_idx)], tokens.keys[ranks < 0]
        )
        gains = np.bincount(text_idx, maxent.gains(head.events(tokens, ranks)))
        yield [
            batch["doc_id"],
            tokens.per_text,
            np.bincount(text_idx, log_counts[ranks]),
            gains,
            rare_tokens,
        ]
