"""Exact nearest neighbours of binary codes by incremental multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Codes are split into m segments, each indexed separately. Two codes that differ in fewer than m(r + 1)
bits differ in at most r bits of some segment. After probing every segment up to radius r, a query whose
k-th smallest distance is below m(r + 1) is therefore resolved, ties included. The rest continue at r + 1.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import pairwise
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    isnan,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from nearstock.operators.joins import join_dimension
from nearstock.operators.windows import top_n_per_group
from nearstock.session import written

WORD_BITS = 64

# Each probe shuffles a row, while verifying a candidate takes only a few instructions, so favour larger buckets.
ENTRIES_PER_BUCKET = 16
MIN_SEGMENT_BITS = 6
BUCKET_KEY = ("segment", "value")


class Segment(NamedTuple):
    """A contiguous bit range within one word of a code."""

    word: int
    shift: int
    width: int

    def of(self, code_col: str) -> Column:
        return shiftrightunsigned(col(code_col)[self.word], self.shift).bitwiseAND(
            (1 << self.width) - 1
        )


def _bit_mask(place: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), place)


def sign_code(vector: Column) -> Column:
    """Pack one bit per dimension into 64-bit words, set for positive values. Return null for a null or empty vector."""

    def pack_word(word_idx: Column) -> Column:
        values = F.slice(vector, word_idx * WORD_BITS + 1, WORD_BITS)
        bits = transform(
            values,
            lambda value, place: when(
                (value > 0) & ~isnan(value), _bit_mask(place)
            ).otherwise(0),
        )
        return aggregate(
            bits, lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    last_word_idx = ((size(vector) - 1) / WORD_BITS).cast("int")
    return when(size(vector) > 0, transform(sequence(lit(0), last_word_idx), pack_word))


def plan_segments(bits: int, num_entries: int) -> list[Segment]:
    """Split ``bits`` bits into segments of nearly equal width, using wider segments for larger indexes."""
    max_width = max(
        MIN_SEGMENT_BITS, round(math.log2(max(num_entries, 1) / ENTRIES_PER_BUCKET))
    )
    segments = []
    for word, start in enumerate(range(0, bits, WORD_BITS)):
        word_width = min(WORD_BITS, bits - start)
        num_segments = math.ceil(word_width / max_width)
        boundaries = [word_width * i // num_segments for i in range(num_segments + 1)]
        segments += [
            Segment(word, low, high - low) for low, high in pairwise(boundaries)
        ]
    return segments


def nearest_codes(
    queries: DataFrame, corpus: DataFrame, bits: int, k: int = 10, part_size: int = 4096
) -> DataFrame:
    """Return each query's ``k`` nearest ``corpus`` rows as ``query_id``, ``rank``, ``neighbour_id``, ``distance``.

    Both inputs need an ``id`` and a ``code`` of ``bits`` bits, stored as an array of 64-bit words; other
    columns are ignored. Missing words are treated as zero. Ties are broken by id, nulls first.
    Rows with a null code are dropped from both inputs, and duplicate rows count separately. If the corpus
    has fewer than ``k`` rows, all of them are returned. Skewed buckets are salted into splits of about
    ``part_size`` codes, which does not affect the result.
    """
    if min(k, bits, part_size) < 1:
        raise ValueError("k, bits and part_size must be positive")
    query_codes = _normalise_codes(queries, bits).toDF("query_id", "query")
    # Only the first k rows per code can appear in a result. Duplicate query codes are searched only once.
    entries = written(
        top_n_per_group(_normalise_codes(corpus, bits), ["code"], ["id"], k).drop(
            "place"
        ),
        "codes",
    )
    segments = plan_segments(bits, entries.count())
    index = entries.select(
        "id", "code", inline(_segment_values("code", segments))
    ).drop("width")
    split_counts = index.groupBy(*BUCKET_KEY).agg(
        ceil(count("*") / part_size).alias("parts")
    )
    skewed_buckets = written(split_counts.filter(col("parts") > 1), "overfull-buckets")
    index = (
        _with_split_counts(index, skewed_buckets)
        .withColumn("part", pmod(xxhash64("code"), col("parts")))
        .drop("parts")
    )

    active_queries = (
        query_codes.select("query").distinct().withColumn("bound", lit(bits))
    )
    resolved, previous_candidates = [], []
    for radius in range(min(segment.width for segment in segments) + 1):
        probes = _build_probes(active_queries, skewed_buckets, segments, radius)
        candidates = reduce(
            DataFrame.unionByName,
            previous_candidates,
            _hits(probes, index, segments, radius),
        )
        top_k = written(
            _collect_top_k(candidates, active_queries, k, bits), "neighbours"
        )
        is_resolved = col("bound") < len(segments) * (radius + 1)
        if (
            radius == min(segment.width for segment in segments)
            or top_k.filter(~is_resolved).isEmpty()
        ):
            resolved.append(top_k)
            break
        resolved.append(top_k.filter(is_resolved))
        active_queries = top_k.filter(~is_resolved).select("query", "bound")
        previous_candidates = [
            top_k.filter(~is_resolved).select("query", inline("nearest"))
        ]

    results = query_codes.join(reduce(DataFrame.unionByName, resolved), "query")
    return results.select("query_id", posexplode("nearest")).select(
        "query_id",
        (col("pos") + 1).alias("rank"),
        col("col.id").alias("neighbour_id"),
        "col.distance",
    )


def _normalise_codes(df: DataFrame, bits: int) -> DataFrame:
    words = [
        coalesce(get("code", word), lit(0)).cast("bigint")
        for word in range(math.ceil(bits / WORD_BITS))
    ]
    if bits % WORD_BITS:
        words[-1] = words[-1].bitwiseAND((1 << bits % WORD_BITS) - 1)
    return df.filter(isnotnull("code")).select("id", array(*words).alias("code"))


def _segment_values(code_col: str, segments: list[Segment]) -> Column:
    return array(
        *(
            struct(
                lit(i).alias("segment"),
                segment.of(code_col).alias("value"),
                lit(segment.width).alias("width"),
            )
            for i, segment in enumerate(segments)
        )
    )


def _with_split_counts(df: DataFrame, skewed_buckets: DataFrame) -> DataFrame:
    """Add a ``parts`` column with the number of splits in each row's bucket."""
    return join_dimension(df, skewed_buckets, BUCKET_KEY).fillna({"parts": 1})


def _build_probes(
    active_queries: DataFrame,
    skewed_buckets: DataFrame,
    segments: list[Segment],
    radius: int,
) -> DataFrame:
    """Pair each query with every ``part`` of the buckets at Hamming distance ``radius`` from one of its segments."""
    probes = active_queries.select(
        "query", "bound", inline(_segment_values("query", segments))
    )
    for remaining_flips in reversed(range(radius)):
        # Flip bits in descending position order so that each combination is generated exactly once.
        positions = when(
            col("width") > remaining_flips,
            sequence(lit(remaining_flips), col("width") - 1),
        )
        probes = probes.withColumn("width", explode(positions))
        probes = probes.withColumn(
            "value", col("value").bitwiseXOR(_bit_mask(col("width")))
        )
    return _with_split_counts(probes, skewed_buckets).withColumn(
        "part", explode(sequence(lit(0), col("parts") - 1))
    )


def _hits(
    probes: DataFrame, index: DataFrame, segments: list[Segment], radius: int
) -> DataFrame:
    """Return the entries within each query's distance bound whose closest segment differs by ``radius`` bits."""
    words = sorted({segment.word for segment in segments})
    distance = reduce(
        add,
        (bit_count(col("query")[word].bitwiseXOR(col("code")[word])) for word in words),
    )
    # Emit each pair only for the first of its closest segments to avoid duplicates.
    probe_ranks = [
        bit_count(segment.of("query").bitwiseXOR(segment.of("code"))) * len(segments)
        + i
        for i, segment in enumerate(segments)
    ]
    current_rank = col("segment") + radius * len(segments)
    return (
        probes.join(index.hint("merge"), [*BUCKET_KEY, "part"])
        .filter(
            (distance <= col("bound"))
            & (least(current_rank, *probe_ranks) == current_rank)
        )
        .select("query", distance.alias("distance"), "id")
    )


def _collect_top_k(
    candidates: DataFrame, active_queries: DataFrame, k: int, bits: int
) -> DataFrame:
    """Return each active query's current top ``k`` and an upper ``bound`` on the distance of any better candidate."""
    top_k = top_n_per_group(candidates, ["query"], ["distance", "id"], k)
    neighbour = when(isnotnull("distance"), struct("distance", "id"))
    return (
        top_k.unionByName(active_queries.select("query"), allowMissingColumns=True)
        .groupBy("query")
        .agg(sort_array(collect_list(neighbour)).alias("nearest"))
        .withColumn("bound", coalesce(get("nearest", k - 1)["distance"], lit(bits)))
    )
