"""Find short benchmark items inside long documents, using only built-in Spark functions.

An item of q shingles inside a document of u shingles has a Jaccard similarity of only q/u, so no single
MinHash signature length suits all pairs. As in LSH Ensemble (Zhu, Nargesian, Pu and Miller, 2016), sets are
partitioned by size and each partition gets its own length. A signature is a set's k smallest shingle hashes.
It misses all s shared shingles with probability at most (1 - k/u)^s, so k is derived from the upper bound of
the document's partition and the lower bound of the item's. Candidate pairs whose signatures overlap are then
verified against the exact shingles.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    flatten,
    inline,
    least,
    lit,
    log2,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from nearstock.llm.frames import to_keyed_rows, let, row_key, text_or_empty
from nearstock.operators.joins import join_dimension
from nearstock.session import written

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class ContainmentConfig:
    """Settings for the containment search.

    A document contains an item if it has at least ``percent`` percent of the item's distinct shingles of
    ``shingle_words`` words. ``miss_probability`` bounds the false negative rate for pairs at that threshold.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_probability: float = 1e-6

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss_probability < 1
        ):
            raise ValueError(f"Not a usable rule: {self}")

    def needed(self, shingle_count: Column) -> Column:
        """Return the minimum number of an item's shingles that a document must contain to match."""
        return ceil(shingle_count.cast("bigint") * self.percent / 100).cast("int")


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Return one row per document and benchmark item it contains.

    The output columns are ``doc_id``, ``item_id``, ``shared``, ``item_shingles`` and ``containment``.
    ``docs_df`` needs ``doc_id`` and ``text``, and ``benchmark_df`` needs ``item_id`` and ``text``; other columns
    are ignored. Words are runs of letters and digits, and matching ignores case, punctuation and whitespace.
    An item shorter than a shingle is matched as one phrase. Null texts and texts without words never match.
    Texts are never truncated. Duplicate rows count once; IDs may be null or non-unique.
    """
    containment = col("shared") / col("item_shingles")
    leaks_df = _find_verified_leaks(docs_df, benchmark_df, config)
    return leaks_df.select(
        "key.doc_id",
        "item.item_id",
        "shared",
        "item_shingles",
        containment.alias("containment"),
    )


def drop_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Drop the documents in which :func:`find_leaks` finds a benchmark item, leaving other rows unchanged."""
    contaminated_keys_df = written(
        _find_verified_leaks(docs_df, benchmark_df, config).select("key").distinct(),
        "leaking",
    )
    return join_dimension(
        to_keyed_rows(docs_df), contaminated_keys_df, "key", "left_anti"
    ).select("row.*")


def _build_shingles(width: int, combine: Callable[..., Column]) -> Column:
    """Apply ``combine`` to each window of ``width`` consecutive words and return the distinct results."""

    def shingle_words(words: Column) -> Column:
        starts = when(F.size(words) >= width, sequence(lit(0), F.size(words) - width))
        return transform(
            starts,
            lambda start: combine(
                words[start], *(words[start + n] for n in range(1, width))
            ),
        )

    return array_distinct(let(_extract_words(), shingle_words))


def _extract_words() -> Column:
    return regexp_extract_all(lower(text_or_empty()), lit(WORD_PATTERN), 0)


def _join_words(*words: Column) -> Column:
    return concat_ws(" ", *words)


def _size_partition(size: Column) -> Column:
    """Return the size partition p such that 2^(p-1) < ``size`` <= 2^p."""
    return ceil(log2(size))


def _union_over_widths(
    widths: Sequence[int], build_df: Callable[[int], DataFrame]
) -> DataFrame:
    return reduce(DataFrame.unionByName, map(build_df, widths))


def _index_items(benchmark_df: DataFrame, config: ContainmentConfig) -> DataFrame:
    """Compute each item's shingles, signature and ``depth``: the fraction of document hashes its partition probes."""
    texts_df = benchmark_df.select("item_id", "text").distinct()
    item_width = least(F.size(_extract_words()), lit(config.shingle_words))

    def build_item_shingles(combine: Callable[..., Column]) -> Column:
        widths = range(1, config.shingle_words + 1)
        return coalesce(
            *(
                when(col("width") == width, _build_shingles(width, combine))
                for width in widths
            )
        )

    items_df = (
        texts_df.withColumn("width", item_width)
        .filter(col("width") > 0)
        .select(
            struct("item_id", xxhash64("text").alias("version")).alias("item"),
            "width",
            build_item_shingles(_join_words).alias("shingles"),
            sort_array(build_item_shingles(xxhash64)).alias("hashes"),
        )
    )
    shingle_count = col("item_shingles")
    items_df = written(items_df, "items").withColumn(
        "item_shingles", F.size("shingles")
    )
    items_df = items_df.withColumn("partition", _size_partition(shingle_count))
    depth = 1 - F.pow(
        lit(config.miss_probability), 1 / config.needed(F.min(shingle_count))
    )
    partitions_df = items_df.groupBy("width", "partition").agg(depth.alias("depth"))
    # Prefix filter: the smallest shared hash is the first to appear in a document's signature, and is in this prefix.
    signature = F.slice("hashes", 1, shingle_count - config.needed(shingle_count) + 1)
    # Safe to broadcast: there are at most 32 size partitions per width.
    return written(
        items_df.join(broadcast(partitions_df), ["width", "partition"]).withColumn(
            "hashes", signature
        ),
        "index",
    )


def _find_candidate_pairs(
    docs_df: DataFrame, items_df: DataFrame, width: int, max_depth: float
) -> DataFrame:
    """Return the (document, item) pairs whose signatures share a hash."""

    def build_signature(hashes: Column) -> Column:
        upper_bound = F.pow(lit(2), _size_partition(F.size(hashes)))
        bottom_k_hashes = F.slice(hashes, 1, ceil(upper_bound * max_depth).cast("int"))
        return array(
            struct(upper_bound.alias("upper_bound"), bottom_k_hashes.alias("signature"))
        )

    signatures_df = docs_df.select(
        "key",
        inline(let(sort_array(_build_shingles(width, xxhash64)), build_signature)),
    )
    probes_df = signatures_df.select(
        "key", "upper_bound", posexplode("signature").alias("rank", "hash")
    )
    index_df = items_df.filter(col("width") == width).select(
        "item", "depth", explode("hashes").alias("hash")
    )
    matches_df = join_dimension(probes_df, index_df, "hash", "inner")
    return matches_df.filter(col("rank") < col("upper_bound") * col("depth")).select(
        "key", "item"
    )


def _find_verified_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, config: ContainmentConfig
) -> DataFrame:
    docs_df = docs_df.select(row_key().alias("key"), "text")
    items_df = _index_items(benchmark_df, config)
    max_depth_by_width = dict(
        items_df.groupBy("width").agg(F.max("depth")).collect()
    ) or {config.shingle_words: 0.0}
    pairs_df = _union_over_widths(
        max_depth_by_width,
        lambda width: _find_candidate_pairs(
            docs_df, items_df, width, max_depth_by_width[width]
        ),
    )
    candidates_df = written(
        pairs_df.groupBy("key").agg(collect_set("item").alias("candidates")),
        "leak-candidates",
    )

    candidate_docs_df = join_dimension(
        docs_df, candidates_df, "key", "inner"
    ).dropDuplicates(["key"])
    shingles = flatten(
        array_compact(
            array(
                *(_build_shingles(width, _join_words) for width in max_depth_by_width)
            )
        )
    )
    doc_shingles_df = candidate_docs_df.select(
        "key", "candidates", explode(shingles).alias("shingle")
    )
    item_shingles_df = items_df.select(
        "item", "item_shingles", explode("shingles").alias("shingle")
    )
    return (
        join_dimension(doc_shingles_df, item_shingles_df, "shingle", "inner")
        .filter(array_contains("candidates", col("item")))
        .groupBy("key", "item", "item_shingles")
        .agg(count("*").alias("shared"))
        .filter(col("shared") >= config.needed(col("item_shingles")))
    )
