"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

1. Identical texts are collapsed into one *node*, whose shingles are summarized in a SetSketch.
2. Nodes that match on a band of registers share an LSH *bucket*.
3. Each bucket becomes a *cell*, a task's unit of work. Skewed buckets are instead merged into
   *clusters*, pruned without losing any edge, and tiled into cells of bounded size.
4. Within a cell, a joint likelihood test on the sketches drops nodes with no plausible match. The
   rest are compared on their full shingle sets, and the task emits only a spanning forest of the edges.
5. The duplicate classes are the connected components of those edges.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    signum,
    struct,
    substring,
    when,
    xxhash64,
)

from nearstock.llm.arrays import (
    TokenizedTexts,
    binary_array,
    flat_bytes,
    mix64,
    offsets,
    parent_indices,
    positions_in_group,
    run_bounds,
    hash_ngrams,
    split_batches,
    align_batches_to_groups,
)
from nearstock.llm.components import connected_components
from nearstock.llm.frames import to_keyed_rows, map_batches, row_key
from nearstock.llm.setsketch import REGISTER, JointEstimate, sketch
from nearstock.operators.joins import join_dimension
from nearstock.session import written

# A bucket id is a 64-bit integer: the band index, followed by this many bits of the hash of the band's registers.
BUCKET_BITS = 55
ANY_BAND = -1
POOLED_GROUP = -1
# With this many tiles on both sides of a group pair, scanning its shingles is cheaper than comparing all tile pairs.
PREFILTER_MIN_TILES = 8
PAIR_BATCH_SIZE = 1 << 13
MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.

    ``miss_probability`` bounds the false negative rate of the banding, or of the likelihood test, for a pair
    right at the threshold. ``tile_size`` controls the cell size and does not affect results.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_probability: float = 1e-6
    band_registers: int = 5
    tile_size: int = 128

    def __post_init__(self):
        sizes = self.shingle_words, self.band_registers, self.tile_size
        if (
            min(sizes) < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss_probability < 1
        ):
            raise ValueError(f"Not a usable rule: {self}")
        if self.bands > 1 << (63 - BUCKET_BITS):
            raise ValueError(
                f"{self.percent} percent would take {self.bands} bands; use fewer registers per band"
            )

    @property
    def bands(self) -> int:
        band_miss_probability = max(
            1 - (self.percent / 100) ** self.band_registers, self.miss_probability
        )
        return math.ceil(
            math.log(self.miss_probability) / math.log(band_miss_probability)
        )

    def links(self, overlap, left_size, right_size):
        """Apply the exact Jaccard threshold to arrays or columns of 64-bit counts."""
        return 100 * overlap >= self.percent * (left_size + right_size - overlap)


def near_duplicate_classes(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` marks the row with that id.
    Words are split on ASCII whitespace, A to Z are lowercased, and shingles are compared as 64-bit hashes.
    Texts are never truncated; a text shorter than a shingle forms a single shingle. Null and blank texts
    match nothing. Duplicate rows get the same result, rows that share only an id are classified by their
    own text, and ``component_id`` is null only if the component has no non-null id. Columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    return _assign_components(docs, rule).select(
        "key.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`near_duplicate_classes` keeps, with all columns; duplicate rows appear once."""
    key_counts = _assign_components(docs, rule).groupBy("key", "kept").count()
    duplicates = written(
        key_counts.filter(~col("kept") | (col("count") > 1)), "surplus-rows"
    )
    rows = to_keyed_rows(docs)
    repeated_keys = duplicates.filter("kept").select("key")
    deduped = join_dimension(rows, duplicates.select("key"), "key", "left_anti")
    if not repeated_keys.isEmpty():
        deduped = deduped.unionByName(
            join_dimension(rows, repeated_keys, "key", "left_semi").dropDuplicates(
                ["key"]
            )
        )
    return deduped.select("row.*")


def _assign_components(docs: DataFrame, rule: SimilarityConfig) -> DataFrame:
    texts = docs.select(row_key().alias("key"), "text")
    schema = f"key {texts.schema['key'].dataType.simpleString()}, n_shingles bigint, registers binary"
    sketches = written(map_batches(texts, schema, _sketch_texts, rule), "sketches")
    sketches = sketches.withColumn("digest", col("key.digest"))
    nodes = written(
        sketches.filter(col("n_shingles") > 0)
        .groupBy("digest", "n_shingles", "registers")
        .agg(F.min("key.doc_id").alias("doc_id"), F.count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id()),
        "nodes",
    )
    roots = connected_components(_find_verified_edges(texts, nodes, rule))
    roots = roots.union(roots.select("root", "root").distinct())
    members = join_dimension(nodes, roots, "node").filter(
        isnotnull("root") | (col("copies") > 1)
    )
    members = written(
        members.select("doc_id", "digest", coalesce("root", "node").alias("root")),
        "class-members",
    )
    min_ids = members.groupBy("root").agg(F.min("doc_id").alias("smallest"))
    digest_components = written(
        join_dimension(members, min_ids, "root").select("digest", "smallest"), "classes"
    )
    component = coalesce("smallest", "key.doc_id")
    return join_dimension(sketches, digest_components, "digest").select(
        "key",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("key.doc_id")).alias("kept"),
    )


def _find_verified_edges(
    texts: DataFrame, nodes: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return a subset of the matching node pairs, verified exactly, that yields the same connected components."""

    def compute_shingles(members: DataFrame) -> DataFrame:
        keys = nodes.select("node", struct("doc_id", "digest").alias("key")).join(
            members, "node", "left_semi"
        )
        matched = join_dimension(
            texts, written(keys, "wanted-texts"), "key", "inner"
        ).dropDuplicates(["node"])
        return map_batches(
            matched.select("node", "text"),
            "node bigint, shingles array<bigint>",
            _shingle_texts,
            rule,
        )

    members = written(_find_candidate_buckets(nodes, rule), "buckets")
    is_skewed = col("members") > rule.tile_size
    band = shiftright("bucket", BUCKET_BITS).alias("band")
    node = col("node")
    cells = members.filter(~is_skewed).select(
        col("bucket").alias("cell"), band, node, lit(0).alias("side")
    )
    hub_edges = members.select(node, node.alias("hub")).limit(0)
    if not members.filter(is_skewed).isEmpty():
        clusters = written(_cluster_skewed_buckets(members.filter(is_skewed)), "crowds")
        shingles = written(compute_shingles(clusters), "crowd-shingles")
        clusters = written(
            _with_overlap_stats(clusters, shingles, rule), "assessed-crowds"
        )
        hub_edges = connected_components(clusters.filter("linked").select(node, "hub"))
        meetings = written(
            _build_group_pairs(
                written(_assign_groups(clusters, hub_edges, rule), "parties"), rule
            ),
            "meetings",
        )
        cells = cells.unionByName(
            _tiles(_prefilter_group_pairs(meetings, shingles, rule), rule)
        )

    with_sketches = cells.join(nodes.select("node", "n_shingles", "registers"), "node")
    candidates = written(
        map_batches(
            _partition_by_cell(with_sketches),
            "cell bigint, node bigint",
            _screen_candidates,
            rule,
        ),
        "plausible",
    )
    with_shingles = candidates.join(compute_shingles(candidates).hint("merge"), "node")
    return map_batches(
        _partition_by_cell(with_shingles),
        "node bigint, other bigint",
        _verify_candidates,
        rule,
    ).union(hub_edges)


def _partition_by_cell(df: DataFrame) -> DataFrame:
    return df.repartition("cell").sortWithinPartitions("cell")


def _find_candidate_buckets(nodes: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return the nodes of each bucket with multiple members, keeping only the first bucket per distinct member set."""

    def hash_band(band: int) -> Column:
        width = rule.band_registers * REGISTER.itemsize
        band_hash = xxhash64(substring("registers", band * width + 1, width))
        return shiftrightunsigned(band_hash, 64 - BUCKET_BITS) + (band << BUCKET_BITS)

    node_buckets = nodes.select(
        "node", explode(array(*map(hash_band, range(rule.bands)))).alias("bucket")
    )
    shared_buckets = (
        node_buckets.groupBy("bucket")
        .agg(F.count("*").alias("members"), bit_xor(xxhash64("node")).alias("roster"))
        .filter(col("members") > 1)
        .groupBy("members", "roster")
        .agg(F.min("bucket").alias("bucket"))
    )
    return join_dimension(
        node_buckets,
        written(shared_buckets.drop("roster"), "shared-buckets"),
        "bucket",
        "inner",
    )


def _cluster_skewed_buckets(skewed: DataFrame) -> DataFrame:
    """Return the distinct ``(hub, node)`` pairs of skewed buckets, where the hub is a bucket's highest-weight member.

    A node's weight is the total size of its skewed buckets. The original of many near-duplicates therefore
    tends to be the hub of their buckets in every band, which merges those buckets into one cluster.
    """
    weights = skewed.groupBy("node").agg(
        F.sum("members").alias("weight"), collect_list("bucket").alias("buckets")
    )
    by_bucket = weights.withColumn("bucket", explode("buckets")).groupBy("bucket")
    hubs = by_bucket.agg(F.max(struct("weight", "node"))["node"].alias("hub"))
    return (
        join_dimension(skewed, written(hubs, "hubs"), "bucket")
        .select("hub", "node")
        .distinct()
    )


def _with_overlap_stats(
    clusters: DataFrame, shingles: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Add each member's ``size``, ``shareable`` (count of non-unique shingles) and ``linked`` (matches its hub).

    Members with too many unique shingles to match anything are dropped. This eliminates clusters caused
    by boilerplate shared across many otherwise different texts.
    """
    by_shingle = shingles.select("node", explode("shingles").alias("shingle")).groupBy(
        "shingle"
    )
    unique = by_shingle.agg(
        F.min("node").alias("node"), F.count("*").alias("holders")
    ).filter(col("holders") == 1)
    unique = unique.groupBy("node").agg(F.count("*").alias("private"))
    hubs = shingles.toDF("hub", "hub_shingles").join(
        clusters.select("hub").distinct(), "hub", "left_semi"
    )
    shingle_cols = (
        array_intersect("shingles", "hub_shingles"),
        "shingles",
        "hub_shingles",
    )
    overlap, size, hub_size = (F.size(column).cast("bigint") for column in shingle_cols)
    max_overlap = size - coalesce("private", lit(0))
    candidates = shingles.join(unique, "node", "left").filter(
        rule.links(max_overlap, size, max_overlap)
    )
    matches_hub = rule.links(overlap, size, hub_size)
    return join_dimension(
        clusters.join(candidates, "node"), hubs, "hub", "inner"
    ).select(
        "hub",
        "node",
        size.alias("size"),
        max_overlap.alias("shareable"),
        matches_hub.alias("linked"),
    )


def _assign_groups(
    clusters: DataFrame, roots: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Add a group id, ``party``. Members with the same root are already connected and need not be compared.

    Groups of at most ``tile_size`` members are merged into ``POOLED_GROUP``, whose members must still be compared.
    """
    members = join_dimension(clusters, roots, "node").withColumn(
        "root", coalesce("root", "node")
    )
    large_groups = (
        members.groupBy("hub", "root").count().filter(col("count") > rule.tile_size)
    )
    group_ids = written(
        large_groups.select("hub", "root", col("root").alias("party")), "large-parties"
    )
    return (
        join_dimension(members, group_ids, ["hub", "root"])
        .fillna({"party": POOLED_GROUP})
        .drop("root", "linked")
    )


def _can_meet_threshold(max_overlap: Column, rule: SimilarityConfig) -> Column:
    """Check whether ``max_overlap`` allows a text with ``size`` shingles to match one with at least ``smallest``."""
    return rule.links(max_overlap, col("size"), greatest("smallest", max_overlap))


def _build_group_pairs(members: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Pair each ``node`` with every group in its cluster that could contain a match; ``meeting`` is the group pair.

    ``side`` is -1 or 1 for the two groups, and 0 when the pooled group is paired with itself.
    """
    group = col("party")
    other_group = col("other_party")
    groups = members.groupBy("hub", group.alias("other_party")).agg(
        F.min("size").alias("smallest")
    )
    pair = struct(
        "hub",
        least(group, other_group).alias("first"),
        greatest(group, other_group).alias("second"),
    )
    side = signum(group - other_group).cast("int")
    return (
        join_dimension(members, groups, "hub", "inner")
        .filter(
            ((group != other_group) | (group == POOLED_GROUP))
            & _can_meet_threshold(col("shareable"), rule)
        )
        .select(pair.alias("meeting"), "node", side.alias("side"), "size", "smallest")
    )


def _tile_counts(
    meetings: DataFrame, rule: SimilarityConfig, at_least: int
) -> DataFrame:
    """Return the tile count per side for group pairs with ``at_least`` or more tiles on both sides."""
    counts = meetings.groupBy("meeting").agg(
        ceil(count_if(col("side") <= 0) / rule.tile_size).alias("first_tiles"),
        ceil(count_if(col("side") >= 0) / rule.tile_size).alias("second_tiles"),
    )
    return written(
        counts.filter(least("first_tiles", "second_tiles") >= at_least), "tile-counts"
    )


def _prefilter_group_pairs(
    meetings: DataFrame, shingles: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Drop members of large group pairs that share too few shingles even with the union of the other side.

    This separates the near-duplicates of two similar originals without any pairwise comparison.
    """
    large_pairs = _tile_counts(meetings, rule, at_least=PREFILTER_MIN_TILES).select(
        "meeting"
    )
    if large_pairs.isEmpty():
        return meetings
    members = join_dimension(meetings, large_pairs, "meeting", "left_semi").join(
        shingles.hint("merge"), "node"
    )
    exploded = members.select(*meetings.columns, explode("shingles").alias("shingle"))
    on_both_sides = (F.count("*") > 1) & (F.min("side") == -F.max("side"))
    common = (
        exploded.groupBy("meeting", "shingle")
        .agg(on_both_sides.alias("common"))
        .filter("common")
        .drop("common")
    )
    shared = join_dimension(
        exploded,
        written(common, "common-shingles"),
        ["meeting", "shingle"],
        "left_semi",
    )
    candidates = (
        shared.groupBy(*meetings.columns)
        .count()
        .filter(_can_meet_threshold(col("count"), rule))
        .drop("count")
    )
    return written(
        join_dimension(meetings, large_pairs, "meeting", "left_anti").unionByName(
            candidates
        ),
        "sifted-meetings",
    )


def _tiles(meetings: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Hash both sides of each group pair into tiles and assign a ``cell`` to every pair of opposite tiles."""
    side, tile, other_tile, n_first, n_second = map(
        col, ("side", "tile", "facing", "first_tiles", "second_tiles")
    )

    def select_by_side(if_first: Column, if_second: Column) -> Column:
        return when(side <= 0, if_first).otherwise(if_second)

    cell = xxhash64(
        "meeting", select_by_side(tile, other_tile), select_by_side(other_tile, tile)
    )
    return (
        join_dimension(
            meetings, _tile_counts(meetings, rule, at_least=1), "meeting", "inner"
        )
        .withColumn("tile", pmod(xxhash64("node"), select_by_side(n_first, n_second)))
        .withColumn(
            "facing", explode(sequence(lit(0), select_by_side(n_second, n_first) - 1))
        )
        .withColumn(
            "side",
            when(side == 0, signum(tile - other_tile).cast("int")).otherwise(side),
        )
        .select(cell.alias("cell"), lit(ANY_BAND).alias("band"), "node", "side")
    )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated, and the count per text."""
    words = TokenizedTexts.of(texts)
    # Zero-pad each text so that one shorter than a shingle still yields a single shingle.
    padded = np.zeros(len(words.starts) + width * len(texts), np.uint64)
    padded[np.arange(len(words.starts)) + width * parent_indices(words.per_text)] = (
        words.hashes()
    )
    shingles = hash_ngrams(padded, width)
    sets = []
    starts = offsets(words.per_text + width)
    for start, count in zip(starts.tolist(), words.per_text.tolist()):
        sorted_hashes = np.sort(
            shingles[start : start + max(count - width + 1, min(count, 1))]
        )
        sets.append(sorted_hashes[run_bounds(sorted_hashes)[:-1]])
    return np.concatenate(sets), np.array([len(values) for values in sets])


def _sketch_texts(
    batches: Iterable[pa.RecordBatch], rule: SimilarityConfig
) -> Iterator[list]:
    for batch in split_batches(batches):
        shingles, sizes = shingle_sets(batch["text"], rule.shingle_words)
        registers = sketch(shingles, sizes, rule.bands * rule.band_registers)
        yield [
            batch["key"],
            sizes,
            binary_array(registers, np.arange(len(batch) + 1) * registers[0].nbytes),
        ]


def _shingle_texts(
    batches: Iterable[pa.RecordBatch], rule: SimilarityConfig
) -> Iterator[list]:
    for batch in split_batches(batches):
        shingles, sizes = shingle_sets(batch["text"], rule.shingle_words)
        yield [
            batch["node"],
            pa.ListArray.from_arrays(offsets(sizes), shingles.view(np.int64)),
        ]


def _iter_cell_pairs(bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of all pairs within each cell, in batches of roughly ``PAIR_BATCH_SIZE`` pairs."""
    pairs_per_row = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(bounds[-1]) - 1
    for start, end in pairwise(
        run_bounds(offsets(pairs_per_row)[:-1] // PAIR_BATCH_SIZE)
    ):
        left = start + parent_indices(pairs_per_row[start:end])
        yield left, left + 1 + positions_in_group(pairs_per_row[start:end])


def _screen_candidates(
    batches: Iterable[pa.RecordBatch], rule: SimilarityConfig
) -> Iterator[list]:
    """Yield the members of each cell whose sketch indicates a possible match with another member."""
    for table, bounds in align_batches_to_groups(batches, "cell"):
        cell, band, node, side, size = map(
            np.array, table.select(["cell", "band", "node", "side", "n_shingles"])
        )
        registers = (
            flat_bytes(table["registers"].combine_chunks())[0]
            .view(REGISTER)
            .reshape(len(table), -1)
        )
        band_hashes = np.zeros((len(table), rule.bands), np.uint64)
        for offset in range(rule.band_registers):
            band_hashes = (
                mix64(band_hashes) + registers[:, offset :: rule.band_registers]
            )
        is_candidate = np.zeros(len(table), bool)
        for left, right in _iter_cell_pairs(bounds):
            mask = (side[left] == -side[right]) & ~(
                is_candidate[left] & is_candidate[right]
            )
            left, right = left[mask], right[mask]
            # Regular buckets evaluate a pair only in its first matching band.
            band_matches = band_hashes[left] == band_hashes[right]
            mask = np.where(
                band[left] == ANY_BAND,
                band_matches.any(axis=1),
                band_matches.argmax(axis=1) == band[left],
            )
            left, right = left[mask], right[mask]
            estimate = JointEstimate(
                registers[left], registers[right], size[left], size[right]
            )
            passed = estimate.may_reach(rule.percent / 100, rule.miss_probability)
            is_candidate[left[passed]] = is_candidate[right[passed]] = True
        yield [cell[is_candidate], node[is_candidate]]


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes from the incidence matrix of shingles that occur at least twice."""
    order = np.argsort(shingles, kind="stable")
    counts = np.diff(run_bounds(shingles[order]))
    row = parent_indices(sizes)[order][np.repeat(counts > 1, counts)]
    column = parent_indices(counts[counts > 1])
    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
    width = MAX_MATRIX_CELLS // len(sizes)
    for start, end in pairwise(run_bounds(column // width)):
        incidence = np.zeros(
            (len(sizes), column[end - 1] - column[start] + 1), np.float32
        )
        incidence[row[start:end], column[start:end] - column[start]] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], rule: SimilarityConfig
) -> Iterator[list]:
    """Compare shingle sets exactly and yield an edge from each non-root node to its in-cell component's minimum."""
    for table, bounds in align_batches_to_groups(batches, "cell"):
        node = table["node"].to_numpy()
        sets = table["shingles"].combine_chunks()
        shingles = sets.values.to_numpy()
        set_offsets = sets.offsets.to_numpy().astype(np.int64)
        roots = node.copy()
        for start, end in pairwise(bounds):
            sizes = np.diff(set_offsets[start : end + 1])
            adjacency = rule.links(
                _intersection_sizes(
                    shingles[set_offsets[start] : set_offsets[end]], sizes
                ),
                sizes[:, None],
                sizes,
            )
            labels = roots[start:end]
            while (
                (new_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
                < labels
            ).any():
                np.minimum(labels, new_labels, out=labels)
        yield [node[roots != node], roots[roots != node]]
