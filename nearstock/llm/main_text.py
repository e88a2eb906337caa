"""Extract the main text of web pages by removing boilerplate repeated across their host.

Each page is tokenised into the words of its blocks, delimited by marker tokens for each block's DOM path.
A host's token streams are concatenated, a suffix array finds the n-grams that occur on several distinct
pages, and blocks covered by those n-grams are boilerplate. The page threshold depends on the markup: most
of the host's pages inside an article, and a few elsewhere. Blocks marked as menus or ads are always removed.

Large hosts are split into shards, each with its own suffix array. Counts are summed across shards before
blocks are classified, so every page uses host-wide counts. A first pass selects the n-grams that can affect
the result: all of them if the host has any unmarked text, otherwise only those that are frequent in some shard.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from nearstock.llm.arrays import (
    GOLDEN_RATIO_64,
    TokenizedTexts,
    mix64,
    offsets,
    parent_indices,
    positions_in_group,
    hash_ngrams,
    text_slices,
    align_batches_to_groups,
)
from nearstock.llm.capture_index import extract_host
from nearstock.llm.frames import map_batches, text_or_empty
from nearstock.llm.html_blocks import CHROME, CONTENT, UNMARKED, BlockReader
from nearstock.llm.suffix_array import count_pages_per_ngram, within_one_page
from nearstock.operators.joins import join_dimension
from nearstock.session import written

BLOCKS_TYPE = (
    "array<struct<text: string, zone: tinyint, path: bigint, is_link: boolean>>"
)
REQUEST_SCHEMA = "host string, shard bigint, kind tinyint, key bigint"
NGRAM_COUNT_SCHEMA = (
    "host string, shard bigint, run bigint, pages bigint, distinct_pages bigint"
)
# Pad each block with two markers per side, so even a short block repeated at the same DOM path forms a matching n-gram.
NUM_MARKER_TOKENS = 2
# Count request types: a page (identified by fingerprint), a single n-gram, or all n-grams.
PAGE, RUN, EVERY_RUN = 0, 1, 2


@dataclass(frozen=True)
class BoilerplateConfig:
    """A block is removed if frequent n-grams of ``run_tokens`` tokens cover at least ``covered_share`` of its words.

    An n-gram is frequent if it occurs on ``least_pages`` distinct pages, regardless of host size, or, inside an article,
    on ``content_share`` of the host's pages. ``shard_pages`` and ``shard_bytes`` limit the HTML a task holds at a time.
    """

    run_tokens: int = 6
    covered_share: float = 0.8
    least_pages: int = 3
    content_share: float = 0.8
    shard_pages: int = 1000
    shard_bytes: int = 32 << 20


def extract_main_text(
    pages: DataFrame, rule: BoilerplateConfig = BoilerplateConfig()
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the main ``text`` of its full ``html``, one block per line.

    Null HTML, or a page containing only chrome (menus, ads, etc.), yields empty text. Pages without a URL are
    grouped as one host. Pages with the same words outside their chrome count as one distinct page. Near-duplicates
    that differ in their boilerplate also keep their text: a block is removed only if it occurs on more than twice
    as many pages as the page's rarest block. Other columns are ignored.
    """
    pages_with_host = pages.select(
        "page_id",
        "url",
        text_or_empty("html").alias("html"),
        extract_host(col("url")).alias("host"),
    )
    shards_needed = greatest(
        count("*") / rule.shard_pages, F.sum(octet_length("html")) / rule.shard_bytes
    )
    hosts = written(
        pages_with_host.groupBy("host").agg(
            count("*").alias("host_pages"), ceil(shards_needed).alias("shards")
        ),
        "hosts",
    )
    # Include the HTML in the hash to spread captures of one URL across shards even if they have no unique ids.
    shard_key = xxhash64(
        "host", pmod(xxhash64("page_id", "url", "html"), col("shards"))
    )
    sharded = join_dimension(pages_with_host, hosts, "host").withColumn(
        "shard", shard_key
    )

    passthrough = sharded.drop("html")
    parsed = map_batches(
        sharded,
        f"{passthrough.schema.toNullable().toDDL()}, blocks {BLOCKS_TYPE}",
        _parse_pages,
    )
    # All three passes reuse this shuffle.
    by_shard = parsed.repartition("shard")
    raw_requests = map_batches(
        by_shard.sortWithinPartitions("shard"), REQUEST_SCHEMA, _build_requests, rule
    )
    all_shards = transform(
        sequence(lit(0), col("shards") - 1),
        lambda shard_idx: xxhash64("host", shard_idx),
    )
    # If a page is duplicated across shards, only the first shard counts it as distinct.
    target_shards = when(col("kind") == PAGE, array("first")).otherwise(all_shards)
    unique_requests = raw_requests.groupBy("host", "kind", "key").agg(
        F.min("shard").alias("first")
    )
    requests = join_dimension(unique_requests, hosts, "host").select(
        explode(target_shards).alias("shard"), "kind", "key"
    )

    def count_shard_ngrams(shard_pages: pa.Table, shard_requests: pa.Table) -> pa.Table:
        return _count_ngrams(shard_pages, shard_requests, rule)

    shard_counts = (
        by_shard.groupBy("shard")
        .cogroup(requests.groupBy("shard"))
        .applyInArrow(count_shard_ngrams, NGRAM_COUNT_SCHEMA)
    )
    host_totals = (
        F.sum(name).over(Window.partitionBy("run", "host")).alias(name)
        for name in ("pages", "distinct_pages")
    )
    frequent_ngrams = shard_counts.select("shard", "run", *host_totals).where(
        col("pages") >= rule.least_pages
    )

    def extract_text(shard_pages: pa.Table, ngrams: pa.Table) -> pa.Table:
        return _extract_shard_text(shard_pages, ngrams, rule)

    schema = pages_with_host.select(
        "page_id", "url", col("html").alias("text")
    ).schema.toNullable()
    return (
        by_shard.groupBy("shard")
        .cogroup(frequent_ngrams.groupBy("shard"))
        .applyInArrow(extract_text, schema)
    )


class TokenStream(NamedTuple):
    """Concatenated ``tokens`` of several pages, each token's ``page`` index, and each word's position and block."""

    tokens: np.ndarray
    page: np.ndarray
    word_positions: np.ndarray
    word_blocks: np.ndarray

    @classmethod
    def of(cls, pages: pa.ListArray) -> TokenStream:
        blocks = pages.flatten()
        words = TokenizedTexts.of(blocks.field("text"))
        block_sizes = words.per_text + 2 * NUM_MARKER_TOKENS
        block_idx = parent_indices(words.per_text)
        tokens = np.repeat(
            blocks.field("path").to_numpy().astype(np.uint64), block_sizes
        )
        positions = (
            np.arange(len(block_idx))
            + 2 * NUM_MARKER_TOKENS * block_idx
            + NUM_MARKER_TOKENS
        )
        tokens[positions] = words.hashes()
        return cls(
            tokens,
            np.repeat(parent_indices(pages.value_lengths().to_numpy()), block_sizes),
            positions,
            block_idx,
        )


def _parse_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
    reader = BlockReader()
    for batch in batches:
        for row_slice in text_slices(batch["html"]):
            blocks = [
                list(reader.blocks(html))
                for html in batch["html"][row_slice].to_pylist()
            ]
            yield [*batch[row_slice].drop_columns("html").columns, blocks]


def _get_block_zones(pages: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the zone and page index of each block."""
    blocks = pages.flatten()
    page_idx = parent_indices(pages.value_lengths().to_numpy())
    zone, is_link = (
        blocks.field(name).to_numpy(zero_copy_only=False)
        for name in ("zone", "is_link")
    )
    # Treat an unmarked block as chrome if it is a link or its page has an explicit content zone.
    return (
        np.where(
            (zone == UNMARKED)
            & (is_link | np.isin(page_idx, page_idx[zone == CONTENT])),
            CHROME,
            zone,
        ),
        page_idx,
    )


def _fingerprint_pages(pages: pa.ListArray, stream: TokenStream) -> np.ndarray:
    """Hash each page's non-chrome words, or all its words if the page contains only chrome."""
    zone, page_idx = _get_block_zones(pages)
    include_mask = (zone != CHROME) | ~np.isin(page_idx, page_idx[zone != CHROME])
    positions = stream.word_positions[include_mask[stream.word_blocks]]
    word_idx = positions_in_group(np.bincount(stream.page[positions])).astype(np.uint64)
    hashes = np.zeros(len(pages), np.uint64)
    np.add.at(
        hashes,
        stream.page[positions],
        mix64(stream.tokens[positions] + word_idx * GOLDEN_RATIO_64),
    )
    return hashes.view(np.int64)


def _build_requests(
    batches: Iterable[pa.RecordBatch], rule: BoilerplateConfig
) -> Iterator[list]:
    """Yield each shard's distinct page fingerprints and the n-grams to count across its host."""
    for table, bounds in align_batches_to_groups(batches, "shard"):
        for start, end in pairwise(bounds):
            pages = table["blocks"][start:end].combine_chunks()
            stream = TokenStream.of(pages)
            # An article block is removed at content_share, unless its page's rarest block has at least half its count.
            # So n-grams below half that share can be pruned, and any that reach it host-wide must reach it in some shard.
            min_pages = int(len(pages) * rule.content_share / 2)
            if min_pages <= 1 or UNMARKED in _get_block_zones(pages)[0]:
                kind, ngrams = EVERY_RUN, np.zeros(1, np.int64)
            else:
                starts, counts = count_pages_per_ngram(
                    stream.tokens, stream.page, rule.run_tokens
                )
                kind = RUN
                ngrams = hash_ngrams(stream.tokens, rule.run_tokens)[
                    starts[counts >= min_pages]
                ].view(np.int64)
            fingerprints = np.unique(_fingerprint_pages(pages, stream))
            kinds = np.repeat(np.int8([PAGE, kind]), [len(fingerprints), len(ngrams)])
            shard_columns = (
                pa.repeat(table[name][start], len(kinds)) for name in ("host", "shard")
            )
            yield [*shard_columns, kinds, np.append(fingerprints, ngrams)]


def _count_ngrams(
    shard: pa.Table, requests: pa.Table, rule: BoilerplateConfig
) -> pa.Table:
    """Count the shard's pages that contain each requested n-gram, both with and without duplicate pages."""
    pages = shard["blocks"].combine_chunks()
    stream = TokenStream.of(pages)
    kind = requests["kind"].to_numpy()
    key = requests["key"].to_numpy()
    fingerprints = pd.Index(_fingerprint_pages(pages, stream))
    is_canonical = fingerprints.isin(key[kind == PAGE]) & ~fingerprints.duplicated()
    starts, counts, distinct_counts = count_pages_per_ngram(
        stream.tokens, stream.page, rule.run_tokens, is_canonical
    )
    ngrams = hash_ngrams(stream.tokens, rule.run_tokens)[starts].view(np.int64)
    keep_mask = pd.Index(ngrams).isin(key[kind == RUN]) | (EVERY_RUN in kind)
    # Counts for a single-shard host are already final, so filter them early.
    if shard["shards"][:1].to_pylist() == [1]:
        keep_mask &= counts >= rule.least_pages
    shard_columns = {
        name: shard[name].take(np.zeros(keep_mask.sum(), np.int64))
        for name in ("host", "shard")
    }
    return pa.table(
        {
            **shard_columns,
            "run": ngrams[keep_mask],
            "pages": counts[keep_mask],
            "distinct_pages": distinct_counts[keep_mask],
        }
    )


def _pages_per_block(
    stream: TokenStream, ngrams: pa.Table, count_col: str, rule: BoilerplateConfig
) -> np.ndarray:
    """Return, per block, the largest N such that n-grams with ``count_col`` >= N cover ``covered_share`` of its words."""
    ngrams = ngrams.filter(pc.greater_equal(ngrams[count_col], rule.least_pages))
    ngram_idx = pd.Index(ngrams["run"].to_numpy()).get_indexer(
        hash_ngrams(stream.tokens, rule.run_tokens).view(np.int64)
    )
    is_within_page = within_one_page(stream.page, rule.run_tokens)[: len(ngram_idx)]
    ngram_counts = (
        np.append(ngrams[count_col].to_numpy(), 1)[ngram_idx] * is_within_page
    )
    max_counts = np.ones(len(stream.tokens), np.int64)
    for shift in range(rule.run_tokens):
        np.maximum(
            max_counts[shift : shift + len(ngram_idx)],
            ngram_counts,
            out=max_counts[shift : shift + len(ngram_idx)],
        )
    radix = max_counts.max(initial=0) + 1
    block_sizes = np.bincount(stream.word_blocks)
    sorted_counts = (
        np.sort(stream.word_blocks * radix + max_counts[stream.word_positions]) % radix
    )
    return sorted_counts[
        offsets(block_sizes)[1:]
        - np.ceil(block_sizes * rule.covered_share).astype(np.int64)
    ]


def _extract_shard_text(
    shard: pa.Table, ngrams: pa.Table, rule: BoilerplateConfig
) -> pa.Table:
    pages = shard["blocks"].combine_chunks()
    blocks, stream, (zone, page_idx) = (
        pages.flatten(),
        TokenStream.of(pages),
        _get_block_zones(pages),
    )

    block_freq = np.ones(len(zone), np.int64)
    for zone_mask, count_col in (zone == CONTENT, "pages"), (
        zone == UNMARKED,
        "distinct_pages",
    ):
        if zone_mask.any():
            block_freq[zone_mask] = _pages_per_block(stream, ngrams, count_col, rule)[
                zone_mask
            ]
    min_block_freq = shard["host_pages"].to_numpy().copy()
    np.minimum.at(min_block_freq, page_idx[zone != CHROME], block_freq[zone != CHROME])
    threshold = np.where(
        zone == CONTENT,
        rule.content_share * shard["host_pages"].to_numpy()[page_idx],
        0,
    )
    keep_mask = (zone != CHROME) & (
        (block_freq < threshold) | (block_freq <= 2 * min_block_freq[page_idx])
    )

    lines = blocks.field("text").filter(keep_mask)
    text = pc.binary_join(
        pa.ListArray.from_arrays(
            offsets(np.bincount(page_idx[keep_mask], minlength=len(shard))), lines
        ),
        "\n",
    )
    return pa.table({"page_id": shard["page_id"], "url": shard["url"], "text": text})
