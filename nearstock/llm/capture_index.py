"""A two-level index from URLs to captures, modelled on the ZipNum indexes used by web archives.

Lines containing a key and a JSON capture are sorted and stored in compressed *blocks*. A sparse *directory*
holds only each block's first and last key, and is itself stored in compressed pages. Tasks receive only
the list of pages, which has one entry per four million captures at the default sizes. A lookup runs a
binary search over the page list, then a page, then a block, and reads only those byte ranges.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    from_json,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    to_json,
    when,
)

from nearstock.files import join_path
from nearstock.llm.frames import repartition_for_tasks, map_batches
from nearstock.llm.shared_files import GzipMember, GzipMemberReader, write_members
from nearstock.session import written

# Skips an optional scheme and user, then captures the host (without www), port (unless 80 or 443), path and query.
URL_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#:]*)(?::(?:80|443)\b)?(:\d+)?/?([^?#]*)\??([^#]*)"

KEY_RANGE_SCHEMA = (
    "first string, last string, file string, offset bigint, length bigint"
)
BLOCKS_PER_PAGE = 4096
TARGET_FILE_BYTES = 1 << 28


def extract_host(url: Column) -> Column:
    """Extract the lowercase host without a leading ``www``. A null URL gives an empty string."""
    return regexp_extract(lower(coalesce(url, lit(""))), URL_PATTERN, 1)


def url_key(url: Column) -> Column:
    """A key that sorts by site: ``http://www.Example.org/a?y=1&x=2#top`` gives ``org,example)/a?x=2&y=1``.

    A null URL has the key of the empty one.
    """
    normalised_url = regexp_replace(
        lower(coalesce(url, lit(""))), r"[\x00-\x20]", "%20"
    )
    host, port, path, query = (
        regexp_extract(normalised_url, URL_PATTERN, group) for group in range(1, 5)
    )
    sorted_query = when(
        query != "", concat(lit("?"), array_join(sort_array(split(query, "&")), "&"))
    )
    return concat_ws(
        "",
        array_join(reverse(split(host, r"\.")), ","),
        port,
        lit(")/"),
        path,
        sorted_query,
    )


def write_index(
    captures_df: DataFrame, folder: str, lines_per_block: int = 1000
) -> None:
    """Index rows with a ``key`` and a ``capture`` struct. A hot key's captures can span multiple blocks and tasks."""
    lines_df = captures_df.select("key", to_json("capture").alias("capture"))
    # Materialise first: range partitioning samples its input, which would otherwise be computed twice.
    lines_df = (
        written(lines_df, "capture-lines")
        .repartitionByRange("key", "capture")
        .sortWithinPartitions("key", "capture")
    )
    blocks_df = written(
        map_batches(lines_df, KEY_RANGE_SCHEMA, _write_blocks, folder, lines_per_block),
        "index-blocks",
    )
    partitioned_df = blocks_df.repartitionByRange(
        blocks_df.count() // BLOCKS_PER_PAGE + 1, "first", "last"
    )
    pages_df = map_batches(
        partitioned_df.sortWithinPartitions("first", "last"),
        KEY_RANGE_SCHEMA,
        _write_directory,
        folder,
    )
    pages_df.write.parquet(join_path(folder, "pages"))


def search_index(keys_df: DataFrame, folder: str, capture_schema: str) -> DataFrame:
    """Return the ``key`` and ``capture`` of every index line whose key is in the single-column ``keys_df``."""
    pages = sorted(
        map(
            tuple,
            keys_df.sparkSession.read.schema(KEY_RANGE_SCHEMA)
            .parquet(join_path(folder, "pages"))
            .collect(),
        )
    )
    lookup_keys_df = written(keys_df.toDF("key").dropna().distinct(), "wanted-keys")
    lookup_keys_df = lookup_keys_df.repartitionByRange("key").sortWithinPartitions(
        "key"
    )
    block_keys_df = map_batches(
        lookup_keys_df,
        "file string, offset bigint, length bigint, key string",
        _find_blocks,
        folder,
        pages,
    )
    # A hot key spans many blocks, so repartition by block to avoid skew.
    partitioned_df = repartition_for_tasks(
        block_keys_df, len(pages), "file", "offset"
    ).sortWithinPartitions("file", "offset")
    lines_df = map_batches(
        partitioned_df, "key string, capture string", _find_lines, folder
    )
    return lines_df.withColumn("capture", from_json("capture", capture_schema))


def iter_rows(
    batches: Iterable[pa.RecordBatch], chunk_size: int = 256
) -> Iterator[tuple]:
    """Yield rows as tuples, converting ``chunk_size`` rows at a time."""
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch[start : start + chunk_size].columns
                )
            )


def _chunk_rows(rows: Iterator[tuple], chunk_size: int) -> Iterator[list[tuple]]:
    while chunk := list(islice(rows, chunk_size)):
        yield chunk


def _write_ranges(
    folder: str, suffix: str, contents: Iterable[tuple[bytes, tuple[str, str]]]
) -> Iterator[list]:
    for members in write_members(folder, suffix, contents, TARGET_FILE_BYTES):
        yield list(zip(*((*key_range, *member) for member, key_range in members)))


def _write_blocks(
    batches: Iterable[pa.RecordBatch], folder: str, lines_per_block: int
) -> Iterator[list]:
    blocks = (
        (
            "".join(f"{key} {capture}\n" for key, capture in lines).encode(),
            (lines[0][0], lines[-1][0]),
        )
        for lines in _chunk_rows(iter_rows(batches), lines_per_block)
    )
    return _write_ranges(folder, ".cdxj.gz", blocks)


def _write_directory(batches: Iterable[pa.RecordBatch], folder: str) -> Iterator[list]:
    pages = _chunk_rows(iter_rows(batches), BLOCKS_PER_PAGE)
    return _write_ranges(
        folder,
        ".idx.gz",
        ((json.dumps(page).encode(), (page[0][0], page[-1][1])) for page in pages),
    )


def _find_covering_ranges(ranges: Sequence[Sequence], key: str) -> list[GzipMember]:
    """Return the gzip members whose range contains ``key``, from sorted (first, last, file, offset, length) entries."""
    start = bisect_left(ranges, key, key=itemgetter(1))
    end = bisect_right(ranges, key, key=itemgetter(0))
    return [GzipMember(*entry[2:]) for entry in ranges[start:end]]


def _find_blocks(
    batches: Iterable[pa.RecordBatch], folder: str, pages: list[tuple]
) -> Iterator[list]:
    with GzipMemberReader(folder) as reader:
        read_page = lru_cache(2)(lambda page: json.loads(reader.read(page)))
        for batch in batches:
            matches = [
                (*block, key)
                for key in batch["key"].to_pylist()
                for page in _find_covering_ranges(pages, key)
                for block in _find_covering_ranges(read_page(page), key)
            ]
            if matches:
                yield list(zip(*matches))


def _find_lines(batches: Iterable[pa.RecordBatch], folder: str) -> Iterator[list]:
    with GzipMemberReader(folder) as reader:
        for block, lookup_rows in groupby(
            iter_rows(batches), lambda row: GzipMember(*row[:3])
        ):
            lines = [
                line.split(" ", 1)
                for line in reader.read(block).decode().split("\n")[:-1]
            ]
            keys = [key for key, _ in lines]
            matches = [
                line
                for *_, key in lookup_rows
                for line in lines[bisect_left(keys, key) : bisect_right(keys, key)]
            ]
            if matches:
                yield list(zip(*matches))
