"""Test round trips through WARC files and their index."""

import base64
import gzip
import hashlib
import json
from datetime import datetime, timezone

import pytest
from pyspark.sql.functions import col, spark_partition_id

from nearstock.llm.capture_index import url_key
from nearstock.llm.queries import archived_pages
from nearstock.llm.shared_files import GzipMemberReader, write_members
from nearstock.llm.warc import fetch_records, write_archive
from tests.compare import assert_rows_equal
from tests.llm.texts import generate_text, read_sample_table, table

NOON = datetime(2024, 5, 6, 12, tzinfo=timezone.utc)
SCHEMA = "page_id bigint, url string, html string"
# The HTML of page 6 and the URL of page 7 deliberately mimic WARC record syntax.
PAGES = [
    (1, "http://www.example.org/a", "<p>same</p>"),
    (3, "https://example.com/c?x=1", "<p>same</p>"),
    (2, "http://example.org/a#top", "<p>same</p>"),
    (4, None, None),
    (5, "", ""),
    (6, "http://example.org/inner", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (7, "http://example.org/é 😀\r\nWARC-Type: x ", "é😀\x00"),
    (8, "http://example.org/long", generate_text(200_000, 8)),
    (None, "http://example.org/nameless", "<p>same</p>"),
    (9, "http://example.org/twice", "twice"),
    (9, "http://example.org/twice", "twice"),
    *((100 + i, "http://busy.example.net/", f"visit {i}") for i in range(60)),
    *((200 + i, f"http://site{i % 7}.example.net/{i}", f"page {i}") for i in range(60)),
]
REVISITS = {1: 3, 2: 3, None: 3, 4: 5}


def compute_payload_digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archives") / "with space"
    pages_df = table(spark, SCHEMA, PAGES, digest="clash", payload="clash")
    write_archive(
        pages_df, str(archive_dir), NOON, file_bytes=10_000, lines_per_block=8
    )
    return archive_dir


def test_round_trip_preserves_all_pages(spark, archive):
    records_df = fetch_records(table(spark, SCHEMA, PAGES, key="clash"), str(archive))
    expected = [
        (
            page_id,
            url,
            "revisit" if page_id in REVISITS else "response",
            REVISITS.get(page_id),
            compute_payload_digest(html),
            (html or "").encode(),
        )
        for page_id, url, html in PAGES
    ]
    assert_rows_equal(records_df.drop("record_id", "captured_at"), expected)


def test_lookup_returns_all_captures_of_requested_urls_only(spark, archive):
    urls = [
        ("HTTPS://EXAMPLE.ORG:443/a",),
        ("busy.example.net",),
        ("http://absent.example.net/",),
        ("http://zz.zz/",),
    ]
    records_df = fetch_records(table(spark, "url string", urls), str(archive)).select(
        "page_id", "captured_at"
    )
    assert_rows_equal(
        records_df,
        [(page_id, "2024-05-06T12:00:00Z") for page_id in (1, 2, *range(100, 160))],
    )


def test_read_parallelism_scales_with_record_bytes_not_locator_bytes(spark, archive):
    stored_bytes = sum(file.stat().st_size for file in archive.glob("*.warc.gz"))
    records_df = fetch_records(
        table(spark, SCHEMA, PAGES), str(archive), task_bytes=stored_bytes // 100
    )
    partition_counts = records_df.groupBy(spark_partition_id()).count().collect()
    assert sum(row_count for _, row_count in partition_counts) == len(PAGES)
    assert (
        len(partition_counts) >= 8
        and max(partition_id for partition_id, _ in partition_counts) >= 50
    )


def test_files_can_be_read_sequentially_without_index(archive):
    records = []
    for file in archive.glob("*.warc.gz"):
        with gzip.open(file) as stream:
            while line := stream.readline():
                assert line == b"WARC/1.1\r\n"
                headers = dict(
                    line.decode().rstrip().split(": ", 1)
                    for line in iter(stream.readline, b"\r\n")
                )
                assert stream.read(int(headers["Content-Length"])).startswith(
                    b"HTTP/1.1 200"
                )
                assert stream.read(4) == b"\r\n\r\n"
                records.append(headers)
    assert len(records) == len(PAGES)
    responses = {
        headers["WARC-Record-ID"]: headers
        for headers in records
        if headers["WARC-Type"] == "response"
    }
    for headers in (
        headers for headers in records if headers["WARC-Type"] == "revisit"
    ):
        assert (
            responses[headers["WARC-Refers-To"]]["WARC-Payload-Digest"]
            == headers["WARC-Payload-Digest"]
        )


def test_block_index_is_sparse_and_sorted(archive):
    (index_file,) = (archive / "index").glob("*.idx.gz")
    block_index = json.loads(gzip.decompress(index_file.read_bytes()))
    keys = []
    for first_key, last_key, file, offset, length in block_index:
        block = gzip.decompress(
            (archive / "index" / file).read_bytes()[offset : offset + length]
        )
        block_keys = [line.split(b" ")[0].decode() for line in block.splitlines()]
        assert (block_keys[0], block_keys[-1]) == (first_key, last_key)
        keys += block_keys
    assert keys == sorted(keys) and len(keys) == len(PAGES) > 4 * len(block_index)


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    pages_df = table(spark, SCHEMA, PAGES[:5])
    write_archive(pages_df, str(tmp_path / "new"), NOON, revisit_from_bytes=11)
    records_df = fetch_records(pages_df, str(tmp_path / "new")).select(
        "page_id", "refers_to"
    )
    assert_rows_equal(records_df, [(1, 3), (2, 3), (3, None), (4, None), (5, None)])


def test_empty_input_writes_empty_archive_that_cannot_be_overwritten(spark, tmp_path):
    write_archive(table(spark, SCHEMA, []), str(tmp_path / "new"), NOON)
    assert (
        fetch_records(table(spark, SCHEMA, PAGES[:2]), str(tmp_path / "new")).count()
        == 0
    )
    with pytest.raises(FileExistsError):
        write_archive(table(spark, SCHEMA, []), str(tmp_path / "new"), NOON)


def test_write_members_is_idempotent_on_task_retry(tmp_path):
    contents = [(b"one", 1), (b"two", 2)]
    first, second = (
        list(write_members(str(tmp_path), ".gz", contents, 1000)) for _ in range(2)
    )
    assert first == second and len(list(tmp_path.iterdir())) == 1
    with GzipMemberReader(str(tmp_path)) as reader:
        assert [
            (reader.read(member), metadata) for member, metadata in first[0]
        ] == contents


def test_url_key_reverses_host_and_canonicalizes_url(spark):
    expected_keys = {
        "http://www.Example.org/a?y=1&x=2#top": "org,example)/a?x=2&y=1",
        "https://me@a.b.example.org:8080": "org,example,b,a:8080)/",
        "example.org:80/a b": "org,example)/a%20b",
        None: ")/",
    }
    urls_df = table(spark, "url string", [(url,) for url in expected_keys])
    assert_rows_equal(urls_df.select("url", url_key(col("url"))), expected_keys.items())


def test_query_returns_payload_size_and_digest_for_every_page(spark, sample):
    pages = read_sample_table(sample, "pages")
    expected = [
        (
            page["page_id"],
            len((page["html"] or "").encode()),
            compute_payload_digest(page["html"]),
        )
        for page in pages
    ]
    assert_rows_equal(
        archived_pages(spark, sample).select(
            "page_id", "payload_bytes", "payload_digest"
        ),
        expected,
    )
