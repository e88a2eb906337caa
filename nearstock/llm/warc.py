"""Store web pages as WARC 1.1 archives with a capture index, and fetch them by URL."""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import lru_cache
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    octet_length,
    sha1,
    struct,
    unhex,
    when,
)

from nearstock.files import Files, join_path
from nearstock.llm.capture_index import iter_rows, search_index, url_key, write_index
from nearstock.llm.frames import repartition_for_tasks, map_batches, text_or_empty
from nearstock.llm.shared_files import GzipMember, GzipMemberReader, write_members
from nearstock.operators.joins import join_dimension
from nearstock.session import written

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="

MEMBER_TYPE = "struct<file: string, offset: bigint, length: bigint>"
CAPTURE_TYPE = f"struct<url: string, record: {MEMBER_TYPE}, response: {MEMBER_TYPE}>"
RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, record_id string, "
    "captured_at string, payload_digest string, payload binary"
)
BYTES_PER_READ = 1 << 18
PAYLOAD_CACHE_SIZE = 8


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    revisit_from_bytes: int = 0,
    file_bytes: int = 1 << 30,
    lines_per_block: int = 1000,
) -> None:
    """Write and index a WARC record for each row's ``page_id``, ``url`` and ``html`` in a new, shared ``folder``.

    The payload is the full HTML in UTF-8, or empty if it is null. Identical payloads of at least
    ``revisit_from_bytes`` are deduplicated: the page with the largest id gets the response record and the
    others get revisit records. Null ids sort lowest, and duplicate rows each get a record. Other columns
    are ignored. The index is written last, so an archive without one is incomplete.
    """
    fs = Files(pages.sparkSession)
    if fs.exists(folder):
        raise FileExistsError(folder)
    folder = fs.qualified(folder)
    date = f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"

    payload = text_or_empty("html").cast("binary")
    page = struct(col("page_id").cast("bigint").alias("page_id"), "url").alias("page")
    hashed_pages = pages.select(
        page, payload.alias("payload"), unhex(sha1(payload)).alias("digest")
    )
    originals = (
        hashed_pages.filter(octet_length("payload") >= revisit_from_bytes)
        .groupBy("digest")
        .agg(F.max("page").alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    with_originals = join_dimension(
        hashed_pages, written(originals.drop("copies"), "repeated-payloads"), "digest"
    )
    schema = f"url string, digest binary, is_revisit boolean, is_original boolean, record {MEMBER_TYPE}"
    with_originals = with_originals.select("page", "original", "digest", "payload")
    records = written(
        map_batches(with_originals, schema, _write_records, folder, date, file_bytes),
        "records",
    )

    # Store each revisit's payload location in the index to avoid a second lookup when fetching it.
    responses = (
        records.filter("is_original")
        .groupBy("digest")
        .agg(F.min("record").alias("response"))
    )
    capture = struct(
        "url", "record", when(col("is_revisit"), col("response")).alias("response")
    )
    captures = join_dimension(records, responses, "digest").select(
        url_key(col("url")).alias("key"), capture.alias("capture")
    )
    write_index(captures, join_path(folder, "index"), lines_per_block)


def fetch_records(
    urls: DataFrame, folder: str, task_bytes: int = 32 << 20
) -> DataFrame:
    """Fetch the records whose :func:`url_key` matches that of a ``url`` in ``urls``, once each; see ``RECORD_SCHEMA``.

    A revisit is returned with the payload of its response record, and that record's page id as ``refers_to``.
    ``payload_digest`` is the base32 SHA-1 of the bytes read; the job fails if it differs from the stored digest.
    The number of tasks is chosen so that each reads at most about ``task_bytes`` of the archive.
    """
    folder = Files(urls.sparkSession).qualified(folder)
    captures = search_index(
        urls.select(url_key(col("url"))), join_path(folder, "index"), CAPTURE_TYPE
    ).select("capture.*")
    captures = written(captures, "captures")
    total_bytes = (
        captures.agg(
            F.sum(col("record.length") + coalesce("response.length", lit(0)))
        ).first()[0]
        or 0
    )
    offset_bucket = floor(col("record.offset") / min(BYTES_PER_READ, task_bytes))
    partitioned = repartition_for_tasks(
        captures, total_bytes // task_bytes + 1, "record.file", offset_bucket
    )
    return map_batches(
        partitioned.sortWithinPartitions("record"), RECORD_SCHEMA, _read_records, folder
    )


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _describe(page: dict, digest: bytes, date: str) -> tuple[str, str]:
    """Return a page's target URI and record id. The id is deterministic, so any task can derive it."""
    target_uri = quote(page["url"] or "about:blank", safe=URI_PUNCTUATION)
    name = f"{target_uri} {page['page_id']} {digest.hex()} {date}"
    return target_uri, f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def format_record(
    page: dict, original: dict | None, digest: bytes, payload: bytes, date: str
) -> bytes:
    """Serialise a response record or, if ``original`` is given, a revisit record with only the HTTP headers."""
    target_uri, record_id = _describe(page, digest, date)
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = block.encode() + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": f"sha1:{_base32(digest)}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields["WARC-Refers-To-Target-URI"], fields["WARC-Refers-To"] = _describe(
            original, digest, date
        )
        fields |= {"WARC-Refers-To-Date": date, "WARC-Profile": REVISIT_PROFILE}
        fields["Refers-To-Page-ID"] = original["page_id"]
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC record into its header fields and HTTP body."""
    header, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError(f"Not a WARC record: {version[:40]!r}")
    fields = dict(line.split(": ", 1) for line in lines)
    return fields, rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def _write_records(
    batches: Iterable[pa.RecordBatch], folder: str, date: str, file_bytes: int
) -> Iterator[list]:
    def iter_records() -> Iterator[tuple[bytes, tuple]]:
        for page, original, digest, payload in iter_rows(batches):
            refers_to = None if original == page else original
            metadata = page["url"], digest, refers_to is not None, original == page
            yield format_record(page, refers_to, digest, payload, date), metadata

    for members in write_members(folder, ".warc.gz", iter_records(), file_bytes):
        yield list(zip(*((*metadata, tuple(member)) for member, metadata in members)))


def _read_records(batches: Iterable[pa.RecordBatch], folder: str) -> Iterator[list]:
    def parse_int(text: str | None) -> int | None:
        return None if text is None else int(text)

    rows, buffered_bytes = [], 0
    with GzipMemberReader(folder) as record_reader, GzipMemberReader(
        folder
    ) as response_reader:
        # Cache payloads so that one shared by many pages is not fetched again for each of them.
        read_payload = lru_cache(PAYLOAD_CACHE_SIZE)(
            lambda member: parse_record(response_reader.read(member))[1]
        )
        for url, record, response in iter_rows(batches):
            fields, payload = parse_record(record_reader.read(GzipMember(**record)))
            if response:
                payload = read_payload(GzipMember(**response))
            digest = _base32(hashlib.sha1(payload).digest())
            if fields["WARC-Payload-Digest"] != f"sha1:{digest}":
                raise ValueError(
                    f"The payload of the record at {record} does not match its digest"
                )
            page_id, refers_to = parse_int(fields.get("Page-ID")), parse_int(
                fields.get("Refers-To-Page-ID")
            )
            record_type, record_id, date = (
                fields["WARC-Type"],
                fields["WARC-Record-ID"],
                fields["WARC-Date"],
            )
            rows.append(
                (page_id, url, record_type, refers_to, record_id, date, digest, payload)
            )
            buffered_bytes += len(payload) + 512
            if buffered_bytes > 16 * BYTES_PER_READ:
                yield list(zip(*rows))
                rows, buffered_bytes = [], 0
    if rows:
        yield list(zip(*rows))
