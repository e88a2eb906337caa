"""Binary file I/O on storage shared by all executors, for formats that have no Spark writer."""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple, TypeVar
from urllib.parse import quote, urlsplit

from pyarrow.fs import FileSystem

GZIP_WBITS = 31
Note = TypeVar("Note")


class GzipMember(NamedTuple):
    """The file name and byte range of a gzip member within a folder."""

    file: str
    offset: int
    length: int


def _locate(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(folder, safe="/:@") if urlsplit(folder).scheme else folder
    )


def write_members(
    folder: str, suffix: str, records: Iterable[tuple[bytes, Note]], file_bytes: int
) -> Iterator[list[tuple[GzipMember, Note]]]:
    """Write each record as a separate gzip member, rolling over to a new file at about ``file_bytes``.

    Yields a list of (member, metadata) pairs per completed file. A file is renamed to its content hash
    only when complete, so a task that runs twice never invalidates existing offsets.
    """
    fs, path = _locate(folder)
    records = iter(records)
    record = next(records, None)
    while record:
        fs.create_dir(path)
        temp_path, digest, members = (
            f"{path}/.draft-{uuid.uuid4().hex}",
            hashlib.sha1(),
            [],
        )
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            while record and stream.tell() < file_bytes:
                compressor = zlib.compressobj(wbits=GZIP_WBITS)
                compressed = compressor.compress(record[0]) + compressor.flush()
                members.append((stream.tell(), len(compressed), record[1]))
                stream.write(compressed)
                digest.update(compressed)
                record = next(records, None)
        file_name = digest.hexdigest() + suffix
        fs.move(temp_path, f"{path}/{file_name}")
        yield [
            (GzipMember(file_name, offset, length), metadata)
            for offset, length, metadata in members
        ]


class GzipMemberReader:
    """Read gzip members by byte range. The most recently read file stays open until the ``with`` block exits."""

    def __init__(self, folder: str):
        self._system, self._path = _locate(folder)
        self._name = self._file = None

    def __enter__(self) -> GzipMemberReader:
        return self

    def __exit__(self, *exc_info) -> None:
        if self._file:
            self._file.close()

    def read(self, member: GzipMember) -> bytes:
        if member.file != self._name:
            self.__exit__()
            self._name, self._file = member.file, self._system.open_input_file(
                f"{self._path}/{member.file}"
            )
        return zlib.decompress(
            self._file.read_at(member.length, member.offset), GZIP_WBITS
        )
