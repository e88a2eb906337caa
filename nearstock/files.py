"""Directory listing and control file I/O for any file system in the session's Hadoop configuration."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def join_path(root: str, *segments: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([str(root).rstrip("/"), *segments])


def literal(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Files:
    """Hadoop FileSystem wrapper for operations outside Spark's readers and writers. Never deletes files."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._jvm.org.apache.hadoop.fs.Path

    def _locate(self, path: str):
        hadoop_path = self._path(str(path))
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def qualified(self, path: str) -> str:
        """Qualify the path with its scheme and authority so that it resolves consistently on every node."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.isDirectory(hadoop_path)

    def names(self, directory: str) -> list[str]:
        """Return sorted entry names in ``directory``, skipping those starting with ``.`` or ``_`` as Spark does."""
        return sorted(status.getPath().getName() for status in self._entries(directory))

    def data_files(self, path: str) -> list[str]:
        """Return the sorted full paths of all non-empty files at or under ``path``."""
        file_paths = []
        for status in self._entries(path):
            entry_path = status.getPath().toString()
            if status.isDirectory():
                file_paths += self.data_files(entry_path)
            elif status.getLen() > 0:
                file_paths.append(entry_path)
        return sorted(file_paths)

    def _entries(self, path: str) -> list:
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            return []
        return [
            entry
            for entry in fs.listStatus(hadoop_path)
            if not entry.getPath().getName().startswith((".", "_"))
        ]

    def first_line(self, path: str) -> str:
        """Read the first line of a UTF-8 text file, decompressing it if needed."""
        fs, hadoop_path = self._locate(path)
        codec = self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            self._conf
        ).getCodec(hadoop_path)
        stream = fs.open(hadoop_path)
        io = self._jvm.java.io
        reader = io.BufferedReader(
            io.InputStreamReader(
                codec.createInputStream(stream) if codec else stream, "UTF-8"
            )
        )
        try:
            return reader.readLine() or ""
        finally:
            reader.close()

    def write_line(self, path: str, line: str) -> None:
        """Atomically create a new single-line file."""
        fs, hadoop_path = self._locate(path)
        temp_path = self._path(hadoop_path.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(f"{line}\n".encode())
        finally:
            stream.close()
        self.move(temp_path.toString(), path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        fs, target_path = self._locate(target)
        if fs.exists(target_path):
            raise FileExistsError(target)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(self._path(str(source)), target_path):
            raise OSError(f"Could not move {source} to {target}")
