"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, xxhash64


class Folder:
    """A directory accessed through the Hadoop FileSystem API, supporting local, HDFS and object-store paths."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def qualified_path(self) -> str:
        """The fully qualified path, which resolves to the same location in any session."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names_in(self, name: str = "") -> list[str]:
        """List the entry names in this directory, or in its subdirectory ``name``, non-recursively."""
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._child(name))
        )

    def bytes_in(self, name: str) -> int:
        """Return the total size in bytes of the child ``name``, including its descendants."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        return self.read_bytes(name).decode()

    def read_bytes(self, name: str) -> bytes:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another job")


class Journal:
    """An append-only log of JSON records, one per file, numbered consecutively from 1."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    @staticmethod
    def _name(sequence_number: int) -> str:
        return f"{sequence_number:010d}.json"

    def last_number(self) -> int:
        """Return the latest sequence number, or 0 if empty. Binary search avoids listing a long journal."""
        high = 1
        while self._folder.has(self._name(high)):
            high *= 2
        return bisect_left(
            range(1, high),
            True,
            high // 2,
            key=lambda n: not self._folder.has(self._name(n)),
        )

    def read(self, sequence_number: int) -> dict:
        return json.loads(self._folder.read_text(self._name(sequence_number)))

    def add(self, sequence_number: int, record: dict) -> None:
        self._folder.create_text(
            self._name(sequence_number), json.dumps(record, indent=1)
        )


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> str:
    """Fingerprint the files under ``paths`` by path, size and modification time, without reading their contents."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    digest = xxhash64("path", "length", "modificationTime")
    return "-".join(
        map(str, files.agg(count("*"), F.sum("length"), bit_xor(digest)).first())
    )
