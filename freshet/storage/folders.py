"""Utilities for small metadata files on the file system configured for Spark."""

import json
import time
import uuid
from contextlib import suppress
from dataclasses import dataclass
from functools import lru_cache
from typing import Any

from pyspark.sql import SparkSession

# Journals find new records by probing the next number. Retention can leave gaps, so they also relist at this interval.
_RELIST_SECONDS = 60


@dataclass(frozen=True)
class Usage:
    files: int = 0
    bytes: int = 0

    def __add__(self, other: "Usage") -> "Usage":
        return Usage(self.files + other.files, self.bytes + other.bytes)


class Folder:
    """A folder on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._jvm_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._entry = lru_cache(maxsize=16)(
            lambda name: self._jvm_path(self.path_of(name))
        )

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._entry(name))

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, or None, without fetching every name from the JVM."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if len(matches) else None

    def names(self, pattern: str) -> list[str]:
        """Return the sorted basenames of the entries that match the glob ``pattern``."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def make(self, name: str) -> str:
        """Create a sub-folder and return its path."""
        self._fs.mkdirs(self._entry(name))
        return self.path_of(name)

    def make_scratch(self) -> "ScratchFolder":
        """Create a uniquely named sub-folder that is deleted on process exit unless removed earlier."""
        name = f"scratch-{uuid.uuid4().hex}"
        path = self.make(name)
        return ScratchFolder(path, self._fs, self._entry(name))

    def publish(self, staging_name: str, name: str) -> None:
        """Rename a fully written staging file or folder to ``name``, which must not already exist."""
        if self.exists(name) or not self._fs.rename(
            self._entry(staging_name), self._entry(name)
        ):
            raise FileExistsError(
                f"cannot publish {self.path_of(name)}; is a second writer running?"
            )

    def usage(self, name: str = "") -> Usage:
        """Return the file count and total size of ``name``, including sub-folders."""
        if not self.exists(name):
            return Usage()
        summary = self._fs.getContentSummary(self._entry(name))
        return Usage(summary.getFileCount(), summary.getLength())

    def remove_own(self, name: str) -> Usage:
        """Delete an entry that the caller created in this run, and return its file count and total size."""
        reclaimed = self.usage(name)
        self._fs.delete(self._entry(name), True)
        return reclaimed

    def touch(self, name: str) -> None:
        self._fs.setTimes(self._entry(name), round(time.time() * 1000), -1)

    def modified_at(self, name: str) -> float:
        return self._fs.getFileStatus(self._entry(name)).getModificationTime() / 1000

    def read_bytes(self, name: str) -> bytes:
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, value: Any) -> None:
        self.write_bytes(name, json.dumps(value).encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a new file atomically, so readers never see partial content."""
        staging_name = f".draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._entry(staging_name), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self.publish(staging_name, name)

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._entry(pattern)) or ()


class ScratchFolder:
    """A temporary folder created by this process for intermediate results."""

    def __init__(self, path: str, file_system, hadoop_path):
        self.path = path
        self._fs = file_system
        self._entry = hadoop_path
        self._fs.deleteOnExit(hadoop_path)

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._entry)
        self._fs.delete(self._entry, True)


class Journal:
    """A single-writer, append-only log of immutable JSON records numbered from 0. Old records may be deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)
        self._last, self._listed_at = -1, 0.0
        self._read = lru_cache(maxsize=16)(self.folder.read_bytes)

    @property
    def last(self) -> int:
        """The latest record number, or -1 if the journal is empty. Includes records appended by other processes."""
        last = self._last
        if not self.has(last) or time.monotonic() - self._listed_at > _RELIST_SECONDS:
            last, self._listed_at = (
                self._number(self.folder.last_name("*.json") or "-1"),
                time.monotonic(),
            )
        while self.has(last + 1):
            last += 1
        self._last = last
        return last

    def has(self, record_number: int) -> bool:
        return record_number >= 0 and self.folder.exists(self.name_of(record_number))

    def numbers(self) -> list[int]:
        """Return the numbers of all retained records."""
        return [self._number(name) for name in self.folder.names("*.json")]

    def get(self, record_number: int) -> dict:
        return json.loads(self._read(self.name_of(record_number)))

    def touch(self, record_number: int) -> None:
        """Update the record's modification time as a heartbeat from its writer."""
        self.folder.touch(self.name_of(record_number))

    def touched_at(self, record_number: int) -> float:
        return self.folder.modified_at(self.name_of(record_number))

    def newest(self) -> dict:
        """Return the latest record, or an empty dict if there is none."""
        last = self.last
        return self.get(last) if last >= 0 else {}

    def put(self, record_number: int, record: dict) -> None:
        self.folder.write_json(self.name_of(record_number), record)

    def append(self, record: dict) -> None:
        self.put(self.last + 1, record)

    def begin(self, record: dict) -> dict:
        """Initialize an empty journal with ``record``, tolerating concurrent attempts, and return the latest record."""
        if self.last < 0:
            with suppress(FileExistsError):
                self.put(0, record)
        return self.newest()

    @staticmethod
    def name_of(record_number: int) -> str:
        return f"{record_number:010d}.json"

    @staticmethod
    def _number(name: str) -> int:
        return int(name.removesuffix(".json"))
