"""Versioned Parquet tables with atomic commits.

    <table>/data/<segment>/   immutable Parquet files
    <table>/commits/<n>.json  the data folders that make up version n

Readers resolve data through the commit files, so they never see a partial write, and a failed write
leaves only an unreferenced folder. Nothing relies on folder renames, which are not atomic on object
stores. Each table supports one writer at a time.
"""

import time
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from functools import lru_cache
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from freshet.operators.constraints import conform_to_schema
from freshet.schemas import TableSpec
from freshet.sources.literals import literal_table
from freshet.storage.folders import Folder, Journal, Usage
from freshet.storage.workspace import is_small, make_unique_name

MAX_SEGMENTS = 16
_WRITE_OPTIONS = {
    "compression": "zstd",
    # A page is the smallest unit that can be skipped using Parquet statistics.
    "parquet.page.row.count.limit": "2000",
    # No _SUCCESS marker is needed: the commit file already marks the folder as complete.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


class Segment(NamedTuple):
    """A data folder, relative to the table path, and its row count."""

    folder: str
    rows: int


@dataclass(frozen=True)
class Commit:
    """One table version: its ``added``, ``dropped`` and active ``segments`` (oldest first), plus writer metadata.

    ``query`` and ``batch`` identify the last write that had a batch ID, as of this version.
    """

    version: int
    added: list[Segment]
    dropped: list[Segment]
    segments: list[Segment]
    notes: dict[str, Any]
    query: str | None = None
    batch: int = -1
    committed_at: float = field(default_factory=time.time)

    @property
    def inputs(self) -> dict[str, int]:
        """The upstream table versions that this version was computed from."""
        return self.notes.get("inputs", {})

    @property
    def added_rows(self) -> int:
        return _count_rows(self.added)

    @property
    def stored_rows(self) -> int:
        return _count_rows(self.segments)


class VersionedTable:
    """A table under ``root`` that supports atomic batch appends and full overwrites."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.name = spec.name
        self.root = root
        self.folder = Folder(spark, f"{root}/{spec.name}")
        self.commits = Journal(spark, self.folder.path_of("commits"))
        # Paths created by this instance, mapped to their version. It never deletes any other path.
        self._made: dict[str, int] = {}
        self._scan_folders = lru_cache(maxsize=8)(self._list_and_scan)

    @property
    def stored_spec(self) -> TableSpec:
        """The storage schema of the data files, which subclasses extend."""
        return self.spec

    @property
    def version(self) -> int:
        """The latest version, or -1 before the first write."""
        return self.commits.last

    def create(self) -> None:
        """Create the table folder if it does not exist, so that downstream jobs can start consuming it."""
        self.folder.make("commits")

    def commit(self, version: int | None = None) -> Commit:
        """Return the commit record for ``version`` (default: latest)."""
        version = self.version if version is None else version
        if version < 0:
            return Commit(version, [], [], [], {})
        record = self.commits.get(version)
        segment_lists = {
            name: [Segment(*entry) for entry in record[name]]
            for name in ("added", "dropped", "segments")
        }
        return Commit(**{"batch": version, **record, **segment_lists})

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (default: latest)."""
        return self.stored(version)

    def count(self) -> int:
        """Count the rows that ``read`` returns."""
        return self.read().count()

    def stored(self, version: int | None = None) -> DataFrame:
        """Return all raw rows in the data files of ``version``, without merging them."""
        return self._scan(self.commit(version).segments)

    def bulk_and_recent(
        self, version: int | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``stored`` into the base (oldest and largest) segment and all later delta segments."""
        segments = self.commit(version).segments
        return self._scan(segments[:1]), self._scan(segments[1:])

    def changes(self, since: int, until: int) -> DataFrame:
        """Return the raw rows added between versions ``since`` (exclusive) and ``until`` (inclusive)."""
        return self._scan(
            [
                segment
                for commit in self._commits_between(since, until)
                for segment in commit.added
            ]
        )

    def count_changes(self, since: int, until: int) -> int:
        """Count the rows added or dropped in the version range, using only commit metadata."""
        return sum(
            _count_rows(commit.added + commit.dropped)
            for commit in self._commits_between(since, until)
        )

    def data_paths(self, version: int | None = None) -> list[str]:
        """Return the data folder paths of ``version``, for external readers."""
        return [
            self.folder.path_of(segment.folder)
            for segment in self.commit(version).segments
        ]

    def expired_paths(self, oldest_kept: int) -> list[str]:
        """Return the folders used only by versions before ``oldest_kept``, for an external retention policy to delete.

        Retain at least the version that the slowest consumer or reader has reached.
        """
        expired_commits = [
            self.commit(version)
            for version in self.commits.numbers()
            if version < oldest_kept
        ]
        candidate_segments = {
            segment
            for commit in expired_commits
            for segment in commit.added + commit.segments
        }
        retained_segments = set(self.commit(oldest_kept).segments)
        return sorted(
            self.folder.path_of(segment.folder)
            for segment in candidate_segments - retained_segments
        )

    def expire(self, oldest_kept: int) -> Usage:
        """Delete the files written by this instance that are used only by versions before ``oldest_kept``."""
        candidate_paths = [
            path for path, version in self._made.items() if version < oldest_kept
        ]
        if not candidate_paths or not self.commits.has(oldest_kept):
            return Usage()
        reclaimed = Usage()
        # Commit paths sort before data paths, so an interruption never leaves a commit referencing deleted data.
        for path in sorted(
            set(candidate_paths)
            - {segment.folder for segment in self.commit(oldest_kept).segments}
        ):
            reclaimed += self.folder.remove_own(path)
            del self._made[path]
        return reclaimed

    def append(
        self, rows: DataFrame | None, batch: int | None = None, **notes: Any
    ) -> Commit:
        """Append ``rows`` as the next version. ``None`` creates a metadata-only commit with ``notes``.

        For idempotent writes, pass sequential ``batch`` IDs starting at 0. Replaying the last batch is a
        no-op, even if writes without a batch ID have followed it. A streaming query with a different
        checkpoint restarts its batch IDs, and is rejected rather than treated as a replay.
        """
        current = self.commit()
        txn_id = current.query, current.batch
        if batch is not None:
            last_txn_id = txn_id
            txn_id = (
                self.spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
                batch,
            )
            if txn_id == last_txn_id:
                return current
            if batch != current.batch + 1:
                raise ValueError(
                    f"{self.name} is at batch {current.batch}; this writer cannot add batch {batch}"
                )
        version = current.version + 1
        added = [] if rows is None else [self._write(rows, "batch", version)]
        segments = self._folded(
            _filter_non_empty_segments(current.segments + added), version
        )
        return self._record(Commit(version, added, [], segments, notes, *txn_id))

    def replace(self, rows: DataFrame, **notes: Any) -> Commit:
        """Overwrite the table with ``rows``, which may be derived from it. Earlier versions remain readable."""
        current = self.commit()
        added = [self._write(rows, "batch", current.version + 1)]
        return self._record(
            Commit(
                current.version + 1,
                added,
                current.segments,
                added,
                notes,
                current.query,
                current.batch,
            )
        )

    def merge(self, stored: DataFrame) -> DataFrame:
        """Merge the rows of any consecutive segments into one equivalent segment. A no-op for plain tables."""
        return stored

    def _folded(self, segments: list[Segment], version: int) -> list[Segment]:
        """Compact the newest segments into one sorted segment when there are more than ``MAX_SEGMENTS``.

        An older segment is included only once the newer ones total half its size, so each row is rewritten
        a logarithmic number of times and the base segment of a large table is rarely rewritten.
        """
        if len(segments) <= MAX_SEGMENTS:
            return segments
        start = len(segments) - 2
        while start > 0 and segments[start - 1].rows <= 2 * _count_rows(
            segments[start:]
        ):
            start -= 1
        merged_df = self.merge(self._scan(segments[start:]))
        return segments[:start] + [
            self._write(self._clustered(merged_df), "folded", version)
        ]

    def _clustered(self, rows: DataFrame) -> DataFrame:
        """Cluster ``rows`` by the columns in the table spec, so that filters on them can skip files and pages."""
        sort_column = self.spec.sort_column
        partitioned_df = (
            rows.coalesce(1)
            if is_small(rows)
            else rows.repartitionByRange(sort_column, *self.spec.key)
        )
        return partitioned_df.sortWithinPartitions(
            self.spec.looked_up_by or sort_column
        )

    def _write(self, rows: DataFrame, label: str, version: int) -> Segment:
        folder = f"data/{make_unique_name(label)}"
        observation = Observation()
        observed_df = conform_to_schema(rows, self.stored_spec).observe(
            observation, F.expr("count(*) AS rows")
        )
        observed_df.write.options(**_WRITE_OPTIONS).parquet(self.folder.path_of(folder))
        self._made[folder] = version
        return Segment(folder, observation.get["rows"])

    def _record(self, commit: Commit) -> Commit:
        self.commits.put(commit.version, asdict(commit))
        self._made[f"commits/{self.commits.name_of(commit.version)}"] = commit.version
        return commit

    def _commits_between(self, since: int, until: int) -> list[Commit]:
        """Return the commits in the range. An initial load gets one snapshot commit, so it needs no history."""
        if since < 0:
            snapshot = self.commit(until)
            return [
                Commit(until, snapshot.segments, [], snapshot.segments, snapshot.notes)
            ]
        return [self.commit(version) for version in range(since + 1, until + 1)]

    def _scan(self, segments: Sequence[Segment]) -> DataFrame:
        # Data folders are immutable, so their file listings can be cached.
        return self._scan_folders(
            *[segment.folder for segment in _filter_non_empty_segments(segments)]
        )

    def _list_and_scan(self, *folders: str) -> DataFrame:
        if not folders:
            return literal_table(self.spark, self.stored_spec.types, [])
        return self.spark.read.schema(self.stored_spec.ddl).parquet(
            *map(self.folder.path_of, folders)
        )


def _filter_non_empty_segments(segments: Sequence[Segment]) -> list[Segment]:
    return [segment for segment in segments if segment.rows]


def _count_rows(segments: Sequence[Segment]) -> int:
    return sum(segment.rows for segment in segments)
