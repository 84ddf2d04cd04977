"""Incremental consumers of versioned tables. Each view or sink tracks its progress and can catch up at any time."""

import time
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

from pyspark.sql import DataFrame

from freshet.schemas import TableSpec
from freshet.storage.keyed import DerivedTable
from freshet.storage.versioned import VersionedTable
from freshet.storage.workspace import scratch_scope


@dataclass
class VersionRange:
    """The unprocessed versions of one input table, from ``since`` (exclusive) to ``until`` (inclusive)."""

    table: VersionedTable
    since: int
    until: int

    @cached_property
    def row_count(self) -> int:
        return self.table.count_changes(self.since, self.until)

    @property
    def arrived_at(self) -> float:
        """Arrival time of the oldest change at the job's source. A new consumer starts from the current snapshot."""
        oldest_commit = self.table.commit(
            self.since + 1 if self.since >= 0 else self.until
        )
        return oldest_commit.notes.get("arrived_at", oldest_commit.committed_at)

    def changes(self) -> DataFrame:
        return self.table.changes(self.since, self.until)


class IncrementalConsumer(ABC):
    """Records the processed versions of ``inputs`` in each commit to ``table``, so it can resume after any stop."""

    def __init__(self, table: VersionedTable, inputs: Sequence[VersionedTable]):
        self.name = table.name
        self.table = table
        self.inputs = inputs

    def seen(self) -> dict[str, int]:
        """Return the last processed version of each input, keyed by table name."""
        return self.table.commit().inputs

    def catch_up(self) -> None:
        """Process all pending commits from the input tables."""
        started_at, offsets = time.time(), self.seen()
        ranges = [
            VersionRange(table, offsets.get(table.name, -1), until)
            for table, until in _get_consistent_versions(self.inputs).items()
        ]
        pending_ranges = [r for r in ranges if r.since < r.until]
        if not pending_ranges or any(r.until < 0 for r in ranges):
            return
        notes = {
            "inputs": {r.table.name: r.until for r in ranges},
            "input_rows": sum(r.row_count for r in ranges),
            "started_at": started_at,
            "arrived_at": min(r.arrived_at for r in pending_ranges),
        }
        with scratch_scope():
            self._advance(ranges, notes)

    @abstractmethod
    def _advance(self, ranges: Sequence[VersionRange], notes: dict) -> None:
        """Process ``ranges`` and commit with ``notes`` as metadata."""


class Sink(IncrementalConsumer):
    """Exports changes from ``source``. Progress is tracked in a metadata-only table under the same root."""

    def __init__(self, source: DerivedTable, name: str):
        super().__init__(
            VersionedTable(source.spark, source.root, TableSpec(name, {}, ())), [source]
        )
        self.source = source

    @abstractmethod
    def deliver(self, version_range: VersionRange) -> None:
        """Deliver the changes at least once. After a restart, the range may begin with changes already delivered."""

    def _advance(self, ranges: Sequence[VersionRange], notes: dict) -> None:
        self.deliver(*ranges)
        self.table.append(None, **notes)


def _get_consistent_versions(
    tables: Sequence[VersionedTable],
) -> dict[VersionedTable, int]:
    """Return each table's latest version that is not ahead of the others on any shared input, or -1 if none exists.

    When layers run as separate jobs, this prevents a view from combining one input's new rows with
    another's stale rows.
    """

    def get_lineage(table: VersionedTable, version: int) -> dict[str, int]:
        return {**table.commit(version).inputs, table.name: version}

    versions = {table: table.version for table in tables}
    lineages = {
        table: get_lineage(table, version) for table, version in versions.items()
    }
    min_versions: dict[str, int] = {}
    for name, version in chain.from_iterable(
        lineage.items() for lineage in lineages.values()
    ):
        min_versions[name] = min(version, min_versions.get(name, version))
    for table in tables:
        while any(
            version > min_versions[name] for name, version in lineages[table].items()
        ):
            versions[table] = (
                versions[table] - 1 if table.commits.has(versions[table] - 1) else -1
            )
            lineages[table] = get_lineage(table, versions[table])
    return versions
