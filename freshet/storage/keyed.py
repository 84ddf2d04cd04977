"""Merge-on-read keyed tables. Writes only append a batch; reads merge the rows of each key with an aggregation.

Write cost therefore depends on batch size, not table size. The table types differ only in
the aggregation they use.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.functions.predicates import DELETE, is_true, op_is
from freshet.operators.changes import WEIGHT, added, consolidate, negate_weights
from freshet.operators.constraints import conform_to_schema
from freshet.operators.joins import anti_join, lookup_join, restrict
from freshet.operators.keyed import filter_effective_changes, latest_per_key
from freshet.operators.probe import KeyProbe, anti_join_with_bloom_filter
from freshet.operators.wide import WideLayout, union_by_name
from freshet.schemas import TableSpec
from freshet.storage.versioned import Commit, VersionedTable
from freshet.storage.workspace import is_small, coalesce_if_small

_WRITE_ORDER = "struct(_position, _step)"


class KeyedTable(VersionedTable):
    """A table whose ``merge`` combines the stored rows of each key. Each segment is already merged internally."""

    bookkeeping: Mapping[str, str] = {}

    @property
    def stored_spec(self) -> TableSpec:
        return self.spec.with_types(self.bookkeeping)

    def read(
        self, version: int | None = None, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Return one row per key as of ``version``, with the key columns and ``columns`` (default: all)."""
        segments = self.commit(version).segments
        base_df = self.narrow(self._scan(segments[:1]), columns)
        if len(segments) <= 1:
            return self._visible(base_df)
        delta_df = self.narrow(self._scan(segments[1:]), columns)
        merged_df = delta_df if len(segments) == 2 else self.merge(delta_df)
        return self._visible(
            self._overlay(
                base_df, merged_df, sum(segment.rows for segment in segments[1:])
            )
        )

    def count(self) -> int:
        """Count the rows that ``read`` returns, without reading the value columns."""
        return self.read(columns=[]).count()

    def probe(self, rows: DataFrame) -> KeyProbe:
        """Build a probe from the key columns of ``rows``."""
        return KeyProbe(rows.select(*self.spec.key), self.spec.key[0])

    def narrow(self, stored: DataFrame, columns: Sequence[str] | None) -> DataFrame:
        """Drop the value columns of ``stored`` that are not in ``columns``. ``None`` keeps all columns."""
        if columns is None:
            return stored
        return stored.drop(
            *[name for name in self.spec.value_columns if name not in columns]
        )

    def settle(self, stored: DataFrame, merged: bool = False) -> DataFrame:
        """Resolve keys as ``read`` would, given all their ``stored`` rows. Set ``merged`` if already merged."""
        return self._visible(stored if merged else self.merge(stored))

    def merged_changes(self, since: int, until: int) -> DataFrame:
        """Return ``changes`` without the intermediate rows superseded within the version range."""
        changes_df = coalesce_if_small(self.changes(since, until))
        return changes_df if until == since + 1 else self.merge(changes_df)

    def merge_in(
        self, rows: DataFrame, batch: int | None = None, **notes: Any
    ) -> Commit:
        """Merge and append a batch of rows in the storage schema. The batch may contain duplicate keys."""
        return self.append(self.merge(coalesce_if_small(rows)), batch, **notes)

    def _overlay(
        self, base_df: DataFrame, delta_df: DataFrame, max_delta_rows: int
    ) -> DataFrame:
        """Merge the base (oldest and largest) segment with the pre-merged deltas of at most ``max_delta_rows`` rows."""
        changed_keys = delta_df.select(*self.spec.key)
        if is_small(base_df) or not is_small(changed_keys):
            return self.merge(base_df.unionByName(delta_df))
        # Only a few keys of a large table changed, so avoid shuffling the unchanged rows.
        return anti_join(base_df, changed_keys).unionByName(
            self.merge(restrict(base_df, changed_keys).unionByName(delta_df))
        )

    def _visible(self, merged: DataFrame) -> DataFrame:
        available_columns = merged.columns
        return merged.selectExpr(
            *[f"`{name}`" for name in self.spec.columns if name in available_columns]
        )


class UpsertTable(KeyedTable):
    """A table populated from a changelog. The highest log position wins for each key, regardless of arrival order.

    Duplicate and stale writes therefore have no effect. Unless ``ignore_deletes`` is set, deletes are
    kept as tombstones so that an older write cannot restore the row.
    """

    bookkeeping = {"_position": "bigint", "_step": "bigint", "_deleted": "boolean"}

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        ignore_deletes: bool = False,
    ):
        super().__init__(spark, root, spec)
        self.ignore_deletes = ignore_deletes

    def load_snapshot(self, rows: DataFrame, **notes: Any) -> Commit:
        """Write ``rows``, one per key, as batch 0. Their log position is null, so any write supersedes them."""
        metadata_columns = {
            "_position": F.lit(None),
            "_step": F.lit(None),
            "_deleted": F.lit(False),
        }
        return self.append(
            self._clustered(rows).withColumns(metadata_columns), 0, **notes
        )

    def upsert(
        self,
        changelog: DataFrame,
        batch: int | None,
        position: str,
        step: str | None = None,
        **notes: Any,
    ) -> Commit:
        """Apply changes ordered by ``position``, then ``step``. Without an ``op`` column, every row is an upsert."""
        is_deleted = F.lit(False)
        if "op" in changelog.columns:
            changelog = filter_effective_changes(changelog, self.ignore_deletes)
            is_deleted = op_is(DELETE)
        metadata_columns = {
            "_position": F.col(position),
            "_step": F.col(step) if step else F.lit(0),
            "_deleted": is_deleted,
        }
        return self.merge_in(
            conform_to_schema(
                changelog.withColumns(metadata_columns), self.stored_spec
            ),
            batch,
            **notes,
        )

    def lookup(
        self,
        probe: KeyProbe,
        version: int | None = None,
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return the rows of ``read`` that match a ``probe`` on key columns. Only matching rows are shuffled."""
        if not set(probe.keys.columns) <= set(self.spec.key):
            raise ValueError(
                f"{self.name} can be looked up by {self.spec.key}, not by {probe.keys.columns}"
            )
        return self.settle(probe.matching(self.narrow(self.stored(version), columns)))

    def altered_keys(self, since: int, until: int, columns: Sequence[str]) -> DataFrame:
        """Return the keys that were inserted, deleted or updated in ``columns`` between two versions."""
        key = self.spec.key
        state_expr = f"struct(_deleted, `{'`, `'.join(columns)}`)"
        changes_df = self.changes(since, until)
        previous_df = self.probe(changes_df).matching(self.stored(since))
        writes_df = previous_df.selectExpr("*", "true AS _earlier").union(
            changes_df.selectExpr("*", "false")
        )
        is_unchanged = F.expr(
            f"max_by({state_expr}, if(_earlier, {_WRITE_ORDER}, NULL)) <=> max_by({state_expr}, {_WRITE_ORDER})"
        )
        return (
            coalesce_if_small(writes_df)
            .groupBy(*key)
            .agg(is_unchanged.alias("_same"))
            .filter("NOT _same")
            .drop("_same")
        )

    def last_position(self) -> int:
        """Return the highest log position written, or 0 if there is none."""
        return self.stored().agg(F.max("_position")).first()[0] or 0

    def newer_writes(
        self, changelog: DataFrame, position: str, version: int
    ) -> DataFrame:
        """Return the rows of ``changelog`` that are newer than every write to their key as of ``version``."""
        key = self.spec.key
        existing_df = self.probe(changelog.select(*key).distinct()).matching(
            self.stored(version).filter("_position IS NOT NULL")
        )
        max_positions_df = existing_df.groupBy(*key).agg(
            F.max("_position").alias("_reached")
        )
        joined_df = lookup_join(changelog, max_positions_df, key, spread_by=position)
        return joined_df.filter(~is_true(F.col(position) <= F.col("_reached"))).drop(
            "_reached"
        )

    def merge(self, stored: DataFrame) -> DataFrame:
        return latest_per_key(stored, self.spec.key, F.expr(_WRITE_ORDER))

    def _visible(self, merged: DataFrame) -> DataFrame:
        return super()._visible(merged.filter("NOT _deleted"))


class DerivedTable(KeyedTable):
    """A table computed from other tables. An update retracts the entire old row and inserts the new one.

    Consumers can therefore update both the row's previous group and its new group.
    """

    bookkeeping = {WEIGHT: "int"}

    def replace(self, rows: DataFrame, ranged: bool = False, **notes: Any) -> Commit:
        """Overwrite the table with ``rows``, sorted so that probes benefit from data skipping.

        Set ``ranged`` to skip the shuffle when the rows are already range-partitioned by the sort column.
        """
        sorted_df = (
            rows.sortWithinPartitions(self.spec.sort_column)
            if ranged
            else self._clustered(rows)
        )
        return super().replace(added(sorted_df), **notes)

    def count(self) -> int:
        """Count rows by summing weights. Each retraction cancels exactly one insert, so no rows are shuffled."""
        return self.stored().agg(F.sum(WEIGHT)).first()[0] or 0

    def append(
        self, rows: DataFrame | None, batch: int | None = None, **notes: Any
    ) -> Commit:
        """Append weighted changes, sorted by the table's sort column."""
        sorted_df = (
            None if rows is None else rows.sortWithinPartitions(self.spec.sort_column)
        )
        return super().append(sorted_df, batch, **notes)

    def changes(self, since: int, until: int) -> DataFrame:
        """Return the weighted changes between two versions, even if the table was overwritten in between."""
        if any(commit.dropped for commit in self._commits_between(since, until)):
            return self.merge(
                self.stored(until).unionByName(negate_weights(self.stored(since)))
            )
        return super().changes(since, until)

    def changes_to(self, new_df: DataFrame, probe: KeyProbe) -> DataFrame:
        """Return the changes that replace the rows matching ``probe`` with ``new_df``. Unchanged rows cancel out.

        ``probe`` may use any columns, because a retraction has the same values as the row it retracts.
        """
        return self.merge(
            self.exchange(probe.matching(self.stored(), self.spec.key), new_df)
        )

    def exchange(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Return unmerged weighted changes that retract the stored rows in ``old_df`` and insert ``new_df``."""
        return conform_to_schema(
            new_df, self.stored_spec, defaults={WEIGHT: "1"}
        ).unionByName(negate_weights(old_df))

    def net_changes(self, since: int, until: int) -> DataFrame:
        """Return one row per key changed between two versions: its new values, or its last values if ``deleted``."""
        net_df = latest_per_key(
            self.merged_changes(since, until), self.spec.key, WEIGHT
        )
        return conform_to_schema(
            net_df,
            self.spec.with_types({"deleted": "boolean"}),
            defaults={"deleted": f"{WEIGHT} < 0"},
        )

    def merge(self, stored: DataFrame) -> DataFrame:
        return consolidate(stored, self.spec.audit)

    def _overlay(
        self, base_df: DataFrame, delta_df: DataFrame, max_delta_rows: int
    ) -> DataFrame:
        retracted_keys = delta_df.filter(f"{WEIGHT} < 0").select(*self.spec.key)
        # Most retractions are paired with an insert, so size the Bloom filter for half the delta rows.
        return anti_join_with_bloom_filter(
            base_df, retracted_keys, max_delta_rows // 2
        ).unionByName(delta_df.filter(f"{WEIGHT} > 0"))


class PartialUpdateTable(KeyedTable):
    """A table populated by multiple writers, each of which updates only its own columns."""

    def __init__(
        self, spark: SparkSession, root: str, spec: TableSpec, layout: WideLayout
    ):
        super().__init__(spark, root, spec)
        self.layout = layout
        self.bookkeeping = dict.fromkeys(layout.positions.values(), "bigint")

    def patch(
        self, writer: str, changelog: DataFrame, position: str, batch: int | None = None
    ) -> Commit:
        """Apply one writer's ``changelog``. For multiple writers, union their patches and call ``merge_in``."""
        return self.merge_in(self.layout.patches(writer, changelog, position), batch)

    def merge_in(
        self, rows: DataFrame, batch: int | None = None, **notes: Any
    ) -> Commit:
        return super().merge_in(union_by_name(self._scan([]), rows), batch, **notes)

    def merge(self, stored: DataFrame) -> DataFrame:
        return self.layout.merge(stored)


class AggregatingTable(KeyedTable):
    """A table that merges partial aggregates. Each column is summed unless ``combiners`` specifies another function."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        **combiners: Callable[[str], Column],
    ):
        super().__init__(spark, root, spec)
        self.combiners = combiners

    def merge(self, stored: DataFrame) -> DataFrame:
        agg_exprs = [
            self.combiners.get(name, F.sum)(name)
            .cast(self.spec.types[name])
            .alias(name)
            for name in stored.columns
            if name not in self.spec.key
        ]
        return stored.groupBy(*self.spec.key).agg(*agg_exprs)
