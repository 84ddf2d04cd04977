"""Incrementally maintained materialized views.

Spark's streaming joins and aggregations cannot retract emitted rows, so their results become incorrect
when an input row is updated. A view instead reads its inputs' changes since the last refresh, identifies
which of its own rows may be affected, and recomputes only those with ordinary batch code.
"""

from abc import abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from freshet.functions.predicates import present
from freshet.functions.times import to_micros, window_start
from freshet.operators.changes import RECENT, added, before_and_after_snapshots
from freshet.operators.constraints import conform_to_schema
from freshet.operators.groups import per_group
from freshet.operators.probe import KeyProbe, filter_by_key_ranges
from freshet.operators.wide import union_by_name
from freshet.storage.followers import IncrementalConsumer, VersionRange
from freshet.storage.keyed import DerivedTable, UpsertTable
from freshet.storage.workspace import is_small, materialize_if_large
from freshet.streaming.runner import Pace, start_foreach_batch

# For small tables with at most this many changes, a shuffle costs more than the computation itself.
SINGLE_TASK_CHANGE_THRESHOLD = 50_000

RepartitionFn = Callable[[DataFrame], DataFrame]


def start_consumer(
    consumer: IncrementalConsumer,
    root: str,
    trigger: Pace,
    on_commit: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Start a query that runs ``consumer``, or ``on_commit`` if given, when the consumer's inputs have new commits."""
    for table in consumer.inputs:
        table.create()
    commits = union_by_name(
        *[
            table.spark.readStream.text(table.commits.folder.path)
            for table in consumer.inputs
        ]
    )
    return start_foreach_batch(
        commits,
        lambda *_: (on_commit or consumer.catch_up)(),
        root,
        consumer.name,
        trigger,
    )


class MaterializedView(IncrementalConsumer):
    """Maintains a ``DerivedTable``. After the initial full build, only changed rows are written."""

    table: DerivedTable
    # Whether ``build`` range-partitions its output by the table's sort order.
    ranged = False

    def read(self) -> DataFrame:
        return self.table.read()

    @abstractmethod
    def build(self, *version_ranges: VersionRange) -> DataFrame:
        """Compute all rows of the table from the full inputs."""

    @abstractmethod
    def update(self, *version_ranges: VersionRange) -> DataFrame:
        """Compute the weighted changes to the table that result from the input changes."""

    def _advance(
        self, version_ranges: Sequence[VersionRange], commit_metadata: dict
    ) -> None:
        if not commit_metadata["input_rows"]:
            self.table.append(None, **commit_metadata)
        elif self.table.version < 0:
            self.table.replace(
                self.build(*version_ranges), self.ranged, **commit_metadata
            )
        else:
            self.table.append(self.update(*version_ranges), **commit_metadata)

    def _gatherer(self, *version_ranges: VersionRange) -> RepartitionFn:
        """Return a function to apply before grouping. It coalesces small inputs to one partition to avoid a shuffle."""
        if self._fits_one_task(*version_ranges):
            return lambda df: df.coalesce(1)
        return lambda df: df

    def _fits_one_task(self, *version_ranges: VersionRange) -> bool:
        tables = (
            self.table.stored(),
            *[versions.table.stored(versions.until) for versions in version_ranges],
        )
        return sum(
            versions.row_count for versions in version_ranges
        ) <= SINGLE_TASK_CHANGE_THRESHOLD and all(map(is_small, tables))


class JoinView(MaterializedView):
    """A delta join of ``facts`` to ``dimension`` on ``foreign_key``, with the fact table's primary key.

    A change on either side probes the other side's stored table, so no separate join state is needed.
    ``join_fn`` must read only the declared columns; a dimension write that changes none of them affects
    no fact rows. If the table has an event time column, it must come from the fact table.
    """

    def __init__(
        self,
        table: DerivedTable,
        facts: UpsertTable,
        dimension: UpsertTable,
        foreign_key: str,
        join_fn: Callable[[DataFrame, DataFrame], DataFrame],
        fact_columns: Sequence[str] | None = None,
        dimension_columns: Sequence[str] | None = None,
    ):
        super().__init__(table, [facts, dimension])
        self.facts, self.dimension = facts, dimension
        self.foreign_key = foreign_key
        self.join = join_fn
        self.fact_columns = fact_columns or facts.spec.value_columns
        self.dimension_columns = dimension_columns or dimension.spec.value_columns

    def build(
        self, fact_versions: VersionRange, dimension_versions: VersionRange
    ) -> DataFrame:
        dimension_df = self.dimension.read(
            dimension_versions.until, self.dimension_columns
        )
        return self.join(
            self.facts.read(fact_versions.until, self.fact_columns), dimension_df
        )

    def update(
        self, fact_versions: VersionRange, dimension_versions: VersionRange
    ) -> DataFrame:
        repartition_fn = self._gatherer(fact_versions, dimension_versions)
        affected_keys, candidate_rows = self._touched_facts(
            fact_versions, dimension_versions
        )
        # False positives from the filter are harmless: they are rejoined and cancel out against their stored rows.
        prior_writes = self.facts.narrow(
            affected_keys.sift(candidate_rows), self.fact_columns
        )
        writes = prior_writes.unionByName(
            self.facts.narrow(fact_versions.changes(), self.fact_columns)
        )
        # For a large batch, reapplying the filter is cheaper than materializing the writes.
        writes = materialize_if_large(writes) if affected_keys.is_exact else writes

        dimension_df = self.dimension.narrow(
            self.dimension.stored(dimension_versions.until), self.dimension_columns
        )
        if not is_small(dimension_df):
            join_keys = (
                writes.select(self.foreign_key)
                .distinct()
                .toDF(*self.dimension.spec.key)
            )
            dimension_df = materialize_if_large(
                self.dimension.probe(join_keys).matching(dimension_df)
            )
        dimension_df = self.dimension.settle(repartition_fn(dimension_df))
        if affected_keys.is_exact or is_small(fact_versions.changes()):
            return self._corrections(
                writes, dimension_df, affected_keys, repartition_fn
            )

        # New facts have no earlier versions to supersede or retract, so only the join shuffles them.
        changed_facts = self.facts.narrow(
            self.facts.merged_changes(fact_versions.since, fact_versions.until),
            self.fact_columns,
        )
        existing_facts, new_facts = self.facts.probe(prior_writes).split(changed_facts)
        inserts = added(
            self.join(self.facts.settle(new_facts, merged=True), dimension_df)
        )
        corrections = self._corrections(
            prior_writes.unionByName(existing_facts),
            dimension_df,
            affected_keys,
            repartition_fn,
        )
        return corrections.unionByName(
            conform_to_schema(inserts, self.table.stored_spec)
        )

    def _corrections(
        self,
        writes: DataFrame,
        dimension_df: DataFrame,
        affected_keys: KeyProbe,
        repartition_fn: RepartitionFn,
    ) -> DataFrame:
        """Return changes that replace the stored rows for ``affected_keys`` with rows recomputed from all their ``writes``."""
        new_rows = self.join(self.facts.settle(repartition_fn(writes)), dimension_df)
        # The table is sorted by event time, so the timestamps of the facts' earlier writes can prune the scan.
        time_column = self.table.spec.event_time
        range_probe = (
            KeyProbe(writes.select(time_column), time_column)
            if time_column
            else affected_keys
        )
        stale_rows = affected_keys.sift(
            range_probe.nearby(self.table.stored(), range_probe.ranged)
        )
        return self.table.merge(
            repartition_fn(self.table.exchange(stale_rows, new_rows))
        )

    def _touched_facts(
        self, fact_versions: VersionRange, dimension_versions: VersionRange
    ) -> tuple[KeyProbe, DataFrame]:
        """Return a probe and candidate history rows for facts that were written or have referenced a changed dimension row."""
        if not dimension_versions.row_count:
            affected_keys = self.facts.probe(fact_versions.changes())
            return affected_keys, filter_by_key_ranges(
                self.facts.stored(fact_versions.since), affected_keys
            )
        changed_dimension_keys = self.dimension.altered_keys(
            dimension_versions.since, dimension_versions.until, self.dimension_columns
        )
        dimension_probe = KeyProbe(
            changed_dimension_keys.toDF(self.foreign_key), self.foreign_key
        )
        fact_key = self.facts.spec.key
        base_rows, delta_rows = self.facts.bulk_and_recent(fact_versions.since)

        def filter_referencing_facts(df: DataFrame) -> DataFrame:
            return dimension_probe.matching(
                df if dimension_probe.is_exact else dimension_probe.sift(df), fact_key
            )

        rewritten_keys = self.facts.probe(
            fact_versions.changes().union(filter_referencing_facts(delta_rows))
        )
        affected_keys = self.facts.probe(
            rewritten_keys.keys.union(
                filter_referencing_facts(base_rows).select(*fact_key)
            )
        )
        if not affected_keys.is_exact:
            # False positives from an approximate probe also need their full history.
            return affected_keys, self.facts.stored(fact_versions.since)
        # The base data has one row per key, so facts matched there by foreign key need no primary key lookup.
        return affected_keys, filter_by_key_ranges(
            base_rows, dimension_probe, rewritten_keys
        ).union(filter_by_key_ranges(delta_rows, affected_keys))


@dataclass(frozen=True)
class ViewSource:
    """An input table of a ``WindowView``, and the ``columns`` to read in addition to its key.

    ``unused`` columns, such as the key or event time, serve only for lookups and window assignment and need not be shuffled.
    """

    table: DerivedTable
    columns: Sequence[str] | None = None
    unused: Sequence[str] = ()


class WindowView(MaterializedView):
    """A view computed independently for each ``group_column`` value and tumbling window.

    When a row moves between windows, both are recomputed, because min/max, distinct counts and ranks
    cannot be updated by subtraction. Windows that become empty are removed. Each input's ``event_time``
    column assigns its rows to windows; the output's ``event_time`` column holds the window start.

    Rows are shuffled once, by window and group, and passed to ``compute`` with a window start column.
    ``compute_gathered`` returns the same result, but may assume that each group fits in a single task.
    """

    def __init__(
        self,
        table: DerivedTable,
        group_column: str,
        size: timedelta,
        compute: Callable[..., DataFrame],
        *sources: ViewSource,
        compute_gathered: Callable[..., DataFrame] | None = None,
    ):
        super().__init__(table, [source.table for source in sources])
        self.group = group_column
        self.size = size
        self.compute = compute
        self.compute_gathered = compute_gathered or compute
        self.sources = sources
        self.start = table.spec.event_time
        self.key = [self.start, group_column]
        # With multiple sources, Spark would reshuffle range-partitioned inputs to join them.
        self.ranged = len(sources) == 1

    def build(self, *version_ranges: VersionRange) -> DataFrame:
        inputs = [
            versions.table.read(versions.until, source.columns)
            for source, versions in zip(self.sources, version_ranges, strict=True)
        ]
        if not self.ranged:
            return self.compute(*inputs)
        return per_group(
            self._compute,
            self.key,
            *map(self._placed, self.sources, inputs),
            ranged=True,
        )

    def update(self, *version_ranges: VersionRange) -> DataFrame:
        inputs = list(zip(self.sources, version_ranges, strict=True))
        fits_one_task = self._fits_one_task(*version_ranges)
        changed_keys = union_by_name(
            *[
                self._placed(source, versions.changes()).select(self.key)
                for source, versions in inputs
            ]
        )
        affected_windows = KeyProbe(
            (changed_keys.coalesce(1) if fits_one_task else changed_keys).distinct(),
            self.start,
        )
        histories = [
            self._history(source, versions, affected_windows)
            for source, versions in inputs
        ]
        if not (fits_one_task or self.table.spec.audit):
            return per_group(self._against_earlier_inputs, self.key, *histories)

        stale_rows = affected_windows.sift(
            affected_windows.nearby(self.table.stored(), self.start)
        )
        if fits_one_task:
            new_rows = self._compute(
                *self._states([df.coalesce(1) for df in histories], True)[1],
                gathered=True,
            )
            return self.table.merge(
                self.table.exchange(stale_rows, new_rows).coalesce(1)
            )
        return per_group(self._against_stored_rows, self.key, stale_rows, *histories)

    def _against_earlier_inputs(
        self, *histories: DataFrame, gathered: bool
    ) -> DataFrame:
        """Diff the old and new results, computing both from the same shuffle to avoid reading the output table."""
        old_rows, new_rows = (
            self._compute(*inputs, gathered=gathered)
            for inputs in self._states(histories, gathered)
        )
        return self.table.merge(
            self.table.exchange(
                conform_to_schema(added(old_rows), self.table.stored_spec), new_rows
            )
        )

    def _against_stored_rows(
        self, stale_rows: DataFrame, *histories: DataFrame, gathered: bool
    ) -> DataFrame:
        """Diff the new results against the stored rows, whose audit timestamps cannot be recomputed."""
        _, inputs = self._states(histories, gathered)
        return self.table.merge(
            self.table.exchange(stale_rows, self._compute(*inputs, gathered=gathered))
        )

    def _states(
        self, histories: Sequence[DataFrame], gathered: bool
    ) -> list[tuple[DataFrame, ...]]:
        """Return all inputs' before snapshots, then their after snapshots. Large groups keep their keys to avoid skew."""
        inputs = zip(self.sources, histories, strict=True)
        snapshots = [
            before_and_after_snapshots(df.drop(*source.unused) if gathered else df)
            for source, df in inputs
        ]
        return list(zip(*snapshots, strict=True))

    def _history(
        self, source: ViewSource, versions: VersionRange, affected_windows: KeyProbe
    ) -> DataFrame:
        """Return an input's rows and retractions in the affected windows, with new changes flagged ``RECENT``."""
        table = source.table
        window_args = (source.table.spec.event_time, to_micros(self.size))
        previous_rows = table.stored(versions.since)
        changes = versions.changes()
        history = previous_rows.withColumn(RECENT, F.lit(False)).unionByName(
            changes.withColumn(RECENT, F.lit(True))
        )
        columns = table.spec.value_columns if source.columns is None else source.columns
        history = table.narrow(
            history, [name for name in columns if name != table.spec.audit]
        )
        return affected_windows.sift(
            self._placed(source, affected_windows.nearby(history, *window_args)),
            *window_args,
        )

    def _placed(self, source: ViewSource, df: DataFrame) -> DataFrame:
        time_column = source.table.spec.event_time
        return df.filter(present(time_column)).withColumn(
            self.start, window_start(time_column, self.size)
        )

    def _compute(self, *inputs: DataFrame, gathered: bool) -> DataFrame:
        return (self.compute_gathered if gathered else self.compute)(*inputs)
