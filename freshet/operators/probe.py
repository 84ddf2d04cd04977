"""Look up a batch's keys in a much larger table without a full table scan."""

import operator
from collections.abc import Sequence
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.operators.bloom import against_filter, build_bloom_filter
from freshet.operators.joins import anti_join, restrict
from freshet.storage.workspace import (
    estimate_size_bytes,
    is_small,
    materialize,
    materialize_if_large,
)

MAX_RANGES = 32
CELLS = 4096
# Below this size per core, a full table scan is faster than computing the key ranges.
MIN_BYTES_PER_CORE = 32 * 2**20
# The Bloom filter is broadcast, so cap it at this many rows of two integers regardless of key count.
MAX_FILTER_WORDS = 1 << 21
KEYS_PER_WORD = 8


class KeyProbe:
    """A set of lookup ``keys``. ``ranged`` names an integer or timestamp key column that files tend to be sorted by.

    Parquet data skipping works for range filters but not for joins. A few ranges covering the keys
    are therefore pushed down to the scan, so the join only reads the remaining row groups and pages.
    """

    def __init__(self, keys: DataFrame, ranged: str):
        self._given = keys
        self.ranged = ranged

    @cached_property
    def keys(self) -> DataFrame:
        return materialize_if_large(self._given)

    def matching(self, rows: DataFrame, row_key: Sequence[str] = ()) -> DataFrame:
        """Return the ``rows`` that match on all key columns. Pass ``row_key`` if many rows may match one key."""
        return restrict(self.nearby(rows, self.ranged), self.keys, row_key)

    @cached_property
    def is_exact(self) -> bool:
        """Whether ``sift`` is guaranteed to return no false positives."""
        return is_small(self.keys)

    def sift(
        self, rows: DataFrame, column: str | None = None, width: int = 1
    ) -> DataFrame:
        """Prefilter ``rows`` to a superset of the matches, without a shuffle. See ``nearby`` for the parameters.

        Key sets too large to broadcast allow false positives: the same keys in every table, with all their rows.
        """
        if self.is_exact:
            return restrict(rows, self.keys)
        return against_filter(
            rows.filter(self.covers(column or self.ranged, width)),
            self._whole_key,
            *self._filter
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches, without a shuffle."""
        if self.is_exact:
            return restrict(rows, self.keys), anti_join(rows, self.keys)
        apply_bloom_filter = partial(
            against_filter, rows, self._whole_key, *self._filter
        )
        return apply_bloom_filter("left_semi"), apply_bloom_filter("left_anti")

    def nearby(self, rows: DataFrame, column: str, width: int = 1) -> DataFrame:
        """Keep at least the ``rows`` with ``column`` in ``[key, key + width)``, using microseconds for timestamps."""
        return (
            rows.filter(self.covers(column, width))
            if _should_use_data_skipping(rows)
            else rows
        )

    def covers(self, column: str, width: int = 1) -> Column:
        """Build the range predicate used by ``nearby``."""
        ranges, has_null = self._coverage
        value = F.col(column)
        predicates = [
            value.between(self._literal(low), self._literal(high + width - 1))
            for low, high in ranges
        ]
        return reduce(
            operator.or_, predicates, value.isNull() if has_null else F.lit(False)
        )

    @cached_property
    def _whole_key(self) -> Column:
        return F.struct(
            *[F.col(name).cast(sql_type) for name, sql_type in self.keys.dtypes]
        )

    @cached_property
    def _filter(self) -> tuple[DataFrame, int]:
        num_words = _bloom_word_count(self.keys.count())
        return (
            materialize(build_bloom_filter(self.keys, self._whole_key, num_words)),
            num_words,
        )

    @cached_property
    def _is_time(self) -> bool:
        return dict(self.keys.dtypes)[self.ranged] == "timestamp"

    @cached_property
    def _coverage(self) -> tuple[list[tuple[int, int]], bool]:
        """Inclusive ranges covering the keys, split at the widest gaps, and whether any key is null."""
        values = self.keys.select(
            (F.unix_micros if self._is_time else F.col)(self.ranged).alias("value")
        )
        low, high, nulls = values.agg(
            F.min("value"), F.max("value"), F.count_if(F.isnull("value"))
        ).first()
        if low is None:
            return [], nulls > 0
        by_bucket = values.dropna().groupBy(
            F.width_bucket("value", F.lit(low), F.lit(high), CELLS)
        )
        buckets = sorted(
            (first, last)
            for _, first, last in by_bucket.agg(
                F.min("value"), F.max("value")
            ).collect()
        )
        widest_gap_indices = sorted(
            range(1, len(buckets)), key=lambda i: buckets[i - 1][1] - buckets[i][0]
        )
        starts = [0, *sorted(widest_gap_indices[: MAX_RANGES - 1])]
        ends = [*starts[1:], len(buckets)]
        return [
            (buckets[start][0], buckets[end - 1][1])
            for start, end in zip(starts, ends, strict=True)
        ], nulls > 0

    def _literal(self, value: int) -> Column:
        return F.timestamp_micros(F.lit(value)) if self._is_time else F.lit(value)


def filter_by_key_ranges(rows: DataFrame, *probes: KeyProbe) -> DataFrame:
    """Prefilter ``rows`` to a superset of those matching any probe's keys on its ``ranged`` column."""
    if not _should_use_data_skipping(rows):
        return rows
    return rows.filter(
        reduce(operator.or_, [probe.covers(probe.ranged) for probe in probes])
    )


def anti_join_with_bloom_filter(
    rows: DataFrame, keys: DataFrame, key_count: int
) -> DataFrame:
    """Compute an exact ``anti_join`` without shuffling all ``rows``. ``key_count`` only sizes the Bloom filter."""
    if is_small(keys) or is_small(rows):
        return anti_join(rows, keys)
    key = F.struct(*keys.columns)
    num_words = _bloom_word_count(key_count)
    bloom = build_bloom_filter(keys, key, num_words)
    candidates, unmatched = (
        against_filter(rows, key, bloom, num_words, how)
        for how in ("left_semi", "left_anti")
    )
    # Most candidates are true matches, so anti-join just their keys and fetch full rows only for false positives.
    false_positive_keys = anti_join(candidates.select(*keys.columns), keys)
    prefiltered = against_filter(
        candidates,
        key,
        build_bloom_filter(false_positive_keys, key, num_words),
        num_words,
    )
    return unmatched.union(restrict(prefiltered, false_positive_keys))


def _bloom_word_count(key_count: int) -> int:
    return min(MAX_FILTER_WORDS, key_count // KEYS_PER_WORD + 1)


def _should_use_data_skipping(rows: DataFrame) -> bool:
    return (
        estimate_size_bytes(rows)
        >= MIN_BYTES_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
    )
