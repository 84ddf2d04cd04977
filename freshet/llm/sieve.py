"""Prefilter joins with a bounded-size blocked Bloom filter to avoid shuffling rows that cannot match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.operators.bloom import against_filter, build_bloom_filter
from freshet.operators.joins import anti_join
from freshet.storage.workspace import is_small

# The filter is broadcast. It is capped at this many rows of two integers, regardless of the number of keys.
WORDS = 1 << 20


def bloom_prefilter(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Return all ``rows`` whose ``column`` is in ``keys``, plus false positives that grow as the filter saturates."""
    return _apply_bloom_filter(rows, keys, column, "left_semi")


def bloom_anti_join(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Return exactly the ``rows`` whose ``column`` is not in ``keys``, shuffling only ``bloom_prefilter`` matches."""
    keys = keys.select(column)
    if is_small(keys):
        return anti_join(rows, keys)
    return _apply_bloom_filter(rows, keys, column, "left_anti").union(
        anti_join(bloom_prefilter(rows, keys, column), keys)
    )


def _apply_bloom_filter(
    rows: DataFrame, keys: DataFrame, column: str, how: str
) -> DataFrame:
    return against_filter(
        rows, rows[column], build_bloom_filter(keys, F.col(column), WORDS), WORDS, how
    )
