"""Merge partial updates from multiple writers into wide rows without a join."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


@dataclass(frozen=True)
class WideLayout:
    """The key of a wide table and the columns owned exclusively by each writer.

    Each writer has its own position column, which is null in rows it did not write. This distinguishes
    an explicit null from a missing value. Positions are never compared across writers.
    """

    key: Sequence[str]
    owners: Mapping[str, Sequence[str]]

    @property
    def positions(self) -> dict[str, str]:
        return {writer: f"_position_{writer}" for writer in self.owners}

    def patches(self, writer: str, log: DataFrame, order: str) -> DataFrame:
        """Convert a writer's ``log`` to partial updates that can be unioned with those of other writers."""
        return log.select(
            *self.key, *self.owners[writer], F.col(order).alias(self.positions[writer])
        )

    def merge(self, patches: DataFrame) -> DataFrame:
        """Return one row per key with each writer's latest values. The output can be merged again."""
        aggregations = []
        for writer, position in self.positions.items():
            owned_columns = [
                name for name in self.owners[writer] if name in patches.columns
            ]
            aggregations += [
                F.max_by(name, position).alias(name) for name in owned_columns
            ]
            aggregations.append(F.max(position).alias(position))
        return patches.groupBy(*self.key).agg(*aggregations)
