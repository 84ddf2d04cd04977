"""Tiled pairwise comparison within groups, without sending a whole group to one task or materialising its pairs.

Each group is split into chunks of bounded size. A tile compares one chunk with itself or two chunks with
each other, so every pair of rows is compared in exactly one tile.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.llm.arrays import differs_from_previous


def replicate_to_tiles(
    df: DataFrame, group: Column, chunk: Column, num_chunks: Column
) -> DataFrame:
    """Replicate each row to the tiles that pair its ``chunk`` with the first ``num_chunks`` chunks of its ``group``.

    Adds the ``tile`` key and a ``side`` column, which is 0 in a single-chunk tile and -1 or 1 otherwise.
    """
    replicas = df.withColumn("_other", F.explode(F.sequence(F.lit(0), num_chunks - 1)))
    tile = F.xxhash64(group, F.least(chunk, "_other"), F.greatest(chunk, "_other"))
    return replicas.withColumns(
        {"tile": tile, "side": F.signum(chunk - F.col("_other")).cast("int")}
    ).drop("_other")


def iter_tile_sides(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of both sides of each tile. For a single-chunk tile, both are the same object."""
    sides = batch["side"].to_numpy()
    starts = np.flatnonzero(differs_from_previous(batch["tile"].to_numpy()))
    for start, stop in pairwise([*starts.tolist(), len(batch)]):
        indices = np.arange(start, stop)
        yield (
            (indices[sides[indices] < 0], indices[sides[indices] > 0])
            if sides[start]
            else (indices, indices)
        )


def map_tiles(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to batches of complete tiles. Most tiles are tiny, so one call per tile would be too expensive."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            tiles = batch["tile"].to_numpy()
            last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
            if last_tile_start or (
                pending and pending[0]["tile"][0].as_py() != tiles[-1]
            ):
                yield func(pa.concat_batches([*pending, batch[:last_tile_start]]))
                pending = []
            pending.append(batch[last_tile_start:])
        if pending:
            yield func(pa.concat_batches(pending))

    return (
        df.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(process_partition, schema)
    )
