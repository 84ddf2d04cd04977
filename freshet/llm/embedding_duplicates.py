"""Groups of near-duplicate vectors: spherical k-means cells, blocked cosine products and union-find.

Equal vectors are replaced by one of them. Each vector then lives in its nearest cell and visits every lower cell
that could hold a partner, so each close pair meets exactly once. Where cells rule out too little, all vectors of a
block share one. A crowded cell is compared in full, in tiles, and a tile block by block.
It reports link counts and a spanning forest, never its pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.llm.arrays import to_list_array
from freshet.llm.fitting import fit_per_group
from freshet.llm.staging import keeps_only_its_result, stage
from freshet.llm.tiles import replicate_to_tiles, map_tiles, iter_tile_sides
from freshet.llm.union_find import find_components, find_roots
from freshet.operators.joins import lookup_join

_MAX_PRODUCTS_PER_BATCH = 1 << 21
# Widens the reach of a vector by more than rounding can take from it.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class CellIndexConfig:
    """How vectors are dealt to cells. This decides the cost, never the result.

    There are enough cells, up to ``max_cells``, for the largest block to put about ``cell_rows`` in each, but a
    dense group stays in one. Their centres are fitted in ``passes`` steps to a sample with at most
    ``sample_values`` components in all, which bounds the fitting task and the centres that are broadcast. A task
    holds two chunks of at most about ``chunk_values`` components, and multiplies ``product_rows`` of each at a time.
    """

    cell_rows: int = 512
    max_cells: int = 16_384
    passes: int = 8
    sample_values: int = 1 << 23
    chunk_values: int = 1 << 21
    product_rows: int = 1024

    def chunks(self, rows: Column, length: Column) -> Column:
        """Into how many chunks a cell of ``rows`` vectors of that ``length`` is cut.

        Each vector is shuffled once per chunk. So chunks grow with their cell, as far as memory allows, and
        there are still tiles in proportion to the rows to keep all tasks busy.
        """
        return F.ceil(
            F.greatest(
                F.sqrt(rows / self.product_rows), rows * length / self.chunk_values
            )
        )


@keeps_only_its_result
def embedding_duplicate_groups(
    vectors: DataFrame,
    threshold: float = 0.93,
    block_column: str | None = None,
    index: CellIndexConfig = CellIndexConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """For each row: its integer id, ``n_links``, ``component_id`` (the smallest id reachable) and ``kept``.

    Rows are linked if their cosine, in double precision, is at least ``threshold``, their vectors have the same
    length and they agree in ``block_column``. Nothing links with a row whose id, block or vector is null, or whose
    vector is empty, zero or has a null or non-finite component; such rows are kept. A repeated row counts as
    another copy. Other columns are ignored, and no rows give no rows.
    """
    block = F.col(block_column) if block_column else F.lit(0)
    rows = vectors.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.col(vector_column).alias("vector"),
        block.alias("label"),
    )
    usable = rows.dropna().filter(_is_finite_nonzero(F.col("vector")))
    usable = usable.select(
        "id",
        "vector",
        F.struct("label", F.size("vector").alias("length")).alias("block"),
    )

    centres = vectors.sparkSession.sparkContext.broadcast(
        _fit_centres(usable, threshold, index)
    )

    @F.arrow_udf("array<int>")
    def cells_in_reach(batch: pa.Array) -> pa.Array:
        return _assign_cells(centres.value, threshold, batch)

    distinct = usable.groupBy("block", "vector").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    distinct = stage(distinct.withColumn("cells", cells_in_reach("vector")))
    compare = partial(_compare_vectors, threshold, index.product_rows)
    linked = stage(
        map_tiles(
            _build_tiles(distinct, index),
            compare,
            "id bigint, root bigint, links bigint",
        )
    )

    components = find_components(
        linked.filter("id <> root").select(
            F.col("id").alias("a"), F.col("root").alias("b")
        )
    )
    degrees = linked.groupBy("id").agg(F.sum("links").alias("links"))
    outcomes = (
        distinct.join(degrees, "id", "left")
        .join(components, "id", "left")
        .select(
            _hash_label_and_vector(F.col("block.label")),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component"),
        )
    )
    keyed = rows.select(
        "id",
        F.when(F.col("id").isNotNull(), _hash_label_and_vector(F.col("label"))).alias(
            "digest"
        ),
    )
    component = F.coalesce("component", "id")
    return lookup_join(
        keyed, stage(outcomes.filter("n_links > 0")), ["digest"], "id"
    ).select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def spherical_kmeans(points: np.ndarray, cells: int, passes: int) -> np.ndarray:
    """Unit centres for the unit ``points``, starting from the first of them. An empty cell stays where it is."""
    centres = points[:cells].copy()
    for _ in range(passes):
        sums = np.zeros_like(centres)
        np.add.at(sums, _find_nearest_centres(points, centres), points)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centres, where=norms > 0)
    return centres


def _is_finite_nonzero(vector: Column) -> Column:
    return F.forall(vector, lambda value: F.abs(value) < math.inf) & F.exists(
        vector, lambda value: value != 0
    )


def _hash_label_and_vector(label: Column) -> Column:
    """128 bits that stand for a row's label and vector. Hashes skip nulls, so those are told apart first."""
    parts = (
        label.isNull(),
        label,
        F.size("vector"),
        F.size(F.array_compact("vector")),
        "vector",
    )
    return F.array(*[F.xxhash64(F.lit(seed), *parts) for seed in range(2)]).alias(
        "digest"
    )


def _fit_centres(
    usable: DataFrame, threshold: float, index: CellIndexConfig
) -> dict[int, np.ndarray]:
    """Centres by vector length. Vectors of a length without centres all share one cell.

    Centres are used only if they send a vector to fewer cells than the undivided block would have chunks.
    """
    blocks = (
        usable.groupBy("block")
        .count()
        .withColumn("chunks", index.chunks(F.col("count"), F.col("block.length")))
    )
    largest, longest, chunks = blocks.agg(
        F.max("count"), F.max("block.length"), F.max("chunks")
    ).first()
    if not largest or largest <= index.cell_rows:
        return {}
    cells = min(index.max_cells, math.ceil(largest / index.cell_rows))
    size = min(32 * cells, index.sample_values // longest)
    sample = (
        usable.select("block.length", "vector", F.xxhash64("id", "vector").alias("lot"))
        .orderBy("lot")
        .limit(size)
    )
    fitted = fit_per_group(
        sample, "length", partial(_fit_sample, cells, index.passes, threshold)
    )
    return {
        length: centres for length, (centres, reach) in fitted.items() if reach < chunks
    }


def _fit_sample(
    cells: int, passes: int, threshold: float, sample: pa.Table
) -> tuple[np.ndarray, float]:
    """The centres, and to how many cells they send a vector of the sample on average."""
    points = _l2_normalise(sample.sort_by("lot")["vector"].combine_chunks()).astype(
        np.float32
    )
    _, firsts = np.unique(points, axis=0, return_index=True)
    points = points[np.sort(firsts)]
    centres = spherical_kmeans(points, cells, passes).astype(np.float64)
    centres = _deduplicate_centres(
        centres / np.linalg.norm(centres, axis=1, keepdims=True), threshold
    )
    reached = sum(
        int(_candidate_cell_mask(part, centres, threshold).sum())
        for part in _parts(points, centres)
    )
    return centres, reached / len(points)


def _deduplicate_centres(centres: np.ndarray, threshold: float) -> np.ndarray:
    """Without the centres that are near copies of a kept one. Their cells would all visit each other."""
    kept = np.ones(len(centres), bool)
    for number, centre in enumerate(centres):
        if kept[number]:
            kept[number + 1 :] &= centres[number + 1 :] @ centre < threshold
    return centres[kept]


def _assign_cells(
    centres: dict[int, np.ndarray], threshold: float, vectors: pa.ListArray
) -> pa.Array:
    """For each vector: the cells that it visits, and its own, which is the highest."""
    lengths = vectors.value_lengths().to_numpy()
    owners = [np.flatnonzero(~np.isin(lengths, list(centres)))]
    cells = [np.zeros(len(owners[0]), np.int32)]
    for length, own in centres.items():
        for rows in _parts(np.flatnonzero(lengths == length), own):
            row, cell = np.nonzero(
                _candidate_cell_mask(_l2_normalise(vectors.take(rows)), own, threshold)
            )
            owners.append(rows[row])
            cells.append(cell.astype(np.int32))
    owner = np.concatenate(owners)
    cell = np.concatenate(cells)
    return to_list_array(
        cell[np.argsort(owner, kind="stable")],
        np.bincount(owner, minlength=len(vectors)),
    )


def _candidate_cell_mask(
    points: np.ndarray, centres: np.ndarray, threshold: float
) -> np.ndarray:
    """Marks each point's own cell and every lower one that could hold a partner.

    A partner in another cell lies beyond the plane midway between the two centres, so that plane is no further
    from the point than the partner is.
    """
    cosines = points @ centres.T
    home = cosines.argmax(axis=1)
    lead = cosines.max(axis=1, keepdims=True) - cosines
    near = (
        lead
        <= _chord_distance(threshold) * _chord_distance(centres[home] @ centres.T)
        + _TOLERANCE
    )
    return near & (np.arange(len(centres)) <= home[:, None])


def _chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    """The distance between two unit vectors with that cosine."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _find_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [(part @ centres.T).argmax(axis=1) for part in _parts(points, centres)]
    )


def _parts(rows: np.ndarray, centres: np.ndarray) -> Iterator[np.ndarray]:
    step = max(1, _MAX_PRODUCTS_PER_BATCH // len(centres))
    return (rows[start : start + step] for start in range(0, len(rows), step))


def _build_tiles(distinct: DataFrame, index: CellIndexConfig) -> DataFrame:
    """Tiles in which the residents of a cell meet each other and its visitors. Visitors do not meet each other."""
    resident = F.col("resident")
    length = F.col("block.length")
    members = distinct.withColumn("home", F.array_max("cells")).withColumn(
        "cell", F.explode("cells")
    )
    members = members.withColumn("resident", F.col("cell") == F.col("home")).drop(
        "cells", "home"
    )
    sizes = members.groupBy("block", "cell").agg(
        index.chunks(F.count_if(resident), length).alias("resident_chunks"),
        index.chunks(F.count_if(~resident), length).alias("visitor_chunks"),
    )
    own = F.col("resident_chunks")
    visiting = F.col("visitor_chunks")
    lot = F.xxhash64("id")
    members = lookup_join(
        members, stage(sizes.filter(own > 0)), ["block", "cell"], "id", "inner"
    )
    chunk = F.when(resident, F.pmod(lot, own)).otherwise(own + F.pmod(lot, visiting))
    tiles = replicate_to_tiles(
        members,
        F.struct("block", "cell"),
        chunk,
        F.when(resident, own + visiting).otherwise(own),
    )
    return tiles.select("tile", "side", "id", "vector", "copies")


def _compare_vectors(
    threshold: float, product_rows: int, rows: pa.RecordBatch
) -> pa.RecordBatch:
    """For each linked vector: its links in these tiles, copies counted, and the root of its tree."""
    copies = rows["copies"].to_numpy()
    links = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    for left, right in iter_tile_sides(rows):
        if not (len(left) and len(right)):
            continue
        tile = slice(min(left[0], right[0]), max(left[-1], right[-1]) + 1)
        points = _l2_normalise(rows["vector"][tile])
        forest = np.arange(len(points))
        for a, b in _find_similar_pairs(
            points, left - tile.start, right - tile.start, threshold, product_rows
        ):
            np.add.at(links[tile], a, copies[tile][b])
            np.add.at(links[tile], b, copies[tile][a])
            forest = find_roots(len(forest), forest[a], forest[b])[forest]
        roots[tile] = tile.start + forest
    ids = rows["id"].to_numpy()
    return pa.record_batch({"id": ids, "root": ids[roots], "links": links}).filter(
        links > 0
    )


def _find_similar_pairs(
    points: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    threshold: float,
    product_rows: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Both ends of the links between two sides, one product at a time. Equal sides give each pair once."""
    lefts, rights = (
        np.split(side, range(product_rows, len(side), product_rows))
        for side in (left, right)
    )
    for some, others in (
        combinations_with_replacement(lefts, 2)
        if left[0] == right[0]
        else product(lefts, rights)
    ):
        close = points[some] @ points[others].T >= threshold
        i, j = np.nonzero(np.triu(close, 1) if some is others else close)
        if len(i):
            yield some[i], others[j]


def _l2_normalise(vectors: pa.ListArray) -> np.ndarray:
    """Equally long vectors as rows of length 1. Scaling first keeps the squares within range."""
    points = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    points /= np.abs(points).max(axis=1, keepdims=True)
    return points / np.linalg.norm(points, axis=1, keepdims=True)
