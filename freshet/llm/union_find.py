"""Connected components by union-find, each labelled with its minimum id."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.llm.staging import stage
from freshet.operators.components import connected_components
from freshet.operators.joins import lookup_join

LINKS_PER_TASK = 1_000_000


def find_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return ``id`` and ``component`` (the minimum reachable id) for each node in ``links`` (bigint ``a``, ``b``).

    Each task uses union-find to reduce up to roughly ``links_per_task`` edges to a spanning forest. Forests from
    multiple tasks are then merged by distributed graph contraction. ``links`` is read twice.
    """
    num_tasks = math.ceil(links.count() / links_per_task)
    edges = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    partitioned = (
        edges.repartitionByRange(num_tasks, "a", "b")
        if num_tasks > 1
        else edges.repartition(1)
    )
    forests = stage(
        partitioned.mapInArrow(_build_spanning_forest, "id bigint, component bigint")
    )
    if num_tasks <= 1:
        return forests
    components = connected_components(forests.toDF("a", "b"))
    min_ids = stage(
        components.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    labelled = lookup_join(components, min_ids, ["component"], spread_by="node")
    return stage(
        labelled.select(F.col("node").alias("id"), F.col("smallest").alias("component"))
    )


def find_roots(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the root of each node in ``0 .. num_nodes - 1``, using vectorised union-find with path compression."""
    parent = np.arange(num_nodes)
    while (unmerged := a != b).any():
        a, b = a[unmerged], b[unmerged]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        a, b = parent[a], parent[b]
    return parent


def _build_spanning_forest(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if edges:
        ids, nodes = np.unique(np.hstack(edges).ravel(), return_inverse=True)
        yield pa.record_batch(
            {"id": ids, "component": ids[find_roots(len(ids), *np.split(nodes, 2))]}
        )
