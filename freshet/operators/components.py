"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.operators.joins import lookup_join
from freshet.storage.workspace import (
    is_small,
    materialize,
    materialize_if_large,
    compute_and_write,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node in the undirected, non-null ``edges`` (``a``, ``b``).

    ``component`` is an arbitrary node of the component. Each iteration merges every node into the member of
    its neighbourhood with the lowest hash. This removes a constant fraction of the nodes regardless of
    topology, so even long chains need only a logarithmic number of iterations, each on a smaller graph.
    """
    return compute_and_write(lambda: _contract_graph(edges))


def _contract_graph(input_edges: DataFrame) -> DataFrame:
    merge_history: list[DataFrame] = []
    edges = materialize(_distinct_edges(input_edges))
    while not merge_history or not edges.isEmpty():
        merges = materialize_if_large(
            _choose_merge_targets(edges, seed=len(merge_history))
        )
        contracted = edges.withColumn("edge", F.xxhash64("a", "b"))
        for endpoint in ("a", "b"):
            contracted = _relabel(contracted, endpoint, merges, spread_by="edge")
        edges = materialize(_distinct_edges(contracted.filter("a <> b")))
        merge_history.append(merges)

    # Compose the merges in reverse order so that the nodes of a large iteration are shuffled only once.
    later_merges: list[DataFrame] = []
    for merges in reversed(merge_history[1:]):
        later_merges = (
            [merges, *later_merges]
            if is_small(merges)
            else [materialize(_compose_merges(merges, later_merges))]
        )
    return _compose_merges(merge_history[0], later_merges)


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    target = F.when(hash_node("a") <= hash_node("b"), F.col("a")).otherwise(F.col("b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), target.alias("winner")
    )
    return candidates.groupBy("node").agg(
        F.min_by("winner", hash_node("winner")).alias("component")
    )


def _compose_merges(merges: DataFrame, later_merges: list[DataFrame]) -> DataFrame:
    for next_merges in later_merges:
        merges = _relabel(merges, "component", next_merges, spread_by="node")
    return merges


def _relabel(
    df: DataFrame, column: str, merges: DataFrame, spread_by: str
) -> DataFrame:
    """Replace each node in ``column`` with its merge target, if it has one."""
    targets = merges.select(
        F.col("node").alias(column), F.col("component").alias("_merged")
    )
    joined = lookup_join(df, targets, [column], spread_by)
    return joined.withColumn(column, F.coalesce("_merged", column)).drop("_merged")
