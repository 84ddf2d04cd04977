"""Test that skew-handling operators match their standard equivalents and balance rows across partitions."""

import random

import pytest
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from freshet.operators import ordered
from freshet.operators.components import connected_components
from freshet.operators.joins import (
    SLOTS_PER_TASK,
    find_skewed_keys,
    lookup_join,
    restrict,
)
from freshet.operators.top import top_per_group
from freshet.session import get_shuffle_partitions
from tests.support import (
    NO_BROADCAST,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)

ROWS = 60_000
# Disable AQE so that results keep the partitioning of the last shuffle.
CLUSTER_LIKE_CONF = {
    **NO_BROADCAST,
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "40",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and a third have a null key."""
    return spark.range(ROWS).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


def largest_task_share(df, column: str) -> float:
    partition_stats_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.max(column)
    )
    return max(partition.rows for partition in partition_stats_df.collect()) / ROWS


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_join_and_balances_partitions(spark, skewed, how):
    dimension_df = spark.range(0, ROWS, 2).selectExpr("id AS key", "id * 10 AS value")
    with settings(spark, CLUSTER_LIKE_CONF):
        salted_df = lookup_join(skewed, dimension_df, ["key"], "id", how)
        unsalted_df = skewed.join(dimension_df, "key", how)
        assert collect_sorted_rows(salted_df) == collect_sorted_rows(unsalted_df)
        assert (
            largest_task_share(salted_df, "value")
            < 0.1
            < 0.33
            < largest_task_share(unsalted_df, "value")
        )


def test_lookup_join_broadcasts_small_dimension_without_shuffle(spark, skewed):
    plan = get_physical_plan(
        lookup_join(
            skewed, spark.range(10).selectExpr("id AS key", "1 AS value"), ["key"], "id"
        )
    )
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_restrict_without_broadcast_spreads_hot_keys_across_partitions(spark, skewed):
    with settings(spark, CLUSTER_LIKE_CONF):
        matched_df = restrict(
            skewed, create_df(spark, "key bigint", [[None], [0], [1]]), row_key=["id"]
        )
        assert matched_df.count() == 2 * ROWS // 3 + 1
        assert largest_task_share(matched_df, "id") < 0.1


def test_aqe_splits_remaining_skewed_partitions(spark, skewed):
    small_partitions_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1kb",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1kb",
        "spark.sql.shuffle.partitions": "40",
    }
    with settings(spark, NO_BROADCAST | small_partitions_conf):
        matched_df = restrict(
            skewed, create_df(spark, "key bigint", [[None], [0], [1]])
        )
        assert len(matched_df.collect()) == 2 * ROWS // 3 + 1
        assert "skew=true" in get_physical_plan(matched_df)


@pytest.mark.parametrize("distinct_keys", [1, 31, 32, 1000])
def test_skewed_key_count_stays_below_slot_count(spark, distinct_keys):
    df = spark.range(distinct_keys * 10).select(
        (F.col("id") % distinct_keys).alias("key")
    )
    assert find_skewed_keys(
        df, ["key"]
    ).count() < SLOTS_PER_TASK * get_shuffle_partitions(spark)


@pytest.mark.parametrize("partition_by", [["key"], []])
def test_scan_in_order_balances_partitions(spark, skewed, partition_by):
    with settings(spark, CLUSTER_LIKE_CONF):
        numbered_df = ordered.scan_in_order(
            skewed, partition_by, ["id"], place=ordered.row_number()
        )
        assert largest_task_share(numbered_df, "place") < 0.15


@search(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    rows=st.lists(
        st.tuples(*[st.sampled_from([None, -1, 0, 0, 0, 7])] * 3),
        min_size=20,
        max_size=120,
    )
    | st.just([]),
    partition_by=st.sampled_from([["key"], []]),
)
def test_scan_in_order_matches_builtin_window_functions(spark, rows, partition_by):
    df = create_df(
        spark,
        "key int, time int, value int, id int",
        [(*row, row_id) for row_id, row in enumerate(rows)],
    )
    value = F.col("value")
    window = Window.partitionBy(*partition_by).orderBy("time", "id")
    expected_df = df.select(
        "*",
        F.row_number().over(window),
        F.coalesce(F.sum(value).over(window), F.lit(0)),
        F.max(value).over(window),
        F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lag(F.struct(value)).over(window),
        F.lead(F.struct(value)).over(window),
    )
    with settings(spark, NO_BROADCAST):
        actual_df = ordered.scan_in_order(
            df,
            partition_by,
            ["time", "id"],
            number=ordered.row_number(),
            sum=ordered.running_sum(value),
            max=ordered.running_max(value),
            max_before=ordered.max_before(value),
            previous=ordered.previous_row("value"),
            next=ordered.next_row("value"),
        )
        assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_top_per_group_applies_partial_limit_before_shuffle(skewed):
    plan = get_physical_plan(top_per_group(skewed, ["key"], [F.desc("id")], 3))
    assert "row_number(), 3, Partial" in plan.split("Exchange")[-1]


def test_top_per_group_prefilters_salted_groups_for_large_k(spark):
    top_df = top_per_group(
        spark.range(30_000).withColumn("group", F.lit(0)),
        ["group"],
        [F.desc("id")],
        1500,
    )
    assert "xxhash64" in get_physical_plan(top_df)
    assert collect_sorted_rows(top_df.select("ranking", "id")) == [
        (rank, 30_000 - rank) for rank in range(1, 1501)
    ]


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(1000, leaf) for leaf in range(1001, 1100)],
        (-7, -7),
        (1000, 1001),
    ]
    components_df = connected_components(create_df(spark, "a bigint, b bigint", edges))
    component_stats_df = (
        components_df.groupBy("component")
        .agg(F.min("node"), F.count("*"))
        .drop("component")
    )
    assert collect_sorted_rows(component_stats_df) == [(-7, 1), (0, 300), (1000, 100)]
