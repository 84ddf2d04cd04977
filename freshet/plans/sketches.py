"""Approximate aggregations using mergeable sketches, which shuffle one sketch per task instead of the raw values."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.functions.predicates import present
from freshet.operators.wide import union_by_name
from freshet.plans.layers import GROUP, assign_dates
from freshet.plans.summaries import read_enriched_snapshot
from freshet.schemas import AUCTION_EVENTS, BIDS, IMPRESSIONS, READINGS, TableSpec
from freshet.session import get_shuffle_partitions
from freshet.sources.envelopes import matches_event_type
from freshet.sources.files import read_table
from freshet.storage.versioned import VersionedTable
from freshet.storage.workspace import resolve_job_root

# 2**15 registers: at most 32 KiB per sketch, with a standard error of 0.6%.
USER_SKETCH_BITS = 15
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000
# Counters per potential hot key, which keeps the error under a tenth of the requested share.
COUNTERS_PER_HOT_KEY = 40

USER_SKETCHES = TableSpec(
    "region_user_sketches",
    {
        "region_id": "int",
        "stat_date": "date",
        "reading_count": "bigint",
        "users": "binary",
    },
    tuple(GROUP),
)


def approx_region_users(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Estimate distinct users per region and day, and per region across all days (with a null date).

    Stores one HyperLogLog sketch per region and day, and derives all estimates from those sketches.
    """
    readings = assign_dates(
        read_enriched_snapshot(spark, data_dir, "region_id").filter(present("user_id"))
    )
    sketches = VersionedTable(
        spark, resolve_job_root(spark, root, "sketches"), USER_SKETCHES
    )
    sketches.replace(
        readings.groupBy(*GROUP).agg(
            F.count("*").alias("reading_count"),
            F.hll_sketch_agg("user_id", USER_SKETCH_BITS).alias("users"),
        )
    )
    return estimate_distinct_users(sketches.read())


def estimate_distinct_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users from the stored daily ``sketches`` and from their union per region."""
    region_sketches = sketches.groupBy("region_id").agg(
        F.sum("reading_count").alias("reading_count"),
        F.hll_union_agg("users").alias("users"),
    )
    estimate = F.hll_sketch_estimate("users").alias("approx_users")
    return union_by_name(sketches, region_sketches).select(
        *GROUP, "reading_count", estimate
    )


def approx_consumption_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of consumption per region and usage type."""
    quantiles = F.percentile_approx(
        "consumption_amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    aggregated = (
        read_enriched_snapshot(spark, data_dir, "region_id", "usage_type")
        .filter(present("consumption_amount"))
        .groupBy("region_id", "usage_type")
        .agg(F.count("*").alias("reading_count"), quantiles.alias("quantiles"))
    )
    quantile_columns = {
        name: F.get("quantiles", index) for index, name in enumerate(QUANTILES)
    }
    return aggregated.withColumns(quantile_columns).drop("quantiles")


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the users, auctions and items that account for roughly ``share`` or more of their table's rows."""
    bids = read_table(spark, data_dir, AUCTION_EVENTS).filter(matches_event_type(BIDS))
    keys_by_table = {
        READINGS.name: read_table(spark, data_dir, READINGS).select("user_id"),
        AUCTION_EVENTS.name: bids.select("bid.auction"),
        IMPRESSIONS.name: read_table(spark, data_dir, IMPRESSIONS).select("item_id"),
    }
    return union_by_name(
        *[find_hot_keys(name, keys, share) for name, keys in keys_by_table.items()]
    )


def find_hot_keys(table_name: str, keys: DataFrame, share: float) -> DataFrame:
    """Return every value with at least ``share`` of a single column's non-null rows, and none with under half that.

    A frequent-items sketch needs one pass and shuffles no keys. Per-task sketches are merged in two
    stages so that no single task receives them all. The threshold is midway between ``share`` and
    ``share / 2``, leaving a margin on each side that exceeds the sketch's error.
    """
    threshold = 0.75 * share
    capacity = F.lit(math.ceil(COUNTERS_PER_HOT_KEY / share))
    top_k = F.lit(math.ceil(2 / share))
    partial_sketches = (
        keys.toDF("key")
        .filter(present("key"))
        .groupBy(
            F.pmod(
                F.spark_partition_id(), F.lit(get_shuffle_partitions(keys.sparkSession))
            )
        )
        .agg(
            F.count("*").alias("rows"),
            F.call_function("approx_top_k_accumulate", "key", capacity).alias("sketch"),
        )
    )
    top = F.call_function(
        "approx_top_k_estimate",
        F.call_function("approx_top_k_combine", "sketch", capacity),
        top_k,
    )
    summary = partial_sketches.groupBy(F.lit(table_name).alias("table_name")).agg(
        F.sum("rows").alias("total_rows"), top.alias("top")
    )
    candidates = summary.select("table_name", "total_rows", F.inline("top"))
    return candidates.filter(
        F.col("count") >= threshold * F.col("total_rows")
    ).selectExpr(
        "table_name",
        "CAST(item AS string) AS key_value",
        "total_rows",
        "count AS approx_rows",
    )
