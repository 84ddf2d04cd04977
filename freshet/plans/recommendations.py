"""Batch jobs over the score, impression and click logs.

Updates are last-write-wins, even when the new value is null. Counts are overwritten, not accumulated.
"""

import logging
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.concurrency import run_concurrently
from freshet.functions.predicates import is_true, is_finite, present
from freshet.operators.keyed import latest_per_key
from freshet.operators.top import top_per_group
from freshet.operators.wide import WideLayout, union_by_name
from freshet.schemas import (
    CLICKS,
    IMPRESSIONS,
    USER_ITEM_KEY,
    SCORES,
    WIDE_TABLE,
    TableSpec,
)
from freshet.sources.files import read_table
from freshet.storage.catalog import BucketSpec, CatalogDatabase
from freshet.storage.keyed import PartialUpdateTable
from freshet.storage.workspace import materialize_if_large

LOG = logging.getLogger(__name__)

FEEDS = (SCORES, IMPRESSIONS, CLICKS)
WIDE_LAYOUT = WideLayout(
    USER_ITEM_KEY,
    {
        SCORES.name: ["rec_score"],
        IMPRESSIONS.name: ["imp_cnt"],
        CLICKS.name: ["click_cnt"],
    },
)

# Maps each feed's value and timestamp columns to their names in the union of the three feeds.
_FEED_COLUMN_MAPPING = {
    "rec_score": "score",
    "imp_cnt": "event_count",
    "click_cnt": "event_count",
    "rec_ts": "event_time",
    "imp_ts": "event_time",
    "clk_ts": "event_time",
}


class WideTable(PartialUpdateTable):
    """Persisted wide table, updated by the three logs and optionally by a model that writes the score column.

    A model score has no sequence number in the score log. It records which logged write it overrides, and applies
    until a later write arrives.
    """

    _LOGGED_AT = WIDE_LAYOUT.positions[SCORES.name]
    _LEARNED = {"_learned_score": "double", "_replaces": "bigint"}

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(
            spark,
            root,
            WIDE_TABLE,
            WideLayout(
                USER_ITEM_KEY, {**WIDE_LAYOUT.owners, "model": list(self._LEARNED)}
            ),
        )
        self.bookkeeping |= self._LEARNED

    def rescore(self, score_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Update only the score column. ``score_fn`` must return its input rows with a new ``rec_score``."""
        rescored = score_fn(materialize_if_large(self.merge(self.stored()))).withColumn(
            "based_on", F.lit(self.version)
        )
        renames = {"rec_score": "_learned_score", self._LOGGED_AT: "_replaces"}
        self.patch(
            "model",
            rescored.drop(*self._LEARNED).withColumnsRenamed(renames),
            "based_on",
        )

    def _visible(self, merged: DataFrame) -> DataFrame:
        if "rec_score" in merged.columns:
            model_score = F.when(
                F.equal_null(self._LOGGED_AT, "_replaces"), F.col("_learned_score")
            )
            merged = merged.withColumn(
                "rec_score", F.coalesce(model_score, "rec_score")
            )
        return super()._visible(merged)


def read_partial_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the partial updates from all three logs, dropping rows with a null key column."""
    patches = [
        WIDE_LAYOUT.patches(feed.name, read_table(spark, data_dir, feed), "seq")
        for feed in FEEDS
    ]
    return union_by_name(*patches).filter(present(*USER_ITEM_KEY))


def rec_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest score, impressions and clicks per user and item, using one shuffle and no join."""
    return WIDE_LAYOUT.merge(read_partial_updates(spark, data_dir)).select(
        WIDE_TABLE.columns
    )


def rec_inputs_load(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    buckets: int = 3,
    root: str | None = None,
) -> DataFrame:
    """Upsert the three logs into three tables bucketed by user and item, and return their union.

    The tables keep each row's ``seq``, so loading stale or duplicate writes is a no-op.
    """
    target = CatalogDatabase(spark, database, root)
    bucket_spec = BucketSpec(USER_ITEM_KEY, buckets)

    def upsert_feed(feed: TableSpec) -> DataFrame:
        spec = replace(feed, key=USER_ITEM_KEY)
        updates = read_table(spark, data_dir, feed)
        if (
            rejected_count := updates.filter(~present(*USER_ITEM_KEY))
            .select("seq")
            .distinct()
            .count()
        ):
            LOG.warning(
                "rejected %d rows of %s without a whole key", rejected_count, feed.name
            )
        target.create(spec, bucket_spec)
        combined = target.table(spec).unionByName(
            updates.filter(present(*USER_ITEM_KEY))
        )
        target.replace_rows(
            spec, latest_per_key(combined, USER_ITEM_KEY, "seq"), bucket_spec
        )
        return (
            target.table(spec)
            .withColumnsRenamed(_FEED_COLUMN_MAPPING)
            .withColumn("feed", F.lit(feed.name))
        )

    tables = run_concurrently(spark, *[partial(upsert_feed, feed) for feed in FEEDS])
    return union_by_name(*tables).select(
        "feed", *USER_ITEM_KEY, "score", "event_count", "event_time"
    )


def item_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user count, total impressions and clicks, click-through rate and mean score per item."""
    impressions, clicks = (
        F.coalesce(F.sum(name), F.lit(0)) for name in ("imp_cnt", "click_cnt")
    )
    return (
        rec_wide_table(spark, data_dir)
        .groupBy("item_id")
        .agg(
            F.count("*").alias("user_count"),
            impressions.alias("imp_total"),
            clicks.alias("click_total"),
            F.when(impressions > 0, clicks / impressions).alias("click_rate"),
            F.avg(F.when(is_finite("rec_score"), F.col("rec_score"))).alias(
                "avg_score"
            ),
        )
    )


def top_recommendations(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Return each user's top ``count`` unclicked items by score."""
    candidates = rec_wide_table(spark, data_dir).filter(
        is_finite("rec_score") & ~is_true(F.col("click_cnt") > 0)
    )
    top_items = top_per_group(
        candidates, ["user_id"], [F.desc("rec_score"), F.asc("item_id")], count
    )
    return top_items.select("user_id", "ranking", "item_id", "rec_score", "imp_cnt")
