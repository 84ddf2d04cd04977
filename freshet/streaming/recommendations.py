"""Streaming updates to the wide table from three sources: scores, impressions and clicks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.concurrency import run_concurrently
from freshet.functions.predicates import present
from freshet.operators.wide import union_by_name
from freshet.plans.recommendations import FEEDS, WIDE_LAYOUT, WideTable
from freshet.schemas import USER_ITEM_KEY, WIDE_TABLE
from freshet.sinks.quarantine import Quarantine
from freshet.sources.files import stream_table
from freshet.storage.workspace import resolve_job_root
from freshet.streaming.runner import AVAILABLE_NOW_TRIGGER, Pace, start_foreach_batch


def rec_wide_stream(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    trigger: Pace = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Merge three streams into one row per user and item, with each stream updating its own column.

    No join or streaming state is needed: the partial updates within each batch are merged and appended.
    """
    root = resolve_job_root(spark, root, "wide_table")
    table = WideTable(spark, root)
    quarantine = get_missing_key_quarantine(spark, root)
    table.create()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        missing_key_rows = batch_df.filter(~present(*USER_ITEM_KEY)).withColumns(
            {
                "seq": F.coalesce(*WIDE_LAYOUT.positions.values()),
                "reason": F.lit("no_key"),
            }
        )
        run_concurrently(
            spark,
            lambda: table.merge_in(batch_df.filter(present(*USER_ITEM_KEY)), batch_id),
            lambda: quarantine.set_aside(missing_key_rows, batch_id),
        )

    streams = {
        feed.name: stream_table(spark, data_dir, feed, trigger.files_per_batch)
        for feed in FEEDS
    }
    partial_updates = union_by_name(
        *[
            WIDE_LAYOUT.patches(name, stream, "seq").withColumn("feed", F.lit(name))
            for name, stream in streams.items()
        ]
    )
    start_foreach_batch(
        partial_updates, process_batch, root, table.name, trigger
    ).awaitTermination()
    return table.read()


def get_missing_key_quarantine(spark: SparkSession, root: str) -> Quarantine:
    """Return the quarantine of rows with an incomplete key for the job under ``root``."""
    return Quarantine(spark, root, WIDE_TABLE.name, {"feed": "string", "seq": "bigint"})
