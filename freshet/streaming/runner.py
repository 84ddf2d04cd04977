"""Streaming query helpers. A job's checkpoints and tables share a root directory, so they resume together."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from freshet.functions.times import to_interval_string
from freshet.operators.wide import union_by_name
from freshet.session import default_settings

# State is stored on executor disks, and only its changelog is uploaded with each batch.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress reports costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger settings. A job runs and checkpoints a batch at the interval ``every`` until it is stopped.

    With ``every=None`` it processes the available files and terminates. ``files_per_batch`` limits
    the batch size; by default a batch reads all new files.
    """

    every: timedelta | None = timedelta(seconds=10)
    files_per_batch: int | None = None


DEFAULT_TRIGGER = Pace()
LOW_LATENCY_TRIGGER = Pace(every=timedelta(milliseconds=50))
AVAILABLE_NOW_TRIGGER = Pace(every=None)


def start_query(
    spark: SparkSession, writer: DataStreamWriter, root: str, name: str, trigger: Pace
) -> StreamingQuery:
    """Start ``writer``, or resume it from the checkpoint ``name`` under ``root``."""
    trigger_options = (
        {"availableNow": True}
        if trigger.every is None
        else {"processingTime": to_interval_string(trigger.every)}
    )
    settings = dict(STATE_STORE_SETTINGS)
    if spark.conf.get("spark.dynamicAllocation.enabled", "false") != "true":
        # State partitions cannot be changed later and are never coalesced, so match them to a fixed-size cluster.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with default_settings(spark, settings):
        return writer.trigger(**trigger_options).start(
            queryName=f"{name} in {root}",
            checkpointLocation=f"{root}/checkpoints/{name}",
        )


def start_foreach_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], object],
    root: str,
    name: str,
    trigger: Pace,
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` with each micro-batch and its zero-based batch ID.

    After a restart, the last batch may be replayed with the same rows and ID. Handlers pass the ID
    to the tables they write, which makes the replay idempotent.
    """
    return start_query(
        stream.sparkSession,
        stream.writeStream.foreachBatch(batch_handler),
        root,
        name,
        trigger,
    )


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Wait until ``query`` has processed all available data, and stop it when the block exits."""
    try:
        query.processAllAvailable()
        yield query
    finally:
        query.stop()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all ``queries`` to terminate. If one fails, stop the others and raise its exception."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Combine streams so they share one checkpoint. Use ``demultiplex_batch`` to split the resulting batches."""
    return union_by_name(
        *[stream.select(F.struct("*").alias(name)) for name, stream in streams.items()]
    )


def demultiplex_batch(batch_df: DataFrame, stream_name: str) -> DataFrame:
    """Extract one stream's rows from a batch produced by ``multiplex_streams``."""
    return batch_df.filter(F.isnotnull(stream_name)).select(f"{stream_name}.*")
