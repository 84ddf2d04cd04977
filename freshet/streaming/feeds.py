"""Append-only outputs in plain Parquet directories, readable without this library.

Each batch is written to a staging directory and renamed to its final path only once it is complete.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from freshet.concurrency import run_concurrently
from freshet.functions.times import utc_date
from freshet.operators.changes import row_images
from freshet.operators.keyed import filter_effective_changes, deduplicate_deliveries
from freshet.schemas import RAW_READINGS, READING_CHANGES, READINGS, TableSpec
from freshet.sinks.quarantine import Quarantine
from freshet.sources.files import read_verified, stream_table
from freshet.sources.literals import literal_table
from freshet.storage.folders import Folder
from freshet.storage.keyed import UpsertTable
from freshet.storage.workspace import (
    resolve_job_root,
    materialize_if_large,
    scratch_scope,
    make_unique_name,
)
from freshet.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    DEFAULT_TRIGGER,
    Pace,
    start_foreach_batch,
)

FEED = TableSpec(
    "reading_feed",
    {"lsn": "bigint", "row_kind": "string", **READINGS.types},
    ("lsn", "row_kind"),
)
ARCHIVE = TableSpec(
    "archive",
    {
        "lsn": "bigint",
        "op": "string",
        "commit_time": "timestamp",
        "commit_date": "date",
        **READINGS.types,
    },
    ("lsn",),
)


def reading_change_feed(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    trigger: Pace = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Emit the raw readings table's changes with before and after images, so downstream jobs can retract rows.

    The snapshot plus all ``+`` rows minus all ``-`` rows always equals the table. Files may be out of LSN
    order, so each batch reads and orders all available files, ignoring the file limit in ``trigger``. A write
    that arrives after a newer write to its key was emitted is quarantined; see ``get_late_write_quarantine``.
    """
    root = resolve_job_root(spark, root, "change_feed")
    folder = Folder(spark, root)
    output_path = folder.make(FEED.name)
    table = UpsertTable(spark, root, RAW_READINGS, ignore_deletes=True)
    quarantine = get_late_write_quarantine(spark, root)
    if table.version < 0:
        table.load_snapshot(read_verified(spark, data_dir, READINGS))

    def read_feed() -> DataFrame:
        return spark.read.schema(FEED.ddl).parquet(
            output_path, recursiveFileLookup=True
        )

    def write_feed_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_dir = f"{FEED.name}/batch-{batch_id:010d}"
        staging_dir = f"drafts/{make_unique_name('feed')}"
        if folder.exists(batch_dir):
            return
        with scratch_scope():
            writes = materialize_if_large(
                filter_effective_changes(batch_df, ignore_deletes=True)
                .select("lsn", *READINGS.columns)
                .distinct()
            )
            previous_rows = table.lookup(
                table.probe(writes.select(*READINGS.key).distinct()), version=batch_id
            )
            new_writes = writes
            if batch_id:
                new_writes = materialize_if_large(
                    table.newer_writes(writes, "lsn", version=batch_id)
                )
                late_writes = deduplicate_deliveries(
                    writes.select("lsn").join(new_writes, "lsn", "left_anti"),
                    read_feed(),
                    "lsn",
                )
                quarantine.set_aside(
                    late_writes.withColumn("reason", F.lit("overtaken")), batch_id - 1
                )
            row_images(previous_rows, new_writes, READINGS.key, "lsn").write.parquet(
                folder.path_of(staging_dir)
            )
        folder.publish(staging_dir, batch_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: write_feed_batch(batch_df, batch_id),
            lambda: table.upsert(batch_df, batch_id + 1, position="lsn"),
        )

    start_foreach_batch(
        stream_table(spark, data_dir, READING_CHANGES),
        process_batch,
        root,
        FEED.name,
        trigger,
    ).awaitTermination()
    return read_feed()


def get_late_write_quarantine(spark: SparkSession, root: str) -> Quarantine:
    """Return the quarantine of late writes for the feed under ``root``. It excludes duplicates of emitted writes."""
    return Quarantine(spark, root, FEED.name, {"lsn": "bigint"})


def stream_feed(spark: SparkSession, root: str) -> DataFrame:
    """Stream the existing and future output of ``reading_change_feed`` under ``root``."""
    return spark.readStream.schema(FEED.ddl).parquet(
        f"{root}/{FEED.name}", recursiveFileLookup=True
    )


def change_archive(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    trigger: Pace = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Archive the at-least-once log of reading changes exactly once, partitioned by commit date."""
    root = resolve_job_root(spark, root, "archive")
    start_archiving(
        stream_table(spark, data_dir, READING_CHANGES, trigger.files_per_batch),
        root,
        trigger,
    ).awaitTermination()
    return read_archive(spark, root)


def start_archiving(
    changes: DataFrame,
    root: str,
    trigger: Pace = DEFAULT_TRIGGER,
    on_written: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Start appending changes that are not yet archived. ``on_written`` runs before a batch is acknowledged.

    Changes are deduplicated against the archive itself. A duplicate has the same commit date and LSN as its
    original, so only the batch's date partitions and LSN range are scanned. This handles arbitrarily late
    duplicates, replayed batches and partially published batches without any separate state.
    """
    spark = changes.sparkSession
    folder = Folder(spark, root)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        dated_changes = batch_df.withColumn("commit_date", utc_date("commit_time"))
        partition_dirs = [
            f"{ARCHIVE.name}/commit_date={row[0]}"
            for row in dated_changes.select("commit_date").distinct().collect()
        ]
        existing_paths = [
            folder.path_of(partition_dir)
            for partition_dir in partition_dirs
            if folder.exists(partition_dir)
        ]
        archived_lsns = literal_table(spark, {"lsn": "bigint"}, [])
        if existing_paths:
            archived_lsns = spark.read.schema("lsn bigint").parquet(
                *existing_paths, recursiveFileLookup=True
            )

        part_name = make_unique_name(f"part={batch_id:010d}")
        new_changes = deduplicate_deliveries(
            dated_changes, archived_lsns, "lsn"
        ).sortWithinPartitions("commit_date", "lsn")
        new_changes.write.partitionBy("commit_date").parquet(
            folder.path_of(f"drafts/{part_name}")
        )
        for partition_dir in folder.names(f"drafts/{part_name}/commit_date=*"):
            folder.make(f"{ARCHIVE.name}/{partition_dir}")
            folder.publish(
                f"drafts/{part_name}/{partition_dir}",
                f"{ARCHIVE.name}/{partition_dir}/{part_name}",
            )
        if on_written:
            on_written(batch_id)

    return start_foreach_batch(changes, process_batch, root, ARCHIVE.name, trigger)


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """Read the archive under ``root``. Filters on ``commit_date`` use partition pruning."""
    return (
        spark.read.schema(ARCHIVE.ddl)
        .parquet(Folder(spark, root).make(ARCHIVE.name))
        .select(ARCHIVE.columns)
    )
