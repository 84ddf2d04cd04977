"""Per-region event-time window aggregations over the stream of inserted readings."""

import math
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.concurrency import run_concurrently
from freshet.functions.measures import total
from freshet.functions.predicates import INSERT, op_is, present
from freshet.functions.times import (
    EPOCH,
    FIVE_SECONDS,
    HOUR,
    to_interval_string,
    shift_timestamp,
)
from freshet.operators.keyed import deduplicate_deliveries
from freshet.plans.layers import USER_DEFAULTS, enrich_readings
from freshet.schemas import MEASURE_TYPE, READING_CHANGES, TOTAL_TYPE, USERS, TableSpec
from freshet.sources.files import read_table, stream_table
from freshet.storage.keyed import AggregatingTable
from freshet.storage.versioned import VersionedTable
from freshet.storage.workspace import resolve_job_root
from freshet.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    Pace,
    start_foreach_batch,
    start_query,
)

QUARTER_HOUR = timedelta(minutes=15)

REGION_LOAD = TableSpec(
    "region_load",
    {
        "region_id": "int",
        "window_start": "timestamp",
        "reading_count": "bigint",
        "total_consumption": TOTAL_TYPE,
        "max_consumption": MEASURE_TYPE,
    },
    ("region_id", "window_start"),
)
COUNTED_CHANGES = TableSpec("counted_changes", {"lsn": "bigint"}, ("lsn",))


def stream_inserted_readings(
    spark: SparkSession, data_dir: str, pace: Pace
) -> DataFrame:
    """Return a stream of inserted readings that have a consumption date."""
    changes = stream_table(spark, data_dir, READING_CHANGES, pace.files_per_batch)
    inserts = changes.filter(op_is(INSERT) & present("consumption_date"))
    return inserts.select("lsn", "user_id", "consumption_amount", "consumption_date")


def watermarked_region_windows(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    window: timedelta = FIVE_SECONDS,
    delay: timedelta = FIVE_SECONDS,
    pace: Pace = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Append each region's window totals to ``<root>/closed_windows`` once the watermark closes the window.

    Closed windows are evicted from the state store and never updated. A late reading is dropped if it
    arrives after the micro-batch that closed its window.
    """
    root = resolve_job_root(spark, root, "closed_windows")
    output_path = f"{root}/closed_windows"
    users = read_table(spark, data_dir, USERS)
    totals = aggregate_closed_windows(
        stream_inserted_readings(spark, data_dir, pace), users, window, delay
    )
    writer = totals.writeStream.format("parquet").option("path", output_path)
    start_query(spark, writer, root, "closed_windows", pace).awaitTermination()
    return spark.read.schema(totals.schema).parquet(output_path)


def aggregate_closed_windows(
    readings: DataFrame, users: DataFrame, window_size: timedelta, delay: timedelta
) -> DataFrame:
    """Return an append-mode stream of exact totals per region and tumbling window.

    Chains three aggregations. The first deduplicates readings and, unlike ``dropDuplicates``, does so
    before the shuffle. The second aggregates per user, which gives an exact distinct user count without
    keeping a set of users in state, and reduces even a hot user to one row per window before the join.
    The third aggregates per region.
    """
    # Spark's initial watermark is the Unix epoch, which would drop readings from unset clocks. Offset
    # event time by a whole number of windows so that it is measured from year 1 instead.
    epoch_offset = window_size * math.ceil(
        (EPOCH - datetime.min.replace(tzinfo=UTC)) / window_size
    )
    per_user = (
        readings.withColumn("time", shift_timestamp("consumption_date", epoch_offset))
        .withWatermark("time", to_interval_string(delay))
        .groupBy(
            F.window("time", to_interval_string(window_size)),
            "lsn",
            "user_id",
            "consumption_amount",
        )
        .count()
        .groupBy("window", "user_id")
        .agg(
            F.count("*").alias("readings"),
            F.sum("consumption_amount").alias("consumption"),
        )
    )
    per_region = (
        per_user.join(users.select("user_id", "region_id"), "user_id", "left")
        .groupBy(
            "window",
            F.coalesce("region_id", F.lit(USER_DEFAULTS["region_id"])).alias(
                "region_id"
            ),
        )
        .agg(
            F.sum("readings").alias("reading_count"),
            F.count("user_id").alias("user_count"),
            total("consumption").alias("total_consumption"),
        )
    )
    window_start = shift_timestamp("window.start", -epoch_offset).alias("stat_date")
    return per_region.select(
        "region_id", window_start, "reading_count", "user_count", "total_consumption"
    )


def region_load_monitor(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    window: timedelta = HOUR,
    slide: timedelta = QUARTER_HOUR,
    pace: Pace = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Maintain each region's load over a sliding window, including arbitrarily late readings.

    Without a watermark, Spark could never evict windows from the state store. Instead, each micro-batch
    appends its partial aggregates to a table that merges them on read.
    """
    root = resolve_job_root(spark, root, "region_load")
    load_table = AggregatingTable(spark, root, REGION_LOAD, max_consumption=F.max)
    counted_changes = VersionedTable(spark, root, COUNTED_CHANGES)
    users = read_table(spark, data_dir, USERS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        readings = deduplicate_deliveries(
            batch_df, counted_changes.read(batch_id - 1), "lsn"
        )
        partial_totals = enrich_readings(
            readings, users, "region_id", row_id="lsn"
        ).select(
            "region_id",
            F.window(
                "consumption_date",
                to_interval_string(window),
                to_interval_string(slide),
            )["start"].alias("window_start"),
            F.lit(1).alias("reading_count"),
            F.col("consumption_amount").alias("total_consumption"),
            F.col("consumption_amount").alias("max_consumption"),
        )
        run_concurrently(
            spark,
            lambda: load_table.merge_in(partial_totals, batch_id),
            lambda: counted_changes.append(readings, batch_id),
        )

    start_foreach_batch(
        stream_inserted_readings(spark, data_dir, pace),
        process_batch,
        root,
        load_table.name,
        pace,
    ).awaitTermination()
    return load_table.read()
