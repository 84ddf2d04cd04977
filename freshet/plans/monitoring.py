"""Throughput, freshness and latency of the pipeline, computed from its logs rather than by polling."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freshet.functions.predicates import DELETE, INSERT, is_finite, op_is, present
from freshet.functions.times import (
    FIVE_SECONDS,
    micros_between,
    seconds_between,
    shift_timestamp,
    utc_date,
    window_start,
)
from freshet.operators.joins import lookup_join
from freshet.operators.keyed import filter_effective_changes
from freshet.operators.ordered import running_max, running_sum, scan_in_order
from freshet.operators.wide import union_by_name
from freshet.plans.layers import assign_dates
from freshet.schemas import (
    DASHBOARD_WRITES,
    OPERATION_TIMINGS,
    READING_CHANGES,
    READINGS,
)
from freshet.sources.files import read_table, read_source_rows
from freshet.storage.workspace import materialize, materialize_if_large

SESSION_DURATION = timedelta(seconds=300)
LATENCY_TARGET = timedelta(seconds=1)

# Grades for a run's mean latency, by exclusive upper bound in ms: excellent, good, fair; otherwise needs tuning.
LATENCY_GRADES = ((10, "优秀"), (50, "良好"), (100, "一般"))
WORST_GRADE = "需优化"


def monitor_samples(
    spark: SparkSession, data_dir: str, every: timedelta = FIVE_SECONDS
) -> DataFrame:
    """Return source count, sink count, throughput and latency at the end of each interval with a reading change."""
    return _compute_monitor_samples(spark, data_dir, every).select(
        shift_timestamp("start", every).alias("sample_time"),
        "source_count",
        "sink_count",
        (F.col("growth") / every.total_seconds()).alias("tps"),
        (F.col("latency_micros") / 1e6).alias("latency_seconds"),
    )


def monitor_summary(
    spark: SparkSession,
    data_dir: str,
    every: timedelta = FIVE_SECONDS,
    session: timedelta = SESSION_DURATION,
) -> DataFrame:
    """Return final counts, mean and peak throughput, and latency statistics per monitoring session."""
    # Compute means from exact sums so that positive and negative values cancel to exactly 0.
    latency_sum = F.sum(F.col("latency_micros").cast("decimal(20,0)")).cast("double")
    return (
        _compute_monitor_samples(spark, data_dir, every)
        .groupBy(window_start("start", session).alias("session_start"))
        .agg(
            F.count("*").alias("sample_count"),
            F.max_by("source_count", "start").alias("final_source_count"),
            F.max_by("sink_count", "start").alias("final_sink_count"),
            (F.sum("growth") / F.count("*") / every.total_seconds()).alias("avg_tps"),
            (F.max("growth") / every.total_seconds()).alias("max_tps"),
            (F.try_divide(latency_sum, F.count("latency_micros")) / 1e6).alias(
                "avg_latency"
            ),
            (F.min("latency_micros") / 1e6).alias("min_latency"),
            (F.max("latency_micros") / 1e6).alias("max_latency"),
        )
    )


def latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each probe run's latency count, mean, min and max, per operation and overall, with an overall grade."""
    report = (
        read_table(spark, data_dir, OPERATION_TIMINGS)
        .filter(is_finite("latency_ms"))
        .groupingSets([["run_id", "op"], ["run_id"]], "run_id", "op")
        .agg(
            (F.grouping("op") == 1).alias("is_overall"),
            F.count("*").alias("op_count"),
            F.avg("latency_ms").alias("avg_ms"),
            F.min("latency_ms").alias("min_ms"),
            F.max("latency_ms").alias("max_ms"),
        )
    )
    grade = F.coalesce(
        *[F.when(F.col("avg_ms") < bound, name) for bound, name in LATENCY_GRADES],
        F.lit(WORST_GRADE),
    )
    graded = report.withColumn("grade", F.when(F.col("is_overall"), grade))
    return graded.select(
        "run_id", "is_overall", "op", "op_count", "avg_ms", "min_ms", "max_ms", "grade"
    )


def freshness_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the lag from the latest reading to the latest dashboard write for any day with readings."""
    readings = assign_dates(
        read_source_rows(spark, data_dir, READINGS, ["consumption_date"])
    )
    latest_per_day = readings.groupBy("stat_date").agg(
        F.max("consumption_date").alias("source_time")
    )
    latest = latest_per_day.join(
        _get_latest_write_per_day(spark, data_dir), "stat_date", "left"
    ).agg(
        F.max("source_time").alias("source_time"), F.max("sink_time").alias("sink_time")
    )
    return latest.withColumn("lag_seconds", seconds_between("source_time", "sink_time"))


def arrival_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latency from each inserted reading's commit to the latest dashboard write for its commit date."""
    inserts = _read_distinct_inserts(spark, data_dir, "consumption_id").withColumn(
        "stat_date", utc_date("commit_time")
    )
    joined = lookup_join(
        inserts,
        materialize_if_large(_get_latest_write_per_day(spark, data_dir)),
        ["stat_date"],
        spread_by="lsn",
    )
    return joined.select(
        "lsn",
        "consumption_id",
        F.col("commit_time").alias("insert_time"),
        "sink_time",
        (micros_between("commit_time", "sink_time") / 1e3).alias("latency_ms"),
    )


def late_arrival_profile(
    spark: SparkSession,
    data_dir: str,
    target: timedelta = LATENCY_TARGET,
    tolerance: timedelta = FIVE_SECONDS,
) -> DataFrame:
    """Count each day's inserted readings that arrive early, within ``target``, within ``tolerance``, or late."""
    delay = seconds_between("consumption_date", "commit_time")
    target_seconds = target.total_seconds()
    tolerance_seconds = tolerance.total_seconds()
    return (
        _read_distinct_inserts(spark, data_dir, "consumption_date")
        .groupBy(utc_date("commit_time").alias("commit_date"))
        .agg(
            F.count("*").alias("insert_count"),
            F.count_if(delay < 0).alias("early_count"),
            F.count_if((delay >= 0) & (delay < target_seconds)).alias("prompt_count"),
            F.count_if(delay.between(target_seconds, tolerance_seconds)).alias(
                "tolerated_count"
            ),
            F.count_if(delay > tolerance_seconds).alias("late_count"),
            F.count_if(delay.isNull()).alias("undated_count"),
            F.max(delay).alias("max_delay_seconds"),
        )
    )


def _compute_monitor_samples(
    spark: SparkSession, data_dir: str, every: timedelta
) -> DataFrame:
    """Compute the metrics at the end of each sampled interval as running aggregates over a single timeline.

    ``growth`` is the change in ``source_count`` since the previous sample, and 0 for the first.
    """
    snapshot = read_table(spark, data_dir, READINGS)
    changes = filter_effective_changes(read_table(spark, data_dir, READING_CHANGES))
    writes = read_table(spark, data_dir, DASHBOARD_WRITES).filter(
        present("update_time")
    )
    first_writes = writes.groupBy("region_id", "stat_date").agg(
        F.min("update_time").alias("update_time")
    )
    write_window_start = window_start("update_time", every).alias("start")

    # The snapshot has a null start, which sorts before every interval.
    events = union_by_name(
        _compute_source_deltas(snapshot, changes, every).withColumn(
            "sampled", F.lit(1)
        ),
        snapshot.agg(
            F.count("*").alias("growth"), F.max("consumption_date").alias("source_time")
        ),
        first_writes.select(write_window_start, F.lit(1).alias("sink_growth")),
        writes.select(write_window_start, F.col("update_time").alias("sink_time")),
    )
    timeline = events.groupBy("start").agg(
        *[F.sum(name).alias(name) for name in ("growth", "sink_growth")],
        *[F.max(name).alias(name) for name in ("sampled", "source_time", "sink_time")],
    )
    cumulative = scan_in_order(
        materialize(timeline),
        [],
        ["start"],
        sample_number=running_sum(F.col("sampled")),
        source_count=running_sum(F.col("growth")),
        sink_count=running_sum(F.col("sink_growth")),
        newest_reading=running_max(F.col("source_time")),
        newest_write=running_max(F.col("sink_time")),
    )
    return cumulative.filter(present("sampled")).select(
        "start",
        "source_count",
        "sink_count",
        F.when(F.col("sample_number") > 1, F.col("growth"))
        .otherwise(0)
        .alias("growth"),
        micros_between("newest_reading", "newest_write").alias("latency_micros"),
    )


def _compute_source_deltas(
    snapshot: DataFrame, changes: DataFrame, every: timedelta
) -> DataFrame:
    """Compute the row count delta (1, 0 or -1) and latest reading time per changed key and interval.

    Pre-aggregating limits the window function's input to one row per key and interval, even for hot keys.
    """
    is_upsert = ~op_is(DELETE)
    states = changes.groupBy(
        "consumption_id", window_start("commit_time", every).alias("start")
    ).agg(
        F.max_by(is_upsert.cast("int"), F.struct("commit_time", "lsn")).alias("exists"),
        F.max(F.when(is_upsert, F.col("consumption_date"))).alias("source_time"),
    )
    joined = states.join(
        snapshot.select("consumption_id", F.lit(1).alias("in_snapshot")),
        "consumption_id",
        "left",
    )
    previous_state = F.lag("exists").over(
        Window.partitionBy("consumption_id").orderBy("start")
    )
    count_delta = F.col("exists") - F.coalesce(previous_state, "in_snapshot", F.lit(0))
    return joined.select("start", count_delta.alias("growth"), "source_time")


def _read_distinct_inserts(
    spark: SparkSession, data_dir: str, column: str
) -> DataFrame:
    changes = read_table(spark, data_dir, READING_CHANGES)
    return changes.filter(op_is(INSERT)).select("lsn", "commit_time", column).distinct()


def _get_latest_write_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    writes = read_table(spark, data_dir, DASHBOARD_WRITES)
    return writes.groupBy("stat_date").agg(F.max("update_time").alias("sink_time"))
