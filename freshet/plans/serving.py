"""Lightweight interactive queries over users and readings."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.functions.times import DAY, timestamp_literal, window_start
from freshet.operators.top import top_rows
from freshet.plans import layers
from freshet.schemas import COMMERCIAL, INDUSTRIAL, READINGS, USERS
from freshet.sources.files import read_raw_rows, read_table, read_source_rows

READINGS_VIEW = "readings_with_user"


def user_point_lookup(
    spark: SparkSession, data_dir: str, user_id: int = 1
) -> DataFrame:
    """Return a user's current row in the raw layer. The key predicate is pushed down to both scans."""
    return read_raw_rows(spark, data_dir, USERS).filter(F.col("user_id") == user_id)


def create_readings_view(
    spark: SparkSession, data_dir: str, view_name: str = READINGS_VIEW
) -> None:
    """Register a temp view of the readings with their user attributes, which are null for unmatched readings."""
    readings = read_table(spark, data_dir, READINGS)
    users = read_table(spark, data_dir, USERS)
    # A plain join allows predicate pushdown to every scan. Adaptive query execution handles skewed user keys.
    readings.join(
        users.select("user_id", *layers.USER_ATTRIBUTES), "user_id", "left"
    ).createOrReplaceTempView(view_name)


def filter_readings(
    spark: SparkSession,
    data_dir: str,
    usage_types: Sequence[str] = (COMMERCIAL, INDUSTRIAL),
    start: datetime = datetime(2024, 2, 26),
    end: datetime = datetime(2024, 3, 4),
    remark_text: str = "抄表",
) -> DataFrame:
    """Filter readings by usage type, time range ``[start, end)`` and remark substring (by default, "meter read")."""
    create_readings_view(spark, data_dir)
    reading_time = F.col("consumption_date")
    return (
        spark.table(READINGS_VIEW)
        .filter(F.col("usage_type").isin(*usage_types))
        .filter(
            (reading_time >= timestamp_literal(start))
            & (reading_time < timestamp_literal(end))
        )
        .filter(F.col("remark").contains(remark_text))
        .selectExpr(
            "consumption_id",
            "user_id",
            "usage_type",
            "consumption_date",
            "consumption_amount AS amount",
            "remark",
        )
    )


def preview_users(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return up to ``count`` arbitrary users for spot-checking a load."""
    return read_table(spark, data_dir, USERS).limit(count)


def latest_readings(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the latest ``count`` readings in the snapshot."""
    newest_first = [F.desc_nulls_last("consumption_date"), F.desc("consumption_id")]
    return top_rows(read_table(spark, data_dir, READINGS), newest_first, count)


def latest_region_stats(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the first dashboard page of daily region totals, ordered by date descending and then by region.

    Each day yields at least one row, so only the timestamp column is fully scanned, to find the latest ``count`` days.
    """
    readings = read_table(spark, data_dir, READINGS)
    users = read_table(spark, data_dir, USERS)
    day_starts = readings.select(
        F.unix_micros(window_start("consumption_date", DAY)).alias("start")
    ).distinct()
    (cutoff_micros,) = (
        day_starts.orderBy(F.desc("start")).limit(count).agg(F.min("start")).first()
    )
    recent = readings.filter(
        F.col("consumption_date")
        >= F.timestamp_micros(F.lit(cutoff_micros).cast("bigint"))
    )
    daily_totals = (
        layers.assign_dates(layers.enrich_readings(recent, users, "region_id"))
        .groupBy("stat_date", "region_id")
        .agg(
            *layers.sum_consumption_and_cost(),
            F.count_distinct("user_id").alias("user_count")
        )
    )
    return top_rows(daily_totals, [F.desc("stat_date"), F.asc("region_id")], count)


def users_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source users per region after applying the full change log."""
    users = read_source_rows(spark, data_dir, USERS, ["region_id"])
    return users.groupBy("region_id").agg(F.count("*").alias("user_count"))
