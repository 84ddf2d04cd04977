"""Transformations that define each layer of the power warehouse.

The batch rebuild applies these functions to full tables; the streaming warehouse applies them
to the rows and groups affected by each micro-batch.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.functions.measures import descending_sort_keys, leader, rounded_mean, total
from freshet.functions.predicates import present
from freshet.functions.times import (
    HOUR,
    processing_time,
    utc_date,
    utc_hour,
    utc_text,
    window_start,
)
from freshet.operators.joins import lookup_join
from freshet.operators.keyed import latest_per_key
from freshet.operators.ordered import row_number, scan_in_order
from freshet.schemas import DASHBOARD, DETAIL, MEASURE_TYPE
from freshet.storage.workspace import materialize_if_large

# Defaults for missing user attributes. In English: "unknown user", 0, "unknown region", "unknown".
USER_DEFAULTS = {
    "user_name": "未知用户",
    "region_id": 0,
    "region_name": "未知地区",
    "usage_type": "未知",
}
DASHBOARD_ID_PREFIX = "DASHBOARD_"

USER_ATTRIBUTES = list(USER_DEFAULTS)
READING_FACT_COLUMNS = [
    "user_id",
    "consumption_amount",
    "consumption_cost",
    "consumption_date",
]
GROUP = ["region_id", "stat_date"]


def join_user_attributes(
    readings: DataFrame,
    users: DataFrame,
    *attributes: str,
    row_id: str = "consumption_id"
) -> DataFrame:
    """Left join the given user ``attributes`` onto ``readings``. The ``row_id`` column identifies each reading."""
    return lookup_join(
        readings, users.select("user_id", *attributes), ["user_id"], spread_by=row_id
    )


def enrich_readings(
    readings: DataFrame,
    users: DataFrame,
    *attributes: str,
    row_id: str = "consumption_id"
) -> DataFrame:
    """Apply ``join_user_attributes`` and fill null or missing attributes with their defaults."""
    filled_columns = {
        name: F.coalesce(name, F.lit(USER_DEFAULTS[name])) for name in attributes
    }
    return join_user_attributes(
        readings, users, *attributes, row_id=row_id
    ).withColumns(filled_columns)


def detail(readings: DataFrame, users: DataFrame) -> DataFrame:
    """Build the detail layer by enriching each reading with its user's current attributes."""
    enriched = enrich_readings(readings, users, *USER_ATTRIBUTES)
    return enriched.withColumn("etl_time", processing_time()).select(DETAIL.columns)


def assign_windows(readings: DataFrame, window_size: timedelta) -> DataFrame:
    """Add the tumbling window start as ``stat_date``, dropping readings with a null timestamp.

    An existing ``stat_date`` column is left unchanged so that Spark can reuse any partitioning on it.
    """
    if "stat_date" in readings.columns:
        return readings.filter(present("stat_date"))
    return readings.filter(present("consumption_date")).withColumn(
        "stat_date", window_start("consumption_date", window_size)
    )


def assign_dates(readings: DataFrame) -> DataFrame:
    """Add the UTC date as ``stat_date``, dropping readings with a null timestamp."""
    return readings.filter(present("consumption_date")).withColumn(
        "stat_date", utc_date("consumption_date")
    )


def sum_consumption_and_cost() -> list[Column]:
    """Return the ``total_consumption`` and ``total_cost`` aggregates shared by all summaries."""
    return [
        total("consumption_amount").alias("total_consumption"),
        total("consumption_cost").alias("total_cost"),
    ]


def compute_stats_per_region_name(
    readings: DataFrame, window_size: timedelta
) -> DataFrame:
    """Aggregate enriched readings by region ID, region name and window."""
    return (
        assign_windows(readings, window_size)
        .groupBy("region_id", "region_name", "stat_date")
        .agg(
            *sum_consumption_and_cost(),
            F.count_distinct("user_id").alias("user_count"),
            rounded_mean("consumption_amount").alias("avg_consumption"),
            F.max("consumption_amount").alias("max_consumption"),
            F.min("consumption_amount").alias("min_consumption"),
        )
    )


def compute_region_stats(readings: DataFrame, window_size: timedelta) -> DataFrame:
    """Build the statistics layer. Its key excludes ``region_name``, so keep the row with the greatest name per key."""
    return latest_per_key(
        compute_stats_per_region_name(readings, window_size), GROUP, "region_name"
    )


def compute_user_totals(readings: DataFrame, window_size: timedelta) -> DataFrame:
    """Sum the consumption and cost of enriched readings per user and window."""
    return (
        assign_windows(readings.filter(present("user_id")), window_size)
        .groupBy("user_id", "user_name", "region_id", "region_name", "stat_date")
        .agg(*sum_consumption_and_cost())
    )


def rank_users(totals: DataFrame, pre_partitioned: bool = False) -> DataFrame:
    """Rank users within each region and window by descending consumption, starting at 1."""
    return scan_in_order(
        totals,
        GROUP,
        descending_sort_keys("total_consumption", "user_id"),
        pre_partitioned,
        ranking=row_number(),
    )


def compute_user_ranking(
    readings: DataFrame, window_size: timedelta, pre_partitioned: bool = False
) -> DataFrame:
    """Build the ranking layer with each user's totals and rank per region and window."""
    totals = compute_user_totals(readings, window_size)
    return rank_users(
        totals if pre_partitioned else materialize_if_large(totals), pre_partitioned
    )


def compute_hourly_totals(readings: DataFrame) -> DataFrame:
    """Count readings and sum consumption per region, window and hour of day. Requires a ``stat_date`` column."""
    return readings.groupBy(
        *GROUP, utc_hour("consumption_date").alias("hour_of_day")
    ).agg(
        F.count("*").alias("reading_count"),
        total("consumption_amount").alias("hourly_consumption"),
    )


def find_peak_hours(readings: DataFrame) -> DataFrame:
    """Return the peak hour and its consumption per region and window, breaking ties by earliest hour."""
    peaks = (
        compute_hourly_totals(readings)
        .groupBy(*GROUP)
        .agg(leader("hour_of_day", "hourly_consumption").alias("peak"))
    )
    return peaks.selectExpr(
        *GROUP,
        "peak.hour_of_day AS peak_hour",
        "peak.hourly_consumption AS peak_hour_consumption",
    )


def dashboard(
    stats: DataFrame,
    ranking: DataFrame,
    readings: DataFrame | None,
    window_size: timedelta,
) -> DataFrame:
    """Build the dashboard layer with the statistics, top user and peak hour per region and window."""
    top_users = ranking.filter(F.col("ranking") == 1).select(
        *GROUP,
        F.col("user_id").alias("top_user_id"),
        F.col("user_name").alias("top_user_name"),
        F.col("total_consumption").try_cast(MEASURE_TYPE).alias("top_user_consumption"),
    )
    joined = stats.join(top_users, GROUP, "left")
    if HOUR % window_size:
        joined = joined.join(
            find_peak_hours(assign_windows(readings, window_size)), GROUP, "left"
        )
    else:
        # No window crosses an hour boundary, so there is no need to rescan the readings.
        joined = joined.withColumn("peak_hour", utc_hour("stat_date"))
    region_id_str = F.col("region_id").cast("string")
    return joined.withColumns(
        {
            "dashboard_id": F.concat(
                F.lit(DASHBOARD_ID_PREFIX),
                region_id_str,
                F.lit("_"),
                utc_text("stat_date"),
            ),
            "peak_consumption": F.col("max_consumption"),
            "update_time": processing_time(),
        }
    ).select(DASHBOARD.columns)


def to_published_schema(df: DataFrame) -> DataFrame:
    """Convert ``stat_date`` to a UTC date, as downstream consumers expect."""
    return df.withColumn("stat_date", utc_date("stat_date"))


def compute_leaders(readings: DataFrame, window_size: timedelta) -> DataFrame:
    """Return the maximum reading, top user and peak hour per region and window."""
    windowed = assign_windows(
        readings.filter(present("consumption_amount")), window_size
    )
    user_stats = windowed.groupBy(*GROUP, "user_id").agg(
        F.max("consumption_amount").alias("largest"),
        total("consumption_amount").alias("consumption"),
    )
    region_stats = user_stats.groupBy(*GROUP).agg(
        F.max("largest").alias("max_consumption"),
        leader("user_id", "consumption").alias("top"),
    )
    top_users = region_stats.selectExpr(
        *GROUP,
        "max_consumption",
        "top.user_id AS top_user_id",
        "top.consumption AS top_user_consumption",
    )
    return top_users.join(find_peak_hours(windowed), GROUP)
