"""Summaries and rankings of meter readings by region."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freshet.functions.measures import descending_sort_keys, total
from freshet.functions.predicates import present
from freshet.functions.times import DAY, FIVE_SECONDS, utc_date
from freshet.operators.changes import diff
from freshet.operators.joins import lookup_join
from freshet.operators.top import top_per_group
from freshet.plans import layers
from freshet.plans.layers import GROUP, READING_FACT_COLUMNS
from freshet.schemas import READINGS, USER_RANKING, USERS
from freshet.sources.files import read_raw_rows, read_table
from freshet.storage.workspace import materialize_if_large


def read_enriched_snapshot(
    spark: SparkSession, data_dir: str, *attributes: str
) -> DataFrame:
    """Read the readings snapshot, enriched with ``attributes`` from the users snapshot."""
    return layers.enrich_readings(
        read_table(spark, data_dir, READINGS),
        read_table(spark, data_dir, USERS),
        *attributes,
    )


def read_enriched_raw_rows(
    spark: SparkSession, data_dir: str, fact_columns: list[str], *attributes: str
) -> DataFrame:
    """Read ``fact_columns`` from the raw readings, enriched with ``attributes`` from the raw users."""
    users = read_raw_rows(spark, data_dir, USERS, attributes)
    return layers.enrich_readings(
        read_raw_rows(spark, data_dir, READINGS, fact_columns), users, *attributes
    )


def dwd_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every snapshot reading with its user's attributes, using defaults for missing values."""
    return layers.detail(
        read_table(spark, data_dir, READINGS), read_table(spark, data_dir, USERS)
    )


def region_daily_stats(
    spark: SparkSession, data_dir: str, window: timedelta = DAY
) -> DataFrame:
    """Compute sums, exact distinct user count, mean, min and max per region id, region name and day."""
    return layers.compute_stats_per_region_name(
        read_enriched_snapshot(spark, data_dir, "region_id", "region_name"), window
    )


def user_daily_ranking(
    spark: SparkSession, data_dir: str, window: timedelta = DAY
) -> DataFrame:
    """Return each user's descending and ascending rank within their region and day, with the group size."""
    readings = read_enriched_snapshot(
        spark, data_dir, "user_name", "region_id", "region_name"
    )
    totals = materialize_if_large(layers.compute_user_totals(readings, window))
    group_sizes = materialize_if_large(
        totals.groupBy(*GROUP).agg(F.count("*").alias("total_count"))
    )
    ranked = lookup_join(
        layers.rank_users(totals), group_sizes, GROUP, spread_by="user_id"
    )
    ascending_rank = F.col("total_count") - F.col("ranking") + 1
    return ranked.select(
        *USER_RANKING.columns, ascending_rank.alias("row_num_asc"), "total_count"
    )


def region_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly load curve per region and day, with the peak hour flagged."""
    hourly = layers.compute_hourly_totals(
        layers.assign_dates(read_enriched_snapshot(spark, data_dir, "region_id"))
    )
    peak_window = Window.partitionBy(*GROUP).orderBy(
        *descending_sort_keys("hourly_consumption", "hour_of_day")
    )
    return hourly.withColumn("is_peak", F.row_number().over(peak_window) == 1)


def top_users_per_region(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return each region's top ``count`` users by total consumption over the whole snapshot."""
    totals = (
        read_table(spark, data_dir, READINGS)
        .filter(present("user_id", "consumption_amount"))
        .groupBy("user_id")
        .agg(
            total("consumption_amount").alias("total_consumption"),
            F.count("*").alias("reading_count"),
        )
    )
    enriched = totals.join(
        read_table(spark, data_dir, USERS), "user_id", "left"
    ).fillna(layers.USER_DEFAULTS)
    top_users = top_per_group(
        enriched, ["region_id"], [F.desc("total_consumption"), F.asc("user_id")], count
    )
    return top_users.select(
        "region_id",
        "ranking",
        "user_id",
        "user_name",
        "total_consumption",
        "reading_count",
    )


def readings_with_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every reading with its region's daily count and total consumption, and its share of that total."""
    readings = read_enriched_snapshot(spark, data_dir, "region_id")
    daily_totals = (
        layers.assign_dates(readings)
        .groupBy(*GROUP)
        .agg(
            F.count("*").alias("day_reading_count"),
            total("consumption_amount").alias("day_consumption"),
        )
    )
    dated_readings = readings.withColumn("stat_date", utc_date("consumption_date"))
    share = F.try_divide(
        F.col("consumption_amount").cast("double"),
        F.col("day_consumption").cast("double"),
    )
    return lookup_join(
        dated_readings,
        materialize_if_large(daily_totals),
        GROUP,
        spread_by="consumption_id",
    ).select(
        "consumption_id",
        *GROUP,
        "day_reading_count",
        "day_consumption",
        share.alias("day_share"),
    )


def region_stats_changes(
    spark: SparkSession, data_dir: str, window: timedelta = FIVE_SECONDS
) -> DataFrame:
    """Return the inserts, updates and deletes that the change logs cause in the regional window totals."""
    measures = {
        "consumption": total("consumption_amount"),
        "cost": total("consumption_cost"),
        "user_count": F.count_distinct("user_id"),
    }

    def compute_totals(readings: DataFrame) -> DataFrame:
        grouped = layers.assign_windows(readings, window).groupBy(*GROUP)
        return grouped.agg(*[measure.alias(name) for name, measure in measures.items()])

    old_totals = compute_totals(read_enriched_snapshot(spark, data_dir, "region_id"))
    new_totals = compute_totals(
        read_enriched_raw_rows(spark, data_dir, READING_FACT_COLUMNS, "region_id")
    )
    measure_exprs = [
        f"{side}.{name} AS {side}_{name}"
        for side in ("old", "new")
        for name in measures
    ]
    return diff(old_totals, new_totals, GROUP).selectExpr("op", *GROUP, *measure_exprs)
