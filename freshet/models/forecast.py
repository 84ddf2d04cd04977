"""Day-ahead forecast of each region's hourly load, based on all previous days.

The forecast blends two medians, which are robust to outliers. The same-weekday median is unbiased
but based on few days. The median over all days, each rescaled to the target weekday's level, has
lower variance. The weight of the same-weekday median grows with its number of readings.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from freshet.functions.predicates import present
from freshet.models.features import HOURS
from freshet.plans.layers import compute_hourly_totals, assign_dates
from freshet.plans.summaries import read_enriched_snapshot
from freshet.schemas import TOTAL_TYPE
from freshet.storage.workspace import materialize

LOG = logging.getLogger(__name__)

DAYS_PER_WEEK = 7
# Number of same-weekday readings at which the same-weekday and all-days medians get equal weight.
READINGS_FOR_EQUAL_WEIGHT = 400


def region_load_forecast(
    spark: SparkSession, data_dir: str, stat_date: date = date(2024, 3, 3)
) -> DataFrame:
    """Return each region's forecast and actual load for the 24 hours of ``stat_date``, and log the error."""
    readings = read_enriched_snapshot(spark, data_dir, "region_id").filter(
        present("consumption_amount")
    )
    forecast = forecast_day(
        materialize(compute_hourly_totals(assign_dates(readings))), stat_date
    )
    LOG.info(
        "forecast error %(error)s, baseline %(baseline_error)s",
        absolute_errors(forecast).asDict(),
    )
    return forecast.drop("baseline_consumption")


def forecast_day(hourly_totals: DataFrame, stat_date: date) -> DataFrame:
    """Return actual, forecast and baseline consumption. The seasonal naive baseline is the load seven days earlier."""
    loads = hourly_totals.withColumn(
        "age", F.date_diff(F.lit(stat_date), "stat_date")
    ).drop("stat_date")
    target_day = F.struct(
        F.lit(0).alias("age"), F.lit(None).cast("double").alias("scale")
    )
    # Safe to collect: the list has at most one entry per calendar day.
    days = (
        _compute_weekday_scales(loads)
        .agg(F.array_append(F.collect_list(F.struct("age", "scale")), target_day))
        .scalar()
    )
    # Build a dense region/hour/day grid so that hours without readings count as 0.
    grid = (
        loads.select("region_id")
        .distinct()
        .withColumn("hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(HOURS - 1))))
        .withColumn("days", days)
        .select("region_id", "hour_of_day", F.inline("days"))
        .join(loads, ["region_id", "hour_of_day", "age"], "left")
    )
    age = F.col("age")
    load = F.coalesce("hourly_consumption", F.lit(0).cast(TOTAL_TYPE))
    same_weekday = (age > 0) & (age % DAYS_PER_WEEK == 0)
    overall_median = F.coalesce(F.median(load * F.col("scale")), F.lit(0.0))
    weekday_median = F.coalesce(F.median(F.when(same_weekday, load)), F.lit(0.0))
    weekday_reading_count = F.coalesce(
        F.sum(F.when(same_weekday, F.col("reading_count"))), F.lit(0)
    )
    weekday_weight = weekday_reading_count / (
        weekday_reading_count + READINGS_FOR_EQUAL_WEIGHT
    )
    return grid.groupBy(
        "region_id", F.lit(stat_date).alias("stat_date"), "hour_of_day"
    ).agg(
        F.max(F.when(age == 0, load)).alias("actual_consumption"),
        (overall_median + weekday_weight * (weekday_median - overall_median)).alias(
            "forecast_consumption"
        ),
        F.sum(F.when(age == DAYS_PER_WEEK, load.cast("double")).otherwise(0)).alias(
            "baseline_consumption"
        ),
    )


def absolute_errors(forecast: DataFrame) -> Row:
    """Return the total absolute errors of the forecast and the baseline."""
    return forecast.selectExpr(
        "sum(abs(forecast_consumption - actual_consumption)) AS error",
        "sum(abs(baseline_consumption - actual_consumption)) AS baseline_error",
    ).first()


def _compute_weekday_scales(loads: DataFrame) -> DataFrame:
    """For each past day with readings, compute the ``scale`` factor from its weekday's level to the target day's."""
    totals = (
        loads.filter("age > 0")
        .groupBy("age")
        .agg(F.sum("hourly_consumption").cast("double").alias("total"))
    )
    totals = totals.withColumn("weekday", F.col("age") % DAYS_PER_WEEK)
    total = F.col("total")
    target = totals.agg(
        F.coalesce(F.median(F.when(F.col("weekday") == 0, total)), F.median(total))
    ).scalar()
    with_level = totals.join(
        totals.groupBy("weekday").agg(F.median(total).alias("level")), "weekday"
    )
    return with_level.select(
        "age",
        F.when(F.col("level") > 0, target / F.col("level"))
        .otherwise(1.0)
        .alias("scale"),
    )
