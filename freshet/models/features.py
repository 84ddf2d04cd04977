"""Feature helpers shared by the electricity consumption models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.functions.predicates import present
from freshet.functions.times import utc_hour
from freshet.schemas import READINGS
from freshet.sources.files import read_table

HOURS = 24


def read_positive_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``user_id``, ``hour`` and ``amount`` for readings with a user, a date and a positive amount."""
    readings = read_table(spark, data_dir, READINGS)
    valid_readings = readings.filter(
        present("user_id", "consumption_date") & (F.col("consumption_amount") > 0)
    )
    hour = utc_hour("consumption_date")
    return valid_readings.select(
        "user_id", hour.alias("hour"), F.col("consumption_amount").alias("amount")
    )


def collect_hourly_array(value_col: str) -> Column:
    """Aggregate into an array of 24 hourly values, with 0 for missing hours. Requires at most one row per ``hour``."""
    values = F.map_from_entries(F.collect_list(F.struct("hour", value_col)))
    hours = F.sequence(F.lit(0), F.lit(HOURS - 1))
    zeros = F.map_from_arrays(hours, F.array_repeat(F.lit(0), HOURS))
    return F.map_values(
        F.map_zip_with(zeros, values, lambda _, zero, value: F.coalesce(value, zero))
    )


def array_sum(values: Column | str) -> Column:
    """Return the sum of an array's elements as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
