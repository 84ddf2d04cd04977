"""Tariff costs and monthly bills for meter readings."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.functions.measures import total
from freshet.functions.predicates import present
from freshet.functions.times import utc_date
from freshet.plans.layers import READING_FACT_COLUMNS, join_user_attributes
from freshet.schemas import COMMERCIAL, INDUSTRIAL, MEASURE_TYPE, READINGS, USERS
from freshet.sources.files import read_table, read_source_rows
from freshet.sources.literals import literal_table

Rates = Sequence[tuple[str, Decimal]]

# Price per kWh by usage type. Unlisted usage types fall back to DEFAULT_RATE.
RATES: Rates = ((INDUSTRIAL, Decimal("1.0")), (COMMERCIAL, Decimal("0.9")))
DEFAULT_RATE = Decimal("0.7")
RATE_TYPE = "decimal(2,1)"


def add_tariff_cost(
    readings: DataFrame, users: DataFrame, rates: Rates, default_rate: Decimal
) -> DataFrame:
    """Add the user's ``rate`` and the ``tariff_cost`` to each reading, rounding the cost half away from zero."""
    if len(dict(rates)) < len(rates):
        raise ValueError("a usage type has more than one rate")
    if any(rate != round(rate, 1) for rate in (*dict(rates).values(), default_rate)):
        raise ValueError(f"rates must fit {RATE_TYPE}")
    tariffs = literal_table(
        readings.sparkSession, {"usage_type": "string", "rate": RATE_TYPE}, rates
    )
    with_rates = join_user_attributes(readings, users, "usage_type").join(
        F.broadcast(tariffs), "usage_type", "left"
    )
    rate = F.coalesce("rate", F.lit(default_rate).cast(RATE_TYPE))
    cost = F.round(F.col("consumption_amount") * rate, 2).cast(MEASURE_TYPE)
    return with_rates.withColumns({"rate": rate, "tariff_cost": cost})


def tariff_cost(
    spark: SparkSession,
    data_dir: str,
    rates: Rates = RATES,
    default_rate: Decimal = DEFAULT_RATE,
) -> DataFrame:
    """Return each reading's tariff cost, its difference from the billed cost, and the expected closing meter value."""
    readings = read_table(spark, data_dir, READINGS)
    users = read_table(spark, data_dir, USERS)
    return add_tariff_cost(readings, users, rates, default_rate).selectExpr(
        "consumption_id",
        "rate",
        "tariff_cost",
        "consumption_cost - tariff_cost AS cost_difference",
        "meter_reading_before + consumption_amount AS expected_meter_after",
    )


def monthly_user_bills(
    spark: SparkSession,
    data_dir: str,
    rates: Rates = RATES,
    default_rate: Decimal = DEFAULT_RATE,
) -> DataFrame:
    """Sum consumption, billed cost and tariff cost per user and month, after all CDC changes including deletes."""
    readings = read_source_rows(spark, data_dir, READINGS, READING_FACT_COLUMNS).filter(
        present("user_id", "consumption_date")
    )
    users = read_source_rows(spark, data_dir, USERS, ["usage_type"])
    return (
        add_tariff_cost(readings, users, rates, default_rate)
        .groupBy(
            "user_id",
            F.trunc(utc_date("consumption_date"), "month").alias("bill_month"),
        )
        .agg(
            F.count("*").alias("reading_count"),
            total("consumption_amount").alias("total_consumption"),
            total("consumption_cost").alias("billed_cost"),
            total("tariff_cost").alias("tariff_cost"),
            F.count_if(F.col("consumption_cost") != F.col("tariff_cost")).alias(
                "mismatch_count"
            ),
        )
    )
