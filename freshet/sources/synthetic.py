"""Deterministic synthetic data for load tests, generated from one rule per column.

Values are derived from a hash of the seed, column name and row index. The output is therefore independent
of partitioning, and a table and a stream with the same rules contain the same rows.
"""

import math
from collections.abc import Callable, Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.functions.times import DAY, timestamp_literal
from freshet.operators.constraints import conform_to_schema
from freshet.schemas import TableSpec

# Maps a zero-based row index and a pseudo-random 64-bit hash to the column's value.
ColumnRule = Callable[[Column, Column], Column]


def sequence_rule(start: int = 1) -> ColumnRule:
    """Return a rule for consecutive integers beginning at ``start``."""
    return lambda index, _: index + start


def integers(low: int, high: int) -> ColumnRule:
    """Return a rule for uniformly distributed integers from ``low`` to ``high``, inclusive."""
    return lambda _, row_hash: F.pmod(row_hash, F.lit(high - low + 1)) + low


def amounts(low: int, high: int) -> ColumnRule:
    """Return a rule for uniformly distributed decimals of scale 2 from ``low`` to ``high``, inclusive."""
    cents_rule = integers(low * 100, high * 100)
    return lambda index, row_hash: cents_rule(index, row_hash).cast(
        "decimal(18,0)"
    ) * F.expr("0.01")


def text(length: int) -> ColumnRule:
    """Return a rule for random hexadecimal strings of ``length`` characters."""

    def rule(_: Column, row_hash: Column) -> Column:
        chunks = [
            F.lpad(F.hex(F.xxhash64(row_hash, F.lit(i))), 16, "0")
            for i in range(math.ceil(length / 16))
        ]
        return F.substring(F.concat(*chunks), 1, length)

    return rule


def recent_timestamp_rule(until: datetime, max_age: timedelta) -> ColumnRule:
    """Return a rule for uniformly distributed millisecond timestamps in the ``max_age`` period ending at ``until``."""
    age_ms = integers(0, max_age // timedelta(milliseconds=1) - 1)
    return lambda index, row_hash: F.timestamp_millis(
        F.unix_millis(timestamp_literal(until)) - age_ms(index, row_hash)
    )


def reading_rules(until: datetime) -> dict[str, ColumnRule]:
    """Return the column rules for load-test readings."""
    return {
        "consumption_id": sequence_rule(),
        "user_id": integers(1, 1000),
        "consumption_amount": amounts(10, 500),
        "consumption_cost": amounts(5, 300),
        "consumption_date": recent_timestamp_rule(until, DAY),
        "meter_reading_before": amounts(1000, 100_000),
        "meter_reading_after": amounts(1100, 100_500),
        "remark": text(20),
    }


def user_rules(until: datetime) -> dict[str, ColumnRule]:
    """Return the column rules for load-test users."""
    return {
        "user_id": sequence_rule(),
        "user_name": text(10),
        "usage_type": text(4),
        "region_id": integers(1, 10),
        "region_name": text(10),
        "address": text(30),
        "phone": text(11),
        "create_time": recent_timestamp_rule(until, 3 * DAY),
        "update_time": recent_timestamp_rule(until, 3 * DAY),
    }


def generate_synthetic_table(
    spark: SparkSession,
    spec: TableSpec,
    rules: Mapping[str, ColumnRule],
    row_count: int,
    seed: int = 0,
) -> DataFrame:
    """Generate ``row_count`` synthetic rows that conform to ``spec``."""
    return _generate_rows(spark.range(row_count), spec, rules, seed)


def generate_synthetic_stream(
    spark: SparkSession,
    spec: TableSpec,
    rules: Mapping[str, ColumnRule],
    row_count: int | None = None,
    seed: int = 0,
    rows_per_second: int = 5,
) -> DataFrame:
    """Stream the same rows as ``generate_synthetic_table``. The stream is unbounded if ``row_count`` is None."""
    rate_stream = (
        spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    )
    ids_df = rate_stream.select(F.col("value").alias("id"))
    return _generate_rows(
        ids_df if row_count is None else ids_df.filter(F.col("id") < row_count),
        spec,
        rules,
        seed,
    )


def _generate_rows(
    ids_df: DataFrame, spec: TableSpec, rules: Mapping[str, ColumnRule], seed: int
) -> DataFrame:
    columns = [
        rule(F.col("id"), F.xxhash64(F.lit(f"{seed}/{name}"), "id")).alias(name)
        for name, rule in rules.items()
    ]
    return conform_to_schema(ids_df.select(*columns), spec)
