"""Small inline tables built from literals, like SQL's ``VALUES``."""

import json
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.functions.times import timestamp_literal


def literal_table(
    spark: SparkSession, types: Mapping[str, str], rows: Sequence[Sequence]
) -> DataFrame:
    """Build a DataFrame from ``rows``, casting each value to its column's type.

    Unlike ``createDataFrame``, this starts no Python workers and the optimizer knows the size.
    """
    if not rows:
        null_columns = ", ".join(
            f"CAST(NULL AS {sql_type}) AS `{name}`" for name, sql_type in types.items()
        )
        return spark.sql(f"SELECT {null_columns} WHERE false")

    def to_struct(row: Sequence) -> Column:
        values = [
            timestamp_literal(value) if isinstance(value, datetime) else F.lit(value)
            for value in row
        ]
        return F.struct(
            *[
                value.cast(types[name]).alias(name)
                for name, value in zip(types, values, strict=True)
            ]
        )

    return spark.range(1, numPartitions=1).select(
        F.inline(F.array(*map(to_struct, rows)))
    )


def nested_literal(value: list | dict, sql_type: str) -> Column:
    """Build an array or struct literal, passed to Spark as one JSON string rather than element by element."""
    return F.from_json(F.lit(json.dumps(value)), sql_type)
