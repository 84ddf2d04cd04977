"""Top-k operators. Both keep only k rows per task (and group) before the final shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshet.session import get_shuffle_partitions


def top_rows(df: DataFrame, order_by: Sequence[Column], limit: int) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by``, with a 1-based ``row_position`` as the first column."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return (
        df.orderBy(*order_by).limit(limit).select(position.alias("row_position"), "*")
    )


def top_per_group(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group by ``order_by``, with a 1-based ``ranking``."""
    ranking = F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Above this threshold Spark does not apply the limit before the shuffle, so limit salted subgroups first.
        salt = F.pmod(F.xxhash64(*df.columns), get_shuffle_partitions(df.sparkSession))
        salted_ranking = F.row_number().over(
            Window.partitionBy(*partition_by, salt).orderBy(*order_by)
        )
        df = df.withColumn("ranking", salted_ranking).filter(F.col("ranking") <= limit)
    return df.withColumn("ranking", ranking).filter(F.col("ranking") <= limit)
