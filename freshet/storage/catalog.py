"""Session catalog tables, for results that are queried by name or used in bucketed joins.

All tables are external, and each load writes to a new folder. Dropping or replacing a table therefore
changes only catalog metadata and does not affect queries that are still reading the old files.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.operators.constraints import conform_to_schema
from freshet.schemas import TableSpec
from freshet.session import get_shuffle_partitions
from freshet.storage.folders import Folder
from freshet.storage.workspace import resolve_job_root, make_unique_name


@dataclass(frozen=True)
class BucketSpec:
    """Hash bucketing on ``key``. Tables with the same bucketing can be joined without a shuffle."""

    key: tuple[str, ...]
    count: int

    def deal(self, df: DataFrame, row_key: tuple[str, ...]) -> DataFrame:
        """Repartition by bucket, salted just enough for full parallelism, so tasks don't each write to every bucket."""
        tasks_per_bucket = math.ceil(
            get_shuffle_partitions(df.sparkSession) / self.count
        )
        return df.repartition(
            F.pmod(F.hash(*self.key), self.count),
            F.pmod(F.xxhash64(*row_key), tasks_per_bucket),
        )


class CatalogDatabase:
    """A catalog database, created at ``root`` if it does not exist. ``name`` defaults to a generated unique name."""

    def __init__(
        self, spark: SparkSession, name: str | None = None, root: str | None = None
    ):
        self.spark = spark
        self.name = name or make_unique_name("freshet")
        location = _quote_string_literal(resolve_job_root(spark, root, "database"))
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.name)} LOCATION {location}"
        )
        self.folder = Folder(
            spark, spark.catalog.getDatabase(_quote_identifier(self.name)).locationUri
        )

    def table(self, spec: TableSpec) -> DataFrame:
        return self.spark.table(self._qualified(spec.name))

    def create(self, spec: TableSpec, bucket_spec: BucketSpec | None = None) -> None:
        """Create an empty table if it does not exist."""
        bucket_clause = ""
        if bucket_spec:
            columns = ", ".join(map(_quote_identifier, bucket_spec.key))
            bucket_clause = f"CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {bucket_spec.count:d} BUCKETS"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._qualified(spec.name)} ({spec.ddl})"
            f" USING parquet {bucket_clause} LOCATION {_quote_string_literal(self._new_location(spec))}"
        )

    def recreate(self, spec: TableSpec, bucket_spec: BucketSpec | None = None) -> None:
        """Drop the table if it exists and recreate it empty. Also used to change its schema."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self._qualified(spec.name)}")
        self.create(spec, bucket_spec)

    def insert(
        self, spec: TableSpec, df: DataFrame, bucket_spec: BucketSpec | None = None
    ) -> None:
        _insert(self._qualified(spec.name), spec, df, bucket_spec)

    def replace_rows(
        self, spec: TableSpec, df: DataFrame, bucket_spec: BucketSpec | None = None
    ) -> None:
        """Atomically overwrite the table with ``df``, preserving its bucketing. ``df`` may read from the table."""
        table = self._qualified(spec.name)
        staging_table = self._qualified(make_unique_name(spec.name))
        location = _quote_string_literal(self._new_location(spec))
        self.spark.sql(f"CREATE TABLE {staging_table} LIKE {table} LOCATION {location}")
        try:
            _insert(staging_table, spec, df, bucket_spec)
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
        finally:
            self.spark.sql(f"DROP TABLE {staging_table}")

    def _new_location(self, spec: TableSpec) -> str:
        return self.folder.make(make_unique_name(spec.name))

    def _qualified(self, table: str) -> str:
        return f"{_quote_identifier(self.name)}.{_quote_identifier(table)}"


def bucket_id_from_file_name() -> Column:
    """Extract the bucket ID from the file name of each row in a bucketed table."""
    return F.regexp_extract("_metadata.file_name", r"_(\d+)\.c\d+", 1).cast("int")


def _insert(
    table: str, spec: TableSpec, df: DataFrame, bucket_spec: BucketSpec | None
) -> None:
    df = conform_to_schema(df, spec)
    (bucket_spec.deal(df, spec.key) if bucket_spec else df).write.insertInto(table)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
