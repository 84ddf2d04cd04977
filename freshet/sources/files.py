"""Readers for input tables at ``<folder>/<name>.parquet``, either a single file or a folder of files."""

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from freshet.operators.keyed import apply_changes
from freshet.schemas import TableSpec, build_change_log_spec
from freshet.storage.workspace import coalesce_if_small


class SchemaMismatchError(ValueError):
    """Raised when input files do not match the declared schema."""


def read_table(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read the table with its declared schema."""
    return spark.read.schema(spec.ddl).parquet(f"{folder}/{spec.name}.parquet")


def read_verified(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read the table after validating the declared columns and types against a Parquet footer.

    Without this check, Spark would read a missing or renamed column as nulls. Extra columns are allowed.
    """
    actual_types = dict(spark.read.parquet(f"{folder}/{spec.name}.parquet").dtypes)
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(spec.ddl)
    }
    mismatches = [
        f"{name} should be {sql_type} but is {actual_types.get(name, 'missing')}"
        for name, sql_type in expected_types.items()
        if actual_types.get(name) != sql_type
    ]
    if mismatches:
        raise SchemaMismatchError(f"{spec.name}: {'; '.join(mismatches)}")
    return read_table(spark, folder, spec)


def stream_table(
    spark: SparkSession,
    folder: str,
    spec: TableSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the table's existing and new files as a stream. The table need not exist yet."""
    reader = spark.readStream.schema(spec.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source accepts a single file or a nonexistent path only as a glob.
    return reader.parquet(f"{folder}/{{{spec.name}.parquet}}")


def with_arrival_time(df: DataFrame) -> DataFrame:
    """Add ``arrived_at``, the file modification time in epoch seconds. ``df`` must be read directly from files."""
    return df.selectExpr(
        "*", "unix_millis(_metadata.file_modification_time) / 1000 AS arrived_at"
    )


def get_earliest_arrival_time(
    batch_df: DataFrame, arrival_column: str = "arrived_at"
) -> float:
    """Return the batch's earliest arrival time (see ``with_arrival_time``), or the current time if it is empty."""
    ((earliest,),) = (
        coalesce_if_small(batch_df).selectExpr(f"min({arrival_column})").collect()
    )
    return time.time() if earliest is None else earliest


def read_raw_rows(
    spark: SparkSession,
    folder: str,
    spec: TableSpec,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read a snapshot's key and ``columns`` and apply its change log, ignoring deletes to match the raw layer."""
    return _read_with_changes_applied(spark, folder, spec, columns, ignore_deletes=True)


def read_source_rows(
    spark: SparkSession,
    folder: str,
    spec: TableSpec,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read a snapshot's key and ``columns`` and apply its change log, including deletes to match the source."""
    return _read_with_changes_applied(
        spark, folder, spec, columns, ignore_deletes=False
    )


def _read_with_changes_applied(
    spark: SparkSession,
    folder: str,
    spec: TableSpec,
    columns: Sequence[str] | None,
    ignore_deletes: bool,
) -> DataFrame:
    snapshot = read_table(spark, folder, spec)
    if columns is not None:
        snapshot = snapshot.select(*spec.key, *columns)
    change_log = read_table(spark, folder, build_change_log_spec(spec))
    return apply_changes(snapshot, change_log, spec.key, ignore_deletes=ignore_deletes)
