"""Ingestion of readings from CDC messages, uploaded lines and synthetic load-test data."""

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.operators.joins import lookup_join
from freshet.operators.keyed import with_serial_ids
from freshet.schemas import MESSAGES, READINGS, UPLOADS, USERS, TableSpec
from freshet.sinks.quarantine import Quarantine
from freshet.sources import synthetic
from freshet.sources.cdc import change_elements, decode_changes, observed_columns
from freshet.sources.files import read_table
from freshet.sources.uploads import STATUS_OK, parse_uploads
from freshet.storage.versioned import VersionedTable
from freshet.storage.workspace import resolve_job_root, materialize, scratch_scope

LOG = logging.getLogger(__name__)

LOAD_TEST_END = datetime(2024, 3, 11)


class _LoadedReadingsTable(VersionedTable):
    """Readings table whose data files also store the ``line_id`` of uploaded rows. Other readers ignore that column."""

    @property
    def stored_spec(self) -> TableSpec:
        return self.spec.with_types({"line_id": "bigint"})


def cdc_decode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw CDC messages into a typed change log of readings, sequenced by ``lsn`` and ``change_index``."""
    decoded = decode_changes(
        change_elements(read_table(spark, data_dir, MESSAGES)), READINGS
    )
    # Deduplicate after decoding, when rows are much smaller than the raw payloads.
    return decoded.filter(F.isnull("reason")).drop("reason").distinct()


def cdc_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count CDC messages and changes by status, table and kind, including unusable and empty messages."""
    elements = change_elements(
        read_table(spark, data_dir, MESSAGES), "`table` string, kind string"
    ).distinct()
    return elements.groupBy("status", F.col("table").alias("table_name"), "kind").agg(
        F.count_distinct("lsn").alias("message_count"),
        F.count("change_index").alias("change_count"),
        F.min("lsn").alias("first_lsn"),
        F.max("lsn").alias("last_lsn"),
    )


def cdc_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare CDC message columns with the declared schemas to show which are dropped or filled with nulls."""
    observed = observed_columns(
        read_table(spark, data_dir, MESSAGES).distinct(), (USERS, READINGS)
    )
    return observed.groupBy("table_name", "column_name", "status", "column_type").agg(
        F.count("*").alias("write_count"),
        F.count_if(F.isnull("value")).alias("null_count"),
        F.min("lsn").alias("first_lsn"),
        F.max("lsn").alias("last_lsn"),
    )


def conform_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each uploaded line into a typed reading or a rejection reason."""
    return parse_uploads(read_table(spark, data_dir, UPLOADS))


def get_upload_quarantine(spark: SparkSession, root: str) -> Quarantine:
    """Return the quarantine for lines rejected by bulk loads into ``root``."""
    return Quarantine(spark, root, UPLOADS.name, {"line_id": "bigint"})


def reading_bulk_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Append valid uploaded lines to the readings table with new sequential IDs, and return the appended rows.

    The table is initialized from the snapshot. Lines that are malformed or reference an unknown user
    are quarantined. Rows are appended last, in one atomic commit that records the loaded and rejected
    counts, so a failed load appends none. Previously loaded lines are skipped, so a load can be retried
    or rerun incrementally until another job rewrites the table.
    """
    root = resolve_job_root(spark, root, "bulk_load")
    target_table = _LoadedReadingsTable(spark, root, READINGS)
    uploads = read_table(spark, data_dir, UPLOADS)
    if target_table.version < 0:
        target_table.append(
            read_table(spark, data_dir, READINGS).withColumn("line_id", F.lit(None))
        )
    else:
        uploads = uploads.join(
            target_table.read().select("line_id").dropna(), "line_id", "left_anti"
        )
    with scratch_scope():
        parsed_lines = materialize(
            _flag_unknown_users(
                parse_uploads(uploads), read_table(spark, data_dir, USERS)
            )
        )
        is_valid = F.col("status") == STATUS_OK
        rejected_lines = parsed_lines.filter(~is_valid).withColumnRenamed(
            "status", "reason"
        )
        rejected_count = get_upload_quarantine(spark, root).set_aside(rejected_lines)
        new_readings = with_serial_ids(
            parsed_lines.filter(is_valid),
            target_table.read(),
            "consumption_id",
            order="line_id",
        )
        commit = target_table.append(new_readings, rejected=rejected_count)
    LOG.info(
        "loaded %d readings and rejected %d lines", commit.added_rows, rejected_count
    )
    return target_table.changes(commit.version - 1, commit.version).select(
        READINGS.columns
    )


def synthetic_readings(
    spark: SparkSession,
    data_dir: str,
    row_count: int | None = None,
    seed: int = 0,
    until: datetime = LOAD_TEST_END,
    rules: Mapping[str, synthetic.ColumnRule] | None = None,
) -> DataFrame:
    """Generate deterministic load-test readings for the day ending at ``until``.

    ``row_count`` defaults to the snapshot's row count, and ``rules`` overrides the default rules per column.
    ``synthetic.generate_synthetic_stream`` emits the same rows at a fixed rate.
    """
    if row_count is None:
        row_count = read_table(spark, data_dir, READINGS).count()
    merged_rules = {**synthetic.reading_rules(until), **(rules or {})}
    return synthetic.generate_synthetic_table(
        spark, READINGS, merged_rules, row_count, seed
    )


def _flag_unknown_users(parsed_lines: DataFrame, users: DataFrame) -> DataFrame:
    known_users = users.select("user_id", F.lit(True).alias("_known"))
    is_unknown_user = F.isnotnull("user_id") & F.isnull("_known")
    joined = lookup_join(parsed_lines, known_users, ["user_id"], spread_by="line_id")
    return joined.withColumn(
        "status", F.when(is_unknown_user, "unknown_user").otherwise(F.col("status"))
    ).drop("_known")
