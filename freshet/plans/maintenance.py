"""Batch writes to the users and readings tables: merges, partial upserts, updates and deletes.

Jobs that persist their result write a new table version under ``root``. The previous version stays
readable, and remains current until the new one is complete.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.functions.predicates import DELETE, INSERT, op_is
from freshet.functions.times import timestamp_literal
from freshet.operators import keyed
from freshet.operators.constraints import DELETED, delete_cascade, check_delete_restrict
from freshet.schemas import READING_CHANGES, READINGS, USER_CHANGES, USERS
from freshet.sources.files import read_table, read_source_rows
from freshet.storage.versioned import VersionedTable
from freshet.storage.workspace import resolve_job_root, materialize


def readings_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2024, 3, 7, 12)
) -> DataFrame:
    """Return the raw readings table, which ignores deletes, at the point in time ``as_of``."""
    committed = read_table(spark, data_dir, READING_CHANGES).filter(
        F.col("commit_time") <= timestamp_literal(as_of)
    )
    return keyed.apply_changes(
        read_table(spark, data_dir, READINGS),
        committed,
        READINGS.key,
        ignore_deletes=True,
    )


def apply_reading_changes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge the change log's inserts, updates and deletes into the readings and write a new snapshot."""
    snapshots = VersionedTable(
        spark, resolve_job_root(spark, root, "snapshot"), READINGS
    )
    snapshots.replace(read_source_rows(spark, data_dir, READINGS))
    return snapshots.read()


def compact_reading_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the log to one net change per reading, tombstones included, with the same effect on any snapshot."""
    changes = keyed.filter_effective_changes(
        read_table(spark, data_dir, READING_CHANGES)
    ).drop("commit_time")
    counts = changes.groupBy(*READINGS.key).agg(
        F.count_distinct("lsn").alias("change_count")
    )
    net_changes = keyed.latest_per_key(changes, READINGS.key, "lsn").join(
        counts, list(READINGS.key)
    )
    is_upsert = ~op_is(DELETE)
    values = [
        F.when(is_upsert, F.col(name)).alias(name) for name in READINGS.value_columns
    ]
    return net_changes.select(*READINGS.key, "lsn", "op", "change_count", *values)


def user_contact_patch(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ("address", "phone")
) -> DataFrame:
    """Return the users after applying the logged inserts and updates as a partial upsert of ``columns``."""
    patches = keyed.filter_effective_changes(
        read_table(spark, data_dir, USER_CHANGES), ignore_deletes=True
    )
    return keyed.partial_upsert(
        read_table(spark, data_dir, USERS), patches, USERS.key, columns, "lsn"
    )


def insert_users_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users after applying the logged inserts with first-write-wins semantics."""
    inserts = read_table(spark, data_dir, USER_CHANGES).filter(op_is(INSERT))
    return keyed.insert_if_absent(
        read_table(spark, data_dir, USERS), inserts, USERS.key, "lsn"
    )


def update_readings_where(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    condition: Column | None = None,
    assignments: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Update the stored readings in bulk; by default, fill missing amounts from the meter counters.

    Starts from the snapshot if ``root`` has no table yet. ``updated`` flags the rows matched by this run.
    """
    if (condition is None) != (assignments is None):
        raise ValueError("give both condition and assignments, or neither")
    if condition is None:
        before = F.col("meter_reading_before")
        after = F.col("meter_reading_after")
        condition = F.isnull("consumption_amount") & before.between(0, after)
        assignments = {
            "consumption_amount": after - before,
            "remark": F.lit("from meter"),
        }
    table = VersionedTable(
        spark,
        resolve_job_root(spark, root, "update"),
        READINGS.with_types({"updated": "boolean"}),
    )
    current_rows = (
        table.read() if table.version >= 0 else read_table(spark, data_dir, READINGS)
    )
    table.replace(keyed.update_where(current_rows, condition, assignments))
    return table.read()


def delete_users_restrict(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply logged user deletes unless the user has readings, write the remaining users and return the outcomes."""
    users = read_table(spark, data_dir, USERS)
    readings = read_table(spark, data_dir, READINGS)
    outcomes = materialize(
        check_delete_restrict(
            _read_delete_requests(spark, data_dir), users, readings, USERS.key
        )
    )
    remaining = keyed.delete_where(
        users.join(outcomes, "user_id", "left"), F.col("outcome") == DELETED
    )
    VersionedTable(spark, resolve_job_root(spark, root, "restrict"), USERS).replace(
        remaining
    )
    return outcomes.withColumnRenamed("child_count", "reading_count")


def delete_users_cascade(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply logged user deletes, cascading to readings, write both tables and return the remaining readings."""
    root = resolve_job_root(spark, root, "cascade")
    users, readings = delete_cascade(
        _read_delete_requests(spark, data_dir),
        read_table(spark, data_dir, USERS),
        read_table(spark, data_dir, READINGS),
        USERS.key,
        child_id="consumption_id",
    )
    # Write readings first so that a failure between the two writes cannot leave orphaned readings.
    readings_table = VersionedTable(spark, root, READINGS)
    readings_table.replace(readings)
    VersionedTable(spark, root, USERS).replace(users)
    return readings_table.read()


def _read_delete_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, USER_CHANGES).filter(op_is(DELETE))
