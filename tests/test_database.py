"""Tests for JDBC scans and the JDBC sink, using an embedded Derby database."""

import json
import uuid
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from freshet.schemas import MESSAGES, READINGS, USERS, TableSpec
from freshet.sources.database import Database, compute_rows_per_flush
from freshet.sources.files import read_table
from freshet.storage.keyed import DerivedTable
from tests.support import deliver, create_df, collect_sorted_rows

SPEC = TableSpec("things", {"id": "bigint", "value": "string"}, ("id",))


@pytest.fixture
def database(spark):
    return Database(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


@pytest.fixture
def source(spark, root):
    table = DerivedTable(spark, root, SPEC)
    table.replace(create_df(spark, SPEC.ddl, [(1, "kept"), (2, "old"), (3, None)]))
    return table


def inject_insert_failures(monkeypatch, num_failures: int) -> None:
    """Make the next ``num_failures`` staging table inserts fail after writing their rows."""
    original_insert = Database.insert
    failures = iter(range(num_failures))

    def flaky_insert(self, table, df):
        original_insert(self, table, df)
        if next(failures, None) is not None:
            raise PySparkException("connection lost")

    monkeypatch.setattr(Database, "insert", flaky_insert)


def test_scan_returns_each_row_once_for_any_partitioning(spark, database, odd_data):
    readings_df = read_table(spark, odd_data, READINGS)
    database.create_table("readings", READINGS)
    assert database.scan("readings", READINGS, "consumption_id", 4).count() == 0

    database.insert("readings", readings_df)
    for column, num_partitions in [
        ("consumption_id", 1),
        ("consumption_id", 7),
        ("user_id", 200),
    ]:
        assert collect_sorted_rows(
            database.scan("readings", READINGS, column, num_partitions)
        ) == collect_sorted_rows(readings_df)


def test_range_partitions_are_balanced_despite_id_gaps(spark, database):
    database.create_table("things", SPEC)
    database.insert(
        "things",
        create_df(
            spark, SPEC.ddl, [(key, "") for key in [-(2**63), *range(1, 99), 2**63 - 1]]
        ),
    )
    assert database.range_bounds("things", "id", 4) == ["25", "50", "75"]


def test_wide_rows_are_flushed_in_smaller_batches(spark):
    batch_sizes = [
        compute_rows_per_flush(
            create_df(spark, SPEC.ddl, [(1, None), (2, "x" * width)])
        )
        for width in (10, 3_000_000)
    ]
    assert batch_sizes == [1000, 3]


def test_embedded_database_is_rejected_on_cluster():
    with pytest.raises(RuntimeError, match="all executors can reach"):
        Database.of_session(Mock(conf={"spark.master": "yarn"}))
