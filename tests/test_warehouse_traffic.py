"""Tests for warehouse shuffle and write volume when no table is small enough to broadcast."""

from decimal import Decimal
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest

from freshet.operators import probe
from freshet.schemas import READING_CHANGES, READINGS, USER_CHANGES, USERS, TableSpec
from freshet.storage.keyed import DerivedTable
from tests.support import (
    at,
    bytes_shuffled_by,
    deliver,
    collect_sorted_rows,
    rows_shuffled_by,
)

pytestmark = pytest.mark.usefixtures("large_table_plans")

ROWS = 6000
SPEC = TableSpec("things", {"id": "bigint", "value": "string"}, ("id",))


def user(user_id: int, region: int) -> dict:
    return {
        "user_id": user_id,
        "user_name": f"user {user_id}",
        "region_id": region,
        "region_name": f"region {region}",
    }


def make_consumption_record(key: int, amount: int) -> dict:
    """Build a reading. A third of the readings fall in one window, where many differ only by key."""
    measurement = {
        "consumption_amount": Decimal(amount),
        "consumption_date": at(key // 20 if key % 3 else 0),
    }
    return {"consumption_id": key, "user_id": key % 200, **measurement}


@pytest.fixture
def tables(data):
    deliver(data, USERS, [user(user_id, user_id % 2) for user_id in range(200)])
    deliver(
        data, READINGS, [make_consumption_record(key, key % 7) for key in range(ROWS)]
    )
    deliver(data, USER_CHANGES, [{"lsn": 1, "op": "U", **user(5, region=0)}])
    deliver(
        data,
        READING_CHANGES,
        [
            {"lsn": key, "op": "U", **make_consumption_record(key, 9)}
            for key in range(0, ROWS + 99, 41)
        ],
    )
    return str(data)


@pytest.fixture
def shuffled(spark, tmp_path):
    log_counter = count()
    return lambda action: rows_shuffled_by(
        spark, action, tmp_path / f"log{next(log_counter)}"
    )


@pytest.mark.parametrize(
    "filter_words, most_rows", [(probe.MAX_FILTER_WORDS, ROWS / 3), (1, 4 * ROWS)]
)
def test_read_after_update_does_not_shuffle_unchanged_rows(
    spark, root, shuffled, monkeypatch, filter_words, most_rows
):
    def make_df(num_rows: int, value: str):
        return spark.range(num_rows).selectExpr(
            "nullif(id, 0) AS id", f"'{value}' AS value"
        )

    table = DerivedTable(spark, root, SPEC)
    actual_rows = []
    table.replace(make_df(ROWS, "old"))
    table.append(
        table.changes_to(make_df(100, "new"), table.probe(make_df(110, "old")))
    )
    monkeypatch.setattr(probe, "MAX_FILTER_WORDS", filter_words)
    assert (
        shuffled(lambda: actual_rows.extend(collect_sorted_rows(table.read())))
        < most_rows
    )
    assert actual_rows == [(key or None, "new") for key in range(100)] + [
        (key, "old") for key in range(110, ROWS)
    ]


def test_read_after_update_does_not_shuffle_replaced_values(spark, root, tmp_path):
    def make_df(num_rows: int, version: int):
        return spark.range(num_rows).selectExpr(
            "id", f"sha2(concat(id, ' ', {version}), 512) AS value"
        )

    table = DerivedTable(spark, root, SPEC)
    num_replaced = ROWS * 3 // 4
    actual_rows = []
    table.replace(make_df(ROWS, 1))
    table.append(
        table.changes_to(
            make_df(num_replaced, 2), table.probe(spark.range(num_replaced))
        )
    )
    # Each value is 128 bytes and compresses poorly.
    assert (
        bytes_shuffled_by(
            spark,
            lambda: actual_rows.extend(collect_sorted_rows(table.read())),
            tmp_path / "log",
        )
        < 64 * num_replaced
    )
    assert (
        actual_rows
        == collect_sorted_rows(make_df(num_replaced, 2))
        + collect_sorted_rows(make_df(ROWS, 1))[num_replaced:]
    )
