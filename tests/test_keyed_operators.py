import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from freshet.operators import keyed
from freshet.operators.changes import diff, row_images
from freshet.operators.constraints import (
    ConstraintError,
    conform_to_schema,
    require_valid_key,
)
from freshet.schemas import TableSpec
from tests.support import create_df, collect_sorted_rows

TABLE = "id bigint, a string, b string"
LOG = f"lsn bigint, op string, {TABLE}"
SPEC = TableSpec("things", {"id": "bigint", "a": "string", "b": "string"}, ("id",))


@pytest.fixture
def base(spark):
    return create_df(spark, TABLE, [(1, "a1", "b1"), (2, "a2", "b2"), (3, None, "b3")])


@pytest.fixture
def log(spark):
    return create_df(
        spark,
        LOG,
        [
            (30, "U", 1, None, "late"),
            (10, "D", 1, None, None),
            (20, "D", 2, None, None),
            (40, "I", 4, "first", None),
            (40, "I", 4, "first", None),
            (50, "I", 4, "second", "x"),
            (60, "D", 9, None, None),
            (70, "?", 3, "never", None),
        ],
    )


def test_apply_changes_replaces_row_with_latest_change_and_is_idempotent(base, log):
    merged_df = keyed.apply_changes(base, log, ["id"])
    assert collect_sorted_rows(merged_df) == [
        (1, None, "late"),
        (3, None, "b3"),
        (4, "second", "x"),
    ]
    assert collect_sorted_rows(
        keyed.apply_changes(merged_df, log, ["id"])
    ) == collect_sorted_rows(merged_df)


def test_apply_changes_keeps_row_when_ignoring_deletes(base, log):
    merged_df = keyed.apply_changes(base, log, ["id"], ignore_deletes=True)
    assert collect_sorted_rows(merged_df) == [
        (1, None, "late"),
        (2, "a2", "b2"),
        (3, None, "b3"),
        (4, "second", "x"),
    ]


def test_partial_upsert_sets_only_given_columns_and_allows_null(base, log):
    upserted_df = keyed.partial_upsert(
        base, log.filter("op IN ('I', 'U')"), ["id"], ["a"], "lsn"
    )
    assert collect_sorted_rows(upserted_df) == [
        (1, None, "b1"),
        (2, "a2", "b2"),
        (3, None, "b3"),
        (4, "second", None),
    ]


def test_partial_upsert_rejects_key_column_updates(base, log):
    with pytest.raises(ValueError, match="only value columns"):
        keyed.partial_upsert(base, log, ["id"], ["id"], "lsn")


def test_insert_if_absent_keeps_first_write_on_conflict(base, log):
    result_df = keyed.insert_if_absent(base, log.filter("id IN (1, 4)"), ["id"], "lsn")
    assert collect_sorted_rows(result_df.filter("id IN (1, 4)")) == [
        (1, "a1", "b1", False),
        (4, "first", None, True),
    ]


def test_update_where_uses_original_values_and_treats_null_condition_as_false(base):
    swapped_df = keyed.update_where(
        base, F.col("a") != "a2", {"a": F.col("b"), "b": F.col("a")}
    )
    assert collect_sorted_rows(swapped_df) == [
        (1, "b1", "a1", True),
        (2, "a2", "b2", False),
        (3, None, "b3", False),
    ]


def test_delete_where_treats_null_condition_as_false(base):
    assert collect_sorted_rows(
        keyed.delete_where(base, F.col("a") != "a2").select("id")
    ) == [(2,), (3,)]


@pytest.mark.parametrize(("existing", "first_id"), [("true", 4), ("false", 1)])
def test_serial_ids_start_after_max_existing_id(spark, base, existing, first_id):
    lines_df = create_df(spark, "line bigint", [[70], [-5], [9]])
    numbered_df = keyed.with_serial_ids(lines_df, base.filter(existing), "id", "line")
    assert collect_sorted_rows(numbered_df) == [
        (-5, first_id),
        (9, first_id + 1),
        (70, first_id + 2),
    ]


def test_diff_uses_null_safe_equality(spark, base):
    new_df = create_df(
        spark, TABLE, [(1, None, "b1"), (3, None, "b3"), (4, None, None)]
    )
    changes_df = diff(base, new_df, ["id"]).select("id", "op", "old.a", "new.b")
    assert collect_sorted_rows(changes_df) == [
        (1, "U", "a1", "b1"),
        (2, "D", "a2", None),
        (4, "I", None, None),
    ]


def test_row_images_retracts_previous_row_on_update(base, log):
    images_df = row_images(
        base, log.filter("op IN ('I', 'U')").distinct(), ["id"], "lsn"
    )
    assert collect_sorted_rows(images_df) == [
        (30, "+U", 1, None, "late"),
        (30, "-U", 1, "a1", "b1"),
        (40, "+I", 4, "first", None),
        (50, "+U", 4, "second", "x"),
        (50, "-U", 4, "first", None),
    ]


def test_conform_to_schema_maps_by_position_and_defaults_missing_columns(spark):
    df = create_df(spark, "x string, y int", [("7", 8)])
    assert collect_sorted_rows(
        conform_to_schema(df, SPEC, by_position=True, defaults={"b": "'none'"})
    ) == [(7, "8", "none")]
    with pytest.raises(ValueError, match="needs a value or a default"):
        conform_to_schema(df, SPEC, by_position=True)


def test_conform_to_schema_enforces_not_null_constraint(base):
    with pytest.raises(PySparkException, match="things.a must not be null"):
        conform_to_schema(base, SPEC, not_null=["a"]).collect()


@pytest.mark.parametrize("ids", [(1, 1), (1, None)])
def test_require_valid_key_rejects_duplicate_or_null_keys(spark, ids):
    with pytest.raises(ConstraintError, match="things"):
        require_valid_key(create_df(spark, "id bigint", [[key] for key in ids]), SPEC)
