from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from freshet.operators.probe import KeyProbe
from freshet.operators.wide import WideLayout
from freshet.schemas import TableSpec
from freshet.storage import versioned
from freshet.storage.folders import Journal
from freshet.storage.keyed import DerivedTable, PartialUpdateTable, UpsertTable
from freshet.storage.versioned import VersionedTable
from freshet.storage.workspace import materialize, scratch_scope, get_shared_folder
from tests.support import create_df, get_physical_plan, collect_sorted_rows, settings

SPEC = TableSpec("things", {"id": "bigint", "value": "string"}, ("id",))
LOG = f"lsn bigint, op string, {SPEC.ddl}"


def test_new_table_is_empty(spark, root):
    table = UpsertTable(spark, root, SPEC)
    assert (table.version, table.read().dtypes, table.read().count()) == (
        -1,
        list(SPEC.types.items()),
        0,
    )


def test_append_ignores_replayed_batch_and_rejects_batch_gaps(spark, root):
    table = VersionedTable(spark, root, SPEC)
    table.append(create_df(spark, SPEC.ddl, [(1, "first")]), batch=0)
    VersionedTable(spark, root, SPEC).append(
        create_df(spark, SPEC.ddl, [(2, "replay")]), batch=0
    )
    assert collect_sorted_rows(table.read()) == [(1, "first")]
    with pytest.raises(ValueError, match="cannot add batch 2"):
        table.append(None, batch=2)


def test_replace_is_atomic_and_old_versions_stay_readable(spark, root):
    table = VersionedTable(spark, root, SPEC)
    table.replace(create_df(spark, SPEC.ddl, [(1, "old")]))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(8).selectExpr(
                "id", "if(id = 7, raise_error('lost'), 'half') AS value"
            )
        )
    assert collect_sorted_rows(table.read()) == [(1, "old")]

    table.replace(table.read().withColumn("value", F.upper("value")))
    assert (
        collect_sorted_rows(table.read()),
        collect_sorted_rows(table.read(version=0)),
    ) == ([(1, "OLD")], [(1, "old")])


def test_second_writer_cannot_overwrite_journal_record(spark, root):
    Journal(spark, root).put(0, {"writer": 1})
    with pytest.raises(FileExistsError):
        Journal(spark, root).put(0, {"writer": 2})


def test_stale_upsert_does_not_restore_deleted_row_after_compaction(
    spark, root, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_SEGMENTS", 2)
    table = UpsertTable(spark, root, SPEC)
    table.load_snapshot(create_df(spark, SPEC.ddl, [(1, "snapshot"), (2, "snapshot")]))
    for change in [
        (50, "D", 1, None),
        (-9, "U", 2, "early"),
        (60, "I", 3, "new"),
        (40, "U", 1, "overtaken"),
    ]:
        assert (
            len(table.upsert(create_df(spark, LOG, [change]), None, "lsn").segments)
            <= 2
        )
    assert collect_sorted_rows(table.read()) == [(2, "early"), (3, "new")]
    assert collect_sorted_rows(table.changes(2, 3).select("id")) == [(3,)]


def test_compaction_skips_large_old_segment(spark, root, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_SEGMENTS", 2)
    table = VersionedTable(spark, root, SPEC)
    large_segment = table.append(
        spark.range(100).withColumn("value", F.lit("bulk"))
    ).segments[0]
    for key in range(3):
        table.append(create_df(spark, SPEC.ddl, [(key, "recent")]))
    assert table.commit().segments[0] == large_segment
    assert table.read().count() == 103
    assert set(table.data_paths(2)[1:]) <= set(table.expired_paths(oldest_kept=3))
    assert not set(table.data_paths()) & set(table.expired_paths(oldest_kept=3))


def test_large_table_read_shuffles_only_changed_keys(spark, root):
    table = UpsertTable(spark, root, SPEC)
    table.load_snapshot(
        spark.range(20_000).selectExpr("id", "md5(string(id)) AS value")
    )
    table.upsert(
        create_df(
            spark, LOG, [(1, "U", 5, "new"), (2, "D", 6, None), (3, "I", -1, "added")]
        ),
        1,
        "lsn",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20kb"}):
        df = table.read()
        assert "LeftAnti, BuildRight" in get_physical_plan(df)
        assert df.count() == 20_000
        assert collect_sorted_rows(df.filter("id IN (-1, 5, 6)")) == [
            (-1, "added"),
            (5, "new"),
        ]


def test_altered_keys_excludes_no_op_updates(spark, root):
    table = UpsertTable(spark, root, SPEC)
    table.load_snapshot(
        create_df(spark, SPEC.ddl, [(1, "same"), (2, "old"), (3, None)])
    )
    changes = [
        (1, "U", 1, "same"),
        (2, "U", 2, None),
        (3, "D", 3, None),
        (4, "I", 4, None),
    ]
    table.upsert(create_df(spark, LOG, changes), 1, "lsn")
    assert collect_sorted_rows(table.altered_keys(0, 1, ["value"])) == [
        (2,),
        (3,),
        (4,),
    ]


def test_upsert_table_rejects_lookup_by_value_column(spark, root):
    with pytest.raises(ValueError, match="can be looked up by"):
        UpsertTable(spark, root, SPEC).lookup(
            KeyProbe(create_df(spark, "id bigint, value string", []), "id")
        )


@pytest.mark.parametrize("max_segments", [1, 16])
def test_derived_table_stores_only_deltas_and_supports_lookup_by_any_column(
    spark, root, monkeypatch, max_segments
):
    monkeypatch.setattr(versioned, "MAX_SEGMENTS", max_segments)
    table = DerivedTable(spark, root, SPEC)
    table.replace(create_df(spark, SPEC.ddl, [(1, "x"), (2, "x"), (3, "x"), (4, "x")]))
    key_probe = table.probe(spark.range(1, 4))
    table.append(
        table.changes_to(create_df(spark, SPEC.ddl, [(1, "x"), (2, None)]), key_probe)
    )

    assert collect_sorted_rows(table.read()) == [(1, "x"), (2, None), (4, "x")]
    assert collect_sorted_rows(table.net_changes(0, 1)) == [
        (2, None, False),
        (3, "x", True),
    ]
    old_and_new_values_probe = KeyProbe(
        create_df(spark, SPEC.ddl, [(2, "x"), (2, None), (3, "x"), (4, "x")]), "id"
    )
    retractions_df = table.changes_to(
        create_df(spark, SPEC.ddl, []), old_and_new_values_probe
    )
    assert collect_sorted_rows(retractions_df) == [(2, None, -1), (4, "x", -1)]


def test_change_feed_excludes_unchanged_rows_after_full_refresh(spark, root):
    table = DerivedTable(spark, root, SPEC)
    for rows in ([(1, "same"), (2, "old"), (3, "gone")], [(1, "same"), (2, "new")], []):
        table.replace(create_df(spark, SPEC.ddl, rows))
    assert collect_sorted_rows(table.changes(0, 1)) == [
        (2, "new", 1),
        (2, "old", -1),
        (3, "gone", -1),
    ]
    assert (
        table.count_changes(1, 2)
        == table.net_changes(1, 2).filter("deleted").count()
        == 2
    )


def test_partial_update_replaces_only_columns_owned_by_writer(spark, root):
    spec = TableSpec(
        "wide", {"id": "bigint", "shown": "int", "clicked": "int"}, ("id",)
    )
    table = PartialUpdateTable(
        spark,
        root,
        spec,
        WideLayout(["id"], {"views": ["shown"], "clicks": ["clicked"]}),
    )
    table.patch(
        "clicks",
        create_df(spark, "seq bigint, id bigint, clicked int", [(900, 1, 2)]),
        "seq",
    )
    for seq, new_value, expected in [(1, 3, 3), (3, 5, 5), (2, 4, 5), (4, None, None)]:
        table.patch(
            "views",
            create_df(spark, "seq bigint, id bigint, shown int", [(seq, 1, new_value)]),
            "seq",
        )
        assert collect_sorted_rows(table.read()) == [(1, expected, 2)]


def test_materialize_writes_to_shared_folder_and_cleans_up_on_scope_exit(spark):
    with scratch_scope():
        file_path = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert file_path.exists()
        assert file_path.is_relative_to(urlparse(get_shared_folder(spark)).path)
    assert not file_path.parent.exists()


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf = {"spark.master": "yarn"}
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
