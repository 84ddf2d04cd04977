"""Tests for the stored output of batch jobs and their behavior on reruns."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from freshet.functions.times import FIVE_SECONDS
from freshet.plans import (
    auctions,
    exports,
    intake,
    maintenance,
    rebuild,
    recommendations,
    serving,
)
from freshet.plans.auctions_sql import CURRENT_BIDS, CURRENT_LISTINGS
from freshet.plans.exports_sql import BACKFILLED_DAILY_STATS
from freshet.plans.recommendations_sql import LOADED_FEEDS
from freshet.schemas import (
    READING_CHANGES,
    READINGS,
    UPLOADS,
    USER_CHANGES,
    USERS,
    TableSpec,
)
from freshet.sources.files import SchemaMismatchError
from freshet.storage.catalog import BucketSpec, CatalogDatabase
from freshet.storage.dated import DatePartitionedTable
from freshet.storage.versioned import VersionedTable
from freshet.storage.workspace import make_unique_name
from freshet.streaming import warehouse_sql
from tests import odd_tables
from tests.support import (
    assert_matches_sql,
    at,
    deliver,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)


def test_rebuild_replaces_all_tables_and_preserves_them_on_schema_mismatch(
    spark, odd_data, data
):
    database = make_unique_name("warehouse")
    rebuild.warehouse_daily_rebuild(spark, odd_data, database)
    rebuild.warehouse_daily_rebuild(spark, odd_data, database, FIVE_SECONDS)
    for spec in (
        USERS.with_types({"region_id": "string"}),
        USER_CHANGES,
        READINGS,
        READING_CHANGES,
    ):
        deliver(data, spec, [])
    with pytest.raises(SchemaMismatchError):
        rebuild.warehouse_daily_rebuild(spark, str(data), database)

    for table, sql in {
        "dwd_power_consumption_detail": warehouse_sql.DETAIL,
        "dws_region_daily_stats": warehouse_sql.REGION_STATS,
        "dws_user_ranking": warehouse_sql.USER_RANKING,
        "ads_power_dashboard": warehouse_sql.DASHBOARD,
    }.items():
        assert_matches_sql(spark.table(f"{database}.{table}"), odd_data, sql)


def test_backfill_rewrites_only_affected_partitions_and_drops_empty_ones(
    spark, data, root
):
    def move_first_reading(lsn: int, day: int) -> dict:
        deliver(
            data,
            READING_CHANGES,
            [
                {
                    "lsn": lsn,
                    "op": "U",
                    "consumption_id": 0,
                    "consumption_date": at(days=day),
                }
            ],
        )
        assert_matches_sql(
            exports.daily_stats_backfill(spark, str(data), root),
            data,
            BACKFILLED_DAILY_STATS,
        )
        return summary.folders()

    deliver(data, USERS, [])
    deliver(
        data,
        READINGS,
        [{"consumption_id": day, "consumption_date": at(days=day)} for day in range(3)],
    )
    deliver(data, READING_CHANGES, [])
    summary = DatePartitionedTable(spark, root, exports.DAILY_SUMMARY, "stat_date")
    exports.daily_stats_backfill(spark, str(data), root)
    before = summary.folders()

    after = move_first_reading(lsn=1, day=1)
    assert date(2024, 3, 4) not in after
    assert after[date(2024, 3, 5)] != before[date(2024, 3, 5)]
    assert after[date(2024, 3, 6)] == before[date(2024, 3, 6)]
    # The reading must be removed from the partition that the previous backfill moved it to.
    assert (
        move_first_reading(lsn=2, day=9)[date(2024, 3, 6)] == before[date(2024, 3, 6)]
    )


def test_time_filters_are_pushed_down_to_every_readings_scan(
    spark, odd_data, large_table_plans, monkeypatch
):
    written_dfs = []
    monkeypatch.setattr(
        DatePartitionedTable,
        "replace_dates",
        lambda _, df, **__: written_dfs.append(df),
    )
    exports.daily_stats_backfill(spark, odd_data)
    for result_df in (
        written_dfs[-1],
        serving.filter_readings(spark, odd_data),
        serving.latest_region_stats(spark, odd_data),
    ):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "20000"}):
            scans = [
                line
                for line in get_physical_plan(result_df).splitlines()
                if f"{READINGS.name}.parquet" in line
            ]
        assert scans and all(
            "GreaterThanOrEqual(consumption_date" in scan for scan in scans
        )


def test_bucketed_insert_limits_file_count_with_many_input_partitions(spark):
    spec = TableSpec("ids", {"id": "bigint"}, ("id",))
    buckets = BucketSpec(("id",), 3)
    target = CatalogDatabase(spark)
    target.create(spec, buckets)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        target.insert(spec, spark.range(4000, numPartitions=40), buckets)
    assert 3 < len(target.table(spec).inputFiles()) <= 9
    assert target.table(spec).count() == 4000


def test_export_is_globally_sorted_in_filename_order(spark, odd_data, root):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        exports.sorted_stats_export(spark, odd_data, root)
        row_count = exports.sorted_stats_export(spark, odd_data, root).count()
    (export_dir,) = VersionedTable(spark, root, exports.STATS_EXPORT).data_paths()
    files = sorted(Path(export_dir).glob("*.parquet"))
    assert len(files) > 1
    positions = [
        position
        for file in files
        for position in pq.read_table(file)["row_position"].to_pylist()
    ]
    assert positions == list(range(1, row_count + 1))


def test_bucketed_tables_match_sql_and_join_without_shuffle(
    spark, odd_data, large_table_plans
):
    database = make_unique_name("auctions")
    auctions.bucketed_bid_table(spark, odd_data, database, buckets=5)
    stored_df = auctions.bucketed_bid_table(spark, odd_data, database)
    assert_matches_sql(
        stored_df.drop("bucket"),
        odd_data,
        f"SELECT 'bid' AS table_name, auction, bidder, price FROM {CURRENT_BIDS}"
        f" UNION ALL SELECT 'auction', id, NULL, NULL FROM {CURRENT_LISTINGS}",
    )
    assert (
        stored_df.filter("bucket <=> pmod(hash(auction), 3)").count()
        == stored_df.count()
    )
    joined_df = spark.sql(
        f"SELECT * FROM {database}.bid b JOIN {database}.auction l ON b.auction = l.id"
    )
    assert "Exchange" not in get_physical_plan(joined_df)


def test_feed_tables_keep_newer_rows_when_older_logs_are_loaded(
    spark, odd_data, data, caplog
):
    database = make_unique_name("feeds")
    recommendations.rec_inputs_load(spark, odd_data, database)
    odd_tables.write_delivery(data, 0)
    assert_matches_sql(
        recommendations.rec_inputs_load(spark, str(data), database),
        odd_data,
        LOADED_FEEDS,
    )
    assert (
        "INTO 3 BUCKETS"
        in spark.sql(f"SHOW CREATE TABLE {database}.rec_clicks").first()[0]
    )
    assert "rows of rec_clicks without a whole key" in caplog.text


@pytest.fixture
def uploads(data):
    deliver(data, USERS, [{"user_id": 1}])
    deliver(data, READINGS, [{"consumption_id": 41}])
    lines = {5: "1,2,,,,,second", 3: ",,,,,,first", 7: "2,,,,,,stranger", 9: "short"}
    deliver(
        data,
        UPLOADS,
        [
            {"line_id": line_id, "received_at": at(0), "line_text": text}
            for line_id, text in lines.items()
        ],
    )
    return str(data)


def test_bulk_load_appends_valid_lines_and_quarantines_invalid_lines(
    spark, uploads, root
):
    intake.reading_bulk_load(spark, uploads, root)
    table = VersionedTable(spark, root, READINGS)
    assert collect_sorted_rows(table.read().select("consumption_id", "remark")) == [
        (41, None),
        (42, "first"),
        (43, "second"),
    ]
    assert collect_sorted_rows(intake.get_upload_quarantine(spark, root).read()) == [
        (7, "unknown_user"),
        (9, "bad_shape"),
    ]
    assert (table.commit().added_rows, table.commit().notes["rejected"]) == (2, 2)


def test_bulk_load_rerun_appends_only_new_lines(spark, uploads, data, root):
    intake.reading_bulk_load(spark, uploads, root)
    assert intake.reading_bulk_load(spark, uploads, root).count() == 0
    deliver(
        data,
        UPLOADS,
        [{"line_id": 4, "received_at": at(0), "line_text": ",,,,,,first"}],
    )
    appended_df = intake.reading_bulk_load(spark, uploads, root)
    assert appended_df.columns == list(READINGS.columns)
    assert collect_sorted_rows(appended_df.select("consumption_id", "remark")) == [
        (44, "first")
    ]
    assert VersionedTable(spark, root, READINGS).read().count() == 4
    assert collect_sorted_rows(intake.get_upload_quarantine(spark, root).read()) == [
        (7, "unknown_user"),
        (9, "bad_shape"),
    ]


def test_failed_bulk_load_appends_no_rows(spark, uploads, root, monkeypatch):
    def with_failing_ids(df, *_, **__):
        return df.withColumn(
            "consumption_id", F.expr("if(line_id = 5, raise_error('lost'), line_id)")
        )

    monkeypatch.setattr(intake, "with_serial_ids", with_failing_ids)
    with pytest.raises(Exception, match="lost"):
        intake.reading_bulk_load(spark, uploads, root)
    assert VersionedTable(spark, root, READINGS).read().count() == 1


def test_conditional_update_rerun_matches_no_rows(spark, odd_data, root):
    condition = F.isnull("remark")
    assignments = {"remark": F.lit("checked")}
    first_run_df = maintenance.update_readings_where(
        spark, odd_data, root, condition, assignments
    )
    second_run_df = maintenance.update_readings_where(
        spark, odd_data, root, condition, assignments
    )
    assert (
        first_run_df.filter("updated").count()
        > 0
        == second_run_df.filter("updated").count()
    )
    assert collect_sorted_rows(second_run_df.drop("updated")) == collect_sorted_rows(
        first_run_df.drop("updated")
    )


@pytest.fixture
def delete_requests(data):
    deliver(data, USERS, [{"user_id": user_id} for user_id in (1, 2, 3)])
    deliver(
        data,
        READINGS,
        [
            {"consumption_id": key, "user_id": user_id}
            for key, user_id in enumerate((1, 3, 9, None))
        ],
    )
    deliver(
        data,
        USER_CHANGES,
        [{"lsn": user_id, "op": "D", "user_id": user_id} for user_id in (1, 2, 9)],
    )
    return str(data)


def stored_user_ids(spark, root, spec):
    return [
        row[0]
        for row in collect_sorted_rows(
            VersionedTable(spark, root, spec).read().select("user_id")
        )
    ]


def test_restricted_delete_keeps_users_with_readings(spark, delete_requests, root):
    outcomes_df = maintenance.delete_users_restrict(spark, delete_requests, root)
    assert collect_sorted_rows(outcomes_df) == [
        (1, "blocked", 1),
        (2, "deleted", 0),
        (9, "not_found", 1),
    ]
    assert stored_user_ids(spark, root, USERS) == [1, 3]


def test_cascade_delete_commits_readings_before_users(spark, delete_requests, root):
    maintenance.delete_users_cascade(spark, delete_requests, root)
    assert (
        stored_user_ids(spark, root, USERS),
        stored_user_ids(spark, root, READINGS),
    ) == ([3], [None, 3, 9])
    readings_commit, users_commit = (
        VersionedTable(spark, root, spec).commit() for spec in (READINGS, USERS)
    )
    assert readings_commit.committed_at < users_commit.committed_at
