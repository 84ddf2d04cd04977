"""Tests for streaming behavior not visible in the final table: watermarks, change feeds, archives and quarantines."""

import shutil
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from freshet.models.feedback import rec_scores_from_feedback
from freshet.plans.auctions_sql import JOINED_BIDS
from freshet.schemas import (
    AUCTION_EVENTS,
    CLICKS,
    MESSAGES,
    READING_CHANGES,
    READINGS,
    SCORES,
    USERS,
)
from freshet.sources.files import stream_table
from freshet.streaming import (
    auctions_sql,
    feeds,
    feeds_sql,
    lateness,
    recommendations,
    windows,
    windows_sql,
)
from freshet.streaming.auctions import (
    AuctionTables,
    auction_regular_join_stream,
    category_bid_totals_stream,
)
from freshet.streaming.runner import (
    DEFAULT_TRIGGER,
    Pace,
    await_all,
    start_foreach_batch,
)
from tests.support import (
    assert_matches_sql,
    at,
    deliver,
    remove_last_checkpoint_commit,
    collect_sorted_rows,
)


def insert(lsn: int, seconds: float) -> dict:
    return {
        "lsn": lsn,
        "op": "I",
        "consumption_id": lsn,
        "user_id": 1,
        "consumption_date": at(seconds),
    }


def bid(seq: int, bidder: int | None, price: int | None) -> dict:
    return {
        "seq": seq,
        "event_type": 2,
        "bid": {"auction": 1, "bidder": bidder, "price": price},
    }


def make_auction_event(seq: int, category: int | None) -> dict:
    return {"seq": seq, "event_type": 1, "auction": {"id": 1, "category": category}}


def run_stream_to_table(stream_df, name: str):
    stream_df.writeStream.format("memory").queryName(name).trigger(
        availableNow=True
    ).start().awaitTermination()
    return stream_df.sparkSession.table(name)


def test_window_is_emitted_once_when_watermark_closes_it(spark, data, root):
    def process_changes(*changes: dict) -> list[tuple]:
        deliver(data, READING_CHANGES, changes)
        return collect_sorted_rows(
            windows.watermarked_region_windows(spark, str(data), root).select(
                "stat_date", "reading_count"
            )
        )

    deliver(data, USERS, [])
    assert process_changes(insert(1, 1), insert(2, 9.999)) == []
    # A duplicate, a reading behind the watermark whose window is still open, and a reading that closes the window.
    assert process_changes(insert(1, 1), insert(3, 2), insert(4, 10)) == [(at(0), 2)]
    remove_last_checkpoint_commit(root)
    assert process_changes(insert(5, 3), insert(6, 15)) == [(at(0), 2), (at(5), 1)]


def test_windows_at_or_before_epoch_are_not_dropped_as_late(spark, odd_data):
    closed_windows_df = windows.watermarked_region_windows(spark, odd_data)
    assert_matches_sql(closed_windows_df, odd_data, windows_sql.CLOSED_REGION_WINDOWS)


def test_per_event_watermark_persists_across_restarts(spark, data, root):
    deliver(data, READING_CHANGES, [insert(1, 1), insert(2, 10)])
    lateness.on_time_window_totals(spark, str(data), root)
    deliver(data, READING_CHANGES, [insert(1, 1)])
    lateness.on_time_window_totals(spark, str(data), root)
    deliver(data, READING_CHANGES, [insert(3, 4), insert(4, 5)])
    assert collect_sorted_rows(
        lateness.on_time_window_totals(spark, str(data), root)
    ) == [
        (at(0), 1, 1, None),
        (at(5), 1, 0, None),
        (at(10), 1, 0, None),
    ]


def test_change_feed_spans_batches_and_supports_streaming_reads(spark, data, root):
    def make_update(lsn: int, key: int) -> dict:
        return {"lsn": lsn, "op": "U", "consumption_id": key, "remark": f"write {lsn}"}

    deliver(data, READINGS, [{"consumption_id": 1, "remark": "snapshot"}])
    for changes in (
        [make_update(20, 1), make_update(10, 1)],
        [make_update(10, 1), make_update(15, 2), make_update(30, 1)],
        [make_update(40, 2)],
    ):
        deliver(data, READING_CHANGES, changes)
        feeds.reading_change_feed(spark, str(data), root)
        remove_last_checkpoint_commit(root)
    assert_matches_sql(
        run_stream_to_table(feeds.stream_feed(spark, root), "feed"),
        data,
        feeds_sql.READING_IMAGES,
    )


def test_change_feed_orders_backlog_and_quarantines_late_writes(spark, data, root):
    def process_deliveries(*deliveries: list[int]) -> list[tuple]:
        for lsns in deliveries:
            deliver(
                data,
                READING_CHANGES,
                [
                    {"lsn": n, "op": "U", "consumption_id": 1, "remark": f"{n}"}
                    for n in lsns
                ],
            )
        feed_df = feeds.reading_change_feed(
            spark, str(data), root, Pace(every=None, files_per_batch=1)
        )
        return collect_sorted_rows(feed_df.select("lsn", "row_kind", "remark"))

    deliver(data, READINGS, [])
    assert (
        process_deliveries([30], [10])
        == process_deliveries([10, 20])
        == [(10, "+I", "10"), (30, "+U", "30"), (30, "-U", "10")]
    )
    assert collect_sorted_rows(feeds.get_late_write_quarantine(spark, root).read()) == [
        (20, "overtaken")
    ]


def test_archiver_resumes_from_uncommitted_batch(spark, odd_data, root):
    written_batch_ids = []

    def fail_once(batch_id: int) -> None:
        written_batch_ids.append(batch_id)
        if written_batch_ids == [0, 1]:
            raise InterruptedError

    trigger = Pace(every=None, files_per_batch=1)
    changes_df = stream_table(spark, odd_data, READING_CHANGES, trigger.files_per_batch)
    with pytest.raises(StreamingQueryException):
        feeds.start_archiving(changes_df, root, trigger, fail_once).awaitTermination()
    for _ in range(2):
        feeds.start_archiving(changes_df, root, trigger, fail_once).awaitTermination()

    assert written_batch_ids == [0, 1, 1, 2]
    archive_df = feeds.read_archive(spark, root)
    assert_matches_sql(archive_df, odd_data, feeds_sql.ARCHIVED_CHANGES)
    expected_partitions = {
        f"commit_date={day}"
        for (day,) in collect_sorted_rows(archive_df.select("commit_date"))
    }
    assert {
        partition_dir.name for partition_dir in Path(root, "archive").iterdir()
    } == expected_partitions


def test_auction_job_starts_without_data_and_joins_bid_when_listing_arrives(
    spark, data, root
):
    def process_events(*events: dict) -> list[tuple]:
        version = tables.joined.table.version
        deliver(data, AUCTION_EVENTS, events)
        while tables.joined.table.version == version:
            query.processAllAvailable()
        return collect_sorted_rows(
            tables.joined.read().select("bidder", "price", "category")
        )

    tables = AuctionTables(spark, root)
    query = tables.start(
        str(data),
        [tables.bids, tables.listings],
        [tables.joined],
        Pace(timedelta(milliseconds=100)),
    )
    try:
        assert (
            process_events(bid(1, bidder=5, price=100), bid(2, bidder=None, price=1))
            == []
        )
        assert process_events(
            make_auction_event(3, category=8), bid(4, bidder=5, price=90)
        ) == [(5, 90, 8)]
    finally:
        query.stop()
    assert collect_sorted_rows(tables.rejected(tables.bids).read()) == [(2, "no_key")]
    assert collect_sorted_rows(
        run_stream_to_table(spark.sql("SELECT seq, price FROM bid_view"), "viewed")
    ) == [(1, 100), (4, 90)]


def test_regular_join_spreads_new_hot_key_across_partitions(spark, data, root):
    assert auction_regular_join_stream(spark, str(data), root).count() == 0
    for events in (
        [
            make_auction_event(0, category=8),
            *[bid(seq, seq, 1) for seq in range(1, 101)] * 2,
        ],
        [make_auction_event(200, 9)],
    ):
        deliver(data, AUCTION_EVENTS, events)
        assert_matches_sql(
            auction_regular_join_stream(spark, str(data), root), data, JOINED_BIDS
        )
    state_df = spark.read.load(
        f"{root}/checkpoints/regular_join", "statestore", joinSide="left"
    )
    bids_per_partition = [
        count
        for _, count in collect_sorted_rows(state_df.groupBy("partition_id").count())
    ]
    assert sum(bids_per_partition) == 100 and max(bids_per_partition) < 50


def test_learned_scores_patch_live_wide_table_until_newer_score_is_logged(
    spark, data, root
):
    def make_event(seq: int, item_id: str, **values) -> dict:
        return {"seq": seq, "user_id": "u", "item_id": item_id, **values}

    deliver(
        data,
        SCORES,
        [make_event(5, "a", rec_score=0.2), make_event(7, "b", rec_score=0.2)],
    )
    deliver(
        data,
        CLICKS,
        [make_event(seq, item_id, click_cnt=1) for seq, item_id in enumerate("abc")],
    )
    recommendations.rec_wide_stream(spark, str(data), root)
    remove_last_checkpoint_commit(root)
    assert (
        collect_sorted_rows(
            rec_scores_from_feedback(spark, str(data), root).select("rec_score")
        )
        == [(1.0,)] * 3
    )

    deliver(
        data,
        SCORES,
        [make_event(6, "a", rec_score=0.3), make_event(7, "b", rec_score=0.2)],
    )
    deliver(data, CLICKS, [make_event(9, "c", click_cnt=4)])
    resumed_df = recommendations.rec_wide_stream(spark, str(data), root).select(
        "item_id", "rec_score", "click_cnt"
    )
    assert collect_sorted_rows(resumed_df) == [
        ("a", 0.3, 1),
        ("b", 1.0, 1),
        ("c", 1.0, 4),
    ]


def test_category_totals_retract_old_values_on_bid_and_category_updates(
    spark, data, root
):
    def process_events(*events: dict) -> list[tuple]:
        deliver(data, AUCTION_EVENTS, events)
        return collect_sorted_rows(category_bid_totals_stream(spark, str(data), root))

    assert process_events(
        make_auction_event(1, category=8), bid(2, 5, 100), bid(3, 6, 70)
    ) == [(8, 2, 1, 2, 170, 100)]
    assert process_events(bid(4, 5, 10)) == [(8, 2, 1, 2, 80, 70)]
    assert process_events(bid(5, 5, None), bid(6, 6, None)) == [
        (8, 2, 1, 2, None, None)
    ]
    assert process_events(make_auction_event(7, category=None)) == [
        (None, 2, 1, 2, None, None)
    ]


def test_wide_table_runs_with_single_source_and_quarantines_null_keys(
    spark, data, root, caplog
):
    deliver(
        data,
        CLICKS,
        [
            {"seq": 1, "user_id": "", "item_id": " ", "click_cnt": 2},
            {"seq": 2, "user_id": "u"},
        ],
    )
    assert collect_sorted_rows(
        recommendations.rec_wide_stream(spark, str(data), root)
    ) == [("", " ", None, None, 2)]
    assert collect_sorted_rows(
        recommendations.get_missing_key_quarantine(spark, root).read()
    ) == [("rec_clicks", 2, "no_key")]
    assert "rejected 1 input rows" in caplog.text


def test_missing_checkpoint_fails_instead_of_skipping_new_rows(spark, data, root):
    def write_click(seq: int) -> None:
        deliver(
            data,
            CLICKS,
            [{"seq": seq, "user_id": "u", "item_id": "i", "click_cnt": seq}],
        )

    write_click(1)
    recommendations.rec_wide_stream(spark, str(data), f"{root}/original")
    shutil.copytree(
        f"{root}/original",
        f"{root}/restored",
        ignore=shutil.ignore_patterns("checkpoints"),
    )
    write_click(2)
    with pytest.raises(StreamingQueryException, match="this writer cannot add batch 0"):
        recommendations.rec_wide_stream(spark, str(data), f"{root}/restored")


def test_await_all_stops_other_queries_when_one_fails(spark, odd_data, root):
    def fail(*_) -> None:
        raise OSError("disk lost")

    clicks_df = stream_table(spark, odd_data, CLICKS)
    healthy_query = start_foreach_batch(
        clicks_df, lambda *_: None, root, "healthy", DEFAULT_TRIGGER
    )
    with pytest.raises(StreamingQueryException, match="disk lost"):
        await_all(
            healthy_query,
            start_foreach_batch(clicks_df, fail, root, "failing", DEFAULT_TRIGGER),
        )
    assert not healthy_query.isActive


def test_category_totals_match_sql_with_large_table_plans(
    spark, odd_data, large_table_plans
):
    totals_df = category_bid_totals_stream(
        spark, odd_data, pace=Pace(every=None, files_per_batch=2)
    )
    assert_matches_sql(totals_df, odd_data, auctions_sql.CATEGORY_TOTALS)
