from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from freshet.functions import times
from freshet.functions.measures import leader, rounded_mean
from tests.support import at, create_df, collect_sorted_rows


def test_windows_include_their_start_and_exclude_their_end(spark):
    before_epoch = times.EPOCH - timedelta(microseconds=1)
    df = create_df(
        spark, "time timestamp", [[at(4.999999)], [at(5)], [before_epoch], [None]]
    )
    assert collect_sorted_rows(
        df.select(times.window_start("time", times.FIVE_SECONDS))
    ) == [
        (None,),
        (times.EPOCH - times.FIVE_SECONDS,),
        (at(0),),
        (at(5),),
    ]


def test_window_start_rejects_zero_duration():
    with pytest.raises(ValueError, match="longer than zero"):
        times.window_start("time", timedelta(0))


def test_date_parts_use_utc_during_session_timezone_dst_gap(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 7000, UTC),
        datetime(2024, 3, 10, 2, 30, tzinfo=UTC),
    ]
    df = create_df(spark, "time timestamp", [[timestamp] for timestamp in timestamps])
    assert collect_sorted_rows(
        df.select(
            times.utc_date("time"), times.utc_hour("time"), times.utc_text("time")
        )
    ) == [
        (date(1969, 12, 31), 23, "1969-12-31 23:59:59.007"),
        (date(2024, 3, 10), 2, "2024-03-10 02:30:00.000"),
    ]


def test_parse_utc_accepts_only_valid_timestamps_in_expected_format(spark):
    invalid_inputs = [
        "2024-03-04",
        "2024-03-04T00:00:00",
        "2024-3-4 00:00:00",
        "2024-03-04 00:00:60",
        "infinity",
    ]
    invalid_inputs += [
        "0000-01-01 00:00:00",
        "2024-03-04 00:00:00\n",
        "2024-03-04 00:00:00+01",
        "2024-03-04 00:00:00.",
    ]
    df = create_df(
        spark,
        "text string",
        [[text] for text in [*invalid_inputs, "2024-03-04 00:00:01.5"]],
    )
    assert collect_sorted_rows(df.select(times.parse_utc(F.col("text")))) == [
        (None,)
    ] * len(invalid_inputs) + [(at(1.5),)]


def test_rounded_mean_rounds_half_away_from_zero(spark):
    values = [
        (1, "0.01"),
        (1, "0.02"),
        (2, "-0.01"),
        (2, "-0.02"),
        (2, None),
        (3, None),
    ]
    df = create_df(
        spark,
        "key int, value decimal(10,2)",
        [(key, text and Decimal(text)) for key, text in values],
    )
    assert collect_sorted_rows(df.groupBy("key").agg(rounded_mean("value"))) == [
        (1, Decimal("0.02")),
        (2, Decimal("-0.02")),
        (3, None),
    ]


def test_rounded_mean_avoids_double_rounding_just_below_half_a_cent(spark):
    zero_or_one_cent = F.expr("CAST(id % 2 * 0.01 AS decimal(10,2))")
    assert collect_sorted_rows(
        spark.range(100_001).agg(rounded_mean(zero_or_one_cent))
    ) == [(Decimal("0.00"),)]


def test_leader_returns_lowest_non_null_candidate_with_max_amount(spark):
    df = create_df(
        spark,
        "key int, user int, amount int",
        [
            (1, None, 9),
            (1, 3, -5),
            (1, 2, -5),
            (1, 1, None),
            (2, 7, None),
            (3, None, 1),
        ],
    )
    leaders_df = (
        df.groupBy("key")
        .agg(leader("user", "amount").alias("top"))
        .select("key", "top.*")
    )
    assert collect_sorted_rows(leaders_df) == [
        (1, 2, -5),
        (2, 7, None),
        (3, None, None),
    ]
