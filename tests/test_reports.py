"""Test the parameters and physical plans of the batch reports."""

from decimal import Decimal

import pytest

from freshet.plans import auctions, billing, intake, recommendations, serving, summaries
from freshet.schemas import READINGS, USERS
from freshet.sources.files import read_table
from tests.support import (
    deliver,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    get_test_data_dir,
)

FULL_SCAN_METADATA_CONF = {"spark.sql.maxMetadataStringLength": "2000"}


@pytest.mark.parametrize("count", [3, 100])
def test_preview_returns_distinct_rows_from_table(spark, odd_data, count):
    user_rows = collect_sorted_rows(read_table(spark, odd_data, USERS))
    preview_rows = collect_sorted_rows(serving.preview_users(spark, odd_data, count))
    assert (
        len(set(preview_rows) & set(user_rows))
        == len(preview_rows)
        == min(count, len(user_rows))
    )


def test_point_lookup_pushes_down_filter_and_returns_empty_for_missing_key(
    spark, odd_data
):
    with settings(spark, FULL_SCAN_METADATA_CONF):
        lookup_df = serving.user_point_lookup(spark, odd_data, user_id=404)
        scans = [
            line
            for line in get_physical_plan(lookup_df).splitlines()
            if "FileScan" in line
        ]
    assert scans and all("EqualTo(user_id,404)" in scan for scan in scans)
    assert lookup_df.count() == 0


def test_sql_can_query_the_readings_view(spark, odd_data):
    serving.create_readings_view(spark, odd_data)
    counts = spark.sql(
        "SELECT count(*), count(usage_type) FROM readings_with_user"
    ).first()
    assert counts[0] == read_table(spark, odd_data, READINGS).count() > counts[1] > 0


@pytest.mark.parametrize(
    ("job", "unused_columns"),
    [
        (
            summaries.region_hourly_load,
            ["remark", "consumption_cost", "user_name", "address"],
        ),
        (billing.monthly_user_bills, ["remark", "meter_reading_before", "region_name"]),
        (auctions.auction_leading_bids, ["description", "url", "credit_card"]),
    ],
)
def test_reports_prune_unused_columns(spark, job, unused_columns):
    with settings(spark, FULL_SCAN_METADATA_CONF):
        plan = get_physical_plan(job(spark, get_test_data_dir("sf0.001")))
    assert not [name for name in unused_columns if f"{name}:" in plan]


def test_wide_table_uses_one_shuffle_and_no_join(spark, odd_data):
    plan = get_physical_plan(recommendations.rec_wide_table(spark, odd_data))
    assert (plan.count("Exchange"), plan.count("Join")) == (1, 0)


def test_cdc_decode_parses_each_message_and_element_once(spark, odd_data):
    assert (
        get_physical_plan(intake.cdc_decode_readings(spark, odd_data)).count(
            "from_json"
        )
        == 2
    )


def test_tariff_cost_applies_custom_rates(spark, data):
    deliver(data, USERS, [{"user_id": 1, "usage_type": "farm"}])
    amount = Decimal("-0.05")
    deliver(
        data,
        READINGS,
        [
            {"consumption_id": key, "user_id": key, "consumption_amount": amount}
            for key in (1, 2)
        ],
    )
    costs_df = billing.tariff_cost(
        spark, str(data), [("farm", Decimal("0.5"))], default_rate=Decimal("2")
    )
    assert collect_sorted_rows(costs_df.select("consumption_id", "tariff_cost")) == [
        (1, Decimal("-0.03")),
        (2, Decimal("-0.10")),
    ]


@pytest.mark.parametrize(
    "rates", [[("farm", Decimal("0.55"))], [("farm", Decimal(1)), ("farm", Decimal(2))]]
)
def test_tariff_cost_rejects_excess_rate_precision_or_duplicate_usage_types(
    spark, odd_data, rates
):
    with pytest.raises(ValueError, match="rate"):
        billing.tariff_cost(spark, odd_data, rates)
