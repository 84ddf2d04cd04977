"""Test that sketch estimates match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from freshet.plans import sketches
from freshet.plans.layers_sql import SNAPSHOT_DETAIL, assign_dates
from tests.support import query_tables, collect_sorted_rows, get_test_data_dir


@pytest.fixture(params=["shared", "odd"])
def folder(request, odd_data):
    return get_test_data_dir("sf0.1") if request.param == "shared" else odd_data


def test_approx_distinct_users_within_error_bounds(spark, folder):
    exact_results = query_tables(
        folder,
        f"SELECT region_id, stat_date, count(*), count(DISTINCT user_id) FROM {assign_dates(SNAPSHOT_DETAIL)}"
        " WHERE user_id IS NOT NULL GROUP BY region_id, ROLLUP (stat_date)",
    )
    approx_df = sketches.approx_region_users(spark, folder)
    for (*group, approx_count), (*exact_group, exact_count) in zip(
        collect_sorted_rows(approx_df), collect_sorted_rows(exact_results), strict=True
    ):
        assert group == exact_group
        assert approx_count == pytest.approx(exact_count, rel=0.03, abs=1)


def test_approx_quantiles_within_error_bounds(spark, folder):
    exact_results = query_tables(
        folder,
        "SELECT region_id, usage_type, count(*), list(consumption_amount ORDER BY consumption_amount)"
        f" FROM {SNAPSHOT_DETAIL} WHERE consumption_amount IS NOT NULL GROUP BY ALL",
    )
    approx_df = sketches.approx_consumption_quantiles(spark, folder)
    for row, (*group, amounts) in zip(
        collect_sorted_rows(approx_df), collect_sorted_rows(exact_results), strict=True
    ):
        assert list(row[:3]) == group
        for value, quantile in zip(row[3:], sketches.QUANTILES.values(), strict=True):
            assert value in amounts
            assert bisect_right(amounts, value) >= (quantile - 0.001) * len(amounts)
            assert bisect_left(amounts, value) <= (quantile + 0.001) * len(amounts)


def test_approx_hot_keys_within_error_bounds(spark, folder):
    exact_results = query_tables(
        folder,
        """
        SELECT name, key, count(*), sum(count(*)) OVER (PARTITION BY name)::BIGINT FROM (
            SELECT 'power_consumption' AS name, user_id::VARCHAR AS key FROM power_consumption
            UNION ALL SELECT 'auction_events', bid.auction::VARCHAR FROM auction_events WHERE event_type = 2
            UNION ALL SELECT 'rec_impressions', item_id FROM rec_impressions
        ) WHERE key IS NOT NULL GROUP BY name, key
        """,
    )
    hot_keys = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(sketches.approx_hot_keys(spark, folder))
    }
    for table_name, key, count, total in collect_sorted_rows(exact_results):
        if (table_name, key) in hot_keys:
            assert count >= 0.005 * total
            assert hot_keys.pop((table_name, key)) == (
                total,
                pytest.approx(count, abs=0.001 * total),
            )
        else:
            assert count < 0.01 * total
    assert not hot_keys
