"""Check every batch job that can be expressed in SQL against its reference query."""

import pytest

from freshet.plans import (
    auctions,
    auctions_sql,
    audits,
    audits_sql,
    billing,
    billing_sql,
    exports,
    exports_sql,
    history,
    history_sql,
    intake,
    intake_sql,
    maintenance,
    maintenance_sql,
    monitoring,
    monitoring_sql,
    rebuild,
    rebuild_sql,
    recommendations,
    recommendations_sql,
    serving,
    serving_sql,
    summaries,
    summaries_sql,
)
from tests.support import assert_matches_sql, get_physical_plan, get_test_data_dir

EXPECTED_SQL_BY_JOB = {
    auctions.auction_envelope_intake: auctions_sql.EVENT_ROUTING,
    auctions.auction_leading_bids: auctions_sql.LEADING_BIDS,
    auctions.bid_auction_join: auctions_sql.JOINED_BIDS,
    auctions.trader_groups: auctions_sql.TRADER_GROUPS,
    auctions.unmatched_bids: auctions_sql.UNMATCHED_BIDS,
    audits.constraint_violations: audits_sql.CONSTRAINT_VIOLATIONS,
    audits.ignored_delete_drift: audits_sql.IGNORED_DELETE_DRIFT,
    audits.layer_counts: audits_sql.LAYER_COUNTS,
    audits.meter_continuity: audits_sql.METER_GAPS,
    audits.region_name_collisions: audits_sql.REGION_NAME_COLLISIONS,
    billing.monthly_user_bills: billing_sql.MONTHLY_USER_BILLS,
    billing.tariff_cost: billing_sql.TARIFF_COSTS,
    exports.daily_stats_backfill: exports_sql.BACKFILLED_DAILY_STATS,
    exports.sorted_stats_export: exports_sql.SORTED_WINDOW_TOTALS,
    history.readings_region_restated: history_sql.READINGS_REGION_RESTATED,
    history.user_version_history: history_sql.USER_VERSION_HISTORY,
    intake.cdc_decode_readings: intake_sql.DECODED_READING_CHANGES,
    intake.cdc_message_audit: intake_sql.MESSAGE_AUDIT,
    intake.cdc_schema_drift: intake_sql.SCHEMA_DRIFT,
    intake.conform_uploads: intake_sql.CONFORMED_UPLOADS,
    intake.reading_bulk_load: intake_sql.BULK_LOADED_READINGS,
    maintenance.apply_reading_changes: maintenance_sql.MERGED_READINGS,
    maintenance.compact_reading_changes: maintenance_sql.COMPACTED_READING_CHANGES,
    maintenance.delete_users_cascade: maintenance_sql.READINGS_AFTER_CASCADE_DELETE,
    maintenance.delete_users_restrict: maintenance_sql.RESTRICTED_DELETE_OUTCOMES,
    maintenance.insert_users_if_absent: maintenance_sql.USERS_AFTER_INSERT_IF_ABSENT,
    maintenance.readings_as_of: maintenance_sql.READINGS_AS_OF,
    maintenance.update_readings_where: maintenance_sql.READINGS_FILLED_FROM_METER,
    maintenance.user_contact_patch: maintenance_sql.USERS_WITH_PATCHED_CONTACTS,
    monitoring.arrival_latency: monitoring_sql.ARRIVAL_LATENCY,
    monitoring.freshness_lag: monitoring_sql.FRESHNESS_LAG,
    monitoring.late_arrival_profile: monitoring_sql.LATE_ARRIVAL_PROFILE,
    monitoring.latency_report: monitoring_sql.LATENCY_REPORT,
    monitoring.monitor_samples: monitoring_sql.MONITOR_SAMPLES,
    monitoring.monitor_summary: monitoring_sql.MONITOR_SUMMARY,
    rebuild.warehouse_daily_rebuild: rebuild_sql.DAILY_DASHBOARD,
    recommendations.item_click_rates: recommendations_sql.ITEM_CLICK_RATES,
    recommendations.rec_inputs_load: recommendations_sql.LOADED_FEEDS,
    recommendations.rec_wide_table: recommendations_sql.WIDE_TABLE,
    recommendations.top_recommendations: recommendations_sql.TOP_RECOMMENDATIONS,
    serving.filter_readings: serving_sql.FILTERED_READINGS,
    serving.latest_readings: serving_sql.LATEST_READINGS,
    serving.latest_region_stats: serving_sql.LATEST_REGION_STATS,
    serving.user_point_lookup: serving_sql.FIRST_USER,
    serving.users_per_region: serving_sql.USERS_PER_REGION,
    summaries.dwd_detail: summaries_sql.ENRICHED_READINGS,
    summaries.readings_with_day_summary: summaries_sql.READINGS_WITH_DAY_SUMMARY,
    summaries.region_daily_stats: summaries_sql.REGION_DAILY_STATS,
    summaries.region_hourly_load: summaries_sql.REGION_HOURLY_LOAD,
    summaries.region_stats_changes: summaries_sql.REGION_STATS_CHANGES,
    summaries.top_users_per_region: summaries_sql.TOP_USERS_PER_REGION,
    summaries.user_daily_ranking: summaries_sql.USER_DAILY_RANKING,
}
parametrize_jobs = pytest.mark.parametrize("job", EXPECTED_SQL_BY_JOB)


@parametrize_jobs
def test_matches_sql_on_shared_tables(spark, job):
    data_dir = get_test_data_dir("sf0.001")
    result_df = job(spark, data_dir)
    assert_matches_sql(result_df, data_dir, EXPECTED_SQL_BY_JOB[job])
    for operator in ("EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert operator not in get_physical_plan(result_df)


@parametrize_jobs
def test_matches_sql_on_edge_cases_with_large_table_plans(
    spark, odd_data, large_table_plans, job
):
    assert_matches_sql(job(spark, odd_data), odd_data, EXPECTED_SQL_BY_JOB[job])
