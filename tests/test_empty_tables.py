"""Jobs that compute global aggregates, fit a model or assign row numbers must handle empty input."""

import pytest

from freshet.models import clicks, feedback, forecast, load_profiles, usage_types
from freshet.plans import auctions, exports, intake, monitoring, sketches
from freshet.streaming import lateness, windows
from tests import odd_tables
from tests.support import deliver, collect_sorted_rows


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for spec in odd_tables.SNAPSHOT_SPECS + odd_tables.LOG_SPECS:
        deliver(data_dir, spec, [])
    return str(data_dir)


@pytest.mark.parametrize(
    "job",
    [
        auctions.trader_groups,
        clicks.click_probability_model,
        exports.daily_stats_backfill,
        exports.sorted_stats_export,
        feedback.rec_scores_from_feedback,
        forecast.region_load_forecast,
        intake.reading_bulk_load,
        lateness.on_time_window_totals,
        load_profiles.load_profile_clusters,
        monitoring.monitor_summary,
        sketches.approx_consumption_quantiles,
        sketches.approx_hot_keys,
        sketches.approx_region_users,
        usage_types.usage_type_inference,
        windows.watermarked_region_windows,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert collect_sorted_rows(job(spark, empty)) == []
