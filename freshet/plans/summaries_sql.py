"""The regional summaries and rankings in DuckDB SQL."""

from freshet.plans.layers_sql import (
    DAY,
    FIVE_SECONDS,
    RAW_DETAIL,
    SNAPSHOT_DETAIL,
    compute_hourly_load,
    assign_dates,
    assign_windows,
    compute_stats_per_region_name,
    compute_user_ranking,
    to_utc,
)

ENRICHED_READINGS = f"SELECT * FROM {SNAPSHOT_DETAIL}"
REGION_DAILY_STATS = f"SELECT * FROM {compute_stats_per_region_name(assign_windows(SNAPSHOT_DETAIL, DAY))}"
USER_DAILY_RANKING = (
    f"SELECT * FROM {compute_user_ranking(assign_windows(SNAPSHOT_DETAIL, DAY))}"
)
REGION_HOURLY_LOAD = (
    f"SELECT * FROM {compute_hourly_load(assign_dates(SNAPSHOT_DETAIL))}"
)

TOP_USERS_PER_REGION = f"""
SELECT region_id,
    row_number() OVER (PARTITION BY region_id ORDER BY sum(consumption_amount) DESC, user_id)::INT AS ranking,
    user_id, user_name, sum(consumption_amount) AS total_consumption, count(*) AS reading_count
FROM {SNAPSHOT_DETAIL}
WHERE user_id IS NOT NULL AND consumption_amount IS NOT NULL
GROUP BY region_id, user_id, user_name
QUALIFY ranking <= 10
"""

READINGS_WITH_DAY_SUMMARY = f"""
SELECT r.consumption_id, r.region_id, d.stat_date, d.day_reading_count, d.day_consumption,
    r.consumption_amount::DOUBLE / nullif(d.day_consumption, 0)::DOUBLE AS day_share
FROM {SNAPSHOT_DETAIL} r
LEFT JOIN (
    SELECT region_id, stat_date, count(*) AS day_reading_count, sum(consumption_amount) AS day_consumption
    FROM {assign_dates(SNAPSHOT_DETAIL)} GROUP BY ALL
) d ON d.region_id = r.region_id AND d.stat_date = {to_utc("r.consumption_date")}::DATE
"""

_WINDOW_TOTALS = """(
    SELECT region_id, stat_date, sum(consumption_amount) AS consumption, sum(consumption_cost) AS cost,
        count(DISTINCT user_id) AS user_count
    FROM {} GROUP BY ALL
)"""
REGION_STATS_CHANGES = f"""
SELECT CASE WHEN o.user_count IS NULL THEN 'I' WHEN n.user_count IS NULL THEN 'D' ELSE 'U' END AS op,
    region_id, stat_date,
    o.consumption AS old_consumption, o.cost AS old_cost, o.user_count AS old_user_count,
    n.consumption AS new_consumption, n.cost AS new_cost, n.user_count AS new_user_count
FROM {_WINDOW_TOTALS.format(assign_windows(SNAPSHOT_DETAIL, FIVE_SECONDS))} o
FULL JOIN {_WINDOW_TOTALS.format(assign_windows(RAW_DETAIL, FIVE_SECONDS))} n USING (region_id, stat_date)
WHERE o.consumption IS DISTINCT FROM n.consumption OR o.cost IS DISTINCT FROM n.cost
    OR o.user_count IS DISTINCT FROM n.user_count
"""
