"""Data quality reports in DuckDB SQL."""

from freshet.plans.layers_sql import (
    FIVE_SECONDS,
    RAW_DETAIL,
    RAW_READINGS,
    RAW_USERS,
    SOURCE_READINGS,
    SOURCE_USERS,
    dashboard,
    assign_windows,
    compute_region_stats,
    compute_user_ranking,
    to_utc,
)

CONSTRAINT_VIOLATIONS = """
WITH users AS (
    SELECT user_id FROM power_user
    UNION ALL SELECT user_id FROM (SELECT DISTINCT * FROM power_user_changes WHERE op = 'I')
), readings AS (
    SELECT consumption_id, user_id FROM power_consumption
    UNION ALL SELECT consumption_id, user_id
    FROM (SELECT DISTINCT * FROM power_consumption_changes WHERE op = 'I')
), pairs AS (
    SELECT 'rec_scores' AS table_name, seq, user_id, item_id FROM rec_scores
    UNION SELECT 'rec_impressions', seq, user_id, item_id FROM rec_impressions
    UNION SELECT 'rec_clicks', seq, user_id, item_id FROM rec_clicks
)
SELECT 'power_user' AS table_name, 'duplicate_key' AS rule, user_id AS key_value, count(*) AS row_count
FROM users GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'power_consumption', 'duplicate_key', consumption_id, count(*)
FROM readings GROUP BY consumption_id HAVING count(*) > 1
UNION ALL
SELECT 'power_consumption', 'missing_parent', user_id, count(*)
FROM readings ANTI JOIN users USING (user_id) WHERE user_id IS NOT NULL GROUP BY user_id
UNION ALL
SELECT table_name, 'null_key', seq, 1 FROM pairs WHERE user_id IS NULL OR item_id IS NULL
"""

IGNORED_DELETE_DRIFT = f"""
SELECT {to_utc("consumption_date")}::DATE AS stat_date, count(*) AS raw_count,
    count(*) FILTER (NOT stale) AS source_count, count(*) FILTER (stale) AS stale_count,
    coalesce(sum(consumption_amount) FILTER (stale), 0) AS stale_consumption,
    coalesce(sum(consumption_cost) FILTER (stale), 0) AS stale_cost
FROM (SELECT *, consumption_id NOT IN (SELECT consumption_id FROM {SOURCE_READINGS}) AS stale FROM {RAW_READINGS})
GROUP BY ALL
"""

LAYER_COUNTS = f"""
WITH windowed AS {assign_windows(RAW_DETAIL, FIVE_SECONDS)}
SELECT 'power_user' AS table_name, count(*) AS row_count FROM {SOURCE_USERS}
UNION ALL SELECT 'power_consumption', count(*) FROM {SOURCE_READINGS}
UNION ALL SELECT 'ods_power_user', count(*) FROM {RAW_USERS}
UNION ALL SELECT 'ods_power_consumption', count(*) FROM {RAW_READINGS}
UNION ALL SELECT 'dwd_power_consumption_detail', count(*) FROM {RAW_DETAIL}
UNION ALL SELECT 'dws_region_daily_stats', count(*) FROM {compute_region_stats("windowed")}
UNION ALL SELECT 'dws_user_ranking', count(*) FROM {compute_user_ranking("windowed")}
UNION ALL SELECT 'ads_power_dashboard', count(*) FROM {dashboard(RAW_DETAIL, FIVE_SECONDS)}
"""

METER_GAPS = """
SELECT consumption_id, user_id, lag(consumption_id) OVER earlier AS previous_id,
    (meter_reading_before - lag(meter_reading_after) OVER earlier)::DECIMAL(12,2) AS meter_gap,
    (meter_reading_after - meter_reading_before - consumption_amount)::DECIMAL(12,2) AS amount_gap
FROM power_consumption WHERE user_id IS NOT NULL AND consumption_date IS NOT NULL
WINDOW earlier AS (PARTITION BY user_id ORDER BY consumption_date, consumption_id)
QUALIFY meter_gap <> 0 OR amount_gap <> 0
"""

REGION_NAME_COLLISIONS = f"""
SELECT region_id, stat_date, region_name,
    max(region_name) OVER (PARTITION BY region_id, stat_date) AS kept_name,
    count(*) AS reading_count, sum(consumption_amount) AS lost_consumption
FROM {assign_windows(RAW_DETAIL, FIVE_SECONDS)}
GROUP BY region_id, stat_date, region_name
QUALIFY region_name <> kept_name
"""
