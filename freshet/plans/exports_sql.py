"""Exported summaries in DuckDB SQL."""

from freshet.plans.layers_sql import (
    FIVE_SECONDS,
    RAW_READINGS,
    SNAPSHOT_DETAIL,
    detail,
    assign_dates,
    assign_windows,
)

BACKFILLED_DAILY_STATS = f"""
WITH touched AS (
    SELECT stat_date FROM {assign_dates(f"(FROM power_consumption UNION ALL FROM {RAW_READINGS})")}
    WHERE consumption_id IN (SELECT consumption_id FROM power_consumption_changes WHERE op IN ('I', 'U'))
)
SELECT region_id, stat_date, count(*) AS reading_count, sum(consumption_amount) AS total_consumption,
    sum(consumption_cost) AS total_cost, stat_date IN (SELECT stat_date FROM touched) AS rewritten
FROM {assign_dates(detail(RAW_READINGS, "power_user"))}
GROUP BY region_id, stat_date
"""

SORTED_WINDOW_TOTALS = f"""
SELECT row_number() OVER (ORDER BY stat_date, region_id) AS row_position, stat_date, region_id,
    sum(consumption_amount) AS total_consumption, sum(consumption_cost) AS total_cost
FROM {assign_windows(SNAPSHOT_DETAIL, FIVE_SECONDS)}
GROUP BY stat_date, region_id
"""
