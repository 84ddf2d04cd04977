"""DuckDB SQL for the warehouse tables with all changes applied, excluding processing timestamps."""

from freshet.plans.layers_sql import (
    DAY,
    FIVE_SECONDS,
    RAW_DETAIL,
    SOURCE_READINGS,
    SOURCE_USERS,
    dashboard,
    detail,
    compute_hourly_load,
    assign_dates,
    assign_windows,
    compute_region_stats,
    compute_user_ranking,
    to_utc,
)

_WINDOWED_READINGS = assign_windows(RAW_DETAIL, FIVE_SECONDS)
_SELECT_WITH_DATE_CAST = f"SELECT * REPLACE ({to_utc('stat_date')}::DATE AS stat_date)"

DETAIL = f"SELECT * FROM {RAW_DETAIL}"
REGION_STATS = f"SELECT * FROM {compute_region_stats(_WINDOWED_READINGS)}"
USER_RANKING = f"SELECT * EXCLUDE (row_num_asc, total_count) FROM {compute_user_ranking(_WINDOWED_READINGS)}"
DASHBOARD = f"SELECT * FROM {dashboard(RAW_DETAIL, FIVE_SECONDS)}"
PRINTED_DASHBOARD = (
    f"{_SELECT_WITH_DATE_CAST} FROM {dashboard(RAW_DETAIL, FIVE_SECONDS)}"
)
PUBLISHED_DAILY_DASHBOARD = (
    f"{_SELECT_WITH_DATE_CAST} FROM {dashboard(RAW_DETAIL, DAY)}"
)

DAILY_LEADERS = f"""
WITH measured AS (
    SELECT * FROM {assign_dates(detail(SOURCE_READINGS, SOURCE_USERS))} WHERE consumption_amount IS NOT NULL
)
SELECT region_id, stat_date, max_consumption, u.user_id AS top_user_id,
    u.total_consumption AS top_user_consumption, h.hour_of_day AS peak_hour,
    h.hourly_consumption AS peak_hour_consumption
FROM (SELECT region_id, stat_date, max(consumption_amount) AS max_consumption FROM measured GROUP BY ALL)
LEFT JOIN (SELECT * FROM {compute_user_ranking("measured")} WHERE ranking = 1) u USING (region_id, stat_date)
LEFT JOIN (SELECT * FROM {compute_hourly_load("measured")} WHERE is_peak) h USING (region_id, stat_date)
"""
