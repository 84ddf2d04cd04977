"""DuckDB SQL equivalents of the per-region window aggregations."""

from freshet.plans.layers_sql import (
    FIVE_SECONDS,
    INSERTED_READINGS,
    detail,
    assign_windows,
)

_NEW_READINGS = detail(INSERTED_READINGS, "power_user")

CLOSED_REGION_WINDOWS = f"""
SELECT region_id, stat_date, count(*) AS reading_count, count(DISTINCT user_id) AS user_count,
    sum(consumption_amount) AS total_consumption
FROM {assign_windows(_NEW_READINGS, FIVE_SECONDS)}
WHERE stat_date + INTERVAL 5 SECOND
    <= (SELECT max(consumption_date) - INTERVAL 5 SECOND FROM {INSERTED_READINGS})
GROUP BY ALL
"""

SLIDING_REGION_LOAD = f"""
SELECT region_id, stat_date - to_minutes(minutes_back) AS window_start, count(*) AS reading_count,
    sum(consumption_amount) AS total_consumption, max(consumption_amount) AS max_consumption
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM {assign_windows(_NEW_READINGS, 900)})
GROUP BY ALL
"""
