"""DuckDB SQL for late-event detection with per-event watermarks."""

from freshet.plans.auctions_sql import EVENT_ROUTING
from freshet.plans.layers_sql import (
    FIVE_SECONDS,
    INSERTED_READINGS,
    assign_windows,
    window,
)

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

ON_TIME_WINDOW_TOTALS = f"""
SELECT stat_date, count(*) FILTER (NOT late) AS on_time_count, count(*) FILTER (late) AS late_count,
    sum(consumption_amount) FILTER (NOT late) AS total_consumption
FROM (
    SELECT *, (
        stat_date + INTERVAL 5 SECOND <= max(consumption_date) OVER (ORDER BY lsn {_PRECEDING_ROWS_FRAME}) - INTERVAL 5 SECOND
    ) IS TRUE AS late
    FROM {assign_windows(INSERTED_READINGS, FIVE_SECONDS)}
)
GROUP BY stat_date
"""

AUCTION_EVENT_RATES = f"""
SELECT event_type, {window("event_time", 1)} AS second_start, count(*) AS event_count,
    count(*) FILTER (event_time < newest - INTERVAL 4 SECOND) AS behind_count
FROM (SELECT *, max(event_time) OVER (ORDER BY seq {_PRECEDING_ROWS_FRAME}) AS newest FROM ({EVENT_ROUTING}))
WHERE event_time IS NOT NULL
GROUP BY ALL
"""
