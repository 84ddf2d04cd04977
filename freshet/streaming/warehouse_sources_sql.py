"""DuckDB SQL for the dashboard built from CDC messages, excluding its processing timestamp."""

from freshet.plans.layers_sql import FIVE_SECONDS, dashboard, detail, to_utc
from freshet.schemas import READINGS, USERS
from freshet.streaming.ingest_sql import select_latest_captured_writes

_DETAIL = detail(
    f"({select_latest_captured_writes(READINGS)})",
    f"({select_latest_captured_writes(USERS)})",
)
CAPTURED_DASHBOARD = f"SELECT * FROM {dashboard(_DETAIL, FIVE_SECONDS)}"
PUBLISHED_CAPTURED_DASHBOARD = f"SELECT * REPLACE ({to_utc('stat_date')}::DATE AS stat_date) FROM ({CAPTURED_DASHBOARD})"
