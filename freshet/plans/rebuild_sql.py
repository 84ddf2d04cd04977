"""DuckDB SQL equivalent of the rebuilt dashboard, excluding its processing time."""

from freshet.plans.layers_sql import DAY, RAW_DETAIL, dashboard

DAILY_DASHBOARD = f"SELECT * FROM {dashboard(RAW_DETAIL, DAY)}"
