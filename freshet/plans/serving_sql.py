"""DuckDB SQL equivalents of the interactive queries, with their default parameters."""

from freshet.plans.layers_sql import (
    RAW_USERS,
    SNAPSHOT_DETAIL,
    SOURCE_USERS,
    assign_dates,
)

FIRST_USER = f"SELECT * FROM {RAW_USERS} WHERE user_id = 1"

FILTERED_READINGS = """
SELECT consumption_id, user_id, usage_type, consumption_date, consumption_amount AS amount, remark
FROM power_consumption JOIN power_user USING (user_id)
WHERE usage_type IN ('商业', '工业') AND remark LIKE '%抄表%'
    AND consumption_date >= TIMESTAMPTZ '2024-02-26 00:00:00+00'
    AND consumption_date < TIMESTAMPTZ '2024-03-04 00:00:00+00'
"""

LATEST_READINGS = """
SELECT row_number() OVER (ORDER BY consumption_date DESC NULLS LAST, consumption_id DESC)::INT
    AS row_position, *
FROM power_consumption QUALIFY row_position <= 10
"""

LATEST_REGION_STATS = f"""
SELECT row_number() OVER (ORDER BY stat_date DESC, region_id)::INT AS row_position, stat_date, region_id,
    sum(consumption_amount) AS total_consumption, sum(consumption_cost) AS total_cost,
    count(DISTINCT user_id) AS user_count
FROM {assign_dates(SNAPSHOT_DETAIL)} GROUP BY stat_date, region_id QUALIFY row_position <= 10
"""

USERS_PER_REGION = (
    f"SELECT region_id, count(*) AS user_count FROM {SOURCE_USERS} GROUP BY region_id"
)
