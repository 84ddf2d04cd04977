"""User history and restated readings in DuckDB SQL."""

from freshet.plans.layers_sql import RAW_DETAIL

USER_VERSION_HISTORY = """
WITH events AS (
    SELECT *, coalesce(op, '') = 'D' AS deletes,
        lag(coalesce(op, '') <> 'D', 1, false) OVER earlier AS was_open,
        lag(user_name) OVER earlier IS DISTINCT FROM user_name
            OR lag(usage_type) OVER earlier IS DISTINCT FROM usage_type
            OR lag(region_id) OVER earlier IS DISTINCT FROM region_id AS differs
    FROM (
        SELECT * FROM power_user
        UNION ALL BY NAME SELECT DISTINCT * FROM power_user_changes WHERE op IN ('I', 'U', 'D')
    )
    WINDOW earlier AS (PARTITION BY user_id ORDER BY lsn NULLS FIRST)
), boundaries AS (
    SELECT *, lead(commit_time) OVER (PARTITION BY user_id ORDER BY lsn NULLS FIRST) AS valid_to
    FROM events WHERE deletes OR NOT was_open OR differs
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY lsn NULLS FIRST)::INT AS version_no,
    user_name, usage_type, region_id, commit_time AS valid_from, valid_to
FROM boundaries WHERE NOT deletes
"""

READINGS_REGION_RESTATED = f"""
SELECT * FROM (
    SELECT r.consumption_id, r.user_id, r.consumption_date, r.consumption_amount,
        coalesce(if(c.lsn IS NULL, u.region_id, c.region_id), 0) AS region_then, r.region_id AS region_now
    FROM {RAW_DETAIL} r
    LEFT JOIN power_user u ON u.user_id = r.user_id
    LEFT JOIN (SELECT * FROM power_user_changes WHERE op IN ('I', 'U')) c
        ON c.user_id = r.user_id AND c.commit_time <= r.consumption_date
    WHERE r.user_id IS NOT NULL AND r.consumption_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY r.consumption_id ORDER BY c.lsn DESC) = 1
) WHERE region_then <> region_now
"""
