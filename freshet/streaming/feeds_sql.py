"""DuckDB SQL for the change feed and the archive."""

from freshet.plans.layers_sql import to_utc

READING_IMAGES = """
WITH history AS (
    SELECT * EXCLUDE (op, commit_time), row_number() OVER versions AS place, lead(lsn) OVER versions AS next_lsn
    FROM (
        SELECT * FROM power_consumption
        UNION ALL BY NAME SELECT DISTINCT * FROM power_consumption_changes WHERE op IN ('I', 'U')
    )
    WINDOW versions AS (PARTITION BY consumption_id ORDER BY lsn NULLS FIRST)
)
SELECT lsn, if(place = 1, '+I', '+U') AS row_kind, * EXCLUDE (lsn, place, next_lsn)
FROM history WHERE lsn IS NOT NULL
UNION ALL
SELECT next_lsn, '-U', * EXCLUDE (lsn, place, next_lsn) FROM history WHERE next_lsn IS NOT NULL
"""

ARCHIVED_CHANGES = f"""
SELECT DISTINCT lsn, op, commit_time, {to_utc("commit_time")}::DATE AS commit_date,
    * EXCLUDE (lsn, op, commit_time)
FROM power_consumption_changes
"""
