"""DuckDB SQL equivalents of the batch write results."""

from freshet.plans.layers_sql import SOURCE_READINGS, apply_change_log

_AS_OF_FILTER = (
    "op IN ('I', 'U') AND commit_time <= TIMESTAMPTZ '2024-03-07 12:00:00+00'"
)
READINGS_AS_OF = f"SELECT * FROM {apply_change_log('power_consumption', 'consumption_id', _AS_OF_FILTER)}"
MERGED_READINGS = f"SELECT * FROM {SOURCE_READINGS}"

COMPACTED_READING_CHANGES = """
WITH log AS (SELECT DISTINCT * FROM power_consumption_changes WHERE op IN ('I', 'U', 'D'))
SELECT net.*, written.* EXCLUDE (consumption_id, lsn, op, commit_time)
FROM (
    SELECT consumption_id, max(lsn) AS lsn, arg_max(op, lsn) AS op, count(*) AS change_count
    FROM log GROUP BY consumption_id
) net
LEFT JOIN log written ON written.lsn = net.lsn AND written.op <> 'D'
"""

USERS_WITH_PATCHED_CONTACTS = """
SELECT user_id, u.user_name, u.usage_type, u.region_id, u.region_name,
    if(p.lsn IS NULL, u.address, p.address) AS address, if(p.lsn IS NULL, u.phone, p.phone) AS phone,
    u.create_time, u.update_time
FROM power_user u
FULL JOIN (
    SELECT * FROM power_user_changes WHERE op IN ('I', 'U')
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY lsn DESC) = 1
) p USING (user_id)
"""

USERS_AFTER_INSERT_IF_ABSENT = """
SELECT *, false AS inserted FROM power_user
UNION ALL
SELECT * EXCLUDE (lsn, op, commit_time), true FROM power_user_changes
WHERE op = 'I' AND user_id NOT IN (SELECT user_id FROM power_user)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY lsn) = 1
"""

READINGS_FILLED_FROM_METER = """
SELECT * REPLACE (
    if(updated, meter_reading_after - meter_reading_before, consumption_amount)::DECIMAL(10,2)
        AS consumption_amount,
    if(updated, 'from meter', remark) AS remark
)
FROM (
    SELECT *, (consumption_amount IS NULL AND meter_reading_before BETWEEN 0 AND meter_reading_after) IS TRUE
        AS updated
    FROM power_consumption
)
"""

RESTRICTED_DELETE_OUTCOMES = """
SELECT user_id,
    CASE WHEN user_id NOT IN (SELECT user_id FROM power_user) THEN 'not_found'
        WHEN count(consumption_id) > 0 THEN 'blocked' ELSE 'deleted' END AS outcome,
    count(consumption_id) AS reading_count
FROM (SELECT DISTINCT user_id FROM power_user_changes WHERE op = 'D')
LEFT JOIN power_consumption USING (user_id)
GROUP BY user_id
"""

READINGS_AFTER_CASCADE_DELETE = """
SELECT * FROM power_consumption r WHERE NOT EXISTS (
    SELECT 1 FROM power_user u JOIN power_user_changes c USING (user_id)
    WHERE c.op = 'D' AND u.user_id = r.user_id
)
"""
