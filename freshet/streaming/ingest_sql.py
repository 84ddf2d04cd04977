"""DuckDB SQL for the raw tables."""

from freshet.plans import layers_sql
from freshet.plans.intake_sql import decode_table_changes
from freshet.schemas import READINGS, USERS, TableSpec


def select_latest_captured_writes(spec: TableSpec) -> str:
    return f"""
        SELECT * EXCLUDE (lsn, change_index, op) FROM {decode_table_changes(spec)} WHERE op <> 'D'
        QUALIFY row_number() OVER (PARTITION BY {spec.key[0]} ORDER BY lsn DESC, change_index DESC) = 1
    """


RAW_USERS = f"SELECT * FROM {layers_sql.RAW_USERS}"
RAW_READINGS = f"SELECT * FROM {layers_sql.RAW_READINGS}"
CAPTURED_READINGS = select_latest_captured_writes(READINGS)

USER_REPLICA = f"""
SELECT * EXCLUDE (lsn, change_index, op) FROM {decode_table_changes(USERS)}
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY lsn DESC, change_index DESC) = 1 AND op <> 'D'
"""
