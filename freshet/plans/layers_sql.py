"""Warehouse layers in DuckDB SQL, as reusable fragments for building other queries."""

FIVE_SECONDS, DAY = 5, 86_400


def window(column: str, window_seconds: int) -> str:
    """Return an expression for the start of the epoch-aligned tumbling window containing ``column``."""
    window_us = window_seconds * 1_000_000
    return f"make_timestamptz(epoch_us({column}) - (epoch_us({column}) % {window_us} + {window_us}) % {window_us})"


def to_utc(column: str) -> str:
    return f"({column} AT TIME ZONE 'UTC')"


def apply_change_log(table: str, key: str, change_filter: str) -> str:
    """Return a subquery that applies the CDC changes matching ``change_filter`` to a table's snapshot."""
    return f"""(
        SELECT * EXCLUDE (lsn, op, commit_time) FROM (
            SELECT * FROM {table} UNION ALL BY NAME SELECT * FROM {table}_changes WHERE {change_filter}
        )
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY lsn DESC NULLS LAST) = 1
            AND op IS DISTINCT FROM 'D'
    )"""


def detail(readings: str, users: str) -> str:
    return f"""(
        SELECT r.consumption_id, r.user_id, coalesce(u.user_name, '未知用户') AS user_name,
            r.consumption_amount, r.consumption_cost, r.consumption_date,
            coalesce(u.region_id, 0) AS region_id, coalesce(u.region_name, '未知地区') AS region_name,
            coalesce(u.usage_type, '未知') AS usage_type
        FROM {readings} r LEFT JOIN {users} u ON r.user_id = u.user_id
    )"""


def assign_windows(readings: str, window_seconds: int) -> str:
    window_start = window("consumption_date", window_seconds)
    return f"(SELECT *, {window_start} AS stat_date FROM {readings} WHERE consumption_date IS NOT NULL)"


def assign_dates(readings: str) -> str:
    utc_date = f"{to_utc('consumption_date')}::DATE"
    return f"(SELECT *, {utc_date} AS stat_date FROM {readings} WHERE consumption_date IS NOT NULL)"


def compute_stats_per_region_name(windowed: str) -> str:
    """Return a subquery that aggregates readings by region ID, region name and window.

    DuckDB averages decimals in floating point, so the mean is computed and rounded in integer cents.
    """
    cents = "(sum(consumption_amount) * 100)::HUGEINT"
    count = "nullif(count(consumption_amount), 0)"
    return f"""(
        SELECT region_id, region_name, stat_date,
            sum(consumption_amount) AS total_consumption, sum(consumption_cost) AS total_cost,
            count(DISTINCT user_id) AS user_count,
            ((sign({cents}) * ((2 * abs({cents}) + {count}) // (2 * {count})))::DECIMAL(18,0)
                * 0.01)::DECIMAL(35,2) AS avg_consumption,
            max(consumption_amount) AS max_consumption, min(consumption_amount) AS min_consumption
        FROM {windowed} GROUP BY region_id, region_name, stat_date
    )"""


def compute_region_stats(windowed: str) -> str:
    return f"""(
        SELECT * FROM {compute_stats_per_region_name(windowed)}
        QUALIFY region_name = max(region_name) OVER (PARTITION BY region_id, stat_date)
    )"""


def compute_user_ranking(windowed: str) -> str:
    """Return a subquery that ranks users by consumption within each region and window.

    Unlike the Spark implementation, it derives the rank from the ascending row number and the group size.
    """
    return f"""(
        SELECT * EXCLUDE (row_num_asc, total_count), total_count - row_num_asc + 1 AS ranking,
            row_num_asc, total_count
        FROM (
            SELECT *, count(*) OVER (PARTITION BY region_id, stat_date) AS total_count,
                row_number() OVER (
                    PARTITION BY region_id, stat_date ORDER BY total_consumption NULLS FIRST, user_id DESC
                ) AS row_num_asc
            FROM (
                SELECT user_id, user_name, region_id, region_name, stat_date,
                    sum(consumption_amount) AS total_consumption, sum(consumption_cost) AS total_cost
                FROM {windowed} WHERE user_id IS NOT NULL GROUP BY ALL
            )
        )
    )"""


def compute_hourly_load(windowed: str) -> str:
    return f"""(
        SELECT *, row_number() OVER (
            PARTITION BY region_id, stat_date ORDER BY hourly_consumption DESC NULLS LAST, hour_of_day
        ) = 1 AS is_peak
        FROM (
            SELECT region_id, stat_date, hour({to_utc("consumption_date")})::INT AS hour_of_day,
                count(*) AS reading_count, sum(consumption_amount) AS hourly_consumption
            FROM {windowed} GROUP BY ALL
        )
    )"""


def dashboard(readings: str, window_seconds: int) -> str:
    """Return the dashboard subquery over enriched readings, omitting the processing time column."""
    return f"""(
        WITH windowed AS {assign_windows(readings, window_seconds)}
        SELECT
            'DASHBOARD_' || s.region_id || '_' || strftime({to_utc("s.stat_date")}, '%Y-%m-%d %H:%M:%S.%g')
                AS dashboard_id,
            s.stat_date, s.region_id, s.region_name, s.total_consumption, s.total_cost, s.user_count,
            s.avg_consumption, h.hour_of_day AS peak_hour, s.max_consumption AS peak_consumption,
            u.user_id AS top_user_id, u.user_name AS top_user_name,
            TRY_CAST(u.total_consumption AS DECIMAL(10,2)) AS top_user_consumption
        FROM {compute_region_stats("windowed")} s
        LEFT JOIN {compute_user_ranking("windowed")} u
            ON u.ranking = 1 AND u.region_id = s.region_id AND u.stat_date = s.stat_date
        LEFT JOIN {compute_hourly_load("windowed")} h
            ON h.is_peak AND h.region_id = s.region_id AND h.stat_date = s.stat_date
    )"""


RAW_USERS = apply_change_log("power_user", "user_id", "op IN ('I', 'U')")
RAW_READINGS = apply_change_log(
    "power_consumption", "consumption_id", "op IN ('I', 'U')"
)
SOURCE_USERS = apply_change_log("power_user", "user_id", "op IN ('I', 'U', 'D')")
SOURCE_READINGS = apply_change_log(
    "power_consumption", "consumption_id", "op IN ('I', 'U', 'D')"
)
SNAPSHOT_DETAIL = detail("power_consumption", "power_user")
RAW_DETAIL = detail(RAW_READINGS, RAW_USERS)
INSERTED_READINGS = "(SELECT DISTINCT * FROM power_consumption_changes WHERE op = 'I')"
