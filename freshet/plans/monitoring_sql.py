"""DuckDB SQL equivalents of the pipeline monitoring metrics."""

from freshet.plans.layers_sql import (
    FIVE_SECONDS,
    INSERTED_READINGS,
    SOURCE_READINGS,
    assign_dates,
    to_utc,
    window,
)

MONITOR_SAMPLES = f"""
WITH changes AS (
    SELECT commit_time, if(op = 'D', NULL, consumption_date) AS taken, (op <> 'D')::INT - coalesce(
        lag((op <> 'D')::INT) OVER (PARTITION BY consumption_id ORDER BY commit_time, lsn),
        (consumption_id IN (SELECT consumption_id FROM power_consumption))::INT
    ) AS growth
    FROM (SELECT DISTINCT * FROM power_consumption_changes WHERE op IN ('I', 'U', 'D'))
), source AS (
    SELECT sample_time,
        ((SELECT count(*) FROM power_consumption) + sum(sum(growth)) OVER so_far)::BIGINT AS source_count,
        greatest((SELECT max(consumption_date) FROM power_consumption), max(max(taken)) OVER so_far) AS newest
    FROM (SELECT *, {window("commit_time", FIVE_SECONDS)} + INTERVAL 5 SECOND AS sample_time FROM changes)
    GROUP BY sample_time WINDOW so_far AS (ORDER BY sample_time)
), sink AS (
    SELECT DISTINCT update_time,
        count(DISTINCT (region_id, stat_date)) OVER (ORDER BY update_time) AS sink_count
    FROM dashboard_writes WHERE update_time IS NOT NULL
)
SELECT sample_time, source_count, coalesce(sink_count, 0) AS sink_count,
    coalesce(source_count - lag(source_count) OVER (ORDER BY sample_time), 0) / 5 AS tps,
    (epoch_us(update_time) - epoch_us(newest)) / 1e6 AS latency_seconds
FROM source ASOF LEFT JOIN sink ON sample_time > update_time
"""

MONITOR_SUMMARY = f"""
SELECT {window("sample_time - INTERVAL 5 SECOND", 300)} AS session_start, count(*) AS sample_count,
    arg_max(source_count, sample_time) AS final_source_count,
    arg_max(sink_count, sample_time) AS final_sink_count,
    avg(round(tps * 5)) / 5 AS avg_tps, max(tps) AS max_tps, avg(latency_seconds) AS avg_latency,
    min(latency_seconds) AS min_latency, max(latency_seconds) AS max_latency
FROM ({MONITOR_SAMPLES}) GROUP BY ALL
"""

LATENCY_REPORT = """
SELECT *, CASE WHEN NOT is_overall THEN NULL WHEN avg_ms < 10 THEN '优秀' WHEN avg_ms < 50 THEN '良好'
    WHEN avg_ms < 100 THEN '一般' ELSE '需优化' END AS grade
FROM (
    SELECT run_id, grouping(op) = 1 AS is_overall, op, count(*) AS op_count,
        avg(latency_ms) AS avg_ms, min(latency_ms) AS min_ms, max(latency_ms) AS max_ms
    FROM operation_timings WHERE isfinite(latency_ms) GROUP BY run_id, ROLLUP (op)
)
"""

FRESHNESS_LAG = f"""
WITH readings AS {assign_dates(SOURCE_READINGS)}
SELECT *, (epoch_us(sink_time) - epoch_us(source_time)) / 1e6 AS lag_seconds FROM (
    SELECT (SELECT max(consumption_date) FROM readings) AS source_time,
        (SELECT max(update_time) FROM dashboard_writes SEMI JOIN readings USING (stat_date)) AS sink_time
)
"""

ARRIVAL_LATENCY = f"""
SELECT lsn, consumption_id, commit_time AS insert_time, sink_time,
    (epoch_us(sink_time) - epoch_us(commit_time)) / 1e3 AS latency_ms
FROM {INSERTED_READINGS}
LEFT JOIN (SELECT stat_date, max(update_time) AS sink_time FROM dashboard_writes GROUP BY stat_date)
    ON stat_date = {to_utc("commit_time")}::DATE
"""

LATE_ARRIVAL_PROFILE = f"""
SELECT {to_utc("commit_time")}::DATE AS commit_date, count(*) AS insert_count,
    count(*) FILTER (delay < 0) AS early_count, count(*) FILTER (delay >= 0 AND delay < 1) AS prompt_count,
    count(*) FILTER (delay BETWEEN 1 AND 5) AS tolerated_count, count(*) FILTER (delay > 5) AS late_count,
    count(*) FILTER (delay IS NULL) AS undated_count, max(delay) AS max_delay_seconds
FROM (SELECT *, (epoch_us(commit_time) - epoch_us(consumption_date)) / 1e6 AS delay FROM {INSERTED_READINGS})
GROUP BY ALL
"""
