"""Tariff costs and monthly bills in DuckDB SQL."""

from freshet.plans.layers_sql import SOURCE_READINGS, SOURCE_USERS, to_utc

_PRICED_READINGS = """(
    SELECT r.*, CASE usage_type WHEN '工业' THEN 1.0 WHEN '商业' THEN 0.9 ELSE 0.7 END AS rate,
        round(consumption_amount * rate, 2)::DECIMAL(10,2) AS at_tariff
    FROM {} r LEFT JOIN {} u ON r.user_id = u.user_id
)"""

TARIFF_COSTS = f"""
SELECT consumption_id, rate, at_tariff AS tariff_cost, consumption_cost - at_tariff AS cost_difference,
    meter_reading_before + consumption_amount AS expected_meter_after
FROM {_PRICED_READINGS.format("power_consumption", "power_user")}
"""

MONTHLY_USER_BILLS = f"""
SELECT user_id, date_trunc('month', {to_utc("consumption_date")})::DATE AS bill_month, count(*) AS reading_count,
    sum(consumption_amount) AS total_consumption, sum(consumption_cost) AS billed_cost,
    sum(at_tariff) AS tariff_cost, count(*) FILTER (consumption_cost <> at_tariff) AS mismatch_count
FROM {_PRICED_READINGS.format(SOURCE_READINGS, SOURCE_USERS)}
WHERE user_id IS NOT NULL AND consumption_date IS NOT NULL
GROUP BY ALL
"""
