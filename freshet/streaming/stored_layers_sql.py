"""DuckDB SQL for drilling down from the daily dashboard's first page to its readings."""

from freshet.plans.layers_sql import (
    DAY,
    RAW_DETAIL,
    RAW_READINGS,
    assign_windows,
    compute_region_stats,
    compute_user_ranking,
)

FIRST_PAGE_READINGS = f"""
WITH windowed AS {assign_windows(RAW_DETAIL, DAY)},
page AS (SELECT * FROM {compute_region_stats("windowed")} ORDER BY stat_date DESC, region_id LIMIT 10)
SELECT stat_date, region_id, page.total_consumption, ranking, w.user_id, w.user_name, consumption_id,
    w.consumption_amount, remark, w.region_name = page.region_name AS in_totals
FROM windowed w JOIN page USING (stat_date, region_id)
LEFT JOIN {compute_user_ranking("windowed")} USING (stat_date, region_id, user_id)
JOIN {RAW_READINGS} USING (consumption_id)
"""
