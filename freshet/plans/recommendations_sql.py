"""DuckDB SQL equivalents of the wide table and its reports, using joins where the Spark jobs merge."""

_LATEST_PER_KEY_TEMPLATE = """(
    SELECT * FROM {} WHERE user_id IS NOT NULL AND item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY seq DESC) = 1
)"""
_SCORES, _IMPRESSIONS, _CLICKS = map(
    _LATEST_PER_KEY_TEMPLATE.format, ("rec_scores", "rec_impressions", "rec_clicks")
)

WIDE_TABLE = f"""
SELECT user_id, item_id, rec_score, imp_cnt, click_cnt
FROM {_SCORES} FULL JOIN {_IMPRESSIONS} USING (user_id, item_id) FULL JOIN {_CLICKS} USING (user_id, item_id)
"""

LOADED_FEEDS = f"""
SELECT 'rec_scores' AS feed, user_id, item_id, rec_score AS score, NULL::INT AS event_count,
    rec_ts AS event_time
FROM {_SCORES}
UNION ALL SELECT 'rec_impressions', user_id, item_id, NULL, imp_cnt, imp_ts FROM {_IMPRESSIONS}
UNION ALL SELECT 'rec_clicks', user_id, item_id, NULL, click_cnt, clk_ts FROM {_CLICKS}
"""

ITEM_CLICK_RATES = f"""
SELECT item_id, count(*) AS user_count, coalesce(sum(imp_cnt), 0)::BIGINT AS imp_total,
    coalesce(sum(click_cnt), 0)::BIGINT AS click_total,
    CASE WHEN imp_total > 0 THEN click_total / imp_total END AS click_rate,
    avg(rec_score) FILTER (isfinite(rec_score)) AS avg_score
FROM ({WIDE_TABLE}) GROUP BY item_id
"""

TOP_RECOMMENDATIONS = f"""
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY rec_score DESC, item_id)::INT AS ranking,
    item_id, rec_score, imp_cnt
FROM ({WIDE_TABLE}) WHERE isfinite(rec_score) AND coalesce(click_cnt, 0) <= 0
QUALIFY ranking <= 3
"""
