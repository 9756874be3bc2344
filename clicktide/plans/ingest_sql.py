"""DuckDB reference queries for :mod:`clicktide.plans.ingest`. DuckDB cannot decode the topic's invalid UTF-8."""

from clicktide.plans.common_sql import VALID_CLICKS, floor_to, with_fields

PARSED_LINES = f"""
    SELECT line_no,
           CASE WHEN ts_ms IS NOT NULL THEN fields[1] END AS user_id,
           CASE WHEN ts_ms IS NOT NULL THEN fields[2] END AS url,
           ts_ms,
           CASE WHEN len(fields) < 3 THEN 'too_few_fields' WHEN ts_ms IS NULL THEN 'bad_time' END AS problem
    FROM {with_fields("click_lines")}
"""

HOURLY_TRAFFIC = f"""
    WITH clicks AS (SELECT *, {floor_to("ts_ms", 3600000)} AS hour_start_ms FROM {VALID_CLICKS}),
    totals AS (
        SELECT hour_start_ms, count(*) AS views, count(DISTINCT user_id) AS visitors,
               views / visitors AS views_per_visitor
        FROM clicks GROUP BY hour_start_ms
    ),
    top_urls AS (
        SELECT hour_start_ms, url AS top_url, count(*) AS top_url_views FROM clicks GROUP BY hour_start_ms, url
        QUALIFY row_number() OVER (PARTITION BY hour_start_ms ORDER BY count(*) DESC, url) = 1
    )
    SELECT totals.*, top_url, top_url_views
    FROM totals JOIN top_urls ON totals.hour_start_ms IS NOT DISTINCT FROM top_urls.hour_start_ms
"""

DEDUPLICATED_VIEWS = """
    SELECT seq, user_id, url, ts_ms FROM page_views
    QUALIFY ts_ms IS NULL OR seq = min(seq) OVER (PARTITION BY user_id, url, ts_ms)
"""
