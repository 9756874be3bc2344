"""DuckDB reference queries for :mod:`clicktide.plans.delivery`."""

from clicktide.plans.common_sql import FORMATTED_EVENT

USERS_AND_URLS = "SELECT user_id, url FROM page_views"

ARCHIVED_LINES = rf"""
    SELECT line FROM (SELECT {FORMATTED_EVENT} AS line FROM page_views) WHERE NOT regexp_matches(line, '[\r\n]')
"""

LAST_URLS = """
    SELECT user_id, coalesce(latest.url, saved.url) AS url
    FROM (
        SELECT user_id, arg_max(url, seq) AS url
        FROM page_views WHERE user_id IS NOT NULL AND url IS NOT NULL GROUP BY user_id
    ) latest
    FULL JOIN saved_last_urls saved USING (user_id)
"""

ROUTED_VIEWS = """
    SELECT seq, user_id, url, ts_ms,
           CASE user_id WHEN 'u-kiosk' THEN 'kiosk' WHEN 'u-crawler' THEN 'crawler' ELSE 'other' END AS route
    FROM page_views
"""
