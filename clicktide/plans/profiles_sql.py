"""DuckDB SQL reference queries for :mod:`clicktide.plans.profiles`."""

ROLLING_MAXIMA = """
    SELECT seq, user_id, max_ts_ms, first_url,
           first_value(url) OVER (PARTITION BY user_id, max_ts_ms ORDER BY seq) AS max_url
    FROM (
        SELECT *, max(ts_ms) OVER so_far AS max_ts_ms, first_value(url) OVER so_far AS first_url
        FROM page_views WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL
        WINDOW so_far AS (PARTITION BY user_id ORDER BY seq)
    )
"""

URL_STATE_WITH_TTL = """
    SELECT seq, user_id,
           CASE WHEN age_ms IS NULL THEN 'new' WHEN age_ms >= 3600000 THEN 'expired' ELSE 'live' END AS memory,
           CASE WHEN age_ms < 3600000 THEN last_url END AS previous_url
    FROM (
        SELECT *, arrival_ms - lag(arrival_ms) OVER by_arrival AS age_ms, lag(url) OVER by_arrival AS last_url
        FROM page_views WHERE user_id IS NOT NULL
        WINDOW by_arrival AS (PARTITION BY user_id ORDER BY arrival_ms, seq)
    )
"""

MOVING_MEAN_TIMES = """
    SELECT seq, user_id, (sum(ts_ms) OVER last_four // count(*) OVER last_four)::BIGINT AS avg_ts_ms
    FROM page_views WHERE ts_ms IS NOT NULL
    WINDOW last_four AS (PARTITION BY user_id ORDER BY ts_ms // 1000, seq ROWS 3 PRECEDING)
"""

MOVING_FRAME_STATS = """
    SELECT seq, user_id, (sum(ts_ms) OVER last_four // count(*) OVER last_four)::BIGINT AS avg_ts_ms,
           (max(length(url)) OVER last_four)::INT AS max_url_length
    FROM page_views WHERE ts_ms IS NOT NULL
    WINDOW last_four AS (PARTITION BY user_id ORDER BY ts_ms, seq ROWS 3 PRECEDING)
"""

COUNT_CHANGES = """
    WITH counted AS (
        SELECT seq, user_id, url, row_number() OVER so_far AS number, count(url) OVER so_far AS views
        FROM page_views WINDOW so_far AS (PARTITION BY user_id ORDER BY seq)
    )
    SELECT seq, '+I' AS change_kind, user_id, views FROM counted WHERE number = 1
    UNION ALL SELECT seq, '-U', user_id, views - 1 FROM counted WHERE number > 1 AND url IS NOT NULL
    UNION ALL SELECT seq, '+U', user_id, views FROM counted WHERE number > 1 AND url IS NOT NULL
"""

USER_PROFILES = """
    SELECT *, 'count: ' || views AS count_label
    FROM (
        SELECT seq, user_id, url AS last_url, ts_ms AS last_ts_ms,
               row_number() OVER so_far AS views, first_value(url) OVER so_far AS first_url
        FROM page_views WHERE user_id IS NOT NULL WINDOW so_far AS (PARTITION BY user_id ORDER BY seq)
    )
"""
