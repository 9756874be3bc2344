"""DuckDB SQL equivalents of the plans in :mod:`clicktide.plans.traffic`."""

from clicktide.plans.common_sql import floor_to, windowed


def _window_counts_sql(key_col: str, windows_sql: str) -> str:
    return f"""
        SELECT {key_col}, window_start_ms, window_end_ms, count(*) AS views
        FROM {windows_sql} WHERE {key_col} IS NOT NULL GROUP BY ALL
    """


USER_WINDOW_COUNTS = _window_counts_sql("user_id", windowed("page_views", 5000))

URL_WINDOW_COUNTS = _window_counts_sql("url", windowed("page_views", 10000))

ARRIVAL_HOUR_COUNTS = _window_counts_sql(
    "user_id", windowed("page_views", 3600000, time="arrival_ms")
)

ARRIVAL_SLIDING_COUNTS = _window_counts_sql(
    "user_id", windowed("page_views", 3600000, 300000, time="arrival_ms")
)

CUMULATING_WINDOWS = f"""(
    SELECT * FROM (
        SELECT *, window_start_ms + unnest([5000, 10000]) AS window_end_ms
        FROM (SELECT *, {floor_to("ts_ms", 10000)} AS window_start_ms FROM page_views)
    ) WHERE ts_ms < window_end_ms
)"""

CUMULATING_WINDOW_COUNTS = _window_counts_sql("user_id", CUMULATING_WINDOWS)

WINDOW_MEAN_TIMES = f"""
    SELECT user_id, window_start_ms, window_end_ms, (sum(ts_ms) // count(*))::BIGINT AS avg_ts_ms
    FROM {windowed("page_views", 5000)} WHERE user_id IS NOT NULL GROUP BY ALL
"""

WINDOW_VISITORS = f"""
    SELECT window_start_ms, window_end_ms, count(DISTINCT user_id) AS visitors
    FROM {windowed("page_views", 10000)} GROUP BY ALL
"""

VIEWS_PER_VISITOR = f"""
    SELECT window_start_ms, window_end_ms, count(*) AS views, count(DISTINCT user_id) AS visitors,
           views / nullif(visitors, 0) AS views_per_visitor
    FROM {windowed("page_views", 10000, 2000)} GROUP BY window_start_ms, window_end_ms
"""

_USER_ROW_NUMBER = "row_number() OVER (PARTITION BY user_id ORDER BY seq)"

TUMBLING_COUNT_WINDOWS = f"""
    SELECT user_id, window_no, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS views
    FROM (SELECT *, ({_USER_ROW_NUMBER} + 9) // 10 AS window_no FROM page_views WHERE user_id IS NOT NULL)
    GROUP BY user_id, window_no HAVING count(*) = 10
"""

SLIDING_COUNT_WINDOWS = f"""
    SELECT user_id, min(seq) OVER last_ten AS first_seq, seq AS last_seq, count(*) OVER last_ten AS views
    FROM page_views WHERE user_id IS NOT NULL
    WINDOW last_ten AS (PARTITION BY user_id ORDER BY seq ROWS 9 PRECEDING)
    QUALIFY {_USER_ROW_NUMBER} % 2 = 0
"""

COUNT_WINDOW_MEANS = f"""
    SELECT user_id, group_no, max(seq) AS last_seq, (sum(ts_ms) // 5)::BIGINT AS avg_ts_ms
    FROM (SELECT *, ({_USER_ROW_NUMBER} + 4) // 5 AS group_no FROM page_views WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL)
    GROUP BY user_id, group_no HAVING count(*) = 5
"""
