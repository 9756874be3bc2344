"""DuckDB SQL reference queries for :mod:`clicktide.plans.rankings`."""

from clicktide.plans.common_sql import (
    VALID_TIMESTAMP_FILTER,
    TIMESTAMP_BOUNDS,
    windowed,
)


def _sliding_top_two_sql(column: str) -> str:
    return f"""
        SELECT window_start_ms, window_end_ms,
               row_number() OVER (PARTITION BY window_start_ms ORDER BY count(*) DESC, {column})::INT AS place,
               {column}, count(*) AS views
        FROM {windowed("page_views", 10000, 5000)} WHERE {column} IS NOT NULL
        GROUP BY window_start_ms, window_end_ms, {column} QUALIFY place <= 2
    """


SLIDING_TOP_URLS = _sliding_top_two_sql("url")

SLIDING_TOP_USERS = _sliding_top_two_sql("user_id")

WINDOW_TOP_USERS = f"""
    SELECT {TIMESTAMP_BOUNDS},
           row_number() OVER (PARTITION BY window_start_ms ORDER BY count(url) DESC, user_id NULLS LAST)::INT AS place,
           user_id, count(url) AS views
    FROM {windowed("page_views", 10000)} WHERE {VALID_TIMESTAMP_FILTER}
    GROUP BY window_start_ms, window_end_ms, user_id QUALIFY place <= 2
"""

WINDOW_LARGEST_COUNTS = f"SELECT window_end, place, views FROM ({WINDOW_TOP_USERS})"

OVERALL_TOP_USERS = """
    SELECT row_number() OVER (ORDER BY count(url) DESC, user_id NULLS LAST)::INT AS place, user_id, count(url) AS views
    FROM page_views GROUP BY user_id QUALIFY place <= 2
"""

RUNNING_LEADERS = """
    SELECT seq, user_id, user_views, leader.user_id AS leader_id, leader.user_views AS leader_views
    FROM (
        SELECT *, max({'user_views': user_views, 'seq': seq, 'user_id': user_id}) OVER (ORDER BY seq) AS leader
        FROM (
            SELECT seq, user_id, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS user_views
            FROM page_views WHERE user_id IS NOT NULL
        )
    )
"""
