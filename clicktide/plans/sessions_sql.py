"""DuckDB SQL reference queries for :mod:`clicktide.plans.sessions`."""


def _sessions_sql(ts_col: str) -> str:
    return f"""(
        SELECT user_id, min({ts_col}) AS session_start_ms,
               try_cast(max({ts_col})::HUGEINT + 120000 AS BIGINT) AS session_end_ms, count(*) AS views,
               first(url ORDER BY {ts_col}, seq) AS entry_url
        FROM (
            SELECT *, count(*) FILTER (pause > 120000) OVER (PARTITION BY user_id ORDER BY {ts_col}, seq) AS session_no
            FROM (
                SELECT *, {ts_col}::HUGEINT - lag({ts_col}) OVER (PARTITION BY user_id ORDER BY {ts_col}, seq) AS pause
                FROM page_views WHERE user_id IS NOT NULL AND {ts_col} IS NOT NULL
            )
        )
        GROUP BY user_id, session_no
    )"""


EVENT_TIME_SESSIONS = f"SELECT * EXCLUDE (entry_url) FROM {_sessions_sql('ts_ms')}"

ARRIVAL_TIME_SESSIONS = (
    f"SELECT * EXCLUDE (entry_url) FROM {_sessions_sql('arrival_ms')}"
)

CONVERSION_BY_ENTRY_PAGE = f"""
    SELECT entry_url, count(*) AS sessions, sum(views)::BIGINT AS views, count(*) FILTER (converts) AS converted,
           converted / sessions AS conversion_rate
    FROM (
        SELECT *, EXISTS (
            SELECT 1 FROM order_events o
            WHERE o.user_id = s.user_id AND event_type = 'create'
              AND ts_ms >= session_start_ms AND ts_ms < session_end_ms
        ) AS converts
        FROM {_sessions_sql("ts_ms")} s
    )
    GROUP BY entry_url
"""
