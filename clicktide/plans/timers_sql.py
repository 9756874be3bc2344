"""DuckDB SQL equivalents of the plans in :mod:`clicktide.plans.timers`."""


def _arrivals_and_timers_sql(time_col: str) -> str:
    return f"""
        WITH arrivals AS (
            SELECT user_id, {time_col} AS time_ms FROM page_views WHERE user_id IS NOT NULL AND {time_col} IS NOT NULL
        )
        SELECT user_id, 'arrival' AS kind, time_ms FROM arrivals
        UNION ALL
        SELECT DISTINCT user_id, 'timer', time_ms + 10000 FROM arrivals
    """


ARRIVAL_TIME_TIMERS = _arrivals_and_timers_sql("arrival_ms")

EVENT_TIME_TIMERS = _arrivals_and_timers_sql("ts_ms")
