"""DuckDB reference queries for :mod:`clicktide.plans.logins`."""

from clicktide.plans.common_sql import with_lateness

_ATTEMPTS = (
    "(SELECT * FROM login_events WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL)"
)

_THREE_FAILURES = f"""(
    SELECT user_id, list({{'seq': seq, 'ip': ip, 'ts_ms': ts_ms}}) OVER last_three AS attempts
    FROM {_ATTEMPTS}
    WINDOW last_three AS (PARTITION BY user_id ORDER BY ts_ms, seq ROWS 2 PRECEDING)
    QUALIFY count(*) FILTER (event_type = 'fail') OVER last_three = 3
)"""

CONSECUTIVE_FAILURES = (
    f"SELECT attempts[1].seq AS first_seq, user_id, attempts FROM {_THREE_FAILURES}"
)

FAILURE_ALERTS = f"""
    SELECT attempts[3].seq AS third_seq, user_id,
           attempts[1].ts_ms AS first_ts_ms, attempts[2].ts_ms AS second_ts_ms, attempts[3].ts_ms AS third_ts_ms
    FROM {_THREE_FAILURES}
"""

ALERTS_AND_LATE_ATTEMPTS = f"""
    WITH judged AS {with_lateness(_ATTEMPTS, 2000)}
    SELECT seq, 'alert' AS kind, user_id, ip, event_type, ts_ms,
           lag(ts_ms, 2) OVER by_time AS first_ts_ms, lag(ts_ms) OVER by_time AS second_ts_ms
    FROM judged WHERE NOT is_late
    WINDOW by_time AS (PARTITION BY user_id ORDER BY ts_ms, seq)
    QUALIFY count(*) FILTER (event_type = 'fail') OVER (by_time ROWS 2 PRECEDING) = 3
    UNION ALL
    SELECT seq, 'late', user_id, ip, event_type, ts_ms, NULL, NULL FROM judged WHERE is_late
"""

ORDERS_AFTER_SUSPECT_LOGINS = f"""
    WITH suspects AS (
        SELECT *, number - 1 - lag(number, 1, 0) OVER (PARTITION BY user_id ORDER BY number) AS failures
        FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts_ms, seq) AS number FROM {_ATTEMPTS})
        WHERE event_type IS DISTINCT FROM 'fail'
        QUALIFY event_type = 'success' AND failures >= 3
    )
    SELECT o.seq AS create_seq, order_id, user_id, o.ts_ms AS created_ms, s.ts_ms AS login_ms, ip, failures
    FROM order_events o JOIN suspects s USING (user_id)
    WHERE o.event_type = 'create' AND o.ts_ms >= s.ts_ms AND o.ts_ms < s.ts_ms + 900000
    QUALIFY row_number() OVER (PARTITION BY o.seq ORDER BY s.ts_ms DESC, s.seq DESC) = 1
"""
