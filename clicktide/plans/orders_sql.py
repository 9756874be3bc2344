"""DuckDB reference queries for :mod:`clicktide.plans.orders`."""

from clicktide.plans.common_sql import windowed, with_lateness

SAME_WINDOW_PAIRS = f"""
    SELECT o.seq AS order_seq, v.seq AS view_seq, o.user_id, o.window_start_ms, o.window_end_ms,
           order_id, o.ts_ms AS order_ts_ms, url, v.ts_ms AS view_ts_ms
    FROM {windowed("order_events", 5000)} o
    JOIN {windowed("page_views", 5000)} v
        ON o.user_id = v.user_id AND o.window_start_ms IS NOT DISTINCT FROM v.window_start_ms
"""

_ORDERS_AND_VIEWS = """(
    SELECT user_id, ts_ms, true AS is_order FROM order_events UNION ALL SELECT user_id, ts_ms, false FROM page_views
)"""

COGROUPED_TIMES = f"""
    SELECT user_id, window_start_ms, window_end_ms,
           coalesce(list(ts_ms ORDER BY ts_ms) FILTER (is_order), []) AS order_times,
           coalesce(list(ts_ms ORDER BY ts_ms) FILTER (NOT is_order), []) AS view_times
    FROM {windowed(_ORDERS_AND_VIEWS, 5000)} WHERE user_id IS NOT NULL GROUP BY user_id, window_start_ms, window_end_ms
"""

VIEWS_AROUND_ORDERS = """
    SELECT o.seq AS order_seq, v.seq AS view_seq, user_id, order_id, o.ts_ms AS order_ts_ms, url, v.ts_ms AS view_ts_ms
    FROM order_events o JOIN page_views v USING (user_id)
    WHERE event_type = 'create' AND v.ts_ms BETWEEN o.ts_ms - 5000 AND o.ts_ms + 10000
"""

PAYMENT_OUTCOMES = """
    WITH answered AS (
        SELECT c.*, p.seq AS pay_seq, p.ts_ms AS paid_ms, p.user_id AS payer
        FROM order_events c
        LEFT JOIN order_events p ON p.order_id = c.order_id AND p.event_type = 'pay' AND p.ts_ms < c.ts_ms + 900000
                                AND (p.ts_ms > c.ts_ms OR p.ts_ms = c.ts_ms AND p.seq > c.seq)
        WHERE c.event_type = 'create' AND c.order_id IS NOT NULL AND c.ts_ms IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY c.seq ORDER BY p.ts_ms, p.seq) = 1
    )
    SELECT seq AS create_seq, order_id, if(pay_seq IS NULL, user_id, payer) AS user_id,
           if(pay_seq IS NULL, 'timed_out', 'paid') AS outcome, ts_ms + 900000 AS deadline_ms, pay_seq, paid_ms
    FROM answered
"""

_USER_AND_TIME_NOT_NULL = "user_id IS NOT NULL AND ts_ms IS NOT NULL"

LAST_VIEWS_BEFORE_ORDERS = f"""
    SELECT o.seq AS order_seq, order_id, o.user_id,
           CASE WHEN o.is_late THEN 'late' WHEN v.seq IS NULL THEN 'unattributed' ELSE 'attributed' END AS outcome,
           v.seq AS view_seq, url
    FROM {with_lateness(f"order_events WHERE event_type = 'create' AND {_USER_AND_TIME_NOT_NULL}", 5000)} o
    LEFT JOIN {with_lateness(f"page_views WHERE {_USER_AND_TIME_NOT_NULL}", 5000)} v
        ON o.user_id = v.user_id AND NOT o.is_late AND NOT v.is_late AND o.ts_ms::HUGEINT - v.ts_ms BETWEEN 0 AND 120000
    QUALIFY row_number() OVER (PARTITION BY o.seq ORDER BY v.ts_ms DESC, v.seq DESC) = 1
"""
