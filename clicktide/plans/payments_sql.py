"""DuckDB SQL reference queries for :mod:`clicktide.plans.payments`."""

LABELLED_PAYMENTS = """
    SELECT 'app' AS origin, seq AS record_id, order_id, channel, NULL::VARCHAR AS pay_status, ts_ms FROM app_payments
    UNION ALL
    SELECT 'provider', notice_id, order_id, channel, pay_status, ts_ms FROM provider_payments
"""

RECONCILED_PAYMENTS = """
    SELECT coalesce(a.order_id, p.order_id) AS order_id,
           CASE WHEN notice_id IS NULL THEN 'provider_missing'
                WHEN seq IS NULL THEN 'app_missing'
                ELSE 'matched' END AS outcome,
           seq AS app_seq, a.ts_ms AS app_ts_ms, notice_id, p.ts_ms AS provider_ts_ms, pay_status
    FROM app_payments a
    FULL JOIN (SELECT DISTINCT * FROM provider_payments) p
           ON a.order_id = p.order_id AND p.ts_ms BETWEEN a.ts_ms AND a.ts_ms + 5000
"""

SAME_ORDER_PAIRS = """
    SELECT order_id, seq AS app_seq, a.ts_ms AS app_ts_ms, notice_id, p.ts_ms AS provider_ts_ms
    FROM app_payments a JOIN provider_payments p USING (order_id)
"""

ORDER_STATUSES = """
    WITH events AS (
        SELECT order_id, min(ts_ms) FILTER (event_type = 'create') AS created_ms,
               min(ts_ms) FILTER (event_type = 'pay') AS paid_ms
        FROM order_events GROUP BY order_id
    ),
    app AS (SELECT order_id, count(*) AS records FROM app_payments GROUP BY order_id),
    provider AS (
        SELECT order_id, count(DISTINCT notice_id) FILTER (pay_status = 'success') AS successes
        FROM provider_payments GROUP BY order_id
    )
    SELECT order_id, created_ms, paid_ms, coalesce(records, 0) AS app_records, coalesce(successes, 0) AS charges,
           CASE WHEN created_ms IS NULL THEN 'unknown_order'
                WHEN charges > 1 THEN 'charged_twice'
                WHEN paid_ms IS NULL AND charges = 1 THEN 'charged_unpaid'
                WHEN paid_ms IS NULL THEN 'unpaid'
                WHEN app_records = 0 OR charges = 0 THEN 'unconfirmed'
                WHEN paid_ms - created_ms >= 900000 THEN 'paid_late'
                ELSE 'settled' END AS verdict
    FROM events FULL JOIN app USING (order_id) FULL JOIN provider USING (order_id)
    WHERE order_id IS NOT NULL
"""
