"""DuckDB SQL reference queries for :mod:`clicktide.plans.records`."""

from clicktide.plans.common_sql import FORMATTED_EVENT

_FIELDS = """(
    SELECT seq, user_id, unnest([1, 2, 3]) AS field_no, unnest([user_id, url, ts_ms::VARCHAR]) AS field_text
    FROM page_views
)"""

VIEW_USERS = "SELECT seq, user_id FROM page_views"

KIOSK_VIEWS = (
    "SELECT seq, user_id, url, ts_ms FROM page_views WHERE user_id = 'u-kiosk'"
)

VIEW_FIELDS = f"SELECT seq, field_no, field_text FROM {_FIELDS}"

WATCHED_USER_FIELDS = f"""
    SELECT seq, field_no, field_text FROM {_FIELDS} WHERE user_id = 'u-crawler' OR user_id = 'u-kiosk' AND field_no = 2
"""

VIEW_MESSAGES = f"""
    SELECT seq, generate_subscripts(messages, 1)::INT AS message_no, unnest(messages) AS message
    FROM (
        SELECT seq, list_append(
            CASE user_id WHEN 'u-kiosk' THEN [user_id || 'clicks' || coalesce(url, 'null')]
                         WHEN 'u-crawler' THEN [user_id, user_id] ELSE [] END,
            {FORMATTED_EVENT}) AS messages
        FROM page_views
    )
"""

PARITY_SHARDS = (
    "SELECT seq, user_id, url, ts_ms, abs(seq % 2)::INT AS shard_no FROM page_views"
)
