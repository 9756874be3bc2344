"""DuckDB SQL equivalents of the plans in :mod:`clicktide.plans.tables`."""

from clicktide.plans.common_sql import (
    VALID_TIMESTAMP_FILTER,
    CSV_CLICKS,
    TIMESTAMP_BOUNDS,
    newest_before,
    split_text,
    windowed,
)
from clicktide.plans.traffic_sql import CUMULATING_WINDOWS


def _user_counts_sql(windows_sql: str) -> str:
    return f"SELECT user_id, {TIMESTAMP_BOUNDS}, count(*) AS views FROM {windows_sql} WHERE {VALID_TIMESTAMP_FILTER} GROUP BY ALL"


CRAWLER_CLICKS = f"SELECT user_id, url FROM {CSV_CLICKS} WHERE user_id = 'u-crawler'"

CLICKS_PER_USER = f"SELECT user_id, count(*) AS views, count(url) AS url_views FROM {CSV_CLICKS} GROUP BY user_id"

TUMBLING_COUNTS = _user_counts_sql(windowed(CSV_CLICKS, 10000))

HOPPING_COUNTS = _user_counts_sql(windowed("page_views", 10000, 5000))

CUMULATING_COUNTS = _user_counts_sql(CUMULATING_WINDOWS)

WINDOW_REPORT = f"""
    WITH marked AS (
        SELECT *, {newest_before("line_no")} // 1000 * 1000 - 1000 AS watermark_ms FROM {CSV_CLICKS} WHERE {VALID_TIMESTAMP_FILTER}
    ),
    windows AS (
        SELECT 'tumble' AS window_kind, * FROM {windowed("marked", 10000)}
        UNION ALL SELECT 'hop', * FROM {windowed("marked", 10000, 5000)}
        UNION ALL SELECT 'cumulate', * FROM {windowed("marked", 10000)}
        UNION ALL SELECT 'cumulate', * FROM {windowed("marked", 5000)} WHERE window_start_ms % 10000 = 0
    ),
    ranked AS (
        SELECT window_kind, {TIMESTAMP_BOUNDS}, user_id, count(*) AS views,
               row_number() OVER (PARTITION BY window_kind, window_end_ms ORDER BY count(url) DESC, user_id) AS rank
        FROM windows WHERE coalesce(watermark_ms < window_end_ms, true)
        GROUP BY window_kind, window_start_ms, window_end_ms, user_id
    )
    SELECT * EXCLUDE (rank), CASE WHEN window_kind = 'tumble' AND rank <= 2 THEN rank::INT END AS place FROM ranked
"""

USER_HASHES = """
    WITH units AS (
        SELECT seq, user_id, flatten([
            if(code < 65536, [code], [55296 + (code - 65536) // 1024, 56320 + code % 1024])
            FOR code IN [unicode(user_id[place]) FOR place IN range(1, length(user_id) + 1)]
        ])::BIGINT[] AS units
        FROM page_views
    ),
    folded AS (
        SELECT *, list_reduce([0::BIGINT] || units, lambda hash, unit: (hash * 31 + unit) % 4294967296) AS unsigned
        FROM units
    )
    SELECT seq, user_id,
           CASE WHEN user_id IS NOT NULL THEN (unsigned + 2147483648) % 4294967296 - 2147483648 END::INT AS user_hash
    FROM folded
"""

URL_PARTS = f"""
    SELECT *, length(piece)::INT AS piece_length
    FROM (
        SELECT seq, generate_subscripts(parts, 1)::INT AS piece_no, user_id, url, unnest(parts) AS piece
        FROM (SELECT *, {split_text("url", "?")} AS parts FROM page_views)
    )
"""

WEIGHTED_MEAN_TIMES = """
    SELECT user_id, (sum(ts_ms) // count(ts_ms))::BIGINT AS avg_ts_ms,
           (sum(ts_ms::HUGEINT * length(url)) // nullif(sum(length(url)) FILTER (ts_ms IS NOT NULL), 0))::BIGINT
               AS weighted_ts_ms
    FROM page_views GROUP BY user_id
"""

ALL_AND_FILTERED_VIEWS = """
    SELECT 'all' AS result_name, seq, user_id, url, ts_ms FROM page_views
    UNION ALL
    SELECT 'chosen', seq, user_id, url, NULL FROM page_views WHERE user_id = 'u-probe'
"""
