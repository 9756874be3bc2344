"""DuckDB reference queries for :mod:`clicktide.plans.lateness`."""

from clicktide.plans.common_sql import VALID_CLICKS, newest_before, windowed

_URL_VIEWS = "(SELECT * FROM page_views WHERE url IS NOT NULL)"

_WATERMARKED_CLICKS = f"""(
    SELECT *, try_cast(({newest_before("line_no")})::HUGEINT - 2000 AS BIGINT) AS watermark_ms
    FROM {windowed(VALID_CLICKS, 10000)}
)"""

ROW_WATERMARKS = f"""
    SELECT *, greatest(coalesce(watermark_ms - ts_ms, 0), 0) AS behind_ms
    FROM (SELECT seq, ts_ms, {newest_before("seq")} AS watermark_ms FROM page_views WHERE ts_ms IS NOT NULL)
"""

TIMELINESS_BY_DELAY = f"""
    SELECT delay_ms,
           count(seq) FILTER (newest_ms IS NULL OR newest_ms - delay_ms < window_end_ms) AS on_time,
           count(seq) FILTER (newest_ms - delay_ms - window_end_ms BETWEEN 0 AND 59999) AS late,
           count(seq) FILTER (newest_ms - delay_ms - window_end_ms >= 60000) AS too_late
    FROM (SELECT unnest([0, 1000, 2000, 5000])::BIGINT AS delay_ms)
    LEFT JOIN (SELECT *, {newest_before("seq")} AS newest_ms FROM {windowed("page_views", 10000)}) ON true
    GROUP BY delay_ms
"""

CLOSED_WINDOW_COUNTS = f"""
    SELECT user_id, window_start_ms, window_end_ms, count(*) AS views
    FROM (
        SELECT *, {newest_before("seq")} - 2000 AS watermark_ms, max(ts_ms) OVER () - 2000 AS final_ms
        FROM {windowed("page_views", 5000)}
    )
    WHERE user_id IS NOT NULL AND coalesce(watermark_ms < window_end_ms, true) AND window_end_ms <= final_ms
    GROUP BY ALL
"""

PARTIAL_REPORTS = f"""
    WITH marked AS (SELECT *, {newest_before("seq")} AS newest_ms FROM {windowed(_URL_VIEWS, 10000)}),
    advancing AS (SELECT seq, ts_ms FROM marked WHERE coalesce(ts_ms > newest_ms, true)),
    reported AS (
        SELECT url, window_start_ms, window_end_ms,
               CASE WHEN later.seq IS NOT NULL AND past.seq IS NOT NULL
                    THEN greatest(later.seq, past.seq) END AS fired_seq
        FROM marked
        ASOF LEFT JOIN advancing later ON marked.seq < later.seq
        ASOF LEFT JOIN advancing past ON marked.window_end_ms <= past.ts_ms
    )
    SELECT url, window_start_ms, window_end_ms,
           row_number() OVER (PARTITION BY url, window_start_ms ORDER BY fired_seq NULLS LAST) AS firing,
           fired_seq, count(*) AS views
    FROM reported GROUP BY url, window_start_ms, window_end_ms, fired_seq
"""

TOO_LATE_LINES = f"""
    SELECT line_no, user_id, url, ts_ms, window_end_ms, watermark_ms
    FROM {_WATERMARKED_CLICKS} WHERE watermark_ms >= window_end_ms + 60000
"""

COMBINED_WATERMARKS = f"""
    SELECT line_no, feed, user_id, url, ts_ms,
           CASE WHEN web_ms IS NOT NULL AND other_ms IS NOT NULL THEN least(web_ms, other_ms) - 2000 END AS watermark_ms
    FROM (
        SELECT *, {newest_before("line_no", "CASE WHEN feed = 'web' THEN ts_ms END")} AS web_ms,
                  {newest_before("line_no", "CASE WHEN feed != 'web' THEN ts_ms END")} AS other_ms
        FROM {VALID_CLICKS}
    )
"""

CORRECTED_COUNTS = f"""
    WITH marked AS {_WATERMARKED_CLICKS},
    on_time AS (
        SELECT url, window_start_ms, window_end_ms, 0::BIGINT AS firing, count(*) AS views
        FROM marked WHERE coalesce(watermark_ms < window_end_ms, true) GROUP BY url, window_start_ms, window_end_ms
    ),
    late AS (
        SELECT url, window_start_ms, window_end_ms,
               row_number() OVER (PARTITION BY url, window_start_ms ORDER BY line_no) AS firing
        FROM marked WHERE watermark_ms::HUGEINT - window_end_ms BETWEEN 0 AND 59999
    )
    SELECT * FROM on_time
    UNION ALL
    SELECT late.*, coalesce(views, 0) + late.firing
    FROM late LEFT JOIN on_time
        ON late.url = on_time.url AND late.window_start_ms IS NOT DISTINCT FROM on_time.window_start_ms
"""

REPAIRED_COUNTS = f"""
    SELECT url, window_start_ms, window_end_ms,
           count(*) FILTER (coalesce(watermark_ms < window_end_ms + 60000, true)) AS live_views, count(*) AS views,
           CASE live_views WHEN 0 THEN 'inserted' WHEN views THEN 'kept' ELSE 'updated' END AS repair
    FROM (SELECT *, {newest_before("seq")} - 2000 AS watermark_ms FROM {windowed(_URL_VIEWS, 10000)})
    GROUP BY url, window_start_ms, window_end_ms
"""

_DATE_FORMAT = "'%Y-%m-%d %H:%M:%S.%g'"

FORMATTED_FEED_COUNTS = f"""
    SELECT 'UrlViewCount{{url=''' || url || ''', count=' || count(*)
           || ', windowStart=' || strftime(epoch_ms(window_start_ms), {_DATE_FORMAT})
           || ', windowEnd=' || strftime(epoch_ms(window_end_ms), {_DATE_FORMAT}) || '}}' AS line
    FROM (
        SELECT *, {newest_before("line_no", "CASE WHEN feed = 'web' THEN ts_ms END")} AS web_ms,
                  {newest_before("line_no", "CASE WHEN feed != 'web' THEN ts_ms END")} AS other_ms
        FROM {windowed(VALID_CLICKS, 10000)} WHERE window_start_ms >= 0 AND window_end_ms <= 253402300799999
    )
    WHERE web_ms IS NULL OR other_ms IS NULL OR least(web_ms, other_ms) - 2000 < window_end_ms
    GROUP BY url, window_start_ms, window_end_ms
"""
