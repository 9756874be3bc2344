"""DuckDB SQL fragments shared by the reference queries."""

VALID_TIMESTAMP_FILTER = "ts_ms BETWEEN 0 AND 253402300799999"


def floor_to(time: str, step: int) -> str:
    return f"try_cast({time}::HUGEINT - ({time} % {step} + {step}) % {step} AS BIGINT)"


def windowed(
    relation: str, size: int, slide: int | None = None, time: str = "ts_ms"
) -> str:
    """Build a subquery that emits each row once for every window it falls in."""
    slide = slide or size
    start = f"{time}::HUGEINT - ({time} % {slide} + {slide}) % {slide} - back * {slide}"
    return f"""(
        SELECT *, try_cast({start} AS BIGINT) AS window_start_ms, try_cast({start} + {size} AS BIGINT) AS window_end_ms
        FROM (SELECT *, unnest(range({size // slide})) AS back FROM {relation} WHERE {time} IS NOT NULL)
    )"""


def newest_before(order_by: str, time: str = "ts_ms") -> str:
    return f"max({time}) OVER (ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def with_lateness(relation: str, disorder_ms: int) -> str:
    """Build a subquery that adds an ``is_late`` flag, using ``seq`` as the arrival order."""
    return f"(SELECT *, coalesce(ts_ms::HUGEINT + {disorder_ms} < {newest_before('seq')}, false) AS is_late FROM {relation})"


def split_text(text: str, delimiter: str) -> str:
    return f"""CASE WHEN {text} != '' AND rtrim({text}, '{delimiter}') = '' THEN []
                    ELSE string_split(rtrim({text}, '{delimiter}'), '{delimiter}') END"""


def with_fields(relation: str) -> str:
    """Build a subquery that splits each line into trimmed ``fields`` and parses the third as ``ts_ms``."""
    return rf"""(
        SELECT *, CASE WHEN regexp_full_match(fields[3], '[+-]?[0-9]+') THEN try_cast(fields[3] AS BIGINT) END AS ts_ms
        FROM (
            SELECT *, [
                regexp_replace(field, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FOR field IN string_split(line, ',')
            ] AS fields
            FROM {relation}
        )
    )"""


VALID_CLICKS = f"""(
    SELECT line_no, feed, fields[1] AS user_id, fields[2] AS url, ts_ms
    FROM {with_fields("click_lines")} WHERE ts_ms IS NOT NULL
)"""

CSV_CLICKS = f"""(
    SELECT line_no, nullif(fields[1], '') AS user_id, nullif(fields[2], '') AS url, ts_ms
    FROM {with_fields("click_lines")} WHERE len(fields) = 3 AND (fields[3] = '' OR ts_ms IS NOT NULL)
)"""

FORMATTED_EVENT = f"""CASE WHEN {VALID_TIMESTAMP_FILTER} THEN
    'Event{{user=''' || coalesce(user_id, 'null') || ''', url=''' || coalesce(url, 'null') || ''', timestamp='
    || strftime(epoch_ms(ts_ms), '%Y-%m-%d %H:%M:%S.%g') || '}}' END"""

TIMESTAMP_BOUNDS = (
    "epoch_ms(window_start_ms) AS window_start, epoch_ms(window_end_ms) AS window_end"
)
