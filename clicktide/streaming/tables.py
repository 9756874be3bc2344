"""A watermarked streaming table over CSV click files, and windowed SQL reports built on it."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktide.functions.time import event_time, in_calendar_range
from clicktide.operators.ordered import running_max
from clicktide.operators.ranking import top_per_group
from clicktide.sources.lines import (
    READ_ORDER_COLUMNS,
    parse_csv_clicks,
    validate_time,
    split_valid_and_invalid,
    with_read_order,
)
from clicktide.streaming.clock import (
    END_OF_INPUT,
    END_OF_TIME_MS,
    EVENT_TIME,
    format_duration,
)
from clicktide.streaming.ordered import Continuation
from clicktide.streaming.queries import (
    QUARANTINE,
    QueryChain,
    MicroBatch,
    Outputs,
    start_steps,
)

_CLICK_SCHEMA = f"user_id string, url string, ts_ms bigint, watermark timestamp, {END_OF_INPUT} boolean"

# Tumbling windows are a subset of the hopping windows. A cumulating window is the part of a hopping window
# after the last tumbling boundary.
_WINDOW_COUNTS = """
    WITH hopping AS (
        SELECT window(event_time, :size, :step) AS window, event_time >= timestamp_millis(
                   (unix_millis(window(event_time, :size, :step).end) - 1) div :size_ms * :size_ms) AS after_tumble,
               user_id, url, watermark
        FROM IDENTIFIER(:clicks)
    )
    SELECT window_kind,
           if(window_kind = 'cumulate', timestamp_millis((unix_millis(window.end) - 1) div :size_ms * :size_ms),
              window.start) AS window_start,
           window.end AS window_end, user_id, count(*) AS views, count(url) AS url_views
    FROM hopping LATERAL VIEW explode(array('tumble', 'hop', 'cumulate')) AS window_kind
    WHERE (watermark IS NULL OR watermark < window.end)
      AND CASE window_kind WHEN 'tumble' THEN unix_millis(window.end) % :size_ms = 0
                           WHEN 'cumulate' THEN after_tumble
                           ELSE true END
    GROUP BY window_kind, window, user_id
"""


def start_click_table(
    lines: DataFrame, name: str, delay_ms: int, folder: str
) -> StreamingQuery:
    """Register the streaming table ``name`` over ``stream_lines_with_metadata`` output and start populating it.

    It has the same columns as ``create_click_views`` and a watermark ``delay_ms`` behind ``event_time``. Spark's
    watermark advances once per micro-batch, so the ``watermark`` column also records a per-row watermark; queries that
    filter on it are independent of batch boundaries. Lines that are malformed or lack a timestamp in the supported
    calendar range are quarantined.
    """

    def process_batch(batch: MicroBatch) -> None:
        validated_df = validate_time(
            parse_csv_clicks(with_read_order(batch.rows)),
            in_calendar_range(F.col("ts_ms")),
        )
        parsed = split_valid_and_invalid(batch.cache(validated_df))
        batch.emit(parsed.quarantine.drop(*READ_ORDER_COLUMNS), QUARANTINE)
        running_max_df = Continuation(batch)(
            parsed.clicks,
            [],
            READ_ORDER_COLUMNS,
            newest=running_max(F.col("ts_ms"), before=True),
        )
        watermark = event_time(F.col("newest")) - F.expr(
            f"INTERVAL {format_duration(delay_ms)}"
        )
        batch.relay(
            running_max_df.select(
                "user_id", "url", "ts_ms", watermark.alias("watermark")
            )
        )

    # The end marker advances the watermark past all data windows. Its own window never closes.
    end_marker_ts = F.timestamp_millis(F.lit(END_OF_TIME_MS))
    clicks_df = Outputs(lines.sparkSession, folder).stream(_CLICK_SCHEMA)
    event_ts = F.when(F.col(END_OF_INPUT), end_marker_ts).otherwise(
        event_time(F.col("ts_ms"))
    )
    timestamped_df = clicks_df.withColumn(EVENT_TIME, event_ts)
    timestamped_df.withWatermark(
        EVENT_TIME, format_duration(delay_ms)
    ).createOrReplaceTempView(name)
    return start_steps(lines, process_batch, folder)


def query_window_counts(
    spark: SparkSession, table_name: str, size_ms: int, step_ms: int
) -> DataFrame:
    """Count ``views`` and ``url_views`` per user over the tumbling, hopping and cumulating windows of a click table."""
    if step_ms <= 0 or size_ms % step_ms:
        raise ValueError("the windows' size must be a multiple of their step")
    window_params = {
        "size": format_duration(size_ms),
        "step": format_duration(step_ms),
        "size_ms": size_ms,
    }
    return spark.sql(_WINDOW_COUNTS, args={"clicks": table_name, **window_params})


def start_window_report(
    lines: DataFrame,
    size_ms: int,
    step_ms: int,
    delay_ms: int,
    places: int,
    folder: str,
) -> QueryChain:
    """Emit each window's counts when it closes, with a rank (``place``) for the top users in tumbling windows."""
    window_cols = ["window_kind", "window_start", "window_end"]

    def rank_users(batch: MicroBatch) -> None:
        counts_df = batch.cache(batch.rows)
        top_users_df = top_per_group(
            counts_df.filter("window_kind = 'tumble'"),
            window_cols,
            "user_id",
            places,
            "url_views",
        )
        join_key = F.struct(*window_cols, "user_id").alias("identity")
        ranked_df = counts_df.select("*", join_key).join(
            top_users_df.select(join_key, "place"), "identity", "left"
        )
        batch.emit(ranked_df.select(*window_cols, "user_id", "views", "place"))

    def start_report() -> StreamingQuery:
        return start_steps(
            query_window_counts(lines.sparkSession, "click_stream", size_ms, step_ms),
            rank_users,
            folder,
        )

    return QueryChain(
        partial(start_click_table, lines, "click_stream", delay_ms, f"{folder}/clicks"),
        start_report,
    )
