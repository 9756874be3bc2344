"""Windowed counts over out-of-order streams, with explicit handling of late data.

Spark's watermark advances once per micro-batch and silently drops late rows. Here the watermark is computed
per row, so results do not depend on batch boundaries and no row is dropped silently.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktide.functions.text import render_url_count
from clicktide.functions.time import (
    EARLIEST_MS,
    in_calendar_range,
    next_multiple,
    saturating_add_ms,
)
from clicktide.operators.lateness import LATE, ON_TIME, TOO_LATE, LatenessPolicy
from clicktide.operators.ordered import running_max, running_sum, with_ordered
from clicktide.operators.transforms import union_with_label
from clicktide.operators.windows import BOUNDS, END, START, tumbling
from clicktide.sinks.tables import PartLog
from clicktide.sources.lines import parse_clicks, validate_time, split_valid_and_invalid
from clicktide.streaming.clock import EventClock
from clicktide.streaming.progress import (
    FINAL_WATERMARK_MS,
    LATE_ROWS,
    WatermarkProgress,
    advance_watermark,
    release_in_time_order,
)
from clicktide.streaming.queries import QUARANTINE, MicroBatch, start_steps

OUT_OF_ORDER = "out_of_turn"

# Line numbers are strictly increasing, so a feed's next line number is at least its last plus one.
_LINE_ORDER_CLOCK = EventClock(disorder_ms=-1, time="line_no")


def with_stream_watermark(
    batch: MicroBatch,
    df: DataFrame,
    order_col: str,
    delay_ms: int,
    input_filters: Sequence[Column] = (),
) -> tuple[DataFrame, WatermarkProgress]:
    """Add a per-row ``watermark_ms``: the minimum across inputs on arrival, or ``EARLIEST_MS`` until all have data."""
    progress = advance_watermark(
        batch, "watermark", df, EventClock(delay_ms), input_filters
    )
    event_times = [
        F.when(condition, F.col("ts_ms"))
        for condition in input_filters or [F.lit(True)]
    ]
    batch_maxes = {
        f"_newest_{index}": running_max(time_ms, before=True)
        for index, time_ms in enumerate(event_times)
    }
    prev_maxes = map(F.lit, progress.newest_before)
    max_times = (
        F.greatest(name, prev_max, F.lit(EARLIEST_MS))
        for name, prev_max in zip(batch_maxes, prev_maxes)
    )
    watermark_ms = saturating_add_ms(F.array_min(F.array(*max_times)), -delay_ms)
    result_df = with_ordered(df, [], [order_col], **batch_maxes).select(
        *df.columns, watermark_ms.alias("watermark_ms")
    )
    return batch.cache(result_df), progress


def start_count_export(
    feeds: Mapping[str, DataFrame],
    size_ms: int,
    delay_ms: int,
    files: PartLog,
    folder: str,
) -> StreamingQuery:
    """Count click lines from multiple feeds per URL and window, and append closed windows to ``files`` as text.

    The feeds share one ``line_no`` sequence, and lines are buffered until every feed has caught up. Side outputs are
    ``quarantine``, ``late`` for lines whose window had already closed, and ``out_of_turn`` for out-of-order lines.
    """
    input_filters = [F.col("input") == name for name in feeds]
    time_ms = F.col("ts_ms")
    is_in_range = in_calendar_range(time_ms) & in_calendar_range(
        next_multiple(time_ms, size_ms)
    )

    def export(lines: DataFrame, batch_id: int) -> None:
        files.publish_with(lines.write.text, batch_id)

    def process_batch(batch: MicroBatch) -> None:
        released = release_in_time_order(
            batch, _LINE_ORDER_CLOCK, input_filters, OUT_OF_ORDER
        )
        parsed = split_valid_and_invalid(
            batch.cache(validate_time(parse_clicks(released.rows), is_in_range))
        )
        batch.emit(parsed.quarantine, QUARANTINE)
        watermarked_df, progress = with_stream_watermark(
            batch, parsed.clicks, "line_no", delay_ms, input_filters
        )
        windowed_df = tumbling(size_ms).assign(watermarked_df, "ts_ms")
        is_late = F.col("watermark_ms") >= F.col(END)
        batch.emit(windowed_df.filter(is_late), LATE_ROWS)

        views_df = batch.with_kept(
            "windows",
            windowed_df.filter(~is_late).select(
                "url", *BOUNDS, F.lit(1).alias("views")
            ),
        )
        counts_df = batch.cache(
            views_df.groupBy("url", *BOUNDS).agg(F.sum("views").alias("views"))
        )
        is_closed = (F.col(END) <= progress.horizon_ms) | F.lit(
            released.horizon_ms == FINAL_WATERMARK_MS
        )
        batch.write(
            export,
            counts_df.filter(is_closed).select(
                render_url_count(*map(F.col, ("url", "views", *BOUNDS)))
            ),
        )
        batch.keep("windows", counts_df.filter(~is_closed))

    return start_steps(union_with_label("input", feeds), process_batch, folder)


def start_corrected_counts(
    lines: DataFrame, policy: LatenessPolicy, folder: str
) -> StreamingQuery:
    """Count raw click lines per URL and window. Lines must arrive in ``line_no`` order.

    The outputs are ``results`` and ``too_late`` as in :func:`count_with_corrections`, and ``quarantine``.
    """

    def process_batch(batch: MicroBatch) -> None:
        parsed = split_valid_and_invalid(batch.cache(parse_clicks(batch.rows)))
        batch.emit(parsed.quarantine, QUARANTINE)
        count_with_corrections(batch, parsed.clicks, "url", "line_no", policy)

    return start_steps(lines, process_batch, folder)


def count_with_corrections(
    batch: MicroBatch, df: DataFrame, key: str, order_col: str, policy: LatenessPolicy
) -> None:
    """Emit a window's ``views`` as ``firing`` 0 when it closes, then an updated count per late row until it expires.

    Rows arriving after expiry go to the ``too_late`` output. The state holds two counts per unexpired window.
    """
    watermarked_df, progress = with_stream_watermark(
        batch, df, order_col, policy.delay_ms
    )
    prev_watermark_ms = F.lit(progress.reached_ms)
    watermark_ms = F.lit(progress.horizon_ms)
    timeliness = policy.timeliness(F.col("ts_ms"), F.col("watermark_ms"))
    batch.emit(watermarked_df.filter(timeliness == TOO_LATE), TOO_LATE)

    def build_increments(status: str) -> DataFrame:
        count_cols = (
            F.lit(int(status == name)).alias(name) for name in (ON_TIME, LATE)
        )
        return (
            tumbling(policy.size_ms)
            .assign(watermarked_df.filter(timeliness == status), "ts_ms")
            .select(key, *BOUNDS, order_col, *count_cols)
        )

    def sum_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy(key, *BOUNDS).agg(
            F.sum(ON_TIME).alias(ON_TIME), F.sum(LATE).alias(LATE)
        )

    # All of a window's on-time rows arrive before its first late row.
    windows_df = batch.cache(
        sum_counts(
            batch.with_kept("windows", build_increments(ON_TIME).drop(order_col))
        )
    )
    closed_df = windows_df.filter(
        policy.has_closed(F.col(END), watermark_ms) | F.lit(batch.is_last)
    )
    newly_closed_df = closed_df.filter(
        ~policy.has_closed(F.col(END), prev_watermark_ms) & (F.col(ON_TIME) > 0)
    )
    first_firings_df = newly_closed_df.select(
        key, *BOUNDS, F.lit(0).alias("firing"), F.col(ON_TIME).alias("views")
    )
    batch.emit(
        first_firings_df.unionByName(
            _compute_corrections(closed_df, build_increments(LATE), key, order_col)
        )
    )

    updated_df = sum_counts(
        windows_df.unionByName(build_increments(LATE).drop(order_col))
    )
    batch.keep(
        "windows",
        updated_df.filter(
            ~policy.has_expired(F.col(END), watermark_ms) & F.lit(not batch.is_last)
        ),
    )


def _compute_corrections(
    closed_df: DataFrame, late_df: DataFrame, key: str, order_col: str
) -> DataFrame:
    """Return one firing per late row, with a running total that continues from its window's previous count."""
    baseline_df = closed_df.withColumns({"_is_row": F.lit(0), order_col: F.lit(0)})
    increments_df = late_df.withColumn("_is_row", F.lit(1))
    running_totals_df = with_ordered(
        baseline_df.unionByName(increments_df),
        [key, START],
        ["_is_row", order_col],
        plan_from=increments_df,
        firing=running_sum(F.col(LATE)),
        views=running_sum(F.col(ON_TIME) + F.col(LATE)),
    )
    return running_totals_df.filter(F.col("_is_row") == 1).select(
        key, *BOUNDS, "firing", "views"
    )
