"""Event-time windows on streams. Each result is emitted once, when the watermark closes its window.

Spark partially aggregates within each task before shuffling to the state store, so a hot key costs one row per
task and window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktide.operators.ranking import top_per_group
from clicktide.operators.sessions import merge_runs_into_sessions
from clicktide.operators.windows import BOUNDS, END, TimeWindows, with_views_per_visitor
from clicktide.session import overridden
from clicktide.streaming.clock import (
    DUE_TIME,
    END_OF_INPUT,
    MIN_TIMESTAMP_MS,
    MAX_TIMESTAMP_MS,
    EventClock,
    with_due_time,
    format_duration,
)
from clicktide.streaming.queries import MicroBatch, start_steps


def with_window(
    stream: DataFrame,
    clock: EventClock,
    windows: TimeWindows,
    predicate: Column | None = None,
) -> DataFrame:
    """Return one copy of each row per window containing it, with the window's bounds and ``DUE_TIME``."""
    return with_due_time(
        windows.assign(clock.watermark(stream, predicate), clock.time), F.col(END)
    )


def aggregate_windows(
    stream: DataFrame,
    clock: EventClock,
    windows: TimeWindows,
    keys: Sequence[str],
    predicate: Column | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Compute the named aggregates per key and window over the rows that match ``predicate``."""
    return (
        with_window(stream, clock, windows, predicate)
        .groupBy(*keys, *BOUNDS, DUE_TIME)
        .agg(*(column.alias(name) for name, column in aggregates.items()))
        .drop(DUE_TIME)
    )


def count_in_windows(
    stream: DataFrame, clock: EventClock, windows: TimeWindows, key: str
) -> DataFrame:
    """Count ``views`` per non-null key and window."""
    return aggregate_windows(
        stream, clock, windows, [key], F.col(key).isNotNull(), views=F.count("*")
    )


def aggregate_traffic_in_windows(
    stream: DataFrame,
    clock: EventClock,
    windows: TimeWindows,
    visitor_col: str = "user_id",
) -> DataFrame:
    """Compute ``views``, exact distinct ``visitors`` and ``views_per_visitor`` per window.

    The state holds one row per visitor rather than a single set of visitors.
    """
    totals = (
        with_window(stream, clock, windows)
        .groupBy(visitor_col, *BOUNDS, DUE_TIME)
        .agg(F.count("*").alias("views"))
        .groupBy(*BOUNDS, DUE_TIME)
        .agg(F.sum("views").alias("views"), F.count(visitor_col).alias("visitors"))
    )
    return with_views_per_visitor(totals.drop(DUE_TIME))


def start_window_top(
    stream: DataFrame,
    clock: EventClock,
    windows: TimeWindows,
    item: str,
    places: int,
    folder: str,
) -> StreamingQuery:
    """Emit each window's most frequent non-null items."""
    return start_ranking(
        count_in_windows(stream, clock, windows, item), item, places, folder
    )


def start_ranking(
    counts: DataFrame, item: str, places: int, folder: str
) -> StreamingQuery:
    """Emit the top items per window. All counts for a window arrive in one micro-batch, so ranking is stateless."""
    return start_steps(
        counts,
        lambda batch: batch.emit(top_per_group(batch.rows, BOUNDS, item, places)),
        folder,
    )


def start_sessions(
    stream: DataFrame, clock: EventClock, key: str, gap_ms: int, folder: str
) -> StreamingQuery:
    """Emit each session of a non-null key once no further event can extend it.

    Spark cannot distinguish timestamps outside the watermark's range, so those events are only counted per timestamp.
    When the input ends, they are merged into sessions with each other and with the sessions at the range boundaries.
    """
    time_ms = F.col(clock.time)
    is_end_marker = F.col(END_OF_INPUT)
    watermarked = clock.watermark(stream, F.col(key).isNotNull(), keep_marker=True)
    out_of_range_ms = F.when(
        ~time_ms.between(MIN_TIMESTAMP_MS, MAX_TIMESTAMP_MS), time_ms
    )
    partial_sessions = (
        with_due_time(watermarked, F.when(~is_end_marker, time_ms))
        .withColumn("outside_ms", out_of_range_ms)
        .groupBy(
            key,
            "outside_ms",
            END_OF_INPUT,
            F.session_window(DUE_TIME, format_duration(gap_ms)),
        )
        .agg(
            F.min(time_ms).alias("first_ms"),
            F.max(time_ms).alias("last_ms"),
            F.count("*").alias("views"),
        )
        .drop("session_window")
    )
    is_at_boundary = (F.col("first_ms") <= MIN_TIMESTAMP_MS + gap_ms) | (
        F.col("last_ms") >= MAX_TIMESTAMP_MS - gap_ms
    )
    bounds = F.col("first_ms").alias("session_start_ms"), (
        F.col("last_ms") + gap_ms
    ).alias("session_end_ms")

    def process_batch(batch: MicroBatch) -> None:
        batch.cache(batch.delivered)
        closed = batch.with_kept("edges", batch.rows)
        if not closed.filter("outside_ms IS NOT NULL").count():
            batch.emit(closed.select(key, *bounds, "views"))
            return
        complete_sessions = closed.filter(~is_at_boundary).select(key, *bounds, "views")
        batch.emit(
            complete_sessions.union(
                merge_runs_into_sessions(closed.filter(is_at_boundary), key, gap_ms)
            )
            if batch.is_last
            else complete_sessions
        )
        batch.keep("edges", closed.filter(is_at_boundary & F.lit(not batch.is_last)))

    # Without this setting, Spark would shuffle every event for a key to one task before merging any sessions.
    with overridden(
        stream.sparkSession,
        {"spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"},
    ):
        return start_steps(partial_sessions, process_batch, folder)
