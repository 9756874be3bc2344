"""Stream-stream joins. A match is emitted as soon as both of its rows have arrived.

Spark does not split skewed state partitions automatically, so the keys in ``hot_keys`` are salted. The salting is
part of the checkpointed state, so a restarted job must use the same keys and salt bucket counts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.operators.joins import (
    SIDE,
    Interval,
    interval_join,
    collect_times_by_side,
)
from clicktide.operators.skew import SALT, HotKeys
from clicktide.operators.transforms import union_with_label
from clicktide.operators.windows import (
    BOUNDS,
    END,
    WINDOW,
    TimeWindows,
    with_window_struct,
)
from clicktide.sinks.tables import SnapshotTable
from clicktide.sources.tables import from_rows
from clicktide.storage import Folder
from clicktide.streaming.clock import (
    DUE_TIME,
    END_OF_INPUT,
    EventClock,
    is_end_marker,
    without_end_marker,
)
from clicktide.streaming.feeds import Start
from clicktide.streaming.progress import advance_watermark, is_before_watermark
from clicktide.streaming.queries import MicroBatch, start_steps
from clicktide.streaming.windows import with_window

_TIME = "_time_ms"


def load_or_find_hot_keys(
    job_folder: Folder, detect_hot_keys: Callable[[], HotKeys]
) -> HotKeys:
    """Load the job's saved hot keys, or detect and save them on its first run. Keys must be strings."""
    table = SnapshotTable(job_folder.spark, (job_folder / "state" / "busy-keys").path)
    if table.exists():
        rows = table.read().collect()
        return HotKeys(
            *(
                {row.key: row.lanes for row in rows if row.side == side}
                for side in ("left", "right")
            )
        )
    hot_keys = detect_hot_keys()
    rows = [
        (side, *entry)
        for side, buckets_by_key in asdict(hot_keys).items()
        for entry in buckets_by_key.items()
    ]
    table.replace(
        from_rows(job_folder.spark, rows, "side string, key string, lanes int")
    )
    return hot_keys


def join_within_interval(
    events: DataFrame,
    anchors: DataFrame,
    key: str,
    interval: Interval,
    clock: EventClock,
    hot_keys: HotKeys = HotKeys(),
) -> DataFrame:
    """Join each anchor to the events with the same key in its interval. State is evicted once the interval passes."""
    events = replace(clock, time=interval.event).watermark(events, name="_event_time")
    anchors = replace(clock, time=interval.anchor).watermark(
        anchors, name="_anchor_time"
    )
    # Spark derives state eviction from a range condition on the two watermarked columns. Times outside the
    # watermark's range are clamped to the same value, so the condition must allow equality.
    time_range = F.expr(
        f"""_event_time >= _anchor_time + INTERVAL {min(interval.lower_ms, 0)} MILLISECONDS
            AND _event_time <= _anchor_time + INTERVAL {max(interval.upper_ms, 0)} MILLISECONDS"""
    )
    return interval_join(
        events, anchors, key, interval, hot_keys, also=[time_range]
    ).drop("_event_time", "_anchor_time")


def join_within_windows(
    left: DataFrame,
    right: DataFrame,
    key: str,
    windows: TimeWindows,
    clock: EventClock,
    right_time_col: str,
    hot_keys: HotKeys = HotKeys(),
    columns: Sequence[str] = ("*",),
) -> Start:
    """Build a job that joins on key and window and emits ``columns``. Call the result with a directory to start it.

    The left time column comes from ``clock``. The slower side closes a window, and rows arriving later are dropped.
    Spark's stream-stream join would write every row to the state store, though most windows close in the micro-batch
    that opens them. Each micro-batch therefore uses a batch join, and only rows in open windows are carried over.
    """
    sides = {
        "left": _pack_rows(left, "left", clock.time),
        "right": _pack_rows(right, "right", right_time_col),
    }
    input_filters = [F.col(SIDE) == side for side in sides]

    def filter_open_windows(df: DataFrame, watermark_ms: int) -> DataFrame:
        return df.filter(~is_before_watermark(F.col(END) - 1, watermark_ms))

    def unpack_side(df: DataFrame, side: str) -> DataFrame:
        return with_window_struct(
            df.filter(F.col(SIDE) == side).select(f"{side}.*", *BOUNDS)
        )

    def join_sides(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        left_df, right_df = hot_keys.salt(
            unpack_side(left_df, "left"), unpack_side(right_df, "right"), key
        )
        return (
            left_df.join(right_df, [key, SALT, WINDOW])
            .select("*", f"{WINDOW}.*")
            .drop(SALT, WINDOW)
        )

    def process_batch(batch: MicroBatch) -> None:
        progress = advance_watermark(
            batch,
            "progress",
            batch.delivered,
            replace(clock, time=_TIME),
            input_filters,
        )
        new_df = filter_open_windows(
            windows.assign(batch.rows, _TIME), progress.reached_ms
        )
        buffered_df = batch.kept("open")
        combined_df = batch.with_kept("open", new_df)
        joined_df = join_sides(new_df, combined_df)
        if buffered_df is not None:
            joined_df = joined_df.unionByName(join_sides(buffered_df, new_df))
        batch.emit(joined_df.select(*columns))
        batch.keep("open", filter_open_windows(combined_df, progress.horizon_ms))

    return partial(start_steps, union_with_label(SIDE, sides), process_batch)


def _pack_rows(stream: DataFrame, name: str, time_col: str) -> DataFrame:
    """Pack each row into the struct ``name`` alongside its event time, so streams of any schema can be unioned."""
    row = F.struct(*without_end_marker(stream).columns)
    return stream.select(
        row, F.col(time_col).cast("bigint"), is_end_marker(stream)
    ).toDF(name, _TIME, END_OF_INPUT)


def cogroup_within_windows(
    key: str, windows: TimeWindows, clock: EventClock, **sides: DataFrame
) -> DataFrame:
    """Collect each side's times, sorted ascending, per non-null key and window. The slowest side closes the window."""
    windowed = {
        name: with_window(stream, clock, windows, F.col(key).isNotNull()).select(
            key, *BOUNDS, DUE_TIME, clock.time
        )
        for name, stream in sides.items()
    }
    return collect_times_by_side(
        union_with_label(SIDE, windowed),
        [key, *BOUNDS, DUE_TIME],
        clock.time,
        list(sides),
    ).drop(DUE_TIME)


def join_unbounded(
    left: DataFrame, right: DataFrame, key: str, hot_keys: HotKeys = HotKeys()
) -> DataFrame:
    """Join two streams on ``key`` with no time bound. All rows of both streams are retained in state."""
    left, right = hot_keys.salt(left, right, key)
    return left.join(right, [key, SALT]).drop(SALT)
