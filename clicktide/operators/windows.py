"""Time windows and count windows for batch event data.

Windows are half-open, aligned to the epoch and described by ``window_start_ms`` and ``window_end_ms``.
They use integer arithmetic, so even corrupt or extreme timestamps are supported; a bound that would overflow
64 bits is null. Rows with a null timestamp are not assigned to any window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.numeric import integer_divide
from clicktide.functions.time import floor_to, last_multiple, next_multiple
from clicktide.operators.ordered import (
    OrderedWindowFn,
    LookbackFunction,
    running_count,
    with_ordered,
)

START = "window_start_ms"
END = "window_end_ms"
BOUNDS = (START, END)

WINDOW = "_window"

_PANE = "_pane_ms"
_DISTANCE = "_distance_ms"

# Replicating each row into up to this many windows is cheaper than a shuffle to pre-aggregate by pane.
_MAX_DIRECT_OVERLAP = 2


@dataclass(frozen=True)
class TimeWindows:
    """Windows that end every ``step_ms``. Build them with :func:`tumbling`, :func:`sliding` or :func:`cumulating`."""

    size_ms: int
    step_ms: int
    growing: bool = False

    def __post_init__(self) -> None:
        if not 0 < self.step_ms <= self.size_ms:
            raise ValueError("a window's step must be positive and at most its size")
        if self.growing and self.size_ms % self.step_ms:
            raise ValueError(
                "a cumulating window's size must be a multiple of its step"
            )

    @property
    def pane_ms(self) -> int:
        """The length of a pane: a time interval whose rows all belong to the same windows."""
        return gcd(self.size_ms, self.step_ms)

    def pane(self, time: str) -> Column:
        return floor_to(F.col(time), self.pane_ms)

    def assign(self, rows: DataFrame, time: str) -> DataFrame:
        """Return one copy of each row per window that contains it, with the window's bounds."""
        time_ms = F.col(time).cast("bigint")
        step = F.lit(self.step_ms)
        valid_df = rows.filter(time_ms.isNotNull())
        if self.step_ms == self.size_ms:
            bounds = {
                START: last_multiple(time_ms, self.size_ms),
                END: next_multiple(time_ms, self.size_ms),
            }
            return valid_df.withColumns(bounds)
        step_offset = F.pmod(time_ms, step)
        distance = F.col(_DISTANCE)
        if self.growing:
            end_offsets = F.sequence(
                step - step_offset,
                self.size_ms - F.pmod(time_ms, F.lit(self.size_ms)),
                step,
            )
            # Windows with the same start and a null (overflowed) end count as a single window.
            exploded_df = valid_df.withColumn(_DISTANCE, F.explode(end_offsets))
            exploded_df = exploded_df.filter(
                (time_ms < 0) | F.try_add(time_ms, distance - step).isNotNull()
            )
            bounds = {
                START: last_multiple(time_ms, self.size_ms),
                END: F.try_add(time_ms, distance),
            }
        else:
            exploded_df = valid_df.withColumn(
                _DISTANCE,
                F.explode(F.sequence(step_offset, F.lit(self.size_ms - 1), step)),
            )
            bounds = {
                START: F.try_subtract(time_ms, distance),
                END: F.try_add(time_ms, self.size_ms - distance),
            }
        return exploded_df.withColumns(bounds).drop(_DISTANCE)


def tumbling(size_ms: int) -> TimeWindows:
    """Create contiguous, non-overlapping windows of ``size_ms``."""
    return TimeWindows(size_ms, size_ms)


def sliding(size_ms: int, slide_ms: int) -> TimeWindows:
    """Create overlapping windows that start every ``slide_ms``."""
    return TimeWindows(size_ms, slide_ms)


def cumulating(size_ms: int, step_ms: int) -> TimeWindows:
    """Create windows that grow by ``step_ms`` from a shared start, which resets every ``size_ms``."""
    return TimeWindows(size_ms, step_ms, growing=True)


def with_window_struct(windowed_df: DataFrame) -> DataFrame:
    """Replace the bounds with the ``WINDOW`` struct, so that equality on the bounds is null-safe."""
    return windowed_df.withColumn(WINDOW, F.struct(*BOUNDS)).drop(*BOUNDS)


def convert_bounds_to_timestamps(windowed_df: DataFrame) -> DataFrame:
    """Convert the millisecond bounds to the timestamp columns ``window_start`` and ``window_end``."""
    return windowed_df.select(
        *(
            (
                F.timestamp_millis(name).alias(name.removesuffix("_ms"))
                if name in BOUNDS
                else name
            )
            for name in windowed_df.columns
        )
    )


def count_views_per_window(
    rows: DataFrame,
    windows: TimeWindows,
    keys: Sequence[str],
    time: str = "ts_ms",
    counted: str = "*",
) -> DataFrame:
    """Count ``views`` per key and window: all rows by default, or those where the ``counted`` column is not null."""
    if windows.size_ms <= _MAX_DIRECT_OVERLAP * windows.step_ms:
        return (
            windows.assign(rows, time)
            .groupBy(*keys, *BOUNDS)
            .agg(F.count(counted).alias("views"))
        )
    panes = rows.groupBy(*keys, windows.pane(time).alias(_PANE)).agg(
        F.count(counted).alias("views")
    )
    return (
        windows.assign(panes, _PANE)
        .groupBy(*keys, *BOUNDS)
        .agg(F.sum("views").alias("views"))
    )


def aggregate_window_traffic(
    rows: DataFrame,
    windows: TimeWindows,
    visitor_col: str = "user_id",
    time: str = "ts_ms",
) -> DataFrame:
    """Compute ``views``, exact distinct non-null ``visitors`` and ``views_per_visitor`` per window.

    Each visitor is counted only in their first pane within a window. This avoids replicating visitors across
    overlapping windows, and even the most active visitor has at most one row per pane.
    """
    visitor_panes = rows.groupBy(visitor_col, windows.pane(time).alias(_PANE)).agg(
        F.count("*").alias("views")
    )
    visit_gap_ms = F.lit(windows.size_ms)
    if windows.step_ms < windows.size_ms:
        prev_pane_ms = F.lag(_PANE).over(Window.partitionBy(visitor_col).orderBy(_PANE))
        visit_gap_ms = F.least(visit_gap_ms, F.try_subtract(_PANE, prev_pane_ms))
    panes = (
        visitor_panes.withColumn("_away_ms", visit_gap_ms)
        .groupBy(_PANE, "_away_ms")
        .agg(F.sum("views").alias("views"), F.count(visitor_col).alias("visitors"))
    )
    window_offset_ms = F.coalesce(
        F.col(_PANE) - F.col(START), F.col(_PANE) - F.col(END) + windows.size_ms
    )
    new_visitors = F.when(
        window_offset_ms < F.col("_away_ms"), F.col("visitors")
    ).otherwise(0)
    totals = (
        windows.assign(panes, _PANE)
        .groupBy(*BOUNDS)
        .agg(F.sum("views").alias("views"), F.sum(new_visitors).alias("visitors"))
    )
    return with_views_per_visitor(totals)


def with_views_per_visitor(totals: DataFrame) -> DataFrame:
    return totals.withColumn("views_per_visitor", F.try_divide("views", "visitors"))


def count_window_number(position: Column, size: int) -> Column:
    """Return the number of the ``size``-row window that contains ``position``. Both are 1-based."""
    return integer_divide(position - 1, F.lit(size)) + 1


def aggregate_count_windows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    size: int,
    **aggregates: Column,
) -> DataFrame:
    """Aggregate each key's rows in tumbling windows of ``size`` rows, numbered by ``window_no``.

    An incomplete final window is dropped.
    """
    return (
        with_ordered(rows, keys, order, _position=running_count())
        .groupBy(
            *keys, count_window_number(F.col("_position"), size).alias("window_no")
        )
        .agg(
            F.count("*").alias("_rows"),
            *(column.alias(name) for name, column in aggregates.items()),
        )
        .filter(F.col("_rows") == size)
        .drop("_rows")
    )


def aggregate_sliding_count_windows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slide: int,
    window_fn: OrderedWindowFn = with_ordered,
    **aggregates: LookbackFunction,
) -> DataFrame:
    """Return every ``slide``-th row per key, numbered by ``window_no``, with ``aggregates`` over its trailing rows."""
    windowed_df = window_fn(
        rows, keys, order, _position=running_count(), **aggregates
    ).filter(F.col("_position") % slide == 0)
    return windowed_df.withColumn(
        "window_no", count_window_number(F.col("_position"), slide)
    ).drop("_position")
