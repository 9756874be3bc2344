"""Temporal joins between two keyed event tables.

Time is always part of the shuffle key, so a row is only compared with rows close to it in time. Hot keys are
also salted, since their rows may all share one timestamp. Null keys and null timestamps never match.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.time import floor_to, saturating_add_ms
from clicktide.operators.ordered import running_max, with_ordered
from clicktide.operators.skew import SALT, HotKeys
from clicktide.operators.transforms import union_with_label
from clicktide.operators.windows import BOUNDS, WINDOW, TimeWindows, with_window_struct
from clicktide.sources.tables import filter_not_null

SIDE = "_side"

_BUCKET = "_bucket_ms"


def join_in_windows(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    windows: TimeWindows,
    left_time: str,
    right_time: str,
) -> DataFrame:
    """Inner join two DataFrames on key and time window."""
    buckets = [
        floor_to(F.col(time), windows.size_ms) for time in (left_time, right_time)
    ]
    hot_keys = HotKeys.find(left_df, right_df, key, buckets=buckets)
    left_df, right_df = (
        with_window_struct(windows.assign(df, time))
        for df, time in zip(
            hot_keys.salt(left_df, right_df, key), (left_time, right_time)
        )
    )
    return (
        left_df.join(right_df, [key, SALT, WINDOW])
        .select("*", f"{WINDOW}.*")
        .drop(SALT, WINDOW)
    )


def cogroup_times(
    key: str, windows: TimeWindows, time: str = "ts_ms", **sides: DataFrame
) -> DataFrame:
    """Collect each named side's timestamps per key and window, ascending. Sides with no rows get an empty array."""
    events_df = union_with_label(
        SIDE, {name: df.select(key, time) for name, df in sides.items()}
    )
    return collect_times_by_side(
        windows.assign(filter_not_null(events_df, key), time),
        [key, *BOUNDS],
        time,
        list(sides),
    )


def collect_times_by_side(
    events_df: DataFrame, group_cols: Sequence[str], time: str, sides: Sequence[str]
) -> DataFrame:
    """Collect ascending timestamps per group for each side named in the ``SIDE`` column.

    Duplicate timestamps are counted before the shuffle and expanded only in the result, so even for a hot key,
    a group buffers at most one entry per side and millisecond of its window.
    """

    def collect_times(side: str) -> Column:
        time_counts = F.sort_array(
            F.collect_list(F.when(F.col(SIDE) == side, F.struct(time, "count")))
        )
        return F.flatten(
            F.transform(
                time_counts, lambda x: F.array_repeat(x[time], x["count"].cast("int"))
            )
        )

    counts_df = events_df.groupBy(*group_cols, SIDE, time).count()
    return counts_df.groupBy(*group_cols).agg(
        *(collect_times(side).alias(side) for side in sides)
    )


@dataclass(frozen=True)
class Interval:
    """The join condition ``anchor + lower_ms <= event <= anchor + upper_ms`` on two time columns."""

    anchor: str
    event: str
    lower_ms: int
    upper_ms: int

    def __post_init__(self) -> None:
        if self.lower_ms > self.upper_ms:
            raise ValueError(
                "an interval's lower bound must not exceed its upper bound"
            )

    def holds(self) -> Column:
        anchor = F.col(self.anchor)
        event = F.col(self.event)
        return F.try_subtract(event, anchor).between(self.lower_ms, self.upper_ms)

    def reversed(self) -> Interval:
        """Return the equivalent condition with anchor and event swapped."""
        return Interval(self.event, self.anchor, -self.upper_ms, -self.lower_ms)

    def bucket(self, time_ms: Column) -> Column:
        """Floor a timestamp to its bucket. Buckets match the interval's length, so an interval spans at most two."""
        return floor_to(time_ms, self.upper_ms - self.lower_ms + 1)

    def busy_keys(
        self, events_df: DataFrame, anchors_df: DataFrame, key: str
    ) -> HotKeys:
        """Find hot keys with too many rows or join pairs in a single bucket."""
        buckets = [self.bucket(F.col(time)) for time in (self.event, self.anchor)]
        return HotKeys.find(events_df, anchors_df, key, buckets=buckets)


def interval_join(
    events_df: DataFrame,
    anchors_df: DataFrame,
    key: str,
    interval: Interval,
    hot_keys: HotKeys = HotKeys(),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Inner join events to anchors on the key, the interval and any additional conditions in ``also``.

    Events are shuffled once and anchors up to twice, so pass the larger table as ``events_df``.
    """
    return _join_by_bucket(
        *hot_keys.salt(events_df, anchors_df, key), key, interval, "inner", also
    )


def interval_anti_join(
    anchors_df: DataFrame,
    events_df: DataFrame,
    key: str,
    interval: Interval,
    hot_keys: HotKeys = HotKeys(),
) -> DataFrame:
    """Return anchors with no event for the same key in their interval, without enumerating matching pairs.

    An interval covers the end of one bucket and the start of the next, so only the earliest and latest
    event in each bucket need to be checked.
    """
    time = interval.event
    min_max_df = (
        events_df.groupBy(key, interval.bucket(F.col(time)))
        .agg(F.array_distinct(F.array(F.min(time), F.max(time))).alias("_extremes"))
        .select(key, F.explode("_extremes").alias(time))
    )
    # Anchors with a null key or timestamp never match. Bypass the shuffle, which would send them all to one task.
    is_joinable = F.col(key).isNotNull() & F.col(interval.anchor).isNotNull()
    salted_dfs = hot_keys.all_on_left().salt(
        anchors_df.filter(is_joinable), min_max_df, key
    )
    return _join_by_bucket(*salted_dfs, key, interval.reversed(), "anti").unionByName(
        anchors_df.filter(~is_joinable)
    )


def _join_by_bucket(
    events_df: DataFrame,
    anchors_df: DataFrame,
    key: str,
    interval: Interval,
    how: str,
    also: Sequence[Column] = (),
) -> DataFrame:
    anchor_ms = F.col(interval.anchor)
    first, last = (
        interval.bucket(saturating_add_ms(anchor_ms, bound))
        for bound in (interval.lower_ms, interval.upper_ms)
    )
    buckets = F.when(first == last, F.array(first)).otherwise(F.array(first, last))
    renames = {key: "_anchor_key", SALT: "_anchor_lane"}
    exploded_df = (
        filter_not_null(anchors_df, interval.anchor)
        .withColumnsRenamed(renames)
        .withColumn(_BUCKET, F.explode(buckets))
    )
    conditions = [
        F.col(name) == F.col(anchor_name) for name, anchor_name in renames.items()
    ]
    conditions += [
        interval.bucket(F.col(interval.event)) == F.col(_BUCKET),
        interval.holds(),
        *also,
    ]
    return events_df.join(exploded_df, conditions, how).drop(
        *renames.values(), _BUCKET, SALT
    )


def as_of_join(
    df: DataFrame,
    versions_df: DataFrame,
    keys: Sequence[str],
    time: str,
    row_id: str,
    since: str,
    version_id: str,
) -> DataFrame:
    """Join each row to the latest version of its key with ``since <= time``. Unmatched rows get nulls.

    Ties on ``since`` are broken by ``version_id``. Both ``version_id`` and ``row_id`` must be integer columns;
    the latter is only used to distribute rows with equal timestamps. To avoid a pairwise join, the inputs are
    unioned and sorted by time, and the latest version is forward-filled.
    """
    version_cols = [
        since,
        version_id,
        *(
            name
            for name in versions_df.columns
            if name not in (*keys, since, version_id)
        ),
    ]

    def order_columns(time_col: str, is_row: int, id_col: str) -> list[Column]:
        return [
            F.col(time_col).alias("_time"),
            F.lit(is_row).alias("_is_row"),
            F.col(id_col).alias("_id"),
        ]

    union_df = df.select("*", *order_columns(time, 1, row_id)).unionByName(
        versions_df.select(
            *keys,
            *order_columns(since, 0, version_id),
            F.struct(*version_cols).alias("_version"),
        ),
        allowMissingColumns=True,
    )
    filled_df = with_ordered(
        union_df,
        keys,
        ["_time", "_is_row", "_id"],
        _latest=running_max(F.col("_version")),
    )
    return filled_df.filter(F.col("_is_row") == 1).select(*df.columns, "_latest.*")
