"""Simulate how a streaming job with a watermark handles out-of-order events, based on their arrival order.

A row's watermark is the maximum event time of all rows that arrived before it, minus a delay. It
is defined per row so that results do not depend on when a streaming job updates its watermark.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.time import (
    EARLIEST_MS,
    LATEST_MS,
    next_multiple,
    saturating_add_ms,
)
from clicktide.operators.joins import as_of_join
from clicktide.operators.ordered import (
    OrderedWindowFn,
    running_count,
    running_max,
    with_ordered,
)
from clicktide.operators.transforms import union_with_label
from clicktide.operators.windows import (
    BOUNDS,
    END,
    START,
    tumbling,
    count_views_per_window,
)
from clicktide.sinks.keyvalue import KeyValueTable
from clicktide.sources.tables import filter_not_null
from clicktide.storage import materialize, scratch_folder

ON_TIME = "on_time"
LATE = "late"
TOO_LATE = "too_late"


@dataclass(frozen=True)
class LatenessPolicy:
    """Tumbling windows that close when the watermark reaches their end, and expire ``allowed_ms`` later."""

    size_ms: int
    delay_ms: int
    allowed_ms: int = 0

    def has_closed(self, end_ms: Column, watermark_ms: Column) -> Column:
        return F.coalesce(watermark_ms >= end_ms, F.lit(False))

    def has_expired(self, end_ms: Column, watermark_ms: Column) -> Column:
        return self.has_closed(F.try_add(end_ms, F.lit(self.allowed_ms)), watermark_ms)

    def timeliness(self, time_ms: Column, watermark_ms: Column) -> Column:
        end_ms = next_multiple(time_ms, self.size_ms)
        return (
            F.when(self.has_expired(end_ms, watermark_ms), TOO_LATE)
            .when(self.has_closed(end_ms, watermark_ms), LATE)
            .otherwise(ON_TIME)
        )


def with_watermark(
    df: DataFrame,
    order: str,
    delay_ms: int = 0,
    time: str = "ts_ms",
    window_fn: OrderedWindowFn = with_ordered,
) -> DataFrame:
    """Add the ``watermark_ms`` in effect when each row arrived (null for the first). Drops rows with a null time."""
    max_time_df = window_fn(
        filter_not_null(df, time),
        [],
        [order],
        watermark_ms=running_max(F.col(time), before=True),
    )
    return max_time_df.withColumn(
        "watermark_ms", F.try_subtract("watermark_ms", F.lit(delay_ms))
    )


def union_with_watermark(
    inputs: Mapping[str, DataFrame],
    order: str,
    delay_ms: int,
    time: str = "ts_ms",
    window_fn: OrderedWindowFn = with_ordered,
) -> DataFrame:
    """Union inputs that share an arrival order and add ``watermark_ms``, the minimum watermark across inputs.

    The watermark is null until every input has delivered a row.
    """
    union_df = filter_not_null(union_with_label("_input", inputs), time)
    max_times = {
        f"_newest_{index}": running_max(
            F.when(F.col("_input") == name, F.col(time)), before=True
        )
        for index, name in enumerate(inputs)
    }
    all_started = reduce(and_, (F.col(name).isNotNull() for name in max_times))
    watermark_ms = F.when(
        all_started, F.try_subtract(F.array_min(F.array(*max_times)), F.lit(delay_ms))
    )
    return (
        window_fn(union_df, [], [order], **max_times)
        .withColumn("watermark_ms", watermark_ms)
        .drop("_input", *max_times)
    )


def with_timeliness(
    df: DataFrame, order: str, policy: LatenessPolicy, time: str = "ts_ms"
) -> DataFrame:
    """Add ``watermark_ms`` and ``timeliness``: whether the row's window was open, closed or expired on arrival."""
    watermarked_df = with_watermark(df, order, policy.delay_ms, time)
    return watermarked_df.withColumn(
        "timeliness", policy.timeliness(F.col(time), F.col("watermark_ms"))
    )


def compare_delays(
    df: DataFrame,
    order: str,
    delays_ms: Sequence[int],
    size_ms: int,
    allowed_lateness_ms: int,
    time: str = "ts_ms",
) -> DataFrame:
    """Count ``on_time``, ``late`` and ``too_late`` rows for each candidate ``delay_ms`` in a single pass."""

    def count_by_timeliness(delay_ms: int) -> Column:
        watermark_ms = F.try_subtract("watermark_ms", F.lit(delay_ms))
        timeliness = LatenessPolicy(size_ms, delay_ms, allowed_lateness_ms).timeliness(
            F.col(time), watermark_ms
        )
        counts = (
            F.count_if(timeliness == status).alias(status)
            for status in (ON_TIME, LATE, TOO_LATE)
        )
        return F.struct(F.lit(delay_ms).cast("bigint").alias("delay_ms"), *counts)

    watermarked_df = with_watermark(df.select(order, time), order, time=time)
    return watermarked_df.agg(
        F.array(*map(count_by_timeliness, delays_ms)).alias("tallies")
    ).select(F.inline("tallies"))


def emitted_counts(
    df: DataFrame, key: str, order: str, policy: LatenessPolicy, time: str = "ts_ms"
) -> DataFrame:
    """Return the latest ``views`` a streaming job would emit per non-null key and window, excluding open windows."""
    final_watermark_ms = df.agg(
        saturating_add_ms(F.max(time), -policy.delay_ms)
    ).scalar()
    accepted_df = filter_not_null(with_timeliness(df, order, policy, time), key).filter(
        F.col("timeliness") != TOO_LATE
    )
    return count_views_per_window(
        accepted_df, tumbling(policy.size_ms), [key], time
    ).filter(F.col(END) <= final_watermark_ms)


def partial_reports(
    df: DataFrame, key: str, order: str, size_ms: int, time: str = "ts_ms"
) -> DataFrame:
    """Compute window counts in discarding mode: each firing resets the count, so late rows are emitted separately.

    A row's firing is triggered by the first subsequent row that advances the watermark to or past its window's end.
    ``fired_<order>`` identifies the triggering row, or is null for a firing at the end of the input. ``firing`` is
    the sequence number within a key and window.
    """
    trigger_col = f"fired_{order}"
    with scratch_folder(df.sparkSession, "watermarks") as scratch:
        watermarked_df = materialize(
            with_watermark(df.select(key, order, time), order, time=time),
            "rows",
            scratch,
        )
        counts_df = (
            _with_reporting_row(
                tumbling(size_ms).assign(watermarked_df, time), order, time, trigger_col
            )
            .groupBy(key, *BOUNDS, trigger_col)
            .agg(F.count("*").alias("views"), F.min(order).alias("_first_row"))
        )
        firings_df = materialize(counts_df, "counts", scratch)
        numbered_df = with_ordered(
            firings_df, [key, START], ["_first_row"], firing=running_count()
        )
        return materialize(
            numbered_df.select(key, *BOUNDS, "firing", trigger_col, "views"), "reports"
        )


def _with_reporting_row(
    watermarked_df: DataFrame, order: str, time: str, trigger_col: str
) -> DataFrame:
    """Add ``trigger_col``, identifying the first row whose event time is past both this row's window and watermark.

    Inverting the timestamps turns this forward search into an as-of join.
    """
    watermark_ms = F.col("watermark_ms")
    threshold_ms = F.greatest(
        F.coalesce(F.col(END) - 1, F.lit(LATEST_MS)), watermark_ms
    )
    pending_df = watermarked_df.withColumn("_due", F.bitwise_not(threshold_ms)).drop(
        time, "watermark_ms"
    )
    advancing_df = watermarked_df.filter(
        F.col(time) > F.coalesce(watermark_ms, F.lit(EARLIEST_MS))
    )
    triggers_df = advancing_df.select(
        F.bitwise_not(F.col(time) - 1).alias("_reached"),
        F.col(order).alias(trigger_col),
    )
    return as_of_join(
        pending_df,
        triggers_df,
        [],
        time="_due",
        row_id=order,
        since="_reached",
        version_id=trigger_col,
    )


def upsert_late_rows(
    table: KeyValueTable,
    too_late_df: DataFrame,
    key: str,
    size_ms: int,
    time: str = "ts_ms",
) -> None:
    """Upsert the counts of all too-late rows into a table of ``live_views`` and ``views`` per key and window.

    Only affected windows are written. Their ``views`` are recomputed from ``live_views``, which never
    changes, so the upsert is idempotent.
    """
    late_counts_df = count_views_per_window(too_late_df, tumbling(size_ms), [key], time)
    live_views = F.coalesce("live_views", F.lit(0))
    table.upsert(
        late_counts_df.join(table.read().drop("views"), [key, *BOUNDS], "left").select(
            key,
            *BOUNDS,
            live_views.alias("live_views"),
            (live_views + F.col("views")).alias("views"),
        )
    )
