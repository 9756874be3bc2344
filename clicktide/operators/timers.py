"""Event-triggered timers and periodic reports."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.time import LATEST_MS, floor_to
from clicktide.operators.ordered import SlicePlan
from clicktide.session import register_module_by_value

register_module_by_value(__name__)

ARRIVAL = "arrival"
TIMER = "timer"


def timer_row(key: str, kind: str, time_ms: Column) -> list[Column]:
    return [F.col(key), F.lit(kind).alias("kind"), time_ms.alias("time_ms")]


def arrivals_and_timers(
    events: DataFrame, key: str, time_col: str, delay_ms: int
) -> DataFrame:
    """Emit an ``arrival`` row per event and a ``timer`` row ``delay_ms`` later, deduplicating timers by key and time."""
    timers = events.select(
        *timer_row(key, TIMER, F.try_add(time_col, F.lit(delay_ms)))
    ).distinct()
    return events.select(*timer_row(key, ARRIVAL, F.col(time_col))).unionByName(timers)


def aggregate_reporting_periods(
    events: DataFrame, key: str, period_ms: int
) -> DataFrame:
    """Aggregate each key's events into reporting periods. Both input and output have ``ts_ms`` and ``views``.

    A period starts at the first event not covered by an earlier period and ends ``period_ms`` later, inclusive.
    Each start depends on the previous one, so events must be scanned in order. Pre-aggregating and bucketing them
    by time reduces the scan to one binary search per period, and hot keys are scanned as parallel slices.
    """
    view_counts = events.groupBy(key, "ts_ms").agg(F.sum("views").alias("views"))
    bucketed_df = (
        plan_period_slices(events, key, period_ms)
        .numbered(view_counts, "slice")
        .groupBy(key, "slice", floor_to(F.col("ts_ms"), period_ms).alias("bucket_ms"))
        .agg(F.sort_array(F.collect_list(F.struct("ts_ms", "views"))).alias("ticks"))
        .repartition(key, "slice")
        .sortWithinPartitions(key, "slice", "bucket_ms")
    )
    return bucketed_df.select(key, "ticks").mapInArrow(
        partial(_assign_periods, period_ms), view_counts.schema
    )


def plan_period_slices(events: DataFrame, key: str, period_ms: int) -> SlicePlan:
    """Split hot keys into slices aligned with period starts, even if their activity has no gaps.

    Each slice maps every candidate start of its first period to the resulting start of its last period.
    Chaining these mappings, one step per slice, determines the actual starts.
    """
    slice_plan = SlicePlan.plan(events, [key], ["ts_ms"])
    if not slice_plan.cuts:
        return slice_plan

    def compute_transitions(slice_table: pa.Table) -> pa.Table:
        timestamps = np.sort(slice_table["ts_ms"].to_numpy())
        next_start_idx = np.searchsorted(
            timestamps,
            np.minimum(timestamps, LATEST_MS - period_ms) + period_ms,
            "right",
        )
        last_start_idx = np.where(
            next_start_idx < len(timestamps), next_start_idx, np.arange(len(timestamps))
        )
        for _ in range(len(timestamps).bit_length()):
            last_start_idx = last_start_idx[last_start_idx]
        candidates = slice(next_start_idx[0] + 1)
        transitions = {
            "entries": [timestamps[candidates]],
            "exits": [timestamps[last_start_idx[candidates]]],
        }
        return pa.table(
            {
                key: slice_table[key][:1],
                "slice": slice_table["slice"][:1],
                **transitions,
            }
        )

    key_field = f"`{key}` {events.schema[key].dataType.simpleString()}"
    timestamps = (
        slice_plan.numbered(events.select(key, "ts_ms"), "slice")
        .filter("slice IS NOT NULL")
        .distinct()
    )
    transitions = timestamps.groupBy(key, "slice").applyInArrow(
        compute_transitions,
        f"{key_field}, slice int, entries array<bigint>, exits array<bigint>",
    )
    sorted_df = (
        transitions.repartition(key).sortWithinPartitions(key, "slice").drop("slice")
    )
    return slice_plan.moved_to(
        sorted_df.mapInArrow(
            partial(_chain_slices, period_ms), f"{key_field}, ts_ms bigint"
        )
    )


def _chain_slices(
    period_ms: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_key, period_end_ms = None, None
    for batch in batches:
        period_starts = []
        for key, first_starts, last_starts in zip(
            batch[0].to_pylist(), batch["entries"], batch["exits"]
        ):
            timestamps = first_starts.as_py()
            start_idx = (
                bisect_right(timestamps, period_end_ms)
                if period_end_ms is not None and key == current_key
                else 0
            )
            if start_idx < len(timestamps):
                period_starts.append((key, timestamps[start_idx]))
                current_key = key
                period_end_ms = last_starts[start_idx].as_py() + period_ms
        yield pa.RecordBatch.from_struct_array(
            pa.array(period_starts, pa.struct([batch.schema[0], ("ts_ms", pa.int64())]))
        )


def _assign_periods(
    period_ms: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum views per period from sorted time buckets.

    A bucket is no longer than a period, so it can add to the current period and start at most one new one.
    """
    schema = None
    current_key = None
    start_ms = 0
    views = 0
    for batch in batches:
        schema = pa.struct(
            [batch.schema[0], ("ts_ms", pa.int64()), ("views", pa.int64())]
        )
        keys, buckets = batch.columns
        offsets = buckets.offsets.to_pylist()
        timestamps = memoryview(buckets.values.field("ts_ms").to_numpy())
        prefix_sums = memoryview(
            np.concatenate([[0], np.cumsum(buckets.values.field("views").to_numpy())])
        )
        closed_periods = []
        for key, start_idx, end_idx in zip(keys.to_pylist(), offsets, offsets[1:]):
            split_idx = (
                bisect_right(timestamps, start_ms + period_ms, start_idx, end_idx)
                if views and key == current_key
                else start_idx
            )
            views += prefix_sums[split_idx] - prefix_sums[start_idx]
            if split_idx < end_idx:
                if views:
                    closed_periods.append((current_key, start_ms, views))
                current_key = key
                start_ms = timestamps[split_idx]
                views = prefix_sums[end_idx] - prefix_sums[split_idx]
        yield pa.RecordBatch.from_struct_array(pa.array(closed_periods, schema))
    if views:
        yield pa.RecordBatch.from_struct_array(
            pa.array([(current_key, start_ms, views)], schema)
        )
