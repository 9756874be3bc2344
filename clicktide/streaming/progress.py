"""Watermark tracking, late-row handling and buffering for event-time ordering."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktide.functions.numeric import literal_array
from clicktide.functions.time import EARLIEST_MS, LATEST_MS, saturating_add_ms
from clicktide.operators.ordered import running_max, with_ordered
from clicktide.sources.tables import filter_not_null, from_rows
from clicktide.streaming.clock import EventClock, is_end_marker
from clicktide.streaming.queries import MicroBatch, start_steps

LATE_ROWS = "late"

# The watermark once all inputs have ended. It is greater than any possible event time.
FINAL_WATERMARK_MS = LATEST_MS + 1


def is_before_watermark(time_ms: Column, watermark_ms: int) -> Column:
    """Check whether a time is below the watermark. Null means 64-bit overflow, which only the final watermark passes."""
    return (
        F.lit(True)
        if watermark_ms == FINAL_WATERMARK_MS
        else F.coalesce(time_ms < watermark_ms, F.lit(False))
    )


@dataclass(frozen=True)
class WatermarkProgress:
    """The watermark before (``reached_ms``) and after (``horizon_ms``) a batch. Rows arriving below it are late."""

    reached_ms: int
    horizon_ms: int
    newest_before: list[int | None]
    oldest_ms: int | None


def advance_watermark(
    batch: MicroBatch,
    state_name: str,
    df: DataFrame,
    clock: EventClock,
    inputs: Sequence[Column] = (),
) -> WatermarkProgress:
    """Advance the watermark using ``df``, storing one row with each input's max event time under ``state_name``.

    For a union of streams, ``inputs`` has one predicate per input, and the slowest input determines the watermark.
    """
    is_end = is_end_marker(df)
    predicates = list(enumerate(inputs or [F.lit(True)]))
    time_ms = F.when(~is_end, F.col(clock.time))
    progress_cols = {
        f"newest_{index}": F.when(predicate, time_ms) for index, predicate in predicates
    }
    progress_cols |= {
        f"ended_{index}": predicate & is_end for index, predicate in predicates
    }
    progress_df = df.select(*progress_cols.values(), time_ms, F.lit(False)).toDF(
        *progress_cols, "time", "kept"
    )

    def aggregate_progress(condition: Column) -> Column:
        return F.struct(
            *(
                F.max(F.when(condition, F.col(name))).alias(name)
                for name in progress_cols
            )
        )

    before, after, min_time_ms = (
        batch.with_kept(state_name, progress_df)
        .agg(
            aggregate_progress(F.col("kept")),
            aggregate_progress(F.lit(True)),
            F.min("time"),
        )
        .first()
    )
    batch.keep(
        state_name,
        from_rows(
            df.sparkSession, [(*after, None, True)], progress_df.schema.toNullable()
        ),
    )

    def compute_watermark(summary: Sequence) -> int:
        active_max_times = [
            max_ms
            for max_ms, ended in zip(summary, summary[len(predicates) :])
            if not ended
        ]
        if None in active_max_times:
            return EARLIEST_MS
        return max(
            min(
                (max_ms - clock.disorder_ms for max_ms in active_max_times),
                default=FINAL_WATERMARK_MS,
            ),
            EARLIEST_MS,
        )

    return WatermarkProgress(
        compute_watermark(before),
        compute_watermark(after),
        list(before[: len(predicates)]),
        min_time_ms,
    )


def route_late_rows(
    batch: MicroBatch,
    clock: EventClock,
    inputs: Sequence[Column] = (),
    output: str = LATE_ROWS,
) -> tuple[DataFrame, WatermarkProgress]:
    """Emit late rows to ``output`` and return the on-time rows and watermark progress. Drop rows with a null time.

    If the clock has an ``arrival`` column, a row is late when it is more than ``disorder_ms`` behind an earlier row of
    the same input. Otherwise, it is late only when it is below the watermark set by earlier batches.
    """
    progress = advance_watermark(batch, "progress", batch.delivered, clock, inputs)
    df = filter_not_null(batch.rows, clock.time)
    time_ms = F.col(clock.time)
    if clock.arrival is None:
        is_late = is_before_watermark(time_ms, progress.reached_ms)
        if batch.number == 0 or (
            progress.oldest_ms is not None and progress.oldest_ms < progress.reached_ms
        ):
            batch.emit(df.filter(is_late), output)
        return df.filter(~is_late), progress

    tagged_df = df.withColumn(
        "_input",
        F.coalesce(
            *(F.when(predicate, index) for index, predicate in enumerate(inputs)),
            F.lit(0),
        ),
    )
    running_max_df = batch.cache(
        with_ordered(
            tagged_df,
            ["_input"],
            [clock.arrival],
            _newest=running_max(time_ms, before=True),
        )
    )
    max_time_ms = F.greatest(
        "_newest", F.get(literal_array(progress.newest_before, "bigint"), "_input")
    )
    is_late = F.coalesce(
        time_ms < saturating_add_ms(max_time_ms, -clock.disorder_ms), F.lit(False)
    )
    batch.emit(running_max_df.filter(is_late).select(*df.columns), output)
    return running_max_df.filter(~is_late).select(*df.columns), progress


def start_screening(
    stream: DataFrame, clock: EventClock, folder: str
) -> StreamingQuery:
    """Route late rows to ``late`` and forward the rest, so Spark's watermark drops nothing downstream."""
    return start_steps(
        stream, lambda batch: batch.relay(route_late_rows(batch, clock)[0]), folder
    )


@dataclass(frozen=True)
class Released:
    """The ``rows`` ready for processing and those still buffered (``held``), split at the watermark ``horizon_ms``."""

    rows: DataFrame
    held: DataFrame
    horizon_ms: int

    def covers(self, time_ms: Column) -> Column:
        """Check whether all rows up to and including ``time_ms`` have been released."""
        return is_before_watermark(time_ms, self.horizon_ms)


def release_in_time_order(
    batch: MicroBatch,
    clock: EventClock,
    inputs: Sequence[Column] = (),
    late_output: str = LATE_ROWS,
) -> Released:
    """Route late rows to ``late_output`` and buffer the rest until the watermark across all ``inputs`` passes them."""
    on_time_df, progress = route_late_rows(batch, clock, inputs, late_output)
    buffered_df = batch.with_kept("held", on_time_df)
    is_ready = is_before_watermark(F.col(clock.time), progress.horizon_ms)
    batch.keep("held", buffered_df.filter(~is_ready))
    return Released(
        buffered_df.filter(is_ready), buffered_df.filter(~is_ready), progress.horizon_ms
    )
