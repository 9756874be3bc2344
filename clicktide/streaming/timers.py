"""Event-time and processing-time timers for streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktide.operators.ordered import running_sum
from clicktide.operators.timers import (
    ARRIVAL,
    TIMER,
    aggregate_reporting_periods,
    timer_row,
)
from clicktide.session import overridden
from clicktide.sources.tables import filter_not_null
from clicktide.streaming.clock import (
    DUE_TIME,
    EventClock,
    with_due_time,
    without_end_marker,
)
from clicktide.streaming.keyed import KeyedState, start_keyed_steps
from clicktide.streaming.ordered import Continuation
from clicktide.streaming.progress import release_in_time_order
from clicktide.streaming.queries import (
    COUNT_STATE_ROWS_SETTING,
    MicroBatch,
    start_appending,
)

_POLL_SECONDS = 0.1


def event_time_timers(
    stream: DataFrame, clock: EventClock, key: str, delay_ms: int
) -> DataFrame:
    """For each keyed row, emit an ``arrival`` row immediately and a ``timer`` row ``delay_ms`` later in event time.

    Each pending timer is an aggregation group, which Spark keeps in state until the watermark reaches its due time.
    """
    arrivals = filter_not_null(without_end_marker(stream), key, clock.time).select(
        *timer_row(key, ARRIVAL, F.col(clock.time))
    )
    scheduled = clock.watermark(stream, F.col(key).isNotNull()).withColumn(
        "due_ms", F.try_add(clock.time, F.lit(delay_ms))
    )
    pending = (
        with_due_time(scheduled, F.col("due_ms"))
        .groupBy(key, "due_ms", DUE_TIME)
        .count()
    )
    return arrivals.unionByName(pending.select(*timer_row(key, TIMER, F.col("due_ms"))))


def with_wall_clock(stream: DataFrame, time_col: str = "arrival_ms") -> DataFrame:
    """Add the micro-batch timestamp to each row, and emit a heartbeat row of nulls every second.

    With ``EventClock(time=time_col)``, any keyed window or timer then runs in processing time. The heartbeat
    rows keep the clock advancing while the stream is idle.
    """
    heartbeats = (
        stream.sparkSession.readStream.format("rate")
        .options(rowsPerSecond=1, numPartitions=1)
        .load()
        .select()
    )
    with_heartbeats = without_end_marker(stream).unionByName(
        heartbeats, allowMissingColumns=True
    )
    return with_heartbeats.withColumn(time_col, F.unix_millis(F.current_timestamp()))


def start_wall_clock_timers(
    stream: DataFrame, key: str, delay_ms: int, folder: str
) -> StreamingQuery:
    """Run :func:`event_time_timers` in processing time. ``emitted_ms`` records when each row was emitted."""
    timers = event_time_timers(
        with_wall_clock(stream.select(key)),
        EventClock(time="arrival_ms"),
        key,
        delay_ms,
    )
    with overridden(stream.sparkSession, {COUNT_STATE_ROWS_SETTING: "true"}):
        return start_appending(
            timers.withColumn("emitted_ms", F.unix_millis(F.current_timestamp())),
            folder,
        )


def drain_timers(query: StreamingQuery) -> None:
    """Stop a processing-time query once it has no input or state left. State row counting must be enabled."""

    def is_drained() -> bool:
        progress = query.lastProgress
        if progress is None or not progress.stateOperators:
            return False
        data_sources = [
            source
            for source in progress.sources
            if not source.description.startswith("RateStream")
        ]
        num_input_rows = sum(source.numInputRows for source in data_sources)
        num_pending_timers = sum(
            state.numRowsTotal for state in progress.stateOperators
        )
        return num_input_rows == 0 and num_pending_timers == 0

    try:
        while not is_drained() and not query.awaitTermination(_POLL_SECONDS):
            continue
    finally:
        query.stop()


def start_periodic_totals(
    stream: DataFrame, clock: EventClock, key: str, period_ms: int, folder: str
) -> StreamingQuery:
    """Emit a key's ``total_views`` at ``report_ms``, ``period_ms`` after each event with no report already pending."""

    def process_batch(batch: MicroBatch, state: KeyedState) -> None:
        released = release_in_time_order(batch, clock)
        events = filter_not_null(released.rows, key).select(
            key, F.col(clock.time).alias("ts_ms"), F.lit(1).alias("views")
        )
        # A period that is not yet due carries over to the next batch as a single event at its start time.
        periods = batch.cache(
            aggregate_reporting_periods(
                batch.with_kept("periods", events), key, period_ms
            )
        )
        report_ms = F.try_add("ts_ms", F.lit(period_ms))
        pending_periods = periods.filter(~released.covers(report_ms))
        batch.keep("periods", pending_periods)
        state.expect(pending_periods)
        state.expect(released.held)
        due_periods = periods.filter(released.covers(report_ms))
        totals = Continuation(batch, state)(
            due_periods, [key], ["ts_ms"], total_views=running_sum(F.col("views"))
        )
        batch.emit(totals.select(key, report_ms.alias("report_ms"), "total_views"))

    return start_keyed_steps(stream, [key], process_batch, folder)
