"""Stateful event-sequence matching on streams: timeouts, payment reconciliation and attribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktide.operators import payments
from clicktide.operators.joins import as_of_join
from clicktide.operators.patterns import match_next
from clicktide.operators.transforms import union_with_label
from clicktide.sources.tables import filter_not_null
from clicktide.streaming.clock import EventClock, without_end_marker
from clicktide.streaming.progress import release_in_time_order
from clicktide.streaming.queries import MicroBatch, start_steps

TIMEOUTS = "timeouts"

# Values of the `role` column in attribution queries.
GOAL = "goal"
TOUCH = "touch"


def start_match_next(
    stream: DataFrame,
    clock: EventClock,
    key: str,
    tie_break: str,
    opens: Column,
    closes: Column,
    within_ms: int,
    folder: str,
) -> StreamingQuery:
    """Emit each ``opens`` event to ``results`` if a ``closes`` event follows in time, otherwise to ``timeouts``.

    State holds the unmatched opening events that have not timed out.
    """

    def process_batch(batch: MicroBatch) -> None:
        released = release_in_time_order(batch, clock)
        events_df = batch.with_kept("waiting", filter_not_null(released.rows, key))
        opening_df = batch.cache(
            match_next(
                events_df, key, [clock.time, tie_break], opens, closes, within_ms
            )
        )
        unmatched_df = opening_df.filter(F.col("closed_by").isNull()).drop("closed_by")
        is_timed_out = released.covers(F.col("deadline_ms") - 1)
        batch.emit(filter_not_null(opening_df, "closed_by"))
        batch.emit(unmatched_df.filter(is_timed_out), TIMEOUTS)
        batch.keep(
            "waiting", unmatched_df.filter(~is_timed_out).select(*events_df.columns)
        )

    return start_steps(stream, process_batch, folder)


def start_reconciliation(
    app: DataFrame,
    provider: DataFrame,
    clock: EventClock,
    waits: payments.MatchTimeouts,
    folder: str,
) -> StreamingQuery:
    """Match app and provider records one-to-one, emitting each decision once the watermark passes it.

    State holds each order's pending record and the timers that have not fired.
    """
    kind = F.col("kind")

    def process_batch(batch: MicroBatch) -> None:
        released = release_in_time_order(
            batch, clock, inputs=[kind == payments.APP, kind == payments.PROVIDER]
        )
        timeline_df = batch.cache(
            batch.with_kept("timelines", payments.build_timeline(released.rows, waits))
        )
        replayed_df = batch.cache(payments.replay_timeline(timeline_df, waits))
        is_final = released.covers(F.col("ts_ms"))
        batch.emit(payments.decisions(replayed_df.filter(is_final)))
        # Any record that a future timer would remove is still pending.
        timers_df = replayed_df.filter(~is_final)
        pending_df = filter_not_null(timers_df, "removed").select(
            "order_id", "removed.*"
        )
        batch.keep("timelines", timers_df.drop("removed").unionByName(pending_df))

    return start_steps(
        payments.union_payment_records(app, provider), process_batch, folder
    )


def start_attribution(
    goals: DataFrame,
    touches: DataFrame,
    clock: EventClock,
    key: str,
    within_ms: int,
    folder: str,
) -> StreamingQuery:
    """Emit each goal with a ``touch`` struct: the latest touch for its key in the preceding ``within_ms``, or null.

    The clock's ``arrival`` column orders each stream and breaks ties. Rows that are late on their own stream go to
    ``late`` with their ``role``. State holds the buffered rows and each key's latest touch until it expires.
    """
    time_col, arrival_col = clock.time, clock.arrival
    is_goal = F.col("role") == GOAL
    touch_struct = F.struct(
        time_col,
        arrival_col,
        *without_end_marker(touches).drop(key, time_col, arrival_col).columns,
    )

    def process_batch(batch: MicroBatch) -> None:
        released = release_in_time_order(batch, clock, inputs=[is_goal, ~is_goal])
        goals_df = released.rows.filter(is_goal).select(
            *without_end_marker(goals).columns
        )
        touches_df = batch.with_kept(
            "touches",
            filter_not_null(released.rows, key)
            .filter(~is_goal)
            .select(key, touch_struct.alias(TOUCH)),
        )
        versions_df = touches_df.select(
            "*",
            F.col(TOUCH)[time_col].alias("_touched_ms"),
            F.col(TOUCH)[arrival_col].alias("_touch_no"),
        )
        joined_df = as_of_join(
            goals_df,
            versions_df,
            [key],
            time_col,
            arrival_col,
            since="_touched_ms",
            version_id="_touch_no",
        )
        is_in_window = F.try_subtract(time_col, "_touched_ms") <= within_ms
        batch.emit(
            joined_df.select(
                *goals_df.columns, F.when(is_in_window, F.col(TOUCH)).alias(TOUCH)
            )
        )
        unexpired_df = touches_df.filter(
            ~released.covers(F.try_add(F.col(TOUCH)[time_col], F.lit(within_ms)))
        )
        batch.keep("touches", unexpired_df.groupBy(key).agg(F.max(TOUCH).alias(TOUCH)))

    return start_steps(
        union_with_label("role", {GOAL: goals, TOUCH: touches}), process_batch, folder
    )
