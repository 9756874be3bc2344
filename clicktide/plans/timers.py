"""Follow-up timers and periodic reports that fire after a user's page view."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clicktide.functions.time import SECOND
from clicktide.operators.timers import arrivals_and_timers
from clicktide.sources.tables import read_table, read_views, stream_views
from clicktide.storage import new_path
from clicktide.streaming.queries import Outputs
from clicktide.streaming.replay import replay, replay_events
from clicktide.streaming.timers import (
    drain_timers,
    event_time_timers,
    start_periodic_totals,
    start_wall_clock_timers,
)

FOLLOW_UP_MS = 10 * SECOND


def arrival_time_timers(
    spark: SparkSession, data_dir: str, *, delay_ms: int = FOLLOW_UP_MS
) -> DataFrame:
    """Compute each user's follow-up timers from the recorded arrival times."""
    views = read_table(spark, data_dir, "page_views", require=["user_id"])
    return arrivals_and_timers(views, "user_id", "arrival_ms", delay_ms)


def stream_event_time_timers(
    spark: SparkSession,
    data_dir: str,
    *,
    delay_ms: int = FOLLOW_UP_MS,
    disorder_ms: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Emit an arrival record for each view and fire a per-user timer ``delay_ms`` later in event time."""
    with replay_events(
        read_views(spark, data_dir).drop("url"), disorder_ms=disorder_ms, output=output
    ) as feed:
        return feed.append(
            event_time_timers(feed.stream, feed.clock, "user_id", delay_ms)
        )


def stream_wall_clock_timers(
    spark: SparkSession,
    data_dir: str,
    *,
    delay_ms: int = FOLLOW_UP_MS,
    output: str | None = None,
) -> DataFrame:
    """Emit an arrival record per view and fire a wall-clock timer ``delay_ms`` later, even if the stream is idle."""
    output = output or new_path(spark, "follow-ups")
    drain_timers(
        start_wall_clock_timers(
            stream_views(spark, data_dir), "user_id", delay_ms, output
        )
    )
    return Outputs(spark, output).read()


def stream_periodic_pv(
    spark: SparkSession,
    data_dir: str,
    *,
    period_ms: int = 10 * SECOND,
    output: str | None = None,
) -> DataFrame:
    """Report each active user's total views at most once per period of event time."""
    views = read_views(spark, data_dir).select("user_id", "ts_ms")
    with replay(views, order="ts_ms", output=output, mark_end=True) as feed:
        return feed.run(
            partial(
                start_periodic_totals, feed.stream, feed.clock, "user_id", period_ms
            )
        ).read()
