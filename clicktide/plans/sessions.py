"""Sessionization of page views and session-to-order conversion rates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.time import MINUTE
from clicktide.operators.sessions import sessionize, sessionize_with_conversions
from clicktide.sources.tables import read_table, read_views
from clicktide.streaming.replay import replay_events
from clicktide.streaming.windows import start_sessions

SESSION_GAP_MS = 2 * MINUTE


def user_sessions(
    spark: SparkSession, data_dir: str, *, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Sessionize each user's views, starting a new session after more than ``gap_ms`` of inactivity."""
    return sessionize(
        read_views(spark, data_dir, require=["user_id"]), "user_id", gap_ms
    )


def arrival_sessions(
    spark: SparkSession, data_dir: str, *, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Sessionize by arrival time instead of event time, for clients with unreliable clocks."""
    return sessionize(
        read_table(spark, data_dir, "page_views", require=["user_id"]),
        "user_id",
        gap_ms,
        time="arrival_ms",
    )


def stream_sessions_restart(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_ms: int = SESSION_GAP_MS,
    disorder_ms: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Sessionize a stream, stopping and restarting the query while some sessions are still open."""
    views = read_views(spark, data_dir).drop("url")
    with replay_events(
        views, disorder_ms=disorder_ms, output=output, restart=True
    ) as feed:
        return feed.run(
            partial(start_sessions, feed.stream, feed.clock, "user_id", gap_ms)
        ).read()


def session_conversion(
    spark: SparkSession, data_dir: str, *, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Compute the conversion rate per entry page: the fraction of sessions in which the user creates an order."""
    views = read_views(spark, data_dir, require=["user_id", "ts_ms"])
    orders = read_table(spark, data_dir, "order_events", require=["user_id", "ts_ms"])
    return (
        sessionize_with_conversions(
            views, orders.filter(F.col("event_type") == "create"), gap_ms
        )
        .groupBy("entry_url")
        .agg(
            F.count("*").alias("sessions"),
            F.sum("views").alias("views"),
            F.count_if("converted").alias("converted"),
        )
        .withColumn("conversion_rate", F.col("converted") / F.col("sessions"))
    )
