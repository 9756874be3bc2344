"""Sessionization: a new session starts when the time between a key's events exceeds the inactivity gap.

Events are pre-aggregated to one row per key and gap-sized time bucket, since a bucket cannot span
two sessions. This happens before the shuffle, so the window step processes at most one row per key
and bucket, regardless of how many events the key has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clicktide.functions.time import floor_to, saturating_add_ms

_BUCKET = "_bucket_ms"


def sessionize(
    events: DataFrame, key: str, gap_ms: int, time: str = "ts_ms"
) -> DataFrame:
    """Return one row per session with ``session_start_ms``, ``session_end_ms`` (last event plus gap) and ``views``.

    The end is null if it would overflow 64 bits.
    """
    single_event_run = {
        "first_ms": F.col(time),
        "last_ms": F.col(time),
        "views": F.lit(1),
    }
    return merge_runs_into_sessions(
        events.filter(F.col(time).isNotNull()).withColumns(single_event_run),
        key,
        gap_ms,
    )


def merge_runs_into_sessions(runs: DataFrame, key: str, gap_ms: int) -> DataFrame:
    """Merge disjoint runs of ``views`` from ``first_ms`` to ``last_ms`` into sessions, as in :func:`sessionize`."""
    buckets = runs.groupBy(key, floor_to(F.col("first_ms"), gap_ms).alias(_BUCKET)).agg(
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
        F.sum("views").alias("views"),
    )
    return (
        _with_session_start(buckets, key, gap_ms)
        .groupBy(key, "session_start_ms")
        .agg(
            F.try_add(F.max("last_ms"), F.lit(gap_ms)).alias("session_end_ms"),
            F.sum("views").alias("views"),
        )
    )


def sessionize_with_conversions(
    views: DataFrame, goals: DataFrame, gap_ms: int
) -> DataFrame:
    """Return one row per browsing session with its ``entry_url``, ``views`` and ``converted`` flag.

    ``views`` has ``user_id``, ``ts_ms``, ``seq`` and ``url``; ``goals`` has ``user_id`` and ``ts_ms``. A session
    converts if its user reaches a goal between its first view (inclusive) and its last view plus the gap (exclusive).
    """
    events = views.select(
        "user_id", "ts_ms", F.struct("ts_ms", "seq", "url").alias("view")
    ).unionByName(
        goals.select("user_id", "ts_ms", F.col("ts_ms").alias("goal_ms")),
        allowMissingColumns=True,
    )
    buckets = (
        events.groupBy("user_id", floor_to(F.col("ts_ms"), gap_ms).alias(_BUCKET))
        .agg(
            F.min("view").alias("entry"),
            F.max("view.ts_ms").alias("last_ms"),
            F.count("view").alias("views"),
            F.min("goal_ms").alias("first_goal_ms"),
            F.max("goal_ms").alias("last_goal_ms"),
        )
        .withColumn("first_ms", F.col("entry.ts_ms"))
    )
    # A goal within one gap after a view falls in either that view's bucket or the next one.
    next_goal_ms = F.lead("first_goal_ms").over(_bucket_window("user_id"))
    conversion_deadline_ms = saturating_add_ms(F.col("last_ms"), gap_ms - 1)
    reaches_goal = (F.col("last_goal_ms") >= F.col("first_ms")) | (
        next_goal_ms <= conversion_deadline_ms
    )
    view_buckets = buckets.withColumn("reaches_goal", reaches_goal).filter(
        F.col("views") > 0
    )
    return (
        _with_session_start(view_buckets, "user_id", gap_ms)
        .groupBy("user_id", "session_start_ms")
        .agg(
            F.min("entry")["url"].alias("entry_url"),
            F.sum("views").alias("views"),
            (F.count_if("reaches_goal") > 0).alias("converted"),
        )
    )


def _bucket_window(key: str) -> WindowSpec:
    return Window.partitionBy(key).orderBy(_BUCKET)


def _with_session_start(buckets: DataFrame, key: str, gap_ms: int) -> DataFrame:
    is_same_session = saturating_add_ms(F.col("first_ms"), -gap_ms) <= F.lag(
        "last_ms"
    ).over(_bucket_window(key))
    marked_df = buckets.withColumn(
        "_opens_ms", F.when(is_same_session, None).otherwise(F.col("first_ms"))
    )
    return marked_df.withColumn(
        "session_start_ms", F.max("_opens_ms").over(_bucket_window(key))
    )
