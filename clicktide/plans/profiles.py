"""Per-user profiles and running aggregates, updated after each page view.

The ``(views, ordered)`` transforms at the end run directly on batch DataFrames, or on streams via ``start_ordered``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.time import HOUR, to_epoch_seconds
from clicktide.operators.changelog import count_changelog
from clicktide.operators.ordered import (
    OrderedWindowFn,
    running_count,
    running_min,
    trailing,
    trailing_mean,
    with_ordered,
)
from clicktide.operators.rolling import with_expiring_previous, with_rolling_max
from clicktide.sources.tables import filter_not_null, read_table, read_views
from clicktide.streaming.replay import replay_ordered


def rolling_max_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's running maximum event time, with their first URL and the URL at that maximum."""
    return rolling_maxima(read_views(spark, data_dir))


def stream_rolling_max_view(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Emit the user's running maximum event time, first URL and URL at that maximum for each view in a stream."""
    return replay_ordered(read_views(spark, data_dir), "seq", rolling_maxima, output)


def expiring_last_url(
    spark: SparkSession, data_dir: str, *, ttl_ms: int = HOUR
) -> DataFrame:
    """Return the user's previous URL for each view, expiring it after ``ttl_ms`` of inactivity."""
    views = read_table(spark, data_dir, "page_views", require=["user_id"])
    with_previous_url = with_expiring_previous(
        views, "user_id", ["arrival_ms", "seq"], "url", ttl_ms
    )
    return with_previous_url.select("seq", "user_id", "memory", "previous_url")


def moving_average(
    spark: SparkSession, data_dir: str, *, frame_rows: int = 4
) -> DataFrame:
    """Compute a per-user moving average of event time. Views within the same second are ordered by arrival."""
    views = read_views(spark, data_dir, require=["ts_ms"]).withColumn(
        "second", to_epoch_seconds(F.col("ts_ms"))
    )
    averaged = with_ordered(
        views,
        ["user_id"],
        ["second", "seq"],
        avg_ts_ms=trailing_mean(F.col("ts_ms"), frame_rows),
    )
    return averaged.select("seq", "user_id", "avg_ts_ms")


def moving_frame_stats(
    spark: SparkSession, data_dir: str, *, frame_rows: int = 4
) -> DataFrame:
    """Compute the moving mean event time and maximum URL length over each user's last ``frame_rows`` views."""
    return frame_stats(read_views(spark, data_dir), frame_rows=frame_rows)


def stream_moving_frame_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    frame_rows: int = 4,
    output: str | None = None,
) -> DataFrame:
    """Stream the moving mean event time and maximum URL length over each user's last ``frame_rows`` views."""
    operator = partial(frame_stats, frame_rows=frame_rows)
    return replay_ordered(
        read_views(spark, data_dir), "ts_ms", operator, output, event_time=True
    )


def user_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's running URL view count as a changelog of inserts, retractions and updates."""
    return count_changes(read_views(spark, data_dir))


def stream_user_count_changelog(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Stream each user's running URL view count as a changelog of inserts, retractions and updates."""
    return replay_ordered(
        read_views(spark, data_dir).drop("ts_ms"), "seq", count_changes, output
    )


def stream_user_profile(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Emit the user's updated profile for each view in a stream. The output holds each user's full history."""
    return replay_ordered(read_views(spark, data_dir), "seq", user_profiles, output)


def rolling_maxima(
    views: DataFrame, ordered: OrderedWindowFn = with_ordered
) -> DataFrame:
    """Compute each user's running maximum event time in arrival order, skipping null users and timestamps."""
    running_maxima = with_rolling_max(
        filter_not_null(views, "user_id", "ts_ms"),
        "user_id",
        "seq",
        "ts_ms",
        "url",
        ordered,
    )
    return running_maxima.drop("url", "ts_ms")


def frame_stats(
    views: DataFrame, ordered: OrderedWindowFn = with_ordered, frame_rows: int = 4
) -> DataFrame:
    """Compute the mean event time and maximum URL length over a per-user trailing frame, in event-time order."""
    url_lengths = filter_not_null(views, "ts_ms").select(
        "seq", "user_id", "ts_ms", F.length("url").alias("url_length")
    )
    aggregates = {
        "avg_ts_ms": trailing_mean(F.col("ts_ms"), frame_rows),
        "max_url_length": trailing(F.max("url_length"), frame_rows),
    }
    return ordered(url_lengths, ["user_id"], ["ts_ms", "seq"], **aggregates).select(
        "seq", "user_id", *aggregates
    )


def count_changes(
    views: DataFrame, ordered: OrderedWindowFn = with_ordered
) -> DataFrame:
    """Build the changelog of each user's URL view count, in arrival order."""
    return count_changelog(views, "user_id", "seq", "url", ordered)


def user_profiles(
    views: DataFrame, ordered: OrderedWindowFn = with_ordered
) -> DataFrame:
    """Build the user's profile as of each view in arrival order, skipping anonymous views."""
    first_view = running_min(F.struct("seq", "url"))
    return ordered(
        filter_not_null(views, "user_id"),
        ["user_id"],
        ["seq"],
        views=running_count(),
        first=first_view,
    ).select(
        "seq",
        "user_id",
        F.col("url").alias("last_url"),
        F.col("ts_ms").alias("last_ts_ms"),
        "views",
        F.col("first.url").alias("first_url"),
        F.concat(F.lit("count: "), F.col("views").cast("string")).alias("count_label"),
    )
