"""Page view and visitor metrics over event-time, arrival-time and count-based windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.numeric import exact_mean
from clicktide.functions.time import HOUR, MINUTE, SECOND
from clicktide.operators.ordered import OrderedWindowFn, trailing, trailing_mean
from clicktide.operators.windows import (
    BOUNDS,
    aggregate_count_windows,
    cumulating,
    aggregate_sliding_count_windows,
    sliding,
    tumbling,
    count_views_per_window,
    aggregate_window_traffic,
)
from clicktide.sources.tables import read_table, read_views
from clicktide.streaming.replay import replay_events, replay_ordered
from clicktide.streaming.windows import count_in_windows, aggregate_traffic_in_windows


def window_avg_timestamp(
    spark: SparkSession, data_dir: str, *, size_ms: int = 5 * SECOND
) -> DataFrame:
    """Compute the mean event time of each user's views per tumbling window."""
    windowed = tumbling(size_ms).assign(
        read_views(spark, data_dir, require=["user_id"]), "ts_ms"
    )
    return windowed.groupBy("user_id", *BOUNDS).agg(
        exact_mean(F.col("ts_ms")).alias("avg_ts_ms")
    )


def window_pv_per_uv(
    spark: SparkSession,
    data_dir: str,
    *,
    size_ms: int = 10 * SECOND,
    slide_ms: int = 2 * SECOND,
) -> DataFrame:
    """Compute page views per unique visitor in sliding windows."""
    return aggregate_window_traffic(
        read_views(spark, data_dir), sliding(size_ms, slide_ms)
    )


def arrival_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's views in hourly arrival-time windows, regardless of event time."""
    views = read_table(spark, data_dir, "page_views", require=["user_id"])
    return count_views_per_window(views, tumbling(HOUR), ["user_id"], time="arrival_ms")


def arrival_sliding_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    size_ms: int = HOUR,
    slide_ms: int = 5 * MINUTE,
) -> DataFrame:
    """Count each user's views in sliding arrival-time windows (by default one hour, sliding every five minutes)."""
    views = read_table(spark, data_dir, "page_views", require=["user_id"])
    return count_views_per_window(
        views, sliding(size_ms, slide_ms), ["user_id"], time="arrival_ms"
    )


def count_windows(spark: SparkSession, data_dir: str, *, size: int = 10) -> DataFrame:
    """Group each user's views into tumbling windows of ``size`` rows in arrival order, dropping partial windows."""
    views = read_views(spark, data_dir, require=["user_id"])
    return aggregate_count_windows(
        views,
        ["user_id"],
        ["seq"],
        size,
        first_seq=F.min("seq"),
        last_seq=F.max("seq"),
        views=F.count("*"),
    )


def sliding_count_windows(
    spark: SparkSession, data_dir: str, *, size: int = 10, slide: int = 2
) -> DataFrame:
    """Aggregate each user's last ``size`` views once every ``slide`` views."""
    views = read_views(spark, data_dir, require=["user_id"])
    aggregates = {
        "first_seq": trailing(F.min("seq"), size),
        "views": trailing(F.count("*"), size),
    }
    windows = aggregate_sliding_count_windows(
        views, ["user_id"], ["seq"], slide, **aggregates
    )
    return windows.select(
        "user_id", "first_seq", F.col("seq").alias("last_seq"), "views"
    )


def stream_user_window_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    size_ms: int = 5 * SECOND,
    disorder_ms: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Count views per user in tumbling event-time windows on a stream."""
    views = read_views(spark, data_dir).select("seq", "user_id", "ts_ms")
    with replay_events(views, disorder_ms=disorder_ms, output=output) as feed:
        return feed.append(
            count_in_windows(feed.stream, feed.clock, tumbling(size_ms), "user_id")
        )


def stream_url_view_count(
    spark: SparkSession,
    data_dir: str,
    *,
    size_ms: int = 10 * SECOND,
    disorder_ms: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Count views per URL in tumbling event-time windows on a stream."""
    views = read_views(spark, data_dir).select("seq", "url", "ts_ms")
    with replay_events(views, disorder_ms=disorder_ms, output=output) as feed:
        return feed.append(
            count_in_windows(feed.stream, feed.clock, tumbling(size_ms), "url")
        )


def stream_cumulate_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    size_ms: int = 10 * SECOND,
    step_ms: int = 5 * SECOND,
    disorder_ms: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Count views per user in cumulating windows on a stream, emitting the running count at each step."""
    views = read_views(spark, data_dir).select("seq", "user_id", "ts_ms")
    with replay_events(views, disorder_ms=disorder_ms, output=output) as feed:
        return feed.append(
            count_in_windows(
                feed.stream, feed.clock, cumulating(size_ms, step_ms), "user_id"
            )
        )


def stream_window_uv(
    spark: SparkSession,
    data_dir: str,
    *,
    size_ms: int = 10 * SECOND,
    disorder_ms: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Compute exact unique visitor counts in tumbling event-time windows on a stream."""
    totals = stream_window_pv_per_uv(
        spark,
        data_dir,
        size_ms=size_ms,
        slide_ms=size_ms,
        disorder_ms=disorder_ms,
        output=output,
    )
    return totals.select(*BOUNDS, "visitors")


def stream_window_pv_per_uv(
    spark: SparkSession,
    data_dir: str,
    *,
    size_ms: int = 10 * SECOND,
    slide_ms: int = 2 * SECOND,
    disorder_ms: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Compute page views per unique visitor in sliding windows on a stream."""
    views = read_views(spark, data_dir).select("seq", "user_id", "ts_ms")
    with replay_events(views, disorder_ms=disorder_ms, output=output) as feed:
        return feed.append(
            aggregate_traffic_in_windows(
                feed.stream, feed.clock, sliding(size_ms, slide_ms)
            )
        )


def stream_avg_every_five(
    spark: SparkSession, data_dir: str, *, size: int = 5, output: str | None = None
) -> DataFrame:
    """Emit the mean event time of each complete window of ``size`` views per user."""

    def compute_window_means(views: DataFrame, window_fn: OrderedWindowFn) -> DataFrame:
        windows = aggregate_sliding_count_windows(
            views,
            ["user_id"],
            ["seq"],
            size,
            window_fn,
            avg_ts_ms=trailing_mean(F.col("ts_ms"), size),
        )
        return windows.select(
            "user_id",
            F.col("window_no").alias("group_no"),
            F.col("seq").alias("last_seq"),
            "avg_ts_ms",
        )

    return replay_ordered(
        read_views(spark, data_dir, require=["user_id", "ts_ms"]).drop("url"),
        "seq",
        compute_window_means,
        output,
    )
