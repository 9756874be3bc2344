"""Rankings of the most viewed URLs and the most active users."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.time import MINUTE, SECOND
from clicktide.operators.changelog import top_changelog
from clicktide.operators.custom import (
    TableAggregate,
    aggregate_to_rows,
    top_n_aggregate,
)
from clicktide.operators.graph import page_rank
from clicktide.operators.ordered import previous, with_ordered
from clicktide.operators.ranking import window_top, with_running_leader
from clicktide.operators.windows import (
    END,
    convert_bounds_to_timestamps,
    sliding,
    tumbling,
    count_views_per_window,
)
from clicktide.sinks.tables import SnapshotTable
from clicktide.sources.tables import read_dated_views, read_views
from clicktide.storage import materialize, new_path
from clicktide.streaming.ordered import Continuation
from clicktide.streaming.replay import replay, replay_events, replay_ordered
from clicktide.streaming.updates import start_leaderboard
from clicktide.streaming.windows import (
    aggregate_windows,
    start_ranking,
    start_window_top,
)

_LEADER_COLUMN_NAMES = {
    "item_count": "user_views",
    "leader": "leader_id",
    "leader_count": "leader_views",
}


def sliding_top_urls(
    spark: SparkSession,
    data_dir: str,
    *,
    size_ms: int = 10 * SECOND,
    slide_ms: int = 5 * SECOND,
    places: int = 2,
) -> DataFrame:
    """Find the most viewed URLs in each sliding window."""
    return window_top(
        read_views(spark, data_dir, require=["url"]),
        sliding(size_ms, slide_ms),
        "url",
        places,
    )


def top_urls_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    size_ms: int = 10 * SECOND,
    slide_ms: int = 5 * SECOND,
    places: int = 2,
    output: str | None = None,
) -> DataFrame:
    """Backfill the table of top URLs per sliding window. A rerun replaces the table atomically."""
    ranking = sliding_top_urls(
        spark, data_dir, size_ms=size_ms, slide_ms=slide_ms, places=places
    )
    return SnapshotTable(spark, output or new_path(spark, "top-urls")).replace(ranking)


def stream_window_top_urls(
    spark: SparkSession,
    data_dir: str,
    *,
    size_ms: int = 10 * SECOND,
    slide_ms: int = 5 * SECOND,
    places: int = 2,
    disorder_ms: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Stream the most viewed URLs in each sliding window, emitting results when the window closes."""
    windows = sliding(size_ms, slide_ms)
    with replay_events(
        read_views(spark, data_dir).drop("user_id"),
        disorder_ms=disorder_ms,
        output=output,
    ) as feed:
        return feed.run(
            partial(start_window_top, feed.stream, feed.clock, windows, "url", places)
        ).read()


def sliding_top_users(
    spark: SparkSession,
    data_dir: str,
    *,
    size_ms: int = 10 * SECOND,
    slide_ms: int = 5 * SECOND,
    places: int = 2,
) -> DataFrame:
    """Find the most active users in each sliding window, excluding anonymous views."""
    return window_top(
        read_views(spark, data_dir, require=["user_id"]),
        sliding(size_ms, slide_ms),
        "user_id",
        places,
    )


def window_top_users(
    spark: SparkSession, data_dir: str, *, size_ms: int = 10 * SECOND, places: int = 2
) -> DataFrame:
    """Find the top users by URL view count in each tumbling window. Anonymous views count as one user."""
    return convert_bounds_to_timestamps(
        window_top(
            read_dated_views(spark, data_dir),
            tumbling(size_ms),
            "user_id",
            places,
            counted="url",
        )
    )


def stream_window_top_users(
    spark: SparkSession,
    data_dir: str,
    *,
    size_ms: int = 10 * SECOND,
    places: int = 2,
    disorder_ms: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Stream the top users by URL view count in each tumbling window, emitting results when the window closes."""
    with replay_events(
        read_dated_views(spark, data_dir), disorder_ms=disorder_ms, output=output
    ) as feed:
        counts = aggregate_windows(
            feed.stream,
            feed.clock,
            tumbling(size_ms),
            ["user_id"],
            views=F.count("url"),
        )
        return convert_bounds_to_timestamps(
            feed.run(partial(start_ranking, counts, "user_id", places)).read()
        )


def window_top_two_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    size_ms: int = 10 * SECOND,
    aggregate: TableAggregate = top_n_aggregate(2, "views"),
) -> DataFrame:
    """Apply a table aggregate to each window's per-user view counts. The default returns the two largest."""
    counts = count_views_per_window(
        read_dated_views(spark, data_dir), tumbling(size_ms), ["user_id"], counted="url"
    )
    return convert_bounds_to_timestamps(
        aggregate_to_rows(counts, [END], "views", aggregate)
    )


def stream_top_users(
    spark: SparkSession, data_dir: str, *, places: int = 2, output: str | None = None
) -> DataFrame:
    """Maintain a streaming leaderboard of the top users by all-time URL view count."""
    with replay(
        read_views(spark, data_dir).drop("ts_ms"), order="seq", output=output
    ) as feed:
        return feed.run(
            partial(start_leaderboard, feed.stream, "user_id", "url", places)
        ).read_latest()


def most_active_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each view, return the user's running view count and the most active user so far."""
    views = read_views(spark, data_dir, require=["user_id"]).select("seq", "user_id")
    leaders = with_running_leader(
        views, "user_id", "seq", store=partial(materialize, label="user-counts")
    )
    return leaders.withColumnsRenamed(_LEADER_COLUMN_NAMES)


def stream_most_active_user(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """For each view in a stream, emit the user's running view count and the most active user so far."""

    def compute_leaders(views: DataFrame, ordered: Continuation) -> DataFrame:
        return with_running_leader(
            views, "user_id", "seq", ordered, ordered.cache
        ).withColumnsRenamed(_LEADER_COLUMN_NAMES)

    views = read_views(spark, data_dir, require=["user_id"]).select("seq", "user_id")
    return replay_ordered(views, "seq", compute_leaders, output)


def top_users_changelog(
    spark: SparkSession, data_dir: str, *, places: int = 2
) -> DataFrame:
    """Return the changelog of the all-time top-N user ranking, evaluated after each view."""
    return top_changelog(
        read_views(spark, data_dir, require=["user_id", "url"]),
        "user_id",
        "seq",
        places,
    )


def stream_top_users_changelog(
    spark: SparkSession, data_dir: str, *, places: int = 2, output: str | None = None
) -> DataFrame:
    """Stream the changelog of the all-time top-N user ranking, evaluated after each view."""

    def build_changelog(views: DataFrame, ordered: Continuation) -> DataFrame:
        return top_changelog(views, "user_id", "seq", places, ordered, ordered.cache)

    views = read_views(spark, data_dir, require=["user_id", "url"]).select(
        "seq", "user_id"
    )
    return replay_ordered(views, "seq", build_changelog, output)


def url_rank(
    spark: SparkSession,
    data_dir: str,
    *,
    max_pause_ms: int = 2 * MINUTE,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Score URLs by running PageRank on the graph of users' page-to-page transitions."""
    views = read_views(spark, data_dir, require=["user_id", "url", "ts_ms"])
    lagged = with_ordered(
        views,
        ["user_id"],
        ["ts_ms", "seq"],
        last_url=previous("url"),
        last_ms=previous("ts_ms"),
    )
    is_transition = (F.col("last_url") != F.col("url")) & (
        F.try_subtract("ts_ms", "last_ms") <= max_pause_ms
    )
    edges = lagged.select(
        "url", F.when(is_transition, F.col("last_url")).alias("from_url")
    )
    return page_rank(edges, "url", "from_url", iterations, damping)
