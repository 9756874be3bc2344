"""Approximate traffic metrics that use sketches to avoid shuffling every user or URL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.time import HOUR, MINUTE, floor_to
from clicktide.operators.sketches import (
    frequent_items,
    merge_visitors,
    percentiles,
    summarize_visitors,
)
from clicktide.operators.windows import BOUNDS, sliding
from clicktide.sinks.tables import SnapshotTable
from clicktide.sources.tables import read_table, read_views
from clicktide.storage import new_path


def approx_sliding_uv(
    spark: SparkSession,
    data_dir: str,
    *,
    size_ms: int = HOUR,
    slide_ms: int = 5 * MINUTE,
) -> DataFrame:
    """Estimate unique visitors per sliding window. Each view updates a single pane sketch, not one per window."""
    windows = sliding(size_ms, slide_ms)
    panes = summarize_visitors(
        read_views(spark, data_dir, require=["ts_ms"]),
        [windows.pane("ts_ms").alias("pane_ms")],
    )
    return merge_visitors(windows.assign(panes, "pane_ms"), BOUNDS).drop("summaries")


def approx_url_visitors_rollup(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write a visitor sketch per URL and hour, then merge the stored sketches to estimate unique visitors per URL."""
    views = read_views(spark, data_dir, require=["user_id", "url", "ts_ms"])
    hourly_sketches = summarize_visitors(
        views, ["url", floor_to(F.col("ts_ms"), HOUR).alias("hour_start_ms")]
    )
    stored_sketches = SnapshotTable(
        spark, output or new_path(spark, "url-visitors")
    ).replace(hourly_sketches)
    return merge_visitors(stored_sketches, ["url"]).withColumnRenamed(
        "summaries", "active_hours"
    )


def approx_frequent_urls(
    spark: SparkSession, data_dir: str, *, share: float = 0.01, tolerance: float = 0.005
) -> DataFrame:
    """Find heavy-hitter URLs with at least ``share`` of each hour's views, without counting the long tail."""
    views = read_views(spark, data_dir, require=["url", "ts_ms"]).withColumn(
        "hour_start_ms", floor_to(F.col("ts_ms"), HOUR)
    )
    frequent_urls = frequent_items(views, "hour_start_ms", "url", share, tolerance)
    return frequent_urls.select(
        "hour_start_ms",
        "url",
        F.col("group_rows").alias("hour_views"),
        F.col("estimate").alias("views_estimate"),
    )


def approx_delay_quantiles(
    spark: SparkSession, data_dir: str, *, percents: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate hourly percentiles of view arrival delay, for tuning the watermark delay and allowed lateness."""
    delays = read_table(spark, data_dir, "page_views", require=["ts_ms"]).select(
        floor_to(F.col("arrival_ms"), HOUR).alias("hour_start_ms"),
        (F.col("arrival_ms") - F.col("ts_ms")).alias("delay_ms"),
    )
    estimates = percentiles(delays, "hour_start_ms", "delay_ms", percents)
    return estimates.select(
        "hour_start_ms", "pct", F.col("group_rows").alias("views"), "delay_ms"
    )
