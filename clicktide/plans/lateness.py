"""Jobs that audit watermarks, capture late data and correct the affected window counts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.time import MINUTE, SECOND, next_multiple
from clicktide.operators import lateness
from clicktide.operators.lateness import TOO_LATE, LatenessPolicy
from clicktide.operators.transforms import first_matching_route, union_with_label
from clicktide.operators.windows import BOUNDS, END, tumbling, count_views_per_window
from clicktide.sinks.keyvalue import KeyValueTable
from clicktide.sinks.tables import PartLog, SnapshotTable
from clicktide.sources.lines import CLICK_FIELDS, ingest, parse_clicks, read_lines
from clicktide.sources.tables import create_file_stream_reader, read_table, read_views
from clicktide.storage import materialize, new_path, scratch_folder
from clicktide.streaming.feeds import IDLE, follow
from clicktide.streaming.lateness import start_corrected_counts, start_count_export
from clicktide.streaming.replay import replay

URL_COUNT_POLICY = LatenessPolicy(
    size_ms=10 * SECOND, delay_ms=2 * SECOND, allowed_ms=MINUTE
)


def watermark_audit(
    spark: SparkSession, data_dir: str, *, delay_ms: int = 0
) -> DataFrame:
    """Return the watermark at each view's arrival and how far the view lagged behind it."""
    watermarked = lateness.with_watermark(
        read_views(spark, data_dir).select("seq", "ts_ms"), "seq", delay_ms
    )
    watermark_ms = F.col("watermark_ms")
    event_time_ms = F.col("ts_ms")
    lag_ms = F.when(
        watermark_ms > event_time_ms, F.try_subtract(watermark_ms, event_time_ms)
    ).otherwise(0)
    return watermarked.withColumn("behind_ms", lag_ms)


def watermark_delay_report(
    spark: SparkSession,
    data_dir: str,
    *,
    delays_ms: Sequence[int] = (0, SECOND, 2 * SECOND, 5 * SECOND),
    size_ms: int = 10 * SECOND,
    allowed_ms: int = MINUTE,
) -> DataFrame:
    """Count on-time, late and too-late views for each candidate watermark delay."""
    return lateness.compare_delays(
        read_views(spark, data_dir), "seq", delays_ms, size_ms, allowed_ms
    )


def closed_window_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    size_ms: int = 5 * SECOND,
    delay_ms: int = 2 * SECOND,
) -> DataFrame:
    """Reproduce the per-user window counts emitted so far by a streaming job that drops late views."""
    return lateness.emitted_counts(
        read_views(spark, data_dir), "user_id", "seq", LatenessPolicy(size_ms, delay_ms)
    )


def state_window_count(
    spark: SparkSession, data_dir: str, *, size_ms: int = 10 * SECOND
) -> DataFrame:
    """Count views per URL and window, purging state on each firing so that late views emit further partial counts."""
    return lateness.partial_reports(
        read_views(spark, data_dir, require=["url"]), "url", "seq", size_ms
    )


def late_side_output(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: LatenessPolicy = URL_COUNT_POLICY,
    output: str | None = None,
) -> DataFrame:
    """Return the clicks that arrived after their window's allowed lateness had expired."""
    lines = read_table(spark, data_dir, "click_lines")
    clicks = ingest(parse_clicks(lines), output or new_path(spark, "clicks")).clicks
    too_late = lateness.with_timeliness(clicks, "line_no", policy).filter(
        F.col("timeliness") == TOO_LATE
    )
    return too_late.select(
        "line_no",
        *CLICK_FIELDS,
        next_multiple(F.col("ts_ms"), policy.size_ms).alias(END),
        "watermark_ms",
    )


def union_feeds_watermark(
    spark: SparkSession,
    data_dir: str,
    *,
    delay_ms: int = 2 * SECOND,
    output: str | None = None,
) -> DataFrame:
    """Union the web and non-web click feeds and add their combined watermark, the minimum of the two."""
    lines = read_table(spark, data_dir, "click_lines")
    is_web = F.col("feed") == "web"
    return merge_feeds(
        {"web": lines.filter(is_web), "other": lines.filter(~is_web)},
        delay_ms,
        output or new_path(spark, "feeds"),
    )


def merge_feeds(feeds: dict[str, DataFrame], delay_ms: int, output: str) -> DataFrame:
    """Parse feeds of ``line_no`` and ``line``, quarantine invalid lines in ``output``, and union the valid clicks."""
    clicks = ingest(parse_clicks(union_with_label("input", feeds)), output).clicks
    inputs = {
        name: clicks.filter(F.col("input") == name).drop("input") for name in feeds
    }
    return lateness.union_with_watermark(inputs, "line_no", delay_ms)


def stream_late_data_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: LatenessPolicy = URL_COUNT_POLICY,
    output: str | None = None,
) -> DataFrame:
    """Count a stream of raw click lines per URL and window, emitting a corrected count for each late line."""
    with replay(
        read_table(spark, data_dir, "click_lines"),
        order="line_no",
        output=output,
        mark_end=True,
    ) as feed:
        return feed.run(partial(start_corrected_counts, feed.stream, policy)).read()


def stream_feed_counts_export(
    spark: SparkSession,
    data_dir: str,
    *,
    size_ms: int = 10 * SECOND,
    delay_ms: int = 2 * SECOND,
    web_feed: str | None = None,
    other_feed: str | None = None,
    until: str = IDLE,
    files: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Count clicks per URL and window across two out-of-order feeds, using their combined watermark.

    Each feed streams a directory of Parquet files with ``line_no`` and ``line``; the default replays ``click_lines``.
    Counts are exported as text to ``files``. Rerunning with the same ``output`` directory resumes the open windows.
    """
    if bool(web_feed) != bool(other_feed):
        raise ValueError("name both feeds or neither")
    if web_feed:
        streams = (
            create_file_stream_reader(spark, "line_no bigint, line string").parquet(
                path
            )
            for path in (web_feed, other_feed)
        )
        source = follow(*streams, output=output, until=until, mark_end=True)
    else:
        lines = read_table(spark, data_dir, "click_lines")
        is_web = F.col("feed") == "web"
        source = replay(
            lines.filter(is_web),
            lines.filter(~is_web),
            order="line_no",
            output=output,
            mark_end=True,
        )
    with source as feed:
        export_log = PartLog(
            spark, files or (feed.folder / "files").path, prefix="batch-"
        )
        feed.run(
            partial(
                start_count_export,
                dict(zip(("web", "other"), feed.streams)),
                size_ms,
                delay_ms,
                export_log,
            )
        )
    return read_lines(
        spark,
        [export_log.part(part_number).path for part_number in export_log.numbers()],
    )


def late_correction_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: LatenessPolicy = URL_COUNT_POLICY,
    output: str | None = None,
) -> DataFrame:
    """Write a streaming job's URL counts and the views it dropped as too late, then upsert the corrected counts."""
    output = output or new_path(spark, "url-counts")
    table = KeyValueTable(spark, f"{output}/counts", ["url", *BOUNDS])
    is_too_late = F.col("timeliness") == TOO_LATE
    with scratch_folder(spark, "timeliness") as scratch:
        views = read_views(spark, data_dir, require=["url"]).drop("user_id")
        classified = materialize(
            lateness.with_timeliness(views, "seq", policy), "views", scratch
        )
        live_counts = count_views_per_window(
            classified.filter(~is_too_late), tumbling(policy.size_ms), ["url"]
        )
        table.upsert(
            live_counts.select(
                "url", *BOUNDS, F.col("views").alias("live_views"), "views"
            )
        )
        dropped_views = SnapshotTable(spark, f"{output}/too_late").replace(
            classified.filter(is_too_late)
        )
    lateness.upsert_late_rows(table, dropped_views, "url", policy.size_ms)
    repair_conditions = {
        "inserted": F.col("live_views") == 0,
        "kept": F.col("live_views") == F.col("views"),
    }
    return table.read().withColumn(
        "repair", first_matching_route(repair_conditions, "updated")
    )
