"""Spark SQL jobs: file-backed tables, streaming views, time windows and registered functions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.numeric import exact_mean, weighted_mean
from clicktide.functions.sql import register_functions
from clicktide.functions.time import SECOND
from clicktide.operators.transforms import union_with_label
from clicktide.operators.windows import cumulating
from clicktide.sinks.files import create_csv_table, export_lines, apply_to_text_files
from clicktide.sinks.keyvalue import KeyValueTable
from clicktide.sinks.tables import SnapshotTable
from clicktide.sources.lines import create_click_views, stream_lines_with_metadata
from clicktide.sources.tables import (
    read_dated_views,
    read_table,
    read_views,
    stream_views,
)
from clicktide.storage import new_path, scratch_folder
from clicktide.streaming.clock import format_duration
from clicktide.streaming.feeds import IDLE, follow
from clicktide.streaming.queries import Outputs, drain, start_appending
from clicktide.streaming.replay import replay_text
from clicktide.streaming.tables import start_window_report
from clicktide.streaming.updates import start_upserts


def _query_clicks(
    spark: SparkSession, data_dir: str, source: str | None, sql: str, **args: object
) -> DataFrame:
    """Run SQL against ``csv_clicks``, backed by the files at ``source`` or an export of ``click_lines``."""

    def run_query(path: str) -> DataFrame:
        create_click_views(spark, "csv_clicks", path)
        return spark.sql(sql, args=args)

    return apply_to_text_files(
        partial(read_table, spark, data_dir, "click_lines"), source, run_query
    )


def _query_views(
    spark: SparkSession, data_dir: str, sql: str, **args: object
) -> DataFrame:
    """Run SQL against ``{views}``: page views with valid timestamps and a derived ``event_time`` column."""
    views = read_dated_views(spark, data_dir).withColumn(
        "event_time", F.timestamp_millis("ts_ms")
    )
    return spark.sql(sql, args=args, views=views)


def csv_table_export(
    spark: SparkSession,
    data_dir: str,
    *,
    user: str = "u-crawler",
    source: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Insert one user's rows from raw CSV click files into a CSV table, and quarantine the malformed lines."""
    output = output or new_path(spark, "csv-export")
    with scratch_folder(spark, "export") as scratch:
        source = source or export_lines(
            read_table(spark, data_dir, "click_lines"), scratch.path
        )
        create_click_views(spark, "csv_clicks", source)
        SnapshotTable(spark, f"{output}/quarantine").replace(
            spark.table("csv_clicks_malformed")
        )
        spark.table("csv_clicks").filter(
            F.col("user_id") == user
        ).createOrReplaceTempView("chosen_clicks")
        create_csv_table(
            spark, "exported_clicks", "user_id string, url string", f"{output}/clicks"
        )
        spark.sql("INSERT INTO exported_clicks SELECT user_id, url FROM chosen_clicks")
    return spark.table("exported_clicks")


def csv_table_user_counts(
    spark: SparkSession, data_dir: str, *, source: str | None = None
) -> DataFrame:
    """Count each user's clicks by querying a table backed by raw CSV files."""
    sql = "SELECT user_id, count(*) AS views, count(url) AS url_views FROM csv_clicks GROUP BY user_id"
    return _query_clicks(spark, data_dir, source, sql)


def sql_tumble_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    size: str = "10 seconds",
    source: str | None = None,
) -> DataFrame:
    """Count each user's clicks per tumbling window, using the CSV table's computed ``event_time`` column."""
    sql = """SELECT user_id, window.start AS window_start, window.end AS window_end, count(*) AS views
             FROM csv_clicks GROUP BY user_id, window(event_time, :size)"""
    return _query_clicks(spark, data_dir, source, sql, size=size)


def sql_hop_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    size_ms: int = 10 * SECOND,
    slide_ms: int = 5 * SECOND,
) -> DataFrame:
    """Count each user's views per hopping (sliding) window, returning the bounds as timestamps."""
    sql = """SELECT user_id, window.start AS window_start, window.end AS window_end, count(*) AS views
             FROM {views} GROUP BY user_id, window(event_time, :size, :slide)"""
    return _query_views(
        spark,
        data_dir,
        sql,
        size=format_duration(size_ms),
        slide=format_duration(slide_ms),
    )


def sql_cumulate_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    size_ms: int = 10 * SECOND,
    step_ms: int = 5 * SECOND,
) -> DataFrame:
    """Count each user's views in cumulating windows, which share a start and grow by ``step_ms`` up to ``size_ms``."""
    windows = cumulating(size_ms, step_ms)
    sql = """SELECT user_id, timestamp_millis(start_ms) AS window_start, timestamp_millis(end_ms) AS window_end,
                    count(*) AS views
             FROM (SELECT user_id, ts_ms, ts_ms - ts_ms % :size AS start_ms FROM {views})
             LATERAL VIEW explode(sequence(ts_ms - ts_ms % :step + :step, start_ms + :size, :step)) AS end_ms
             GROUP BY user_id, start_ms, end_ms"""
    return _query_views(
        spark, data_dir, sql, size=windows.size_ms, step=windows.step_ms
    )


def stream_sql_window_report(
    spark: SparkSession,
    data_dir: str,
    *,
    size_ms: int = 10 * SECOND,
    step_ms: int = 5 * SECOND,
    delay_ms: int = SECOND,
    places: int = 2,
    source: str | None = None,
    until: str = IDLE,
    output: str | None = None,
) -> DataFrame:
    """Count each user's clicks in tumbling, hopping and cumulating windows, using SQL over a watermarked CSV stream.

    Streams the files at ``source`` if given, otherwise replays ``click_lines``. File names must sort in arrival order.
    """
    if source:
        line_feed = follow(
            stream_lines_with_metadata(spark, source),
            output=output,
            until=until,
            mark_end=True,
        )
    else:
        line_feed = replay_text(read_table(spark, data_dir, "click_lines"), output)
    with line_feed as feed:
        return feed.run(
            partial(
                start_window_report, feed.stream, size_ms, step_ms, delay_ms, places
            )
        ).read()


def sql_string_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 32-bit hash of each view's user ID using the scalar function ``string_hash``."""
    register_functions(spark)
    return spark.sql(
        "SELECT seq, user_id, string_hash(user_id) AS user_hash FROM {views}",
        views=read_views(spark, data_dir),
    )


def sql_split_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each URL on ``?`` using the table function ``split_url``."""
    register_functions(spark)
    return spark.sql(
        "SELECT seq, piece_no, user_id, url, piece, piece_length FROM {views} JOIN LATERAL split_url(url)",
        views=read_views(spark, data_dir),
    )


def _aggregate_mean_times(views: DataFrame) -> DataFrame:
    time_ms = F.col("ts_ms")
    return views.groupBy("user_id").agg(
        exact_mean(time_ms).alias("avg_ts_ms"),
        weighted_mean(time_ms, F.length("url")).alias("weighted_ts_ms"),
    )


def sql_weighted_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's unweighted and URL-length-weighted mean event time, and register ``weighted_avg`` for SQL."""
    register_functions(spark)
    return _aggregate_mean_times(read_views(spark, data_dir))


def stream_weighted_average(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert each user's unweighted and weighted mean event time as new page view files arrive."""
    with follow(stream_views(spark, data_dir), output=output) as feed:
        means = _aggregate_mean_times(feed.stream)
        table = KeyValueTable(spark, (feed.folder / "means").path, ["user_id"])
        feed.run(partial(start_upserts, means, table))
    return table.content(spark, means.schema.toDDL())


def stream_sql_views(
    spark: SparkSession,
    data_dir: str,
    *,
    user: str = "u-probe",
    output: str | None = None,
) -> DataFrame:
    """Register the stream as a temp view, query it with SQL and the DataFrame API, and write both result streams."""
    output = output or new_path(spark, "view-queries")
    stream_views(spark, data_dir).createOrReplaceTempView("live_views")
    results = {
        "all": spark.sql("SELECT seq, user_id, url, ts_ms FROM live_views"),
        "chosen": spark.table("live_views")
        .filter(F.col("user_id") == user)
        .select("seq", "user_id", "url"),
    }
    drain(
        *(
            start_appending(result, f"{output}/{name}")
            for name, result in results.items()
        )
    )
    return union_with_label(
        "result_name",
        {name: Outputs(spark, f"{output}/{name}").read() for name in results},
    )
