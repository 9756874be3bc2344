"""Ingestion jobs that parse raw click lines, consume topic records and deduplicate views."""

from __future__ import annotations

from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.time import HOUR, last_multiple
from clicktide.operators.ranking import top_per_group
from clicktide.operators.transforms import union_with_label
from clicktide.operators.windows import with_views_per_visitor
from clicktide.sinks.files import export_lines
from clicktide.sinks.keyvalue import KeyValueStore, open_store
from clicktide.sinks.tables import SnapshotTable
from clicktide.sources.kafka import KafkaTopic
from clicktide.sources.lines import CLICK_FIELDS, ingest, parse_clicks, read_lines
from clicktide.sources.tables import filter_not_null, read_table, read_views
from clicktide.sources.topics import Topic, open_topic
from clicktide.storage import new_path, scratch_folder
from clicktide.streaming.feeds import IDLE, Feed, follow
from clicktide.streaming.queries import QUARANTINE
from clicktide.streaming.replay import replay
from clicktide.streaming.topics import (
    RECORD_ID_COLUMNS,
    USER_TOTALS_SCHEMA,
    get_group_offsets,
    start_click_relay,
    start_consumer,
    start_user_totals,
)
from clicktide.streaming.updates import deduplicate_keep_first, start_updates


def parse_click_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Parse click lines into typed and quarantine tables and return their union; ``strict`` fails on invalid lines."""
    lines = read_table(spark, data_dir, "click_lines").select("line_no", "line")
    ingested = ingest(
        parse_clicks(lines), output or new_path(spark, "clicks"), strict=strict
    )
    return ingested.clicks.unionByName(
        ingested.quarantine.drop("line"), allowMissingColumns=True
    )


def hourly_traffic_report(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Ingest raw click files and write an hourly report of views, unique visitors and the top URL."""
    output = output or new_path(spark, "hourly-traffic")
    with scratch_folder(spark, "export") as scratch:
        source = source or export_lines(
            read_table(spark, data_dir, "click_lines"), scratch.path
        )
        clicks = ingest(
            parse_clicks(read_lines(spark, source)), f"{output}/lines"
        ).clicks
    clicks = clicks.withColumn("hour_start_ms", last_multiple(F.col("ts_ms"), HOUR))
    totals = clicks.groupBy("hour_start_ms").agg(
        F.count("*").alias("views"), F.count_distinct("user_id").alias("visitors")
    )
    url_counts = clicks.groupBy("hour_start_ms", F.col("url").alias("top_url")).agg(
        F.count("*").alias("top_url_views")
    )
    top_urls = top_per_group(
        url_counts, ["hour_start_ms"], "top_url", 1, "top_url_views"
    ).drop("place")
    top_urls = top_urls.withColumnRenamed("hour_start_ms", "hour")
    report = with_views_per_visitor(totals).join(
        top_urls, F.col("hour_start_ms").eqNullSafe(F.col("hour"))
    )
    return SnapshotTable(spark, f"{output}/report").replace(report.drop("hour"))


def _open_topic_feed(
    spark: SparkSession,
    data_dir: str,
    topic: str | Topic | None,
    until: str,
    output: str | None,
    restart: bool = True,
) -> AbstractContextManager[Feed]:
    """Stream from ``topic`` if given, else replay ``topic_records``. Jobs track their offsets, so reruns are safe."""
    if topic:
        return follow(
            open_topic(topic).stream(spark, "earliest"), output=output, until=until
        )
    records = read_table(spark, data_dir, "topic_records")
    return replay(
        records, order="record_offset", output=output, restart=restart, repeatable=True
    )


def stream_topic_consume(
    spark: SparkSession,
    data_dir: str,
    *,
    group: str = "consumer-group",
    topic: str | Topic | None = None,
    until: str = IDLE,
    output: str | None = None,
) -> DataFrame:
    """Consume topic records as text, resuming from the consumer group's offsets or the progress saved in ``output``."""
    records = (
        open_topic(topic).read(spark)
        if topic
        else read_table(spark, data_dir, "topic_records")
    )
    start_offsets = get_group_offsets(
        read_table(spark, data_dir, "group_offsets"), group, records
    )
    with _open_topic_feed(spark, data_dir, topic, until, output, restart=False) as feed:
        return feed.run(partial(start_consumer, feed.stream, start_offsets)).read()


def stream_topic_etl(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str | Topic | None = None,
    publish_to: str | KafkaTopic | None = None,
    until: str = IDLE,
    output: str | None = None,
) -> DataFrame:
    """Republish the topic's click lines as formatted events across restarts, and return each record's outcome."""
    target = KafkaTopic.at(publish_to) if isinstance(publish_to, str) else publish_to
    with _open_topic_feed(spark, data_dir, topic, until, output) as feed:
        outputs = feed.run(
            partial(start_click_relay, feed.stream, publish=target and target.publish)
        )
    outcomes = {"published": outputs.read(), "rejected": outputs.read(QUARANTINE)}
    return union_with_label("outcome", outcomes).select(
        *RECORD_ID_COLUMNS, "outcome", "message"
    )


def stream_topic_user_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str | Topic | None = None,
    store: str | KeyValueStore | None = None,
    until: str = IDLE,
    output: str | None = None,
) -> DataFrame:
    """Maintain per-user totals from a click topic in a key-value store, with exactly-once semantics."""
    with _open_topic_feed(spark, data_dir, topic, until, output) as feed:
        totals_store = open_store(
            spark, store or (feed.folder / "store").path, "user_id"
        )
        feed.run(partial(start_user_totals, feed.stream, totals_store))
    return totals_store.content(spark, USER_TOTALS_SCHEMA)


def stream_drop_resent_views(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Deduplicate views, keeping the first arrival. Views with a null timestamp are ambiguous, so all are kept."""
    with replay(read_views(spark, data_dir), order="seq", output=output) as feed:
        null_ts_views = feed.stream.filter(F.col("ts_ms").isNull())
        deduplicated = deduplicate_keep_first(
            filter_not_null(feed.stream, "ts_ms"), CLICK_FIELDS, "seq"
        ).unionByName(null_ts_views)
        return feed.run(partial(start_updates, deduplicated)).read()
