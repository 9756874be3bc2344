"""Schemas and readers for the shop's Parquet tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from clicktide.functions.time import SECOND, floor_to, in_calendar_range

SCHEMAS = {
    "page_views": "seq bigint, user_id string, url string, ts_ms bigint, arrival_ms bigint",
    "click_lines": "line_no bigint, feed string, line string",
    "topic_records": "record_offset bigint, partition_id bigint, payload binary, sent_at timestamp",
    "group_offsets": "commit_id bigint, group_id string, partition_id bigint, next_offset bigint",
    "saved_last_urls": "user_id string, url string",
    "text_lines": "line_no bigint, line string",
    "login_events": "seq bigint, user_id string, ip string, event_type string, ts_ms bigint",
    "order_events": "seq bigint, user_id string, order_id string, event_type string, ts_ms bigint",
    "app_payments": "seq bigint, order_id string, channel string, ts_ms bigint",
    "provider_payments": "notice_id bigint, order_id string, channel string, pay_status string, ts_ms bigint",
    "user_actions": "seq bigint, user_id string, action_name string, arrival_ms bigint",
    "action_rules": "rule_id bigint, action1 string, action2 string, valid_from_ms bigint",
}

_TRIGGER_BYTES_PER_CORE = 256 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    for column in columns:
        df = df.where(F.col(column).isNotNull())
    return df


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, require: Sequence[str] = ()
) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet``, dropping rows with a null in any ``require`` column."""
    return filter_not_null(
        spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name)), *require
    )


def create_file_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Create a stream reader that processes a backlog of files in size-limited micro-batches."""
    max_bytes_per_trigger = (
        _TRIGGER_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_bytes_per_trigger
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's files as a stream, with no ordering guarantee."""
    # The file stream source only accepts a single file if its path is a glob pattern.
    return create_file_stream_reader(spark, SCHEMAS[name]).parquet(
        table_path(data_dir, f"{{{name}}}")
    )


def read_views(
    spark: SparkSession, data_dir: str, *, require: Sequence[str] = ()
) -> DataFrame:
    """Read page views as reported by clients, without the collector's arrival time."""
    return read_table(spark, data_dir, "page_views", require=require).drop("arrival_ms")


def read_dated_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read page views from the years 1970 to 9999, with ``ts_ms`` truncated to whole seconds."""
    views_df = read_views(spark, data_dir).where(in_calendar_range(F.col("ts_ms")))
    return views_df.withColumn("ts_ms", floor_to(F.col("ts_ms"), SECOND))


def stream_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "page_views").drop("arrival_ms")


def from_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows. It has size statistics, and scanning it starts no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
