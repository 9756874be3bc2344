"""Row-level transformations and sharding of page views."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.text import render_event, to_string_or_null_literal
from clicktide.operators import layout
from clicktide.operators.custom import map_with_lifecycle
from clicktide.operators.transforms import explode_with_position, flatten
from clicktide.sources.lines import CLICK_FIELDS
from clicktide.sources.tables import read_views


def project_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the sequence number and user ID of each view."""
    return read_views(spark, data_dir).select("seq", "user_id")


def filter_user_views(
    spark: SparkSession, data_dir: str, *, user: str = "u-kiosk"
) -> DataFrame:
    """Return all views for the given user."""
    return read_views(spark, data_dir).filter(F.col("user_id") == user)


def flatten_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each view into three string rows: user ID, URL and timestamp."""
    return flatten(read_views(spark, data_dir), CLICK_FIELDS, keep=["seq"])


def conditional_flatten(
    spark: SparkSession,
    data_dir: str,
    *,
    url_user: str = "u-kiosk",
    all_fields_user: str = "u-crawler",
) -> DataFrame:
    """Unpivot views into string rows: only the URL for ``url_user``, all three fields for ``all_fields_user``."""
    views = read_views(spark, data_dir).filter(
        F.col("user_id").isin(url_user, all_fields_user)
    )
    is_url = F.col("field_no") == CLICK_FIELDS.index("url") + 1
    return (
        flatten(views, CLICK_FIELDS, keep=["seq", "user_id"])
        .filter(is_url | (F.col("user_id") != url_user))
        .drop("user_id")
    )


def process_fan_out(
    spark: SparkSession,
    data_dir: str,
    *,
    announced_user: str = "u-kiosk",
    echoed_user: str = "u-crawler",
) -> DataFrame:
    """Format each view as a message, prepending extra messages for ``announced_user`` and ``echoed_user``."""
    user, url = F.col("user_id"), F.col("url")
    extra_messages = (
        F.when(
            user == announced_user,
            F.array(F.concat(user, F.lit("clicks"), to_string_or_null_literal(url))),
        )
        .when(user == echoed_user, F.array(user, user))
        .otherwise(F.array())
    )
    messages = F.concat(
        extra_messages, F.array(render_event(user, url, F.col("ts_ms")))
    )
    exploded = explode_with_position(
        read_views(spark, data_dir), messages, "message_no", "message"
    )
    return exploded.select("seq", "message_no", "message")


def url_length_with_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute URL lengths using a Python map function with per-task setup and teardown."""

    def setup_task(index: int) -> dict:
        return {"task_no": pa.scalar(index, pa.int32())}

    def compute_lengths(batch: pa.RecordBatch, task_state: dict) -> pa.RecordBatch:
        task_no = pa.repeat(task_state["task_no"], batch.num_rows)
        return pa.record_batch(
            {
                "seq": batch["seq"],
                "url_length": pc.utf8_length(batch["url"]),
                "task_no": task_no,
            }
        )

    views = read_views(spark, data_dir).select("seq", "url")
    return map_with_lifecycle(
        views,
        "seq bigint, url_length int, task_no int",
        compute_lengths,
        setup_task,
        teardown=dict.clear,
    )


def shard_by_key(
    spark: SparkSession, data_dir: str, *, shards: int = 4, rule: str = "pmod(seq, 2)"
) -> DataFrame:
    """Assign each view to the shard computed by the SQL expression ``rule``."""
    return layout.shard_by(read_views(spark, data_dir), shards, F.expr(rule))


def shard_randomly(
    spark: SparkSession, data_dir: str, *, shards: int = 4, seed: int = 0
) -> DataFrame:
    """Assign views to shards at random to avoid skew from high-volume users."""
    return layout.shard_at_random(read_views(spark, data_dir), shards, "seq", seed)


def shard_evenly(spark: SparkSession, data_dir: str, *, shards: int = 4) -> DataFrame:
    """Distribute views round-robin into evenly sized shards, regardless of input file skew."""
    return layout.shard_round_robin(read_views(spark, data_dir), shards, "seq")
