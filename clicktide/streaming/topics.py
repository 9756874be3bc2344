"""Consumers for a partitioned topic with at-least-once delivery.

Within a partition, records first arrive in offset order. Tracking one offset per partition is therefore enough to
detect every redelivery, however late it arrives.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clicktide.functions.numeric import integer_divide, to_wide_integer
from clicktide.functions.text import decode_utf8, render_event
from clicktide.operators.skew import broadcast_if_small
from clicktide.sinks.keyvalue import KeyValueStore
from clicktide.sources.lines import parse_clicks
from clicktide.streaming.keyed import KeyedState, start_keyed_steps
from clicktide.streaming.queries import QUARANTINE, MicroBatch, start_steps

RECORD_ID_COLUMNS = ("partition_id", "record_offset")
USER_TOTALS_SCHEMA = (
    "user_id string, views bigint, max_ts_ms bigint, max_url string, avg_ts_ms bigint"
)


def get_group_offsets(
    commits: DataFrame, group_id: str, records: DataFrame
) -> DataFrame:
    """Return ``next_offset`` per partition: the group's latest commit, defaulting to the end offset of ``records``."""
    end_offsets = records.groupBy("partition_id").agg(
        (F.max("record_offset") + 1).alias("end_offset")
    )
    committed_offsets = (
        commits.filter(F.col("group_id") == group_id)
        .groupBy("partition_id")
        .agg(F.max_by("next_offset", "commit_id").alias("next_offset"))
    )
    return committed_offsets.join(end_offsets, "partition_id", "full").select(
        "partition_id", F.coalesce("next_offset", "end_offset").alias("next_offset")
    )


def consume_new_records(batch: MicroBatch, start: DataFrame | None = None) -> DataFrame:
    """Return the batch's unread records, deduplicated, and save the updated offsets.

    ``start`` holds the starting offsets for the job's first batch. Partitions without an offset are read in full.
    """
    offsets = batch.kept("positions")
    if offsets is None and start is not None:
        offsets = batch.cache(start)
    records = batch.rows
    next_offsets = records.select(
        "partition_id", (F.col("record_offset") + 1).alias("next_offset")
    )
    if offsets is not None:
        is_unread = F.col("next_offset").isNull() | (
            F.col("record_offset") >= F.col("next_offset")
        )
        records = (
            records.join(broadcast_if_small(offsets), "partition_id", "left")
            .filter(is_unread)
            .drop("next_offset")
        )
        next_offsets = next_offsets.unionByName(offsets)
    batch.keep(
        "positions",
        next_offsets.groupBy("partition_id").agg(
            F.max("next_offset").alias("next_offset")
        ),
    )
    return records.distinct()


def start_consumer(records: DataFrame, start: DataFrame, folder: str) -> StreamingQuery:
    """Emit each record once, beginning at the offsets in ``start``, with its payload decoded as ``message``."""

    def process_batch(batch: MicroBatch) -> None:
        message = decode_utf8(F.col("payload")).alias("message")
        batch.emit(
            consume_new_records(batch, start).select(
                *RECORD_ID_COLUMNS, message, "sent_at"
            )
        )

    return start_steps(records, process_batch, folder)


def start_click_relay(
    records: DataFrame, folder: str, publish: Callable[[DataFrame], None] | None = None
) -> StreamingQuery:
    """Render each click line of a topic as an event ``message``, and quarantine invalid records with their payload.

    Messages are written to the job's ``results`` exactly once and passed to ``publish`` at least once.
    """

    def process_batch(batch: MicroBatch) -> None:
        clicks = parse_clicks(
            consume_new_records(batch).withColumn("line", decode_utf8(F.col("payload")))
        )
        message = render_event(F.col("user_id"), F.col("url"), F.col("ts_ms"))
        error = F.when(F.col("payload").isNull(), "no_payload").otherwise(
            F.coalesce("problem", F.lit("bad_year"))
        )
        validated = batch.cache(
            clicks.select(
                *RECORD_ID_COLUMNS,
                "payload",
                message.alias("message"),
                error.alias("problem"),
            )
        )
        batch.emit(
            validated.filter(F.col("message").isNull()).drop("message"), QUARANTINE
        )
        messages = validated.filter(F.col("message").isNotNull()).select(
            *RECORD_ID_COLUMNS, "message"
        )
        batch.emit(messages)
        if publish:
            publish(messages)

    return start_steps(records, process_batch, folder)


def start_user_totals(
    records: DataFrame, store: KeyValueStore, folder: str
) -> StreamingQuery:
    """Upsert per-user totals of the topic's click lines into ``store``, and quarantine invalid records.

    The sums are held in Spark state, and the store only receives their current values. Writes are therefore
    idempotent: a micro-batch replayed after a failure rewrites the same entries without double counting.
    """
    is_valid = F.col("problem").isNull()
    parsed = parse_clicks(
        records.select(
            *RECORD_ID_COLUMNS, "payload", decode_utf8(F.col("payload")).alias("line")
        )
    )
    masked_columns = {
        "user_id": F.when(is_valid, F.col("user_id")),
        "payload": F.when(~is_valid, F.col("payload")),
    }
    latest_first = F.struct(
        F.bitwise_not("ts_ms").alias("age"), *RECORD_ID_COLUMNS, "ts_ms", "url"
    )

    def merge_totals(partials: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("views", "time_sum"))
        return partials.groupBy("user_id").agg(*sums, F.min("latest").alias("latest"))

    def process_batch(batch: MicroBatch, state: KeyedState) -> None:
        new_records = batch.cache(consume_new_records(batch))
        batch.emit(
            new_records.filter(~is_valid).select(
                *RECORD_ID_COLUMNS, "payload", "problem"
            ),
            QUARANTINE,
        )
        increments = new_records.filter(is_valid).select(
            "user_id", F.lit(1), to_wide_integer(F.col("ts_ms")), latest_first
        )
        increments = increments.toDF("user_id", "views", "time_sum", "latest")
        totals = batch.cache(
            merge_totals(
                increments.unionByName(
                    state.of(increments, merge_totals(increments).schema)
                )
            )
        )
        state.update(totals)
        avg_ts_ms = integer_divide(F.col("time_sum"), F.col("views"))
        entries = totals.select(
            "user_id", "views", "latest.ts_ms", "latest.url", avg_ts_ms
        )
        store.upsert(entries.toDF(*StructType.fromDDL(USER_TOTALS_SCHEMA).names))

    return start_keyed_steps(
        parsed.withColumns(masked_columns).drop("line"),
        ["user_id"],
        process_batch,
        folder,
    )
