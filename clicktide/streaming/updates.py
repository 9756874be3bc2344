"""Non-windowed streaming aggregations that are updated for as long as the query runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktide.operators.ranking import top_overall
from clicktide.sinks.keyvalue import KeyValueStore
from clicktide.sources.tables import filter_not_null, from_rows
from clicktide.streaming.queries import MicroBatch, start_steps


def start_totals(
    stream: DataFrame, key: str, name: str, store: KeyValueStore, folder: str
) -> StreamingQuery:
    """Count rows per key as column ``name``, and upsert the totals changed by each micro-batch."""
    return start_upserts(
        stream.groupBy(key).agg(F.count("*").alias(name)), store, folder
    )


def start_upserts(
    aggregated: DataFrame, store: KeyValueStore, folder: str
) -> StreamingQuery:
    """Upsert the rows of a streaming aggregation that each micro-batch has changed."""
    return start_steps(
        aggregated, lambda batch: store.upsert(batch.rows), folder, mode="update"
    )


def start_latest_value_upserts(
    stream: DataFrame,
    key: str,
    value_col: str,
    order_col: str,
    store: KeyValueStore,
    folder: str,
) -> StreamingQuery:
    """Upsert each key's latest non-null value, once per key and batch. Rows must arrive sorted by ``order_col``."""

    def process_batch(batch: MicroBatch) -> None:
        store.upsert(
            filter_not_null(batch.rows, key, value_col)
            .groupBy(key)
            .agg(F.max_by(value_col, order_col).alias(value_col))
        )

    return start_steps(stream, process_batch, folder)


def start_leaderboard(
    stream: DataFrame, item: str, counted: str, places: int, folder: str
) -> StreamingQuery:
    """After every micro-batch, emit the top items by number of rows in which ``counted`` is not null.

    Counts never decrease, so only the previous leaders and the items updated in this batch need to be ranked.
    """

    def process_batch(batch: MicroBatch) -> None:
        candidates = batch.with_kept("leaders", top_overall(batch.rows, item, places))
        ranking = top_overall(
            candidates.groupBy(item).agg(F.max("views").alias("views")), item, places
        )
        # Evaluating the batch updates Spark's state, so collect this small result to evaluate it only once.
        leaders = from_rows(ranking.sparkSession, ranking.collect(), ranking.schema)
        batch.emit(leaders)
        batch.keep("leaders", leaders)

    return start_steps(
        stream.groupBy(item).agg(F.count(counted).alias("views")),
        process_batch,
        folder,
        mode="update",
    )


def start_updates(result: DataFrame, folder: str) -> StreamingQuery:
    """Append each micro-batch's new or updated aggregate rows to the job's ``results``."""
    return start_steps(
        result, lambda batch: batch.emit(batch.rows), folder, mode="update"
    )


def deduplicate_keep_first(
    stream: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the smallest ``order_col``. Rows must arrive sorted by ``order_col``.

    ``dropDuplicates`` would shuffle every duplicate in a micro-batch and keep an arbitrary one. This aggregation
    avoids both. Duplicates may arrive arbitrarily far apart, so the state holds one entry per distinct key.
    Write the result with :func:`start_updates`.
    """
    # In a streaming query this is the micro-batch's recorded start time, which stays the same on replay.
    batch_time = F.current_timestamp()
    return (
        stream.withColumn("_batch_time", batch_time)
        .groupBy(*keys)
        .agg(
            F.min(order_col).alias(order_col),
            F.min_by("_batch_time", order_col).alias("_first_seen"),
        )
        .filter(F.col("_first_seen") == batch_time)
        .select(order_col, *keys)
    )
