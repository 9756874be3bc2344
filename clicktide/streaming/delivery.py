"""Write streams to files, multiple outputs or external systems."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktide.operators.transforms import first_matching_route
from clicktide.sinks.chunks import Connect, deliver_in_chunks
from clicktide.sinks.jdbc import JdbcTable
from clicktide.sinks.rolling import RollingArchive
from clicktide.streaming.queries import QUARANTINE, MicroBatch, start_steps


def start_routes(
    stream: DataFrame, routes: Mapping[str, Column], default_route: str, folder: str
) -> StreamingQuery:
    """Write each row to the output named after its first matching route, or to ``default_route`` if none matches."""

    def process_batch(batch: MicroBatch) -> None:
        batch_df = batch.cache(batch.rows)
        for route in (*routes, default_route):
            batch.emit(batch_df.filter(F.col("route") == route), route)

    return start_steps(
        stream.withColumn("route", first_matching_route(routes, default_route)),
        process_batch,
        folder,
    )


def start_archive(
    stream: DataFrame, line: Column, archive: RollingArchive, folder: str
) -> StreamingQuery:
    """Append each row's ``line`` to the archive. Rows whose line is null or contains a line break are quarantined."""

    def process_batch(batch: MicroBatch) -> None:
        # Rendered lines are much larger than stored rows, so each output recomputes them instead of sharing a cache.
        # The generator stops Spark from re-evaluating the line expression for every predicate on it.
        rendered_df = batch.rows.withColumn("_line", F.explode(F.array(line)))
        is_rejected = (
            F.col("_line").isNull()
            | F.col("_line").contains("\n")
            | F.col("_line").contains("\r")
        )
        batch.emit(rendered_df.filter(is_rejected).drop("_line"), QUARANTINE)
        archive.append(rendered_df.filter(~is_rejected).select("_line"), batch.number)

    return start_steps(stream, process_batch, folder)


def watch_archive(
    query: StreamingQuery, archive: RollingArchive, poll_seconds: float = 10.0
) -> None:
    """Wait for a live archiving query to terminate, rolling files on age or inactivity even when no rows arrive."""
    while not query.awaitTermination(poll_seconds):
        archive.roll_if_due()


def start_chunked_delivery(
    stream: DataFrame, connect: Connect, chunk_size: int, folder: str
) -> StreamingQuery:
    """Send rows in chunks, at least once. Nothing is buffered across batches, so stopping the query loses no data."""
    return start_steps(
        stream, lambda batch: deliver_in_chunks(batch.rows, connect, chunk_size), folder
    )


def start_inserts(stream: DataFrame, table: JdbcTable, folder: str) -> StreamingQuery:
    """Insert rows into a JDBC table with at-least-once semantics."""
    return start_steps(stream, lambda batch: table.append(batch.rows), folder)
