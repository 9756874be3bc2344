"""Chunked delivery of rows to an external system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import partial
from itertools import batched, chain

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from clicktide.session import register_module_by_value
from clicktide.storage import Folder

register_module_by_value(__name__)

Send = Callable[[str, list[dict]], None]
Connect = Callable[[], AbstractContextManager[Send]]


def deliver_in_chunks(df: DataFrame, connect: Connect, chunk_rows: int) -> None:
    """Send ``df`` to an external system in chunks of ``chunk_rows`` rows.

    Each task opens ``with connect() as send`` and calls ``send(chunk_id, rows)`` for every chunk.
    Only a task's last chunk can be smaller. A retried task resends its rows with new chunk IDs.
    """
    if chunk_rows < 1:
        raise ValueError("a chunk needs at least one row")
    chunk_counts = df.mapInArrow(
        partial(_send_chunks, connect, chunk_rows), "chunks bigint"
    )
    chunk_counts.write.format("noop").mode("append").save()


def _send_chunks(
    connect: Connect, chunk_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    writer_id, chunk_no = uuid.uuid4().hex, 0
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    with connect() as send:
        for chunk_no, chunk in enumerate(batched(rows, chunk_rows), start=1):
            send(f"{writer_id}-{chunk_no}", list(chunk))
    yield pa.record_batch({"chunks": [chunk_no]})


class FileChunkSink:
    """Simulates an external system by writing each chunk as a JSON line to a shared folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)
        self._folder.create()
        self.connect: Connect = partial(_open_file_sink, self._folder.uri())

    def received(self, row_schema: StructType) -> DataFrame:
        """Return every received row with its ``chunk_id``, including duplicates."""
        schema = (
            StructType().add("chunk_id", "string").add("rows", ArrayType(row_schema))
        )
        return (
            self._folder.spark.read.schema(schema)
            .json(self._folder.path)
            .select(F.inline("rows"), "chunk_id")
        )


@contextmanager
def _open_file_sink(uri: str) -> Iterator[Send]:
    # Hadoop's `s3a` scheme is called `s3` in Arrow.
    file_system, folder = pyarrow.fs.FileSystem.from_uri(
        uri.replace("s3a://", "s3://", 1)
    )
    file_name = f"{uuid.uuid4().hex}.json"
    with file_system.open_output_stream(
        f"{folder}/_{file_name}", buffer_size=1 << 20
    ) as file:
        yield lambda chunk_id, rows: file.write(
            json.dumps({"chunk_id": chunk_id, "rows": rows}).encode() + b"\n"
        )
    file_system.move(f"{folder}/_{file_name}", f"{folder}/{file_name}")
