"""Helpers for starting streaming queries and managing their output and state tables.

Each job owns one folder: ``checkpoint`` holds Spark's progress and state, ``state`` holds the rows that a step
saves for the next micro-batch, and every other entry is an output. Starting a job on the same folder
resumes it, and each row is written to its output exactly once.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import closing
from copy import copy
from functools import cached_property

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from clicktide.session import overridden
from clicktide.sinks.tables import PART_COLUMN, PartLog, SnapshotTable
from clicktide.storage import Folder
from clicktide.streaming.clock import END_OF_INPUT, is_end_marker, without_end_marker

CHECKPOINT = "checkpoint"
RESULTS = "results"
QUARANTINE = "quarantine"

COUNT_STATE_ROWS_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
)

_ADAPTIVE_SETTING = "spark.sql.adaptive.enabled"
_STREAMING_CLASSES = "org.apache.spark.sql.execution.streaming"


def start_query(
    writer: DataStreamWriter, spark: SparkSession, folder: str
) -> StreamingQuery:
    """Start a query that checkpoints under ``folder``. Explicit session settings override the defaults here."""
    checkpoint = Folder(spark, folder) / CHECKPOINT
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_CLASSES}.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Counting the rows in the state store costs a lookup for every write.
        COUNT_STATE_ROWS_SETTING: "false",
        # Skip compression: data cached by a step is read only once or twice before it is unpersisted.
        "spark.sql.inMemoryColumnarStorage.compressed": "false",
    }
    if spark.sparkContext.master.startswith("local"):
        # State partitions are never coalesced, and Spark's default of 200 is far too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    if checkpoint.uri().startswith("file:"):
        # On a mounted file system, the default manager spawns several processes for every file it renames.
        manager_class = (
            f"{_STREAMING_CLASSES}.checkpointing.FileSystemBasedCheckpointFileManager"
        )
        defaults["spark.sql.streaming.checkpointFileManagerClass"] = manager_class
    with overridden(
        spark,
        {
            name: value
            for name, value in defaults.items()
            if spark.conf.get(name, None) is None
        },
    ):
        return writer.option("checkpointLocation", checkpoint.path).start()


def start_appending(stream: DataFrame, folder: str) -> StreamingQuery:
    """Append the stream's rows to the job's ``results`` with Spark's file sink."""
    spark = stream.sparkSession
    writer = stream.writeStream.format("parquet").option(
        "path", (Folder(spark, folder) / RESULTS).path
    )
    return start_query(writer, spark, folder)


def start_steps(
    stream: DataFrame,
    step: Callable[[MicroBatch], None],
    folder: str,
    mode: str = "append",
) -> StreamingQuery:
    """Run ``step`` on each micro-batch. It must produce the same rows when retried after a failure."""
    tables = _JobTables(Folder(stream.sparkSession, folder))
    aqe_conf = {_ADAPTIVE_SETTING: stream.sparkSession.conf.get(_ADAPTIVE_SETTING)}

    def run_step(rows: DataFrame, number: int) -> None:
        # Spark disables adaptive execution for stateful queries, but the step's own jobs are stateless.
        with overridden(rows.sparkSession, aqe_conf), closing(
            MicroBatch(rows, number, tables)
        ) as batch:
            step(batch)
        tables.retire(number)

    return start_query(
        stream.writeStream.outputMode(mode).foreachBatch(run_step),
        stream.sparkSession,
        folder,
    )


class Outputs:
    """Reader for the outputs written so far by the job in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = Folder(spark, folder)

    def read(self, output: str = RESULTS) -> DataFrame:
        return self._folder.spark.read.parquet((self._folder / output).path).drop(
            PART_COLUMN
        )

    def read_latest(self, output: str = RESULTS) -> DataFrame:
        """Read only the last emitted batch, for outputs where each batch supersedes the previous one."""
        part_log = PartLog(self._folder.spark, (self._folder / output).path)
        return part_log.read(part_log.numbers()[-1:])

    def stream(self, schema: str | StructType, output: str = RESULTS) -> DataFrame:
        """Read a step's output as a stream for a downstream query."""
        return PartLog(self._folder.spark, (self._folder / output).path).stream(schema)


class QueryChain:
    """Queries that each read from upstream queries, started in order and managed as a single query."""

    def __init__(self, *start_fns: Callable[[], StreamingQuery]) -> None:
        self._queries: list[StreamingQuery] = []
        try:
            for start_fn in start_fns:
                self._queries.append(start_fn())
        except BaseException:
            self.stop()
            raise

    @property
    def isActive(self) -> bool:
        return all(query.isActive for query in self._queries)

    @property
    def recentProgress(self) -> list:
        return self._queries[-1].recentProgress

    def processAllAvailable(self) -> None:
        for query in self._queries:
            query.processAllAvailable()

    def awaitTermination(self) -> None:
        while not any(query.awaitTermination(1) for query in self._queries):
            continue

    def stop(self) -> None:
        for query in self._queries:
            query.stop()


def drain(*queries: StreamingQuery) -> None:
    """Process all available input, then stop the queries."""
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()


class _JobTables:
    """The output and state tables of a running job, opened lazily."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self._state: dict[str, SnapshotTable] = {}

    def output(self, name: str) -> PartLog:
        return PartLog(self._folder.spark, (self._folder / name).path)

    def state(self, name: str) -> SnapshotTable:
        if name not in self._state:
            self._state[name] = SnapshotTable(
                self._folder.spark, (self._folder / "state" / name).path
            )
        return self._state[name]

    def retire(self, batch_number: int) -> None:
        """Delete state snapshots older than the one this batch reads, since Spark only retries the latest batch."""
        for table in self._state.values():
            table.retire(batch_number)


class MicroBatch:
    """A stream's new ``rows``, with access to the job's outputs and state.

    Buffered rows are versioned by batch number, so a retried batch reads the same state as its first attempt.
    Long-lived state belongs in Spark's state store instead; see :mod:`clicktide.streaming.keyed`.
    A batch's writes are independent, so they run concurrently and are awaited when it closes.
    """

    def __init__(self, input_df: DataFrame, number: int, tables: _JobTables) -> None:
        self.delivered = input_df
        self.rows = without_end_marker(input_df)
        self.number = number
        self._tables = tables
        self._cached: list[DataFrame] = []
        self._writers = ThreadPoolExecutor()
        self._writes: list[Future] = []

    @cached_property
    def _has_marker(self) -> bool | None:
        """Whether the batch has an end marker, or ``None`` if empty, so one job serves ``is_empty`` and ``is_last``."""
        return self.delivered.agg(
            F.max(is_end_marker(self.delivered).eqNullSafe(True))
        ).first()[0]

    @property
    def is_empty(self) -> bool:
        """Whether this batch has no data rows and no end marker."""
        return self._has_marker is None

    @property
    def is_last(self) -> bool:
        """Whether this batch ends a bounded stream."""
        return END_OF_INPUT in self.delivered.columns and bool(self._has_marker)

    def narrowed_to(self, subset_df: DataFrame) -> MicroBatch:
        """Return a shallow copy of this batch with its input restricted to ``subset_df``."""
        batch_copy = copy(self)
        vars(batch_copy).pop("_has_marker", None)
        batch_copy.delivered, batch_copy.rows = subset_df, without_end_marker(subset_df)
        return batch_copy

    def relay(self, rows: DataFrame) -> None:
        """Emit results for a downstream query, forwarding the end marker if this batch has one."""
        markers_df = self.delivered.filter(is_end_marker(self.delivered)).select(
            F.lit(True).alias(END_OF_INPUT)
        )
        self.emit(
            rows.withColumn(END_OF_INPUT, F.lit(False)).unionByName(
                markers_df, allowMissingColumns=True
            )
        )

    def emit(self, rows: DataFrame, output: str = RESULTS) -> None:
        """Write ``rows`` as this batch's complete result for ``output``."""
        self.write(self._tables.output(output).publish, rows)

    def kept(self, name: str) -> DataFrame | None:
        """Return the state that the previous batch saved with :meth:`keep`, or ``None`` in the first batch."""
        table = self._tables.state(name)
        return table.read(self.number) if table.exists(self.number) else None

    def with_kept(self, name: str, rows: DataFrame) -> DataFrame:
        """Union ``rows`` with the state saved by the previous batch."""
        state_df = self.kept(name)
        return rows if state_df is None else rows.unionByName(state_df)

    def keep(self, name: str, rows: DataFrame) -> None:
        """Save ``rows`` for the next batch. Intended for short-lived state, such as open windows."""
        self.write(self._tables.state(name).replace, rows)

    def cache(self, rows: DataFrame) -> DataFrame:
        """Persist ``rows`` until the batch is done."""
        self._cached.append(rows.persist())
        return rows

    def close(self) -> None:
        """Wait for pending writes, unpersist cached DataFrames, and raise if any write failed."""
        self._writers.shutdown()
        for df in reversed(self._cached):
            df.unpersist()
        for future in self._writes:
            future.result()

    def write(
        self, write_fn: Callable[[DataFrame, int], object], rows: DataFrame
    ) -> None:
        """Call ``write_fn`` with ``rows`` and the batch number, concurrently with the batch's other writes."""
        # The thread inherits the query's job group, so stopping the query cancels the write.
        thread_target = inheritable_thread_target(rows.sparkSession)(write_fn)
        self._writes.append(self._writers.submit(thread_target, rows, self.number))
