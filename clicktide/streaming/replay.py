"""Replay stored tables through streaming jobs, for backfills and for testing a job on historical data.

The tables are staged in batches inside the job's directory and retained until the job has consumed them all, so a
failed job resumes where it stopped when it is rerun with the same ``output``.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktide.functions.numeric import literal_array, with_range_index
from clicktide.session import overridden
from clicktide.sinks.files import BYTE_ORDER_MARK
from clicktide.sources.lines import stream_lines_with_metadata
from clicktide.storage import Folder, OwnedFolder
from clicktide.streaming.clock import END_OF_INPUT, EventClock
from clicktide.streaming.feeds import Feed, Start, with_end_markers
from clicktide.streaming.ordered import OrderedOperator, start_ordered
from clicktide.streaming.progress import start_screening
from clicktide.streaming.queries import CHECKPOINT, QueryChain, Outputs

MIN_BATCHES_SETTING = "spark.clicktide.replay.minBatches"
DEFAULT_MIN_BATCHES = 3

_BATCH_ROWS_PER_CORE = 2_000_000
_MAX_BATCHES = 1_000
_MIN_FILE_ROWS = 20_000
_BATCH = "replay_batch"
_FILE_DISCOVERY_TIMEOUT_SECONDS = 30

# Up to this many batches, each task can write to every batch partition without creating too many small files.
_MAX_UNSHUFFLED_BATCHES = 8


@contextmanager
def replay(
    *tables: DataFrame,
    order: str | Sequence[str],
    output: str | None = None,
    mark_end: bool = False,
    in_step: bool = True,
    restart: bool = False,
    repeatable: bool = False,
) -> Iterator[Replay]:
    """Stream tables to the job in ``output`` as micro-batches ordered by the integer column ``order``.

    ``order`` may name a different column for each table. With ``in_step`` all tables share the same batch boundaries;
    otherwise each is split evenly on its own. As with a live source, rows are not sorted within a batch. ``mark_end``
    appends an end-of-input marker that closes all windows and fires all timers. ``restart`` stops and resumes the job
    halfway. A completed job is rejected unless it is ``repeatable``, meaning it tracks the rows it has processed.
    """
    orders = [order] * len(tables) if isinstance(order, str) else list(order)
    with Replay(
        tables[0].sparkSession, orders[0], output, mark_end, restart, repeatable
    ) as feed:
        feed.stage(partial(_stage_tables, tables, orders, in_step, mark_end))
        schema_dfs = (
            df.withColumn(END_OF_INPUT, F.lit(False)) if mark_end else df
            for df in tables
        )
        reader = feed.folder.spark.readStream
        feed.streams = [
            reader.schema(df.schema).parquet(feed.inbox(index))
            for index, df in enumerate(schema_dfs)
        ]
        yield feed


@contextmanager
def replay_text(lines: DataFrame, output: str | None = None) -> Iterator[Replay]:
    """Replay the ``line`` column as text files in ``line_no`` order, followed by an end-of-input marker.

    See ``stream_lines_with_metadata``.
    """
    spark = lines.sparkSession
    with Replay(
        spark, "line_no", output, mark_end=True, restart=False, repeatable=False
    ) as feed:
        feed.stage(partial(_stage_text, lines))
        markers_df = spark.readStream.schema(f"{END_OF_INPUT} boolean").parquet(
            feed.inbox(1)
        )
        feed.streams = [
            with_end_markers(
                stream_lines_with_metadata(spark, feed.inbox(0)), markers_df
            )
        ]
        yield feed


@contextmanager
def replay_events(
    *tables: DataFrame,
    times: str | Sequence[str] = "ts_ms",
    disorder_ms: int | None,
    output: str | None,
    mark_end: bool = True,
    restart: bool = False,
) -> Iterator[Replay]:
    """Replay tables for a job that uses Spark's watermark, dropping their ``seq`` column.

    If ``disorder_ms`` is None, rows arrive in event-time order and none are late. Otherwise they arrive in ``seq``
    order, and every row is either processed or written to the job's ``input-<n>/late`` directory.
    """
    times = [times] * len(tables) if isinstance(times, str) else list(times)
    options = {"output": output, "mark_end": mark_end, "restart": restart}
    if disorder_ms is None:
        with replay(*(df.drop("seq") for df in tables), order=times, **options) as feed:
            yield feed
        return
    with replay(*tables, order="seq", in_step=False, **options) as feed:
        feed.clock = EventClock(disorder_ms, times[0])
        for index, (input_stream, time_column) in enumerate(
            zip(list(feed.streams), times)
        ):
            input_path = (feed.folder / f"input-{index}").path
            clock = EventClock(disorder_ms, time_column, arrival="seq")
            feed.upstream.append(
                partial(start_screening, input_stream, clock, input_path)
            )
            feed.streams[index] = (
                Outputs(feed.folder.spark, input_path)
                .stream(input_stream.schema)
                .drop("seq")
            )
        yield feed


def replay_ordered(
    df: DataFrame,
    order: str,
    operator: OrderedOperator,
    output: str | None = None,
    *,
    event_time: bool = False,
) -> DataFrame:
    """Replay a table through :func:`start_ordered`.

    ``order`` is the event-time column if ``event_time`` is set, and the arrival-order column otherwise.
    """
    with replay(df, order=order, output=output, mark_end=True) as feed:
        clock = feed.clock if event_time else None
        return feed.run(
            lambda job_path: start_ordered(feed.stream, operator, job_path, clock)
        ).read()


class Replay(Feed):
    """A feed that delivers staged batches to ``streams``, with a ``clock`` that matches their ordering.

    ``upstream`` holds callables that start any intermediate queries between the batches and the job.
    """

    def __init__(
        self,
        spark: SparkSession,
        order: str,
        output: str | None,
        mark_end: bool,
        restart: bool,
        repeatable: bool,
    ) -> None:
        super().__init__(spark, output)
        self.clock = EventClock(time=order)
        self.upstream: list[Callable[[], StreamingQuery]] = []
        self._mark_end, self._restart = mark_end, restart
        self._root = self.folder / "replay"
        self._pass = sum(name.startswith("finished-") for name in self._root.names())
        self._staged = self._root / f"staged-{self._pass}"
        self._own: list[OwnedFolder] = []
        if (self._pass and not repeatable) or (
            (self.folder / CHECKPOINT).exists() and not self._root.exists()
        ):
            raise FileExistsError(
                f"{self.folder.path} holds a job that would take this replay for further input"
            )

    def __enter__(self) -> Replay:
        return self

    def __exit__(self, exc_type, *_) -> None:
        """On success, mark the replay as finished and delete the staged input if this instance created it."""
        if exc_type is None:
            (self._root / f"finished-{self._pass}").create()
            for folder in self._own:
                folder.remove()

    def stage(self, write_batches: Callable[[Folder], None]) -> None:
        """Call ``write_batches`` to stage ``<index>/replay_batch=<number>`` partitions, unless already staged."""
        if not self._staged.exists():
            draft = self._root.new_child("_draft")
            try:
                write_batches(draft)
                self._own.append(draft.moved_to(self._staged))
            finally:
                draft.remove()

    def inbox(self, index: int) -> str:
        """Create a table's input directory and return a glob pattern matching its batch directories."""
        (self._root / f"inbox-{index}").create()
        return (self._root / f"inbox-{index}" / "*").path

    def run(self, start: Start) -> Outputs:
        names = (
            name
            for index in self._staged.names()
            for name in (self._staged / index).names()
        )
        batch_numbers = sorted(
            {int(name.partition("=")[2]) for name in names if name.startswith(_BATCH)}
        )
        flush_batch = batch_numbers.pop() if self._mark_end and batch_numbers else None
        restart_index = len(batch_numbers) // 2 if self._restart else 0
        if restart_index:
            self._feed(start, batch_numbers[:restart_index], None)
        self._feed(start, batch_numbers[restart_index:], flush_batch)
        return self.outputs

    def _feed(
        self, start: Start, batch_numbers: Sequence[int], flush_batch: int | None
    ) -> None:
        # The next batch follows immediately, so no-data micro-batches are not needed to apply watermark updates.
        with overridden(
            self.folder.spark,
            {"spark.sql.streaming.noDataMicroBatches.enabled": "false"},
        ):
            start_job = partial(start, self.folder.path)
            query = (
                QueryChain(*self.upstream, start_job) if self.upstream else start_job()
            )
        try:
            for batch_number in batch_numbers:
                planned_batches = self._planned_batches()
                self._deliver(batch_number)
                if isinstance(query, QueryChain) or not self._picks_up(
                    query, planned_batches
                ):
                    query.processAllAvailable()
            query.processAllAvailable()
            if flush_batch is not None and _may_have_watermark(query):
                self._deliver(flush_batch)
                query.processAllAvailable()
            if not query.isActive:
                raise InterruptedError(
                    f"the job in {self.folder.path} was stopped; call it again to resume it"
                )
        finally:
            query.stop()

    def _planned_batches(self) -> set[str]:
        return set(filter(str.isdigit, (self.folder / CHECKPOINT / "offsets").names()))

    def _picks_up(self, query: StreamingQuery, planned_batches: set[str]) -> bool:
        """Wait for the query to start a new micro-batch, after which the next batch can be delivered immediately.

        Return False if the query terminates or the wait times out.
        """
        deadline = time.monotonic() + _FILE_DISCOVERY_TIMEOUT_SECONDS
        while self._planned_batches() <= planned_batches:
            if query.awaitTermination(0.02) or time.monotonic() > deadline:
                return False
        return True

    def _deliver(self, batch_number: int) -> None:
        for index in self._staged.names():
            batch_dir = self._staged / index / f"{_BATCH}={batch_number}"
            target_dir = self._root / f"inbox-{index}" / f"{self._pass}-{batch_number}"
            if batch_dir.exists():
                batch_dir.rename_to(target_dir)
                if self._own:
                    self._own.append(OwnedFolder(target_dir.spark, target_dir.path))


def _may_have_watermark(query: StreamingQuery | QueryChain) -> bool:
    """Return True if the query has reported a watermark or has not reported any progress yet.

    A query without a watermark needs no flush batch after its end-of-input marker.
    """
    recent_progress = query.recentProgress
    return not recent_progress or any(
        "watermark" in progress.eventTime for progress in recent_progress
    )


def _compute_count_and_quantiles(positions: DataFrame) -> tuple[int, list[int]]:
    """Compute the row count and approximate quantiles of ``positions``, in steps of 0.1%, in a single pass."""
    probs = literal_array([i / _MAX_BATCHES for i in range(_MAX_BATCHES)], "double")
    count, quantiles = positions.agg(
        F.count("*"), F.percentile_approx(positions[0], probs, 4 * _MAX_BATCHES)
    ).first()
    return count, quantiles or [0] * _MAX_BATCHES


def _compute_batch_sizing(df: DataFrame, row_count: int) -> tuple[int, int]:
    """Return the number of batches and the number of rows per file for ``row_count`` rows."""
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    min_batches = int(spark.conf.get(MIN_BATCHES_SETTING, str(DEFAULT_MIN_BATCHES)))
    num_batches = max(
        min_batches,
        min(_MAX_BATCHES, ceil(row_count / (num_cores * _BATCH_ROWS_PER_CORE))),
    )
    return num_batches, max(_MIN_FILE_ROWS, row_count // (num_batches * num_cores))


def _with_batch_number(
    df: DataFrame, order: str, quantiles: Sequence[int], num_batches: int
) -> DataFrame:
    return with_range_index(
        df,
        _BATCH,
        order,
        [quantiles[i * len(quantiles) // num_batches] for i in range(1, num_batches)],
    )


def _build_end_markers(df: DataFrame, num_batches: int) -> DataFrame:
    """Build end-of-input markers for the last batch and for a flush batch, in which Spark applies the final watermark.

    The other columns get non-null placeholders where possible, since Spark pushes null filters below the watermark.
    """
    return df.sparkSession.range(
        num_batches - 1, num_batches + 1, numPartitions=1
    ).select(
        *(F.lit("0").try_cast(field.dataType).alias(field.name) for field in df.schema),
        F.col("id").cast("int").alias(_BATCH),
        F.lit(True).alias(END_OF_INPUT),
    )


def _stage_tables(
    tables: Sequence[DataFrame],
    orders: list[str],
    in_step: bool,
    mark_end: bool,
    draft: Folder,
) -> None:
    positions = [df.select(order) for df, order in zip(tables, orders, strict=True)]
    stats = list(
        map(
            _compute_count_and_quantiles,
            [reduce(DataFrame.union, positions)] if in_step else positions,
        )
    )
    num_batches, rows_per_file = _compute_batch_sizing(
        tables[0], sum(row_count for row_count, _ in stats)
    )
    for index, (df, order) in enumerate(zip(tables, orders)):
        batched_df, folder = _with_batch_number(
            df, order, stats[0 if in_step else index][1], num_batches
        ), draft / str(index)
        if mark_end:
            batched_df = batched_df.withColumn(END_OF_INPUT, F.lit(False)).unionByName(
                _build_end_markers(df, num_batches)
            )
        if num_batches > _MAX_UNSHUFFLED_BATCHES:
            batched_df = batched_df.hint("rebalance", _BATCH)
        batched_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            folder.path, partitionBy=_BATCH
        )
        if not any(name.startswith(_BATCH) for name in folder.names()):
            # Write one batch even for an empty table so that the job still creates its outputs.
            df.limit(0).write.parquet((folder / f"{_BATCH}=0").path)


def _stage_text(lines: DataFrame, draft: Folder) -> None:
    row_count, quantiles = _compute_count_and_quantiles(lines.select("line_no"))
    num_batches, rows_per_file = _compute_batch_sizing(lines, row_count)
    # Readers strip a byte order mark at the start of a file. Preserve it by prepending a space, which parsers trim.
    line = F.when(
        F.col("line").startswith(BYTE_ORDER_MARK), F.concat(F.lit(" "), "line")
    ).otherwise(F.col("line"))
    batched_df = _with_batch_number(lines, "line_no", quantiles, max(num_batches, 2))
    sorted_df = batched_df.repartitionByRange(
        row_count // rows_per_file + 1, "line_no"
    ).sortWithinPartitions(_BATCH, "line_no")
    sorted_df.select(_BATCH, line).write.partitionBy(_BATCH).text((draft / "0").path)
    _build_end_markers(lines.select(), max(num_batches, 2)).write.parquet(
        (draft / "1").path, partitionBy=_BATCH
    )
