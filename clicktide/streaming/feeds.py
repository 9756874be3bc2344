"""Feeds that pair a streaming job's inputs with its directory, including a feed for live sources."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktide.sinks.tables import PartLog
from clicktide.storage import Folder, new_path
from clicktide.streaming.clock import END_OF_INPUT
from clicktide.streaming.queries import QueryChain, Outputs, start_appending

Start = Callable[[str], StreamingQuery | QueryChain]

# Stop conditions. IDLE processes all available input and keeps open state for the next run. END processes all
# available input and then flushes that state. STOPPED runs until the query is stopped externally.
IDLE = "idle"
END = "end"
STOPPED = "stopped"


class Feed(ABC):
    """Provides the input ``streams`` for the job in a given directory."""

    streams: list[DataFrame]

    def __init__(self, spark: SparkSession, output: str | None) -> None:
        self.folder = Folder(spark, output or new_path(spark, "job"))
        self.outputs = Outputs(spark, self.folder.path)

    @property
    def stream(self) -> DataFrame:
        (single_stream,) = self.streams
        return single_stream

    @abstractmethod
    def run(self, start_query: Start) -> Outputs:
        """Start or resume the job and process its input."""

    def append(self, result_df: DataFrame) -> DataFrame:
        """Write a streaming DataFrame derived from these streams to files, and return all output rows."""
        return self.run(partial(start_appending, result_df)).read()


def with_end_markers(stream: DataFrame, marker_stream: DataFrame) -> DataFrame:
    """Union ``stream`` with ``marker_stream``, whose rows contain only ``END_OF_INPUT`` and signal end of input."""
    return stream.withColumn(END_OF_INPUT, F.lit(False)).unionByName(
        marker_stream, allowMissingColumns=True
    )


@contextmanager
def follow(
    *streams: DataFrame, output: str | None, until: str = IDLE, mark_end: bool = False
) -> Iterator[Feed]:
    """Yield a feed of live streams for the job in ``output``. ``mark_end`` enables the end marker sent by ``END``."""
    if until not in (IDLE, END, STOPPED):
        raise ValueError(f"a job runs until {IDLE!r}, {END!r} or {STOPPED!r}")
    yield _LiveFeed(streams, output, until, mark_end)


class _LiveFeed(Feed):
    def __init__(
        self,
        streams: tuple[DataFrame, ...],
        output: str | None,
        until: str,
        mark_end: bool,
    ) -> None:
        super().__init__(streams[0].sparkSession, output)
        self._until = IDLE if until == END and not mark_end else until
        self._markers = PartLog(self.folder.spark, (self.folder / "end").path)
        self.streams = [
            (
                with_end_markers(
                    stream, self._markers.stream(f"{END_OF_INPUT} boolean")
                )
                if mark_end
                else stream
            )
            for stream in streams
        ]

    def run(self, start_query: Start) -> Outputs:
        query = start_query(self.folder.path)
        try:
            if self._until == STOPPED:
                query.awaitTermination()
            query.processAllAvailable()
            if self._until == END:
                self._markers.publish(
                    self.folder.spark.sql(f"SELECT true AS {END_OF_INPUT}"), 0
                )
                query.processAllAvailable()
        finally:
            query.stop()
        return self.outputs
