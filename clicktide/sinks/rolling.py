"""A text file archive that rolls over by size, age and idle time."""

from __future__ import annotations

import time
from dataclasses import dataclass
from threading import RLock

from pyspark.sql import DataFrame, SparkSession

from clicktide.functions.time import MINUTE, SECOND
from clicktide.sinks.tables import PART_COLUMN, PartLog
from clicktide.sources.lines import read_lines
from clicktide.storage import Folder


@dataclass(frozen=True)
class RollingPolicy:
    """Rollover thresholds. ``writers`` files are open at a time and roll together when any threshold is reached.

    Each file is written by one task. Data exceeding ``task_bytes`` per writer is split across additional tasks.
    """

    max_bytes: int = 1024**3
    max_age_ms: int = 15 * MINUTE
    max_idle_ms: int = 5 * MINUTE
    writers: int = 4
    task_bytes: int = 128 * 1024**2


class RollingArchive:
    """Compacts lines from many micro-batches into a few large files.

    Files cannot stay open across micro-batches, so pending data is spooled in ``open`` and committed atomically
    to ``finished`` on rollover. Each finished part is numbered with its last batch ID, which is enough for a
    restarted job to determine which batches are still pending.
    """

    def __init__(self, spark: SparkSession, path: str, policy: RollingPolicy) -> None:
        self._spark = spark
        self._policy = policy
        self._spool = PartLog(spark, (Folder(spark, path) / "open").path)
        self._finished = PartLog(spark, (Folder(spark, path) / "finished").path)
        self._finished.folder.create()
        self._first_open = self._finished.next_number()
        self._lock = RLock()

    def append(self, lines: DataFrame, batch_id: int) -> None:
        """Append a micro-batch with a single text column to the spool. Duplicate batches are ignored."""
        with self._lock:
            self.roll_if_due()
            if batch_id >= self._first_open and not lines.isEmpty():
                self._spool.publish_with(lines.write.text, batch_id)
                self.roll_if_due()

    def roll_if_due(self, now_ms: int | None = None) -> None:
        """Roll over if the size, age or idle threshold is reached. Call this explicitly while the stream is idle."""
        now_ms = int(time.time() * SECOND) if now_ms is None else now_ms
        with self._lock:
            parts = [self._spool.part(batch_id) for batch_id in self._open_numbers()]
            if parts and (
                now_ms - parts[0].modified_ms() >= self._policy.max_age_ms
                or now_ms - parts[-1].modified_ms() >= self._policy.max_idle_ms
                or sum(part.size_bytes() for part in parts)
                >= self._policy.max_bytes * self._policy.writers
            ):
                self.roll()

    def roll(self) -> None:
        """Commit all pending data to finished files. Each file exceeds ``max_bytes`` by at most one line."""
        with self._lock:
            batch_ids = self._open_numbers()
            if not batch_ids:
                return
            # Each input split becomes one file, so file sizes can be controlled without a shuffle.
            session = self._spark.newSession()
            split_bytes = min(self._policy.max_bytes, self._policy.task_bytes)
            session.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
            session.conf.set(
                "spark.sql.files.minPartitionNum", str(self._policy.writers)
            )
            session.conf.set("spark.sql.files.openCostInBytes", "1")
            lines = session.read.text(
                [self._spool.part(batch_id).path for batch_id in batch_ids]
            )
            self._finished.publish_with(lines.write.text, batch_ids[-1])
            self._first_open = batch_ids[-1] + 1
            self._spool.retire(self._first_open)

    def read(self) -> DataFrame:
        """Read all finished files into a DataFrame with a ``line`` column."""
        return read_lines(self._spark, self._finished.folder.path).drop(PART_COLUMN)

    def _open_numbers(self) -> list[int]:
        return [
            batch_id
            for batch_id in self._spool.numbers()
            if batch_id >= self._first_open
        ]
