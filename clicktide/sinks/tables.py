"""Parquet tables with atomic, numbered commits.

Each write goes to a hidden staging folder that is then renamed into place. Readers never see partial writes,
and a failed job leaves the table unchanged. Like Spark's streaming checkpoints, these tables
require a single writer and a file system with atomic renames.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clicktide.storage import Folder, OwnedFolder

PART_COLUMN = "part_no"


class PartLog:
    """A table stored as a log of numbered parts, each published exactly once."""

    def __init__(
        self, spark: SparkSession, path: str, prefix: str = f"{PART_COLUMN}="
    ) -> None:
        self.folder = Folder(spark, path)
        self._prefix = prefix
        self._written: dict[int, OwnedFolder] = {}
        self._schema = None

    def part(self, part_no: int) -> Folder:
        return self.folder / f"{self._prefix}{part_no}"

    def numbers(self, before: int | None = None) -> list[int]:
        """Return the published part numbers in ascending order."""
        part_names = (
            name for name in self.folder.names() if name.startswith(self._prefix)
        )
        part_numbers = sorted(
            int(name.removeprefix(self._prefix)) for name in part_names
        )
        return [
            part_no for part_no in part_numbers if before is None or part_no < before
        ]

    def next_number(self) -> int:
        return max(self.numbers(), default=-1) + 1

    def publish(
        self, rows: DataFrame, part_no: int, partition_by: Sequence[str] = ()
    ) -> None:
        """Publish ``rows`` as a Parquet part."""
        self.publish_with(
            lambda path: rows.write.parquet(
                path, partitionBy=list(partition_by) or None
            ),
            part_no,
        )
        self._schema = rows.schema

    def publish_with(self, write_fn: Callable[[str], None], part_no: int) -> None:
        """Publish the files that ``write_fn`` writes to a staging path. An existing part is not overwritten.

        The write runs even if the part exists, because a retried micro-batch must update Spark's state again.
        """
        staging_dir = self.folder.new_child("_staged")
        try:
            write_fn(staging_dir.path)
            if not self.part(part_no).exists():
                self._written[part_no] = staging_dir.moved_to(self.part(part_no))
        finally:
            staging_dir.remove()

    def read(self, part_numbers: Iterable[int]) -> DataFrame:
        """Read the given Parquet parts."""
        reader = self.folder.spark.read
        if self._schema is not None:
            reader = reader.schema(self._schema)
        return reader.parquet(*(self.part(part_no).path for part_no in part_numbers))

    def stream(self, schema: str | StructType) -> DataFrame:
        """Stream Parquet parts as they are published. A part is never split across micro-batches."""
        self.folder.create()
        return self.folder.spark.readStream.schema(schema).parquet(
            (self.folder / f"{self._prefix}*").path
        )

    def retire(self, before: int) -> None:
        """Delete parts numbered below ``before`` that this instance wrote. Parts from earlier runs are retained."""
        for part_no in [part_no for part_no in self._written if part_no < before]:
            self._written.pop(part_no).remove()


class SnapshotTable:
    """A table where each write is a full snapshot. Earlier versions stay on disk for rollback."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        # Avoid Hive-style folder names so that partition discovery does not union the versions.
        self._versions = PartLog(spark, path, prefix="version-")

    def replace(
        self,
        rows: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Replace the table's contents with ``rows`` and return the stored snapshot."""
        version = self._versions.next_number() if version is None else version
        self._versions.publish(rows, version, partition_by)
        return self._versions.read([version])

    def exists(self, before: int | None = None) -> bool:
        return bool(self._versions.numbers(before))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, optionally limited to versions below ``before``."""
        latest = self._versions.numbers(before)[-1:]
        if not latest:
            raise FileNotFoundError(
                f"nothing has been written to {self._versions.folder.path}"
            )
        return self._versions.read(latest)

    def retire(self, before: int) -> None:
        """Delete older snapshots written by this instance that ``read(before)`` no longer needs."""
        self._versions.retire(max(self._versions.numbers(before), default=0))
