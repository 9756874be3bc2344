"""Directory utilities for the file system shared by all executors."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


@dataclass(frozen=True)
class Folder:
    """A directory on any Hadoop-compatible file system that Spark can access."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        return (
            self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the names of the direct children, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        ]

    def size_bytes(self) -> int:
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def modified_ms(self) -> int:
        """Return the latest modification time among the direct children."""
        return max(
            status.getModificationTime()
            for status in self._file_system.listStatus(self._hadoop_path)
        )

    def create(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def rename_to(self, target: Folder) -> None:
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def new_child(self, label: str) -> OwnedFolder:
        """Return a uniquely named subdirectory without creating it."""
        return OwnedFolder(self.spark, (self / f"{label}-{uuid.uuid4().hex}").path)


class OwnedFolder(Folder):
    """A directory created by the current run. Only owned directories can be deleted."""

    def moved_to(self, target: Folder) -> OwnedFolder:
        self.rename_to(target)
        return OwnedFolder(self.spark, target.path)

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)


def get_shared_root(spark: SparkSession) -> Folder:
    """Return the shared root directory configured by ``spark.checkpoint.dir``.

    In local mode the setting is optional and defaults to a temporary directory that is deleted
    when the process exits. On a cluster it is required.
    """
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if path:
        return Folder(spark, path)
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return Folder(spark, _get_temp_folder())


@cache
def _get_temp_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="clicktide-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"


def new_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared root, for jobs with no explicit output path."""
    return get_shared_root(spark).new_child(label).path


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[Folder]:
    """Yield a temporary directory under the shared root and delete it on exit."""
    folder = get_shared_root(spark).new_child(label)
    try:
        yield folder
    finally:
        folder.remove()


def materialize(rows: DataFrame, label: str, parent: Folder | None = None) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, truncating lineage. The result survives executor loss."""
    spark = rows.sparkSession
    path = (parent or get_shared_root(spark)).new_child(label).path
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
