"""Key-value stores that support bulk upserts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial, reduce
from importlib import import_module
from itertools import batched
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicktide.session import register_module_by_value
from clicktide.sinks.tables import PartLog
from clicktide.sources.tables import from_rows

register_module_by_value(__name__)

_VERSION = "_version"


class KeyValueStore(Protocol):
    def upsert(self, entries: DataFrame) -> None:
        """Insert or update ``entries``, which must contain one row per key."""

    def exists(self) -> bool:
        """Return whether the store has been written to."""

    def content(self, spark: SparkSession, schema: str) -> DataFrame:
        """Return all entries, or an empty DataFrame before the first write. ``schema`` must match the written data."""


def open_store(
    spark: SparkSession, location: str | KeyValueStore, key_col: str
) -> KeyValueStore:
    """Open ``redis://<server>#<name>`` as a Redis hash and any other string as a table path."""
    if not isinstance(location, str):
        return location
    if location.startswith(("redis://", "rediss://")):
        url, _, hash_name = location.partition("#")
        return RedisHash(partial(import_module("redis").from_url, url), hash_name)
    return KeyValueTable(spark, location, [key_col])


class KeyValueTable:
    """A merge-on-read table in shared storage. Upserts write deltas, and reads return the latest value per key.

    After ``compact_after`` upserts, the parts are compacted into one snapshot so that a read never opens more
    than that many. Superseded parts are retained until the next compaction for in-flight readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_after: int = 16,
    ) -> None:
        self.keys = list(keys)
        self._compact_after = compact_after
        self._changes = PartLog(spark, path, prefix="changes-")
        self._full_copies = PartLog(spark, path, prefix="full-")

    def upsert(self, entries: DataFrame, version: int | None = None) -> None:
        """Insert or update ``entries`` by key. An existing version is not overwritten."""
        if version is None:
            version = max(self._changes.next_number(), self._full_copies.next_number())
        self._changes.publish(_with_version(entries, version), version)
        if sum(map(len, self._live_parts(version + 1).values())) > self._compact_after:
            self._full_copies.publish(
                _with_version(self.read(version + 1), version), version
            )
            self.retire(version)

    def exists(self, before: int | None = None) -> bool:
        return bool(self._live_parts(before))

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key, optionally limited to versions below ``before`` and keys in ``among``."""
        parts = self._live_parts(before)
        if not parts:
            raise FileNotFoundError(
                f"nothing has been written to {self._changes.folder.path}"
            )
        entries = reduce(
            DataFrame.unionByName,
            (log.read(part_numbers) for log, part_numbers in parts.items()),
        )
        if among is not None:
            lookup_keys = among.select(
                *(F.col(key).alias(f"_wanted_{key}") for key in self.keys)
            ).distinct()
            join_conditions = [
                F.col(key).eqNullSafe(F.col(f"_wanted_{key}")) for key in self.keys
            ]
            entries = entries.join(lookup_keys, join_conditions, "semi")
        if sum(map(len, parts.values())) == 1:
            return entries.drop(_VERSION)
        value_cols = [
            name for name in entries.columns if name not in (*self.keys, _VERSION)
        ]
        latest = entries.groupBy(*self.keys).agg(
            *(F.max_by(name, _VERSION).alias(name) for name in value_cols)
        )
        return latest.select(*(name for name in entries.columns if name != _VERSION))

    def content(self, spark: SparkSession, schema: str) -> DataFrame:
        return self.read() if self.exists() else from_rows(spark, [], schema)

    def retire(self, before: int) -> None:
        """Delete older parts written by this instance that ``read(before)`` no longer needs."""
        for snapshot_version in self._full_copies.numbers(before)[-1:]:
            self._full_copies.retire(snapshot_version)
            self._changes.retire(snapshot_version + 1)

    def _live_parts(self, before: int | None) -> dict[PartLog, list[int]]:
        """Return the part numbers of the latest snapshot and subsequent deltas by log, omitting logs with none."""
        snapshots = self._full_copies.numbers(before)[-1:]
        deltas = [
            version
            for version in self._changes.numbers(before)
            if version > max(snapshots, default=-1)
        ]
        return {
            log: part_numbers
            for log, part_numbers in (
                (self._full_copies, snapshots),
                (self._changes, deltas),
            )
            if part_numbers
        }


def _with_version(entries: DataFrame, version: int) -> DataFrame:
    return entries.withColumn(_VERSION, F.lit(version).cast("bigint"))


@dataclass(frozen=True)
class RedisHash:
    """A Redis hash, written from the executors with one ``HSET`` per Arrow batch.

    ``connect`` returns a client with ``hset``, ``hscan_iter``, ``exists`` and ``close`` as in the ``redis`` package,
    for example ``functools.partial(redis.Redis, host=...)``. The first column of an entry is its key. A single
    value column is stored as a string; multiple value columns are serialized as a JSON object.
    """

    connect: Callable[[], Any]
    name: str

    def upsert(self, entries: DataFrame) -> None:
        key_col, *value_cols = entries.columns
        pairs = entries.select(
            key_col,
            F.to_json(F.struct(*value_cols)) if len(value_cols) > 1 else value_cols[0],
        )
        pairs.mapInArrow(self._send, "sent bigint").write.format("noop").mode(
            "append"
        ).save()

    def exists(self) -> bool:
        with closing(self.connect()) as client:
            return bool(client.exists(self.name))

    def content(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read all entries and deduplicate them, since ``HSCAN`` may return an entry more than once.

        The scan runs in a single task because a hash is stored on one server and read with one cursor.
        """
        key_field, *value_fields = StructType.fromDDL(schema)
        entries = (
            spark.range(1, numPartitions=1)
            .mapInArrow(self._scan, "key string, value string")
            .distinct()
        )
        value = (
            F.from_json("value", StructType(value_fields))
            if len(value_fields) > 1
            else F.struct("value")
        )
        return entries.select(
            F.col("key").alias(key_field.name),
            F.inline(F.array(value.cast(StructType(value_fields)))),
        )

    def _scan(self, _: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(self.connect()) as client:
            for pairs in batched(client.hscan_iter(self.name), 10_000):
                yield pa.record_batch(
                    [pa.array(column, pa.string()) for column in zip(*pairs)],
                    ["key", "value"],
                )

    def _send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(self.connect()) as client:
            for batch in batches:
                keys, values = (column.to_pylist() for column in batch.columns)
                client.hset(self.name, mapping=dict(zip(keys, values)))
                yield pa.record_batch({"sent": [batch.num_rows]})
