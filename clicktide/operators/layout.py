"""Sharding operators. Each adds a ``shard_no`` column derived from the row's physical partition.

Partition ``p`` belongs to shard ``p % num_shards``. Small tables have one partition per shard; large ones have several,
so no single task processes a whole shard. ``write.partitionBy("shard_no")`` writes one directory per shard.
"""

from __future__ import annotations

import re
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.operators.ordered import running_count, with_ordered
from clicktide.operators.skew import MAX_TASK_ROWS, lane

_UNHASHABLE_TYPE = re.compile(r"\bmap<|\bvariant\b(?!:)")


def shard_by(
    df: DataFrame, num_shards: int, shard_expr: Column, parts: int | None = None
) -> DataFrame:
    """Assign each row to shard ``shard_expr`` modulo ``num_shards``. Nulls go to shard 0.

    Each shard is hash-partitioned into ``parts`` partitions. By default, ``parts`` is derived by counting the rows.
    """
    parts = parts or _parts_per_shard(df)
    shard = F.coalesce(F.pmod(shard_expr, F.lit(num_shards)).cast("int"), F.lit(0))
    hashable_cols = [
        f"`{name}`" for name, dtype in df.dtypes if not _UNHASHABLE_TYPE.search(dtype)
    ]
    partitioned_df = df.repartitionById(
        num_shards * parts, shard + num_shards * lane(parts, shard, *hashable_cols)
    )
    return partitioned_df.withColumn("shard_no", F.spark_partition_id() % num_shards)


def _parts_per_shard(df: DataFrame) -> int:
    """Return enough partitions for one shard to hold all rows. Streams cannot be counted, so they default to 1."""
    return 1 if df.isStreaming else max(1, ceil(df.count() / MAX_TASK_ROWS))


def shard_at_random(
    df: DataFrame, num_shards: int, row_id: str, seed: int = 0
) -> DataFrame:
    """Assign rows to shards uniformly at random. Hashing the row ID keeps task retries deterministic."""
    return shard_by(df, num_shards, F.xxhash64(row_id, F.lit(seed)))


def shard_round_robin(df: DataFrame, num_shards: int, order: str) -> DataFrame:
    """Assign rows to shards round-robin, so shard sizes differ by at most one row.

    ``repartition(n)`` saves a shuffle, but distributes each input split separately and can be off by one row per split.
    """
    numbered_df = with_ordered(df, [], [order], _turn=running_count())
    return shard_by(
        numbered_df, num_shards, F.col("_turn") - 1, _parts_per_shard(df)
    ).drop("_turn")
