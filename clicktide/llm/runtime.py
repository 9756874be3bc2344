"""Spark execution helpers: Arrow UDFs over text blocks, worker-local state and materialized intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import Iterator, Tuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from clicktide.llm.arrays import run_start_mask
from clicktide.llm.texts import BLOCK_BYTES, text_blocks
from clicktide.session import overridden
from clicktide.storage import Folder, materialize

Columns = Sequence[pa.Array | np.ndarray | list]

_MATERIALIZE_SETTINGS = {
    # A materialized step's shuffle files are never read again, so Spark can delete them immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("binary"), F.lit(b""))


def text_digest() -> Column:
    return F.unhex(F.sha2(text_bytes(), 256))


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    excluded = {name.lower() for name in names}
    return [
        F.col(f"`{name.replace('`', '``')}`")
        for name in df.columns
        if name.lower() not in excluded
    ]


def with_lookup_columns(
    df: DataFrame, lookup_df: DataFrame, **join_keys: Column
) -> DataFrame:
    """Add the non-key columns of ``lookup_df`` with a null-safe left join. Its join keys must be unique."""
    prefix = "_"
    while any(name.startswith(prefix) for name in df.columns):
        prefix += "_"
    left_prefix = f"{prefix}wanted_"
    right_prefix = f"{prefix}found_"
    # Precompute the join keys so that text used only to derive a key is not shuffled.
    keyed_df = df.select(
        "*", *(key.alias(left_prefix + name) for name, key in join_keys.items())
    )
    join_conditions = [
        F.col(left_prefix + name).eqNullSafe(F.col(right_prefix + name))
        for name in join_keys
    ]
    joined_df = keyed_df.join(
        lookup_df.toDF(*(right_prefix + name for name in lookup_df.columns)),
        join_conditions,
        "left",
    )
    value_cols = [name for name in lookup_df.columns if name not in join_keys]
    return joined_df.select(
        *columns_except(df, value_cols),
        *(F.col(right_prefix + name).alias(name) for name in value_cols),
    )


def with_arrow_columns(
    df: DataFrame,
    schema_ddl: str,
    compute: Callable[..., Iterable[Columns]],
    *input_cols: Column,
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``compute`` to Arrow arrays of ``input_cols``.

    ``compute`` yields its output in one or more consecutive chunks. Only the input columns are serialized to Python.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def to_struct_array(columns: Columns) -> pa.Array:
        arrays = [
            (
                column.cast(field.type)
                if isinstance(column, pa.Array)
                else pa.array(column, field.type)
            )
            for column, field in zip(columns, arrow_fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    # Spark infers the UDF type from these type hints and only recognizes the generics from the typing module.
    @F.arrow_udf(schema)
    def compute_udf(batches: Iterator[Tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(
                to_struct_array,
                compute(*batch) if isinstance(batch, tuple) else compute(batch),
            )

    # The generator blocks predicate pushdown on the new columns, so the UDF runs only once per row.
    return df.select(
        *columns_except(df, schema.names), F.inline(F.array(compute_udf(*input_cols)))
    )


def with_text_block_columns(
    df: DataFrame,
    schema_ddl: str,
    compute: Callable[..., Columns],
    *input_cols: Column,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``compute`` to each text block and its rows of ``input_cols``."""

    def compute_blocks(texts: pa.Array, *input_arrays: pa.Array) -> Iterator[Columns]:
        for row_slice, block in text_blocks(texts, block_bytes):
            yield compute(block, *(array[row_slice] for array in input_arrays))

    return with_arrow_columns(df, schema_ddl, compute_blocks, text_bytes(), *input_cols)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by integer keys so that no group spans batches. Yield each batch with its group offsets.

    The caller is responsible for bounding group size.
    """
    buffered: list[pa.RecordBatch] = []

    def get_group_offsets(batch: pa.RecordBatch) -> np.ndarray:
        return np.append(
            np.flatnonzero(run_start_mask(*(batch[key].to_numpy() for key in keys))),
            len(batch),
        )

    for batch in filter(len, batches):
        last_group_start = get_group_offsets(batch)[-2]
        if last_group_start:
            output_batch = (
                pa.concat_batches([*buffered, batch[:last_group_start]])
                if buffered
                else batch[:last_group_start]
            )
            buffered.clear()
            yield output_batch, get_group_offsets(output_batch)
        buffered.append(batch[last_group_start:])
    if buffered:
        output_batch = pa.concat_batches(buffered)
        yield output_batch, get_group_offsets(output_batch)


class WorkerLocal:
    """An object built lazily from broadcast arguments, once per Python worker, and reused across tasks.

    The object may cache state, but results must not depend on it: a replacement worker rebuilds it from scratch.
    """

    def __init__(self, spark: SparkSession, factory: Callable, *ingredients: object):
        self._build = factory
        self._broadcast = spark.sparkContext.broadcast({"ingredients": ingredients})

    def get(self):
        state = self._broadcast.value
        if "built" not in state:
            state["built"] = self._build(*state["ingredients"])
        return state["built"]

    def release(self) -> None:
        self._broadcast.destroy()


def materialize_step(
    df: DataFrame, label: str, parent: Folder | None = None
) -> DataFrame:
    """Write an intermediate result to shared storage so it survives executor loss, and clean up its shuffle files."""
    with overridden(df.sparkSession, _MATERIALIZE_SETTINGS):
        return materialize(df, label, parent)


def skew_join_totals(
    df: DataFrame, totals_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate on ``key`` so that AQE skew handling can split a hot key across tasks.

    This requires both sides to come directly from a shuffle, so a generator hides the aggregate's existing partitioning.
    """
    return df.join(
        totals_df.withColumn(key, F.explode(F.array(key))).hint("shuffle_hash"),
        key,
        how,
    )


def sample_texts(documents: DataFrame, sample_size: int) -> DataFrame:
    """Return a uniform random sample of about ``sample_size`` full texts as a binary ``text`` column."""
    fraction = min(1.0, sample_size / max(documents.count(), 1))
    return documents.sample(fraction, seed=0).select(text_bytes().alias("text"))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
