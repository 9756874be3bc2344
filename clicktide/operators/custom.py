"""User-defined operators: batch mappings with setup and teardown hooks, and table aggregates."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.operators.skew import lane, get_shuffle_partitions


def map_with_lifecycle(
    df: DataFrame,
    schema: str,
    map_fn: Callable[[pa.RecordBatch, Any], pa.RecordBatch],
    setup: Callable[[int], Any],
    teardown: Callable[[Any], None],
) -> DataFrame:
    """Map a batch or streaming DataFrame in Arrow batches, using a per-task resource.

    ``setup`` takes the partition ID and returns the resource. ``map_fn`` takes each batch and the resource.
    ``teardown`` is called with the resource after the last batch, even if the partition is empty or the task fails.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resource = setup(TaskContext.get().partitionId())
        try:
            for batch in batches:
                yield map_fn(batch, resource)
        finally:
            teardown(resource)

    return df.mapInArrow(map_partition, schema)


@dataclass(frozen=True)
class TableAggregate:
    """An aggregate that returns multiple rows per group, defined by two functions on array columns.

    ``shrink`` partially aggregates any subset of a group's values and is applied again to merge the partial
    results. ``to_rows`` converts the final result to an array of structs, one per output row.
    """

    shrink: Callable[[Column], Column]
    to_rows: Callable[[Column], Column]


def top_n_aggregate(n: int, output_col: str) -> TableAggregate:
    """Build an aggregate that returns the top ``n`` values as (``place``, ``output_col``). Ties get distinct ranks."""
    return TableAggregate(
        shrink=lambda values: F.slice(F.sort_array(values, asc=False), 1, n),
        to_rows=lambda top: F.transform(
            top,
            lambda value, i: F.struct((i + 1).alias("place"), value.alias(output_col)),
        ),
    )


def aggregate_to_rows(
    df: DataFrame, group_cols: Sequence[str], value_col: str, aggregate: TableAggregate
) -> DataFrame:
    """Apply ``aggregate`` to the non-null values of each group.

    Rows are first salted by a hash of all columns, with as many salt values as there are shuffle partitions.
    """
    partial_df = df.groupBy(
        *group_cols, lane(get_shuffle_partitions(df.sparkSession), *df.columns)
    ).agg(aggregate.shrink(F.collect_list(value_col)).alias("_kept"))
    merged_df = partial_df.groupBy(*group_cols).agg(
        aggregate.shrink(F.flatten(F.collect_list("_kept"))).alias("_kept")
    )
    return merged_df.select(*group_cols, F.inline(aggregate.to_rows(F.col("_kept"))))
