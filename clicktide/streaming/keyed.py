"""Persistent per-key state, backed by Spark's state store, for steps that process whole micro-batches.

Spark's built-in stateful functions send all rows for a key to one Python task. Here the store is accessed through an
aggregation that keeps the latest state per key. Input rows contribute only their keys, combined map-side, and in update
mode it emits just those keys alongside the rows. The step, a regular DataFrame job that can split a hot key, writes its
state updates to a changelog directory that the next micro-batch feeds back into the aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clicktide.sinks.tables import PartLog
from clicktide.streaming.clock import without_end_marker
from clicktide.streaming.queries import MicroBatch, start_steps

_IS_ROW = "_is_row"
_STATE = "_state"
_VERSION = "_version"

_union = partial(DataFrame.unionByName, allowMissingColumns=True)


class KeyedState:
    """The state at the start of a micro-batch, for the keys in that batch and any prefetched with :meth:`expect`."""

    def __init__(self, keys: Sequence[str], entries: DataFrame) -> None:
        self.keys = list(keys)
        self.changes: list[DataFrame] = []
        self._entries = entries

    def of(self, df: DataFrame, schema: StructType) -> DataFrame:
        """Look up any existing state for the keys in ``df``. ``schema`` describes the rows passed to :meth:`update`."""
        lookup_keys_df = df.select(
            *(F.col(key).alias(f"_wanted_{key}") for key in self.keys)
        ).distinct()
        join_condition = [
            F.col(key).eqNullSafe(F.col(f"_wanted_{key}")) for key in self.keys
        ]
        value_schema = StructType(
            [field for field in schema if field.name not in self.keys]
        )
        matched_df = self._entries.join(lookup_keys_df, join_condition, "semi")
        return matched_df.select(
            *self.keys, F.inline(F.array(F.from_json(_STATE, value_schema)))
        )

    def update(self, updates_df: DataFrame) -> None:
        """Upsert the state for each key in ``updates_df``, using the non-key columns as the new value."""
        value_struct = F.struct(
            *(name for name in updates_df.columns if name not in self.keys)
        )
        self.changes.append(
            updates_df.select(*self.keys, F.to_json(value_struct).alias(_STATE))
        )

    def expect(self, df: DataFrame) -> None:
        """Prefetch the state of the keys in ``df`` for the next micro-batch, even if it has no rows for them."""
        self.changes.append(df.select(*self.keys))


def start_keyed_steps(
    stream: DataFrame,
    keys: Sequence[str],
    step: Callable[[MicroBatch, KeyedState], None],
    folder: str,
) -> StreamingQuery:
    """Start a query like ``start_steps``, with per-key state. A batch's cost does not grow with keys outside it."""
    spark = stream.sparkSession
    changelog, carryover_log = (
        PartLog(spark, f"{folder}/state/{name}") for name in ("changes", "unused")
    )
    keys_df = without_end_marker(stream).select(*keys)
    keys_df = keys_df.withColumns(
        {_STATE: F.lit(None).cast("string"), _VERSION: F.lit(None).cast("bigint")}
    )
    latest_state = F.max_by(
        _STATE, F.when(F.col(_STATE).isNotNull(), F.col(_VERSION))
    ).alias(_STATE)
    state_df = (
        keys_df.union(changelog.stream(keys_df.schema)).groupBy(*keys).agg(latest_state)
    )

    def process_batch(batch: MicroBatch) -> None:
        # A state-only batch reports a sort order that Spark's cache cannot resolve. The generator discards it.
        batch_df = batch.cache(batch.delivered.select(F.inline(F.array(F.struct("*")))))
        input_batch = batch.narrowed_to(
            batch_df.filter(_IS_ROW).select(*stream.columns)
        )
        entries = batch_df.filter(F.col(_IS_ROW).isNull()).select(*keys, _STATE)
        if carryover_log.part(batch.number - 1).exists():
            entries = entries.union(carryover_log.read([batch.number - 1])).distinct()
        if input_batch.is_empty and batch.number:
            # Only the changelog triggered this batch. Carry the fetched state over to the next batch with input rows.
            batch.write(carryover_log.publish, entries)
        else:
            state = KeyedState(keys, entries)
            step(input_batch, state)
            if state.changes and not input_batch.is_last:
                version = F.lit(batch.number).cast("bigint")
                batch.write(
                    changelog.publish,
                    reduce(_union, state.changes).withColumn(_VERSION, version),
                )
        for log in (changelog, carryover_log):
            log.retire(batch.number - 1)

    combined_df = _union(
        stream.withColumn(_IS_ROW, F.lit(True)),
        state_df.filter(F.col(_STATE).isNotNull()),
    )
    return start_steps(combined_df, process_batch, folder, mode="update")
