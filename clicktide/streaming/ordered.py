"""Order-dependent operators on streams.

Spark does not support ``OVER`` on streams. To avoid implementing each operator twice, the batch operator
runs on every micro-batch with a :class:`Continuation` in place of ``with_ordered``. The continuation restores
per-key state from earlier batches. Skewed keys are split exactly as in a batch job.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktide.operators.ordered import (
    LookbackFunction,
    RunningAggregate,
    SlicePlan,
    get_max_lookback,
    get_running_aggregates,
)
from clicktide.streaming.clock import EventClock
from clicktide.streaming.keyed import KeyedState, start_keyed_steps
from clicktide.streaming.progress import release_in_time_order
from clicktide.streaming.queries import MicroBatch

OrderedOperator = Callable[[DataFrame, "Continuation"], DataFrame]

_IS_NEW = "_fresh"
_TAIL = "_tail"
_GLOBAL_KEY = "_only_key"


class Continuation:
    """Replacement for ``with_ordered`` that evaluates a micro-batch as if all earlier rows preceded it.

    Each key's state holds its running aggregates and its last few rows, which are prepended to its new rows. Keyed
    state lives in Spark's state store and supports one call per step, using the same keys as ``state``. Calls without
    keys have a single state row, which is saved directly for the next batch.
    """

    def __init__(self, batch: MicroBatch, state: KeyedState | None = None) -> None:
        self.cache = batch.cache
        self._batch, self._unused_state = batch, state
        self._names = (f"ordered-{index}" for index in count())

    def __call__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        plan_from: DataFrame | None = None,
        **columns: RunningAggregate | LookbackFunction,
    ) -> DataFrame:
        lookback = get_max_lookback(columns)
        running_aggs = get_running_aggregates(columns)
        input_aggs = {f"_input_{name}": agg for name, agg in running_aggs.items()}
        helper_cols = (
            {_IS_NEW: F.lit(1)} if keys else {_IS_NEW: F.lit(1), _GLOBAL_KEY: F.lit(0)}
        )
        state_keys = keys or [_GLOBAL_KEY]
        order = [_IS_NEW, *order]

        combined_df = rows.withColumns(
            helper_cols | {name: agg.value for name, agg in input_aggs.items()}
        )
        new_df = (rows if plan_from is None else plan_from).withColumns(helper_cols)
        if keys:
            state = self._claim_state(keys)
            previous_df = state.of(
                new_df,
                _pack_state(combined_df, keys, order, input_aggs, lookback).schema,
            )
            save_state = state.update
        else:
            state_name = next(self._names)
            previous_df = self._batch.kept(state_name)
            save_state = partial(self._batch.keep, state_name)
        if self._batch.number and previous_df is not None:
            combined_df = combined_df.unionByName(
                self.cache(_unpack_state(previous_df, state_keys, input_aggs)),
                allowMissingColumns=True,
            )
        save_state(_pack_state(combined_df, state_keys, order, input_aggs, lookback))

        resumed_aggs = {
            name: replace(agg, value=F.col(f"_input_{name}"))
            for name, agg in running_aggs.items()
        }
        annotated_df = SlicePlan.plan(new_df, keys, order, lookback).annotate(
            combined_df, **(columns | resumed_aggs)
        )
        return annotated_df.filter(F.col(_IS_NEW) == 1).select(*rows.columns, *columns)

    def _claim_state(self, keys: Sequence[str]) -> KeyedState:
        state, self._unused_state = self._unused_state, None
        if state is None or state.keys != list(keys):
            raise ValueError(
                f"this step has no state left that is keyed by {', '.join(keys)}"
            )
        return state


def _pack_state(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    input_aggs: Mapping[str, RunningAggregate],
    lookback: int,
) -> DataFrame:
    """Return one state row per key, with each input's aggregate and the last ``lookback`` rows, if any."""
    agg_exprs = [
        agg.aggregate(F.col(name)).alias(name) for name, agg in input_aggs.items()
    ]
    if not lookback:
        return df.groupBy(*keys).agg(*agg_exprs)
    recency_rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*map(F.desc, order))
    )
    row_struct = F.struct(
        *(name for name in df.columns if name not in (*keys, *input_aggs, _IS_NEW))
    )
    state_rows_df = df.select(
        *keys, row_struct.alias(_TAIL), recency_rank.alias("_age")
    ).filter(F.col("_age") <= lookback)
    if input_aggs:
        state_rows_df = state_rows_df.unionByName(
            df.select(*keys, *input_aggs), allowMissingColumns=True
        )
    return state_rows_df.groupBy(*keys).agg(
        *agg_exprs, F.collect_list(_TAIL).alias(_TAIL)
    )


def _unpack_state(
    state_df: DataFrame, keys: Sequence[str], input_aggs: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Explode packed state back into rows. Only one row per key holds the aggregates."""
    if _TAIL in state_df.columns:
        agg_cols = (
            F.when(F.col("_at") == 0, F.col(name)).alias(name) for name in input_aggs
        )
        state_df = state_df.select(
            "*", F.posexplode(_TAIL).alias("_at", "_row")
        ).select(*keys, "_row.*", *agg_cols)
    return state_df.withColumn(_IS_NEW, F.lit(0))


def start_ordered(
    stream: DataFrame,
    operator: OrderedOperator,
    folder: str,
    clock: EventClock | None = None,
    keys: Sequence[str] = ("user_id",),
) -> StreamingQuery:
    """Apply ``operator(rows, ordered)`` incrementally to the whole stream, with state keyed by ``keys``.

    Without a clock, rows are processed in arrival order. With one, they are buffered and processed in event-time order.
    """

    def process_batch(batch: MicroBatch, state: KeyedState) -> None:
        df = batch.rows
        if clock is not None:
            released = release_in_time_order(batch, clock)
            df = released.rows
            state.expect(released.held)
        batch.emit(operator(df, Continuation(batch, state)))

    return start_keyed_steps(stream, keys, process_batch, folder)
