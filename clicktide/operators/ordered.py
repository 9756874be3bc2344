"""Skew-resistant ordered window functions that split hot keys across tasks.

``Window.partitionBy(key).orderBy(...)`` sorts each key in a single task, which fails when one key
holds a third of the table, or when there is no partition key. :func:`with_ordered` gives the same
results using windows over *slices*, which are contiguous ranges of a key's rows:

1. A small sample identifies hot keys and their slice boundaries. Other keys are not split.
2. Running aggregates are computed within each slice and combined with the total of the key's
   preceding slices. There is one such total per boundary, so they can be broadcast.
3. For lookback functions, the last rows of each slice are replicated into the next slice.

Sampling only affects partitioning, never the results.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from clicktide.functions.numeric import (
    digit_sums,
    literal_array,
    mean_of_sums,
    with_range_index,
)
from clicktide.operators.skew import target_rows_per_task

SAMPLES_PER_SLICE = 32
MAX_SAMPLE_ROWS = 1_000_000

# Sample densely enough that only about 1 / _OVERLAP_RATIO of a slice's rows are replicated into the next slice.
_OVERLAP_RATIO = 16

_POSITION = "_place"
_SLICE = "_slice"
_HOME_SLICE = "_home_slice"


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """A cumulative aggregate over a key's rows. Nulls are ignored."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    before: bool

    def over(self, window: WindowSpec, row_filter: Column) -> Column:
        frame = window.rowsBetween(
            Window.unboundedPreceding, -1 if self.before else Window.currentRow
        )
        return self.aggregate(F.when(row_filter, self.value)).over(frame)


@dataclass(frozen=True, eq=False)
class LookbackFunction:
    """A window function over the current row and at most ``lookback`` preceding rows.

    Spark re-evaluates a window function for every reference, so arithmetic on its result belongs in ``finish``.
    """

    over: Callable[[WindowSpec], Column]
    lookback: int
    finish: Callable[[Column], Column] | None = None

    def __post_init__(self) -> None:
        if self.lookback < 0:
            raise ValueError(
                "a frame needs at least the current row, and cannot look ahead"
            )


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value,
        F.sum,
        lambda left, right: F.coalesce(left + right, left, right),
        before=False,
    )


def running_count() -> RunningAggregate:
    """Return the 1-based row number within each key."""
    return running_sum(F.lit(1))


def running_max(value: Column, *, before: bool = False) -> RunningAggregate:
    """Return the cumulative maximum, excluding the current row if ``before`` is set."""
    return RunningAggregate(value, F.max, F.greatest, before)


def running_min(value: Column, *, before: bool = False) -> RunningAggregate:
    """Return the cumulative minimum, excluding the current row if ``before`` is set."""
    return RunningAggregate(value, F.min, F.least, before)


def previous(value: Column | str, offset: int = 1) -> LookbackFunction:
    """Lag ``value`` by ``offset`` rows within each key, returning null if there is no such row."""
    return LookbackFunction(lambda window: F.lag(value, offset).over(window), offset)


def trailing(aggregate: Column, rows: int) -> LookbackFunction:
    """Return a rolling aggregate over the last ``rows`` rows, including the current row."""
    return LookbackFunction(
        lambda window: aggregate.over(window.rowsBetween(1 - rows, 0)), rows - 1
    )


def trailing_mean(value: Column, rows: int) -> LookbackFunction:
    """Return the exact mean of the non-null integers in the last ``rows`` rows, truncated toward zero."""
    return LookbackFunction(
        lambda window: digit_sums(value, window.rowsBetween(1 - rows, 0)),
        rows - 1,
        mean_of_sums,
    )


def get_running_aggregates(
    columns: Mapping[str, RunningAggregate | LookbackFunction],
) -> dict[str, RunningAggregate]:
    return {
        name: column
        for name, column in columns.items()
        if isinstance(column, RunningAggregate)
    }


def get_max_lookback(columns: Mapping[str, RunningAggregate | LookbackFunction]) -> int:
    return max(
        (
            column.lookback
            for column in columns.values()
            if isinstance(column, LookbackFunction)
        ),
        default=0,
    )


# Operators that only read preceding rows take `with_ordered` as an argument, so a streaming version can replace it.
OrderedWindowFn = Callable[..., DataFrame]


def with_ordered(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    plan_from: DataFrame | None = None,
    **columns: RunningAggregate | LookbackFunction,
) -> DataFrame:
    """Add window function columns, partitioned by ``keys`` and sorted ascending by ``order``.

    The ``order`` columns must be non-null integers that together uniquely identify a row within its key. Null is a
    valid key, and empty ``keys`` gives a global ordering.

    ``rows`` is evaluated several times, so it must be deterministic. If it is expensive, materialize it first, or
    pass an upstream DataFrame with the same rows as ``plan_from`` to sample instead.
    """
    slice_plan = SlicePlan.plan(
        rows if plan_from is None else plan_from, keys, order, get_max_lookback(columns)
    )
    return slice_plan.annotate(rows, **columns)


def nth_smallest(rows: DataFrame, column: str, n: int) -> int:
    """Return the exact ``n``-th smallest value (1-based) of a non-null integer column."""
    values_df = rows.select(column)
    counts_df = values_df.groupBy(column).agg(F.count("*").alias("_tally"))
    cumulative_df = SlicePlan.plan(values_df, [], [column]).annotate(
        counts_df, _reached=running_sum(F.col("_tally"))
    )
    return cumulative_df.filter(F.col("_reached") >= n).agg(F.min(column)).first()[0]


@dataclass(frozen=True)
class _SliceBoundary:
    key: tuple[str | None, ...]
    start: tuple[int, ...]
    overlap_start: tuple[int, ...]


@dataclass(frozen=True)
class SlicePlan:
    """The slice boundaries for hot keys, sorted ascending by key and order columns.

    A plan without lookback applies to any DataFrame with the same key and order columns, so later steps of a
    job can reuse it. A plan with lookback requires all the rows it was built from to be present.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    lookback: int
    cuts: tuple[_SliceBoundary, ...]

    @classmethod
    def plan(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        lookback: int = 0,
        *,
        one_in: int = 1,
    ) -> SlicePlan:
        """Choose slice boundaries from a sample of up to roughly ``MAX_SAMPLE_ROWS`` rows.

        If the input is expensive to compute, pass a random sample of its source with a fraction of ``1 / one_in``.
        """
        if not all(
            isinstance(rows.schema[name].dataType, IntegralType) for name in order
        ):
            raise TypeError(f"the order columns must be integers: {', '.join(order)}")
        total_rows = rows.count() * one_in
        stride = max(SAMPLES_PER_SLICE, _OVERLAP_RATIO * lookback)
        slice_size = max(
            target_rows_per_task(rows.sparkSession, total_rows),
            stride * one_in,
            total_rows * stride // MAX_SAMPLE_ROWS,
        )
        boundaries = []
        if total_rows > slice_size:
            positions_df = rows.select(
                *(F.col(key).cast("string") for key in keys), *order
            )
            sample = sorted(
                positions_df.sample(stride * one_in / slice_size, seed=0).collect(),
                key=_nulls_first_key,
            )
            for key, group in groupby(sample, key=lambda row: row[: len(keys)]):
                positions = [row[len(keys) :] for row in group]
                # Each sampled position is an actual row, so the overlap covers at least `lookback` rows.
                boundaries += [
                    _SliceBoundary(key, positions[i], positions[i - lookback])
                    for i in range(stride, len(positions), stride)
                ]
        return cls(tuple(keys), tuple(order), lookback, tuple(boundaries))

    def annotate(
        self, rows: DataFrame, **columns: RunningAggregate | LookbackFunction
    ) -> DataFrame:
        """Add the named window function columns to ``rows``."""
        if get_max_lookback(columns) > self.lookback:
            raise ValueError(
                f"these slices were planned to look back {self.lookback} rows at most"
            )
        if not self.cuts:
            return _with_window_columns(
                rows,
                Window.partitionBy(*self.keys).orderBy(*self.order),
                columns,
                F.lit(True),
            )

        sliced_df = self._with_slice(rows)
        window = Window.partitionBy(*self.keys, _SLICE).orderBy(*self.order)
        if self.lookback:
            is_original = F.col(_SLICE) == F.col(_HOME_SLICE)
            result_df = _with_window_columns(
                self._with_overlap(sliced_df), window, columns, is_original
            ).filter(is_original)
        else:
            result_df = _with_window_columns(sliced_df, window, columns, F.lit(True))
        if running_aggs := get_running_aggregates(columns):
            result_df = self._add_earlier_slices(result_df, sliced_df, running_aggs)
        return result_df.drop(_POSITION, _SLICE, _HOME_SLICE)

    def numbered(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add each row's slice index, which increases with the sort order and is null for keys that are not split."""
        return (
            self._with_slice(rows)
            .withColumn(output_col, F.when(self._may_be_cut(), F.col(_SLICE)))
            .drop(_POSITION, _SLICE)
        )

    def moved_to(self, starts_df: DataFrame) -> SlicePlan:
        """Return a plan whose slices start at the given rows. Pass at most one row per existing slice."""
        num_keys = len(self.keys)
        positions = (
            starts_df.select(self._position().alias("at")).select("at.*").collect()
        )
        boundaries = (
            _SliceBoundary(row[:num_keys], row[num_keys:], row[num_keys:])
            for row in sorted(positions, key=_nulls_first_key)
        )
        return SlicePlan(self.keys, self.order, 0, tuple(boundaries))

    def _position(self) -> Column:
        fields = [F.col(key).cast("string") for key in self.keys] + [
            F.col(name).cast("bigint") for name in self.order
        ]
        return F.struct(
            *(field.alias(f"f{index}") for index, field in enumerate(fields))
        )

    def _position_type(self) -> str:
        types = ["string"] * len(self.keys) + ["bigint"] * len(self.order)
        return f"struct<{', '.join(f'f{index}: {name}' for index, name in enumerate(types))}>"

    def _may_be_cut(self) -> Column:
        """Return a cheap predicate that lets small keys skip the boundary search and supports Parquet pushdown."""
        if not self.keys:
            return F.lit(True)
        first_key = F.col(self.keys[0]).cast("string")
        hot_keys = {boundary.key[0] for boundary in self.cuts}
        is_hot_key = first_key.isin(sorted(hot_keys - {None}))
        return (is_hot_key | first_key.isNull()) if None in hot_keys else is_hot_key

    def _with_slice(self, rows: DataFrame) -> DataFrame:
        """Assign each row a slice index, where slice ``n`` ends at boundary ``n``."""
        starts = [_as_struct(boundary.key + boundary.start) for boundary in self.cuts]
        positioned_df = rows.withColumn(
            _POSITION, F.when(self._may_be_cut(), self._position())
        )
        return with_range_index(
            positioned_df, _SLICE, _POSITION, starts, self._position_type()
        )

    def _with_overlap(self, sliced_df: DataFrame) -> DataFrame:
        """Replicate the last rows before each boundary into the next slice."""
        starts = literal_array(
            [
                _as_struct(boundary.key + boundary.overlap_start)
                for boundary in self.cuts
            ],
            self._position_type(),
        )
        slice_id = F.col(_HOME_SLICE)
        targets = F.when(
            F.col(_POSITION) >= F.get(starts, slice_id), F.array(slice_id, slice_id + 1)
        ).otherwise(F.array(slice_id))
        return sliced_df.withColumnRenamed(_SLICE, _HOME_SLICE).withColumn(
            _SLICE, F.explode(targets)
        )

    def _add_earlier_slices(
        self,
        partial_df: DataFrame,
        sliced_df: DataFrame,
        running_aggs: dict[str, RunningAggregate],
    ) -> DataFrame:
        """Combine per-slice running aggregates with the totals of the key's preceding slices."""
        boundaries = literal_array(
            [_as_struct(boundary.key) for boundary in self.cuts], self._position_type()
        )
        start_boundary = F.get(boundaries, F.col(_SLICE) - 1)
        same_key = [
            F.col(key).cast("string").eqNullSafe(start_boundary[f"f{i}"])
            for i, key in enumerate(self.keys)
        ]
        preceding_window = (
            Window.partitionBy(*self.keys)
            .orderBy(_SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        # Keep only slices that start at a boundary of the same key, leaving at most one row per boundary.
        totals_df = (
            sliced_df.filter(self._may_be_cut())
            .groupBy(*self.keys, _SLICE)
            .agg(
                *(
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in running_aggs.items()
                )
            )
            .withColumns(
                {
                    name: agg.aggregate(F.col(name)).over(preceding_window)
                    for name, agg in running_aggs.items()
                }
            )
            .filter(reduce(and_, same_key, start_boundary.isNotNull()))
        )
        totals_df = totals_df.toDF(*(f"_earlier_{name}" for name in totals_df.columns))
        conditions = [
            F.col(name).eqNullSafe(F.col(f"_earlier_{name}"))
            for name in (*self.keys, _SLICE)
        ]
        combined = {
            name: agg.combine(F.col(f"_earlier_{name}"), F.col(name))
            for name, agg in running_aggs.items()
        }
        return (
            partial_df.join(F.broadcast(totals_df), conditions, "left")
            .withColumns(combined)
            .drop(*totals_df.columns)
        )


def _with_window_columns(
    rows: DataFrame,
    window: WindowSpec,
    columns: Mapping[str, RunningAggregate | LookbackFunction],
    row_filter: Column,
) -> DataFrame:
    """Compute the columns over ``window``. Running aggregates only include rows that match ``row_filter``."""
    window_exprs, final_exprs = {}, {}
    for name, column in columns.items():
        window_exprs[name] = (
            column.over(window, row_filter)
            if isinstance(column, RunningAggregate)
            else column.over(window)
        )
        if isinstance(column, LookbackFunction) and column.finish:
            final_exprs[name] = column.finish(F.col(name))
    return rows.withColumns(window_exprs).withColumns(final_exprs)


def _nulls_first_key(row: Sequence) -> list[tuple]:
    return [(value is not None, value) for value in row]


def _as_struct(values: Sequence) -> dict[str, object]:
    return {f"f{index}": value for index, value in enumerate(values)}
