"""Event pattern matching per key. All matches are returned, including overlapping ones."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.numeric import with_range_index
from clicktide.functions.time import saturating_add_ms
from clicktide.operators.joins import as_of_join
from clicktide.operators.ordered import (
    OrderedWindowFn,
    SlicePlan,
    previous,
    running_max,
    running_min,
    running_sum,
    with_ordered,
)
from clicktide.operators.skew import broadcast_if_small
from clicktide.sources.tables import from_rows

MAX_BROADCAST_RULES = 10_000


def match_adjacent(
    events: DataFrame,
    key: str,
    order: Sequence[str],
    conditions: Sequence[Column],
    window_fn: OrderedWindowFn = with_ordered,
) -> DataFrame:
    """Find consecutive events that satisfy ``conditions`` in order, such as ``[is_failure] * 3``.

    Returns the last event of each match, with all of the match's events in ``matched`` as an array of structs.
    """
    lags = range(len(conditions) - 1, -1, -1)
    event = F.struct(*(name for name in events.columns if name != key))
    lag_cols = {
        f"_met_{lag}": previous(condition, lag)
        for lag, condition in zip(lags, conditions)
    }
    lag_cols |= {f"_event_{lag}": previous(event, lag) for lag in lags}
    return (
        window_fn(events, [key], order, **lag_cols)
        .filter(reduce(and_, (F.col(f"_met_{lag}") for lag in lags)))
        .select(
            *events.columns,
            F.array(*(f"_event_{lag}" for lag in lags)).alias("matched"),
        )
    )


def match_next(
    events: DataFrame,
    key: str,
    order: Sequence[str],
    is_start: Column,
    is_end: Column,
    within_ms: int,
) -> DataFrame:
    """Return each ``is_start`` event with the next ``is_end`` event in the struct ``closed_by``.

    The first ``order`` column is the timestamp. ``closed_by`` is null unless the end event occurs strictly before
    ``deadline_ms``. Other events are ignored, and one end event can match several start events.
    """
    time_col = order[0]
    descending_cols = {f"_{name}_backwards": F.bitwise_not(name) for name in order}
    event = F.struct(
        *order, *(name for name in events.columns if name not in (key, *order))
    )
    candidates = events.filter(is_start | is_end).withColumns(descending_cols)
    is_before_deadline = F.col("_next")[time_col] <= saturating_add_ms(
        F.col(time_col), within_ms - 1
    )
    return (
        with_ordered(
            candidates,
            [key],
            list(descending_cols),
            _next=running_min(F.when(is_end, event), before=True),
        )
        .filter(is_start)
        .select(
            *events.columns,
            F.try_add(time_col, F.lit(within_ms)).alias("deadline_ms"),
            F.when(is_before_deadline, F.col("_next")).alias("closed_by"),
        )
    )


def with_preceding_run_length(
    events: DataFrame, key: str, order: Sequence[str], in_run: Column
) -> DataFrame:
    """Return each non-``in_run`` event with the ``run_length`` of the ``in_run`` events immediately before it."""
    slice_plan = SlicePlan.plan(events, [key], order)
    in_run = F.coalesce(in_run, F.lit(False))
    run_boundaries = slice_plan.annotate(
        events, _so_far=running_sum(in_run.cast("int"))
    ).filter(~in_run)
    annotated_df = slice_plan.annotate(
        run_boundaries, _at_last_break=running_max(F.col("_so_far"), before=True)
    )
    run_length = F.col("_so_far") - F.coalesce("_at_last_break", F.lit(0))
    return annotated_df.select(*events.columns, run_length.alias("run_length"))


def action_pairs(
    actions: DataFrame, window_fn: OrderedWindowFn = with_ordered
) -> DataFrame:
    """Rename ``action_name`` to ``action2`` and add the user's previous action as ``action1``."""
    pairs = window_fn(actions, ["user_id"], ["seq"], action1=previous("action_name"))
    return pairs.withColumnRenamed("action_name", "action2")


def count_rule_hits(pairs: DataFrame, rules: DataFrame) -> DataFrame:
    """Count ``hits`` and distinct ``hit_users`` per (``action1``, ``action2``) rule, including rules with no hits."""
    join_keys = ["action1", "action2"]
    grouped_hits = pairs.join(broadcast_if_small(rules), join_keys, "semi").groupBy(
        *join_keys
    )
    hit_counts = grouped_hits.agg(
        F.count("*").alias("hits"), F.count_distinct("user_id").alias("hit_users")
    )
    return rules.join(hit_counts, join_keys, "left").fillna(0, ["hits", "hit_users"])


def match_active_rule(
    pairs: DataFrame, rules: DataFrame, max_broadcast: int = MAX_BROADCAST_RULES
) -> DataFrame:
    """Return the action pairs that match the rule active at their ``arrival_ms``, with its ``rule_id``.

    Each rule supersedes the previous one at its ``valid_from_ms``; ties go to the highest ``rule_id``.
    Uses a broadcast join for up to ``max_broadcast`` rules and an as-of join otherwise.
    """
    rule_versions = rules.select(
        "valid_from_ms",
        "rule_id",
        F.col("action1").alias("_first"),
        F.col("action2").alias("_second"),
    )
    sorted_rules = (
        rule_versions.orderBy("valid_from_ms", "rule_id")
        .limit(max_broadcast + 1)
        .collect()
    )
    if len(sorted_rules) <= max_broadcast:
        indexed_rules = from_rows(
            pairs.sparkSession,
            [(*rule, rule_no) for rule_no, rule in enumerate(sorted_rules, start=1)],
            f"{rule_versions.schema.toDDL()}, _rule_no int",
        )
        start_times = [rule.valid_from_ms for rule in sorted_rules]
        joined_df = with_range_index(pairs, "_rule_no", "arrival_ms", start_times).join(
            F.broadcast(indexed_rules), "_rule_no"
        )
    else:
        joined_df = as_of_join(
            pairs,
            rule_versions,
            [],
            "arrival_ms",
            row_id="seq",
            since="valid_from_ms",
            version_id="rule_id",
        )
    is_match = (F.col("action1") == F.col("_first")) & (
        F.col("action2") == F.col("_second")
    )
    return joined_df.filter(is_match).select(*pairs.columns, "rule_id")
