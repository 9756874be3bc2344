"""Funnel analysis: the number of steps completed within a time limit of each entry event."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.time import saturating_add_ms
from clicktide.operators.ordered import running_min, with_ordered
from clicktide.storage import Folder, materialize


def compute_funnel_depth(
    events_df: DataFrame,
    key: str,
    order: Sequence[str],
    steps: Sequence[Column],
    within_ms: int,
    scratch: Folder,
) -> DataFrame:
    """Return the key, order columns and number of ``steps`` completed for each event matching the first step.

    The first ``order`` column is the event time. Later steps must occur in sequence, less than ``within_ms`` after the
    entry event; other events may occur in between. Matching the earliest next step is always optimal, so paths are
    built backwards from the last step, prepending each event to the first path that follows it. This avoids a pairwise
    self-join. The result depends on tables in ``scratch``.
    """
    if not steps:
        raise ValueError("a funnel needs at least one step")
    time_ms = F.col(order[0])
    reverse_order = {f"_{name}_backwards": F.bitwise_not(name) for name in order}
    paths_df = events_df.filter(steps[-1]).select(
        key, *order, F.array(time_ms).alias("times")
    )
    for step in reversed(steps[:-1]):
        union_df = (
            events_df.filter(step)
            .select(key, *order)
            .unionByName(paths_df, allowMissingColumns=True)
        )
        union_df = union_df.withColumns(
            {**reverse_order, "_is_path": F.col("times").isNotNull().cast("int")}
        )
        next_path = running_min(
            F.when(F.col("_is_path") == 1, F.struct(*order, "times"))
        )
        step_df = with_ordered(
            union_df, [key], [*reverse_order, "_is_path"], _next=next_path
        ).filter("_is_path = 0")
        step_times = F.coalesce(
            F.array_prepend("_next.times", time_ms), F.array(time_ms)
        )
        paths_df = materialize(
            step_df.select(key, *order, step_times.alias("times")), "paths", scratch
        )
    valid_times = F.filter(
        "times",
        lambda step_ms, i: (i == 0)
        | (step_ms <= saturating_add_ms(time_ms, within_ms - 1)),
    )
    return paths_df.select(key, *order, F.size(valid_times).alias("steps"))
