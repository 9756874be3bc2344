"""Express updating query results as changelogs that a consumer can apply in order."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.operators.ordered import (
    OrderedWindowFn,
    running_count,
    running_min,
    running_sum,
    with_ordered,
)
from clicktide.storage import materialize, scratch_folder

# Values of `change_kind`: an inserted row, and the before and after images of an updated row.
INSERT = "+I"
RETRACT = "-U"
UPDATE = "+U"


def explode_changes(
    df: DataFrame, old: Column, new: Column, value_col: str
) -> DataFrame:
    """Explode each row into the changes from ``old`` (null for inserts) to ``new``, with the value in ``value_col``."""

    def build_change(kind: str, value: Column) -> Column:
        return F.struct(F.lit(kind).alias("change_kind"), value.alias(value_col))

    changes = F.when(
        old.isNull() & new.isNotNull(), F.array(build_change(INSERT, new))
    ).when(old != new, F.array(build_change(RETRACT, old), build_change(UPDATE, new)))
    return df.select("*", F.inline(changes))


def count_changelog(
    df: DataFrame,
    key_col: str,
    order_col: str,
    value_col: str,
    window_fn: OrderedWindowFn = with_ordered,
) -> DataFrame:
    """Return the changes that each row makes to ``SELECT key_col, count(value_col) AS views GROUP BY key_col``."""
    increments = df.select(
        order_col, key_col, F.col(value_col).isNotNull().cast("bigint").alias("_step")
    )
    totals = window_fn(
        increments,
        [key_col],
        [order_col],
        _position=running_count(),
        _total=running_sum(F.col("_step")),
    )
    prev_total = F.when(F.col("_position") > 1, F.col("_total") - F.col("_step"))
    return explode_changes(totals, prev_total, F.col("_total"), "views").select(
        order_col, "change_kind", key_col, "views"
    )


def top_changelog(
    df: DataFrame,
    item_col: str,
    order_col: str,
    top_n: int,
    window_fn: OrderedWindowFn = with_ordered,
    materialize_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the changes that each row makes to the running ranking of the ``top_n`` most frequent non-null items.

    Counts only increase, so the entry at each rank can only improve and is a running minimum over that rank's
    candidates. Each row makes its item's new count a candidate for rank 1. The losing entry becomes a candidate
    for rank 2, and so on, until the item's previous rank is reached.
    ``materialize_fn`` stores the intermediate rows between ranks; a micro-batch passes its cache function. By default
    they are written to scratch tables, and only the result is kept.
    """
    if materialize_fn is None:
        with scratch_folder(df.sparkSession, "places") as scratch:
            materialize_scratch = partial(materialize, label="offers", parent=scratch)
            return materialize(
                top_changelog(
                    df, item_col, order_col, top_n, window_fn, materialize_scratch
                ),
                "ranking-changes",
            )
    item_counts = window_fn(
        df.select(order_col, item_col), [item_col], [order_col], _count=running_count()
    )
    entries = item_counts.select(
        order_col,
        item_col,
        F.struct((-F.col("_count")).alias("rank"), item_col).alias("_offer"),
    )
    candidate = F.col("_offer")
    current = F.col("_holder")
    for rank in range(1, top_n + 1):
        entries = window_fn(
            materialize_fn(entries),
            [],
            [order_col],
            _holder=running_min(candidate, before=True),
        )
        rank_change = F.struct(
            F.lit(rank).alias("place"),
            current.alias("old"),
            F.least(current, candidate).alias("new"),
        )
        entries = entries.withColumns(
            {
                f"_place_{rank}": F.when(
                    current.isNull() | (candidate < current), rank_change
                ),
                "_offer": F.when(
                    candidate.isNotNull() & (current[item_col] != F.col(item_col)),
                    F.greatest(current, candidate),
                ),
            }
        ).drop("_holder")
    rank_changes = entries.select(
        order_col,
        F.inline(F.array(*(f"_place_{rank}" for rank in range(1, top_n + 1)))),
    )
    return explode_changes(rank_changes, F.col("old"), F.col("new"), "entry").select(
        order_col,
        "place",
        "change_kind",
        F.col("entry")[item_col].alias(item_col),
        (-F.col("entry.rank")).alias("views"),
    )
