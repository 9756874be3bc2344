"""Top-N reports. Ties are broken by item in code point order, with nulls last."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.operators.ordered import (
    OrderedWindowFn,
    running_count,
    running_max,
    with_ordered,
)
from clicktide.operators.transforms import explode_with_position
from clicktide.operators.windows import BOUNDS, TimeWindows, count_views_per_window


def _rank_order(item_col: str, count_col: str) -> list[Column]:
    return [F.col(count_col).desc(), F.col(item_col).asc_nulls_last()]


def top_per_group(
    counts: DataFrame,
    group_cols: Sequence[str],
    item_col: str,
    top_n: int,
    count_col: str = "views",
) -> DataFrame:
    """Return the ``top_n`` items per group, with their rank in ``place``.

    Spark plans the filter as a limit on both sides of the shuffle, so each task shuffles at most
    ``top_n`` rows per group.
    """
    rank = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*_rank_order(item_col, count_col))
    )
    return counts.select(*group_cols, rank.alias("place"), item_col, count_col).filter(
        F.col("place") <= top_n
    )


def top_overall(
    counts: DataFrame, item_col: str, top_n: int, count_col: str = "views"
) -> DataFrame:
    """Return the ``top_n`` items overall, with their rank in ``place``."""
    entry = F.struct(-F.col(count_col), F.col(item_col).isNull(), item_col, count_col)
    top_items = counts.orderBy(*_rank_order(item_col, count_col)).limit(top_n)
    sorted_entries = top_items.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    ranked_df = explode_with_position(
        sorted_entries, F.col("entries"), "place", "entry"
    )
    return ranked_df.select("place", f"entry.{item_col}", f"entry.{count_col}")


def window_top(
    df: DataFrame,
    windows: TimeWindows,
    item_col: str,
    top_n: int,
    time_col: str = "ts_ms",
    counted: str = "*",
) -> DataFrame:
    """Return the ``top_n`` most frequent values of ``item_col`` in each window."""
    return top_per_group(
        count_views_per_window(df, windows, [item_col], time_col, counted),
        BOUNDS,
        item_col,
        top_n,
    )


def with_running_leader(
    df: DataFrame,
    item_col: str,
    order_col: str,
    window_fn: OrderedWindowFn = with_ordered,
    store: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add each item's running ``item_count``, and the ``leader`` and ``leader_count`` as of each row.

    Ties go to the most recent item. The counts are read twice, so ``store`` should persist them to a table or cache.
    """
    running_counts = window_fn(df, [item_col], [order_col], item_count=running_count())
    running_counts = store(running_counts) if store else running_counts
    leader_df = window_fn(
        running_counts,
        [],
        [order_col],
        plan_from=df,
        _lead=running_max(F.struct("item_count", order_col, item_col)),
    )
    return leader_df.withColumns(
        {"leader": F.col("_lead")[item_col], "leader_count": F.col("_lead.item_count")}
    ).drop("_lead")
