"""Approximate aggregations using bounded-size sketches, built before the shuffle and merged after it."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A sketch has at most 2 ** 14 registers, for a standard error of 0.8%. Small groups need far fewer.
DEFAULT_PRECISION = 14


def summarize_visitors(
    df: DataFrame,
    group_cols: Sequence[Column | str],
    visitor_col: str = "user_id",
    precision: int = DEFAULT_PRECISION,
) -> DataFrame:
    """Compute exact ``views`` and a HyperLogLog ``visitors_sketch`` of the non-null visitors per group."""
    # Hash the ID because the sketch would skip the empty string, which is a valid visitor ID.
    visitor_hash = F.when(F.col(visitor_col).isNotNull(), F.xxhash64(visitor_col))
    return df.groupBy(*group_cols).agg(
        F.count("*").alias("views"),
        F.hll_sketch_agg(visitor_hash, precision).alias("visitors_sketch"),
    )


def merge_visitors(summaries: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Roll summaries up to coarser groups: ``views``, the number of ``summaries`` and a ``visitors_estimate``."""
    return summaries.groupBy(*group_cols).agg(
        F.sum("views").alias("views"),
        F.count("*").alias("summaries"),
        F.hll_sketch_estimate(F.hll_union_agg("visitors_sketch")).alias(
            "visitors_estimate"
        ),
    )


def frequent_items(
    df: DataFrame, group_col: str, item_col: str, min_share: float, tolerance: float
) -> DataFrame:
    """Return the items that account for at least ``min_share`` of their group's rows.

    Items up to ``tolerance`` below the threshold may also be returned. Each result has ``group_rows`` and an
    ``estimate`` of the item's row count, with an error below ``tolerance * group_rows``.
    """
    if not 0 < tolerance <= min_share:
        raise ValueError("the tolerance must be positive and at most the share")
    cutoff = min_share - tolerance / 2
    # Tracking n items bounds each estimate's error to 3.5 / n of the group's row count.
    max_items_tracked = ceil(3.5 / (tolerance / 2))
    candidates = F.call_function(
        "approx_top_k",
        F.col(item_col),
        F.lit(max_items_tracked),
        F.lit(max_items_tracked),
    )
    return (
        df.groupBy(group_col)
        .agg(F.count("*").alias("group_rows"), candidates.alias("candidates"))
        .select(
            group_col, "group_rows", F.inline("candidates").alias(item_col, "estimate")
        )
        .filter(F.col("estimate") >= cutoff * F.col("group_rows"))
    )


def percentiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    percents: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles per group and ``pct``, with ``group_rows``. The rank error is at most ``1 / accuracy``."""
    estimates = F.percentile_approx(
        value_col, [percent / 100 for percent in percents], accuracy
    )
    estimates_df = (
        df.groupBy(group_col)
        .agg(F.count(value_col).alias("group_rows"), estimates.alias("estimates"))
        .select(
            group_col,
            "group_rows",
            F.inline(F.arrays_zip(F.lit(list(percents)), "estimates")).alias(
                "pct", value_col
            ),
        )
    )
    # The sketch stores doubles, so large values lose precision. Map those estimates to an input value that rounds to them.
    rounded_value = F.col(value_col).cast("double").alias("_rounded")
    large_values = df.filter(~F.col(value_col).between(1 - 2**53, 2**53 - 1))
    original_values = large_values.groupBy(group_col, rounded_value).agg(
        F.min(value_col).alias("_real")
    )
    joined_df = estimates_df.select("*", rounded_value).join(
        original_values, [group_col, "_rounded"], "left"
    )
    return joined_df.select(
        group_col, "group_rows", "pct", F.coalesce("_real", value_col).alias(value_col)
    )
