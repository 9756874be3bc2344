"""Running aggregates and lagged values per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.operators.ordered import (
    OrderedWindowFn,
    previous,
    running_min,
    with_ordered,
)


def with_rolling_max(
    df: DataFrame,
    key: str,
    order_col: str,
    value_col: str,
    payload_col: str,
    window_fn: OrderedWindowFn = with_ordered,
) -> DataFrame:
    """Add each key's running maximum, its first payload, and the payload of the row with the maximum.

    The new columns are ``max_<value_col>``, ``first_<payload_col>`` and ``max_<payload_col>``. Values must be
    integers, and ties go to the earliest row. Null payloads are preserved.
    """
    descending_value = F.bitwise_not(value_col)
    annotated_df = window_fn(
        df,
        [key],
        [order_col],
        _first=running_min(F.struct(order_col, payload_col)),
        _max=running_min(
            F.when(
                F.col(value_col).isNotNull(),
                F.struct(descending_value, order_col, value_col, payload_col),
            )
        ),
    )
    output_cols = {
        f"max_{value_col}": F.col("_max")[value_col],
        f"first_{payload_col}": F.col("_first")[payload_col],
        f"max_{payload_col}": F.col("_max")[payload_col],
    }
    return annotated_df.withColumns(output_cols).drop("_first", "_max")


def with_expiring_previous(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value_col: str,
    ttl_ms: int,
    window_fn: OrderedWindowFn = with_ordered,
) -> DataFrame:
    """Add the key's previous value as ``previous_<value_col>``, or null if it is at least ``ttl_ms`` old.

    The first ``order`` column is the timestamp. ``memory`` reports the key's state: new, live or expired.
    """
    time_col = order[0]
    age_ms = F.col(time_col) - F.col("_previous_ms")
    ttl_status = (
        F.when(age_ms.isNull(), "new")
        .when(age_ms >= ttl_ms, "expired")
        .otherwise("live")
    )
    return (
        window_fn(
            df,
            [key],
            order,
            _previous_ms=previous(time_col),
            _previous=previous(value_col),
        )
        .withColumns(
            {
                "memory": ttl_status,
                f"previous_{value_col}": F.when(age_ms < ttl_ms, F.col("_previous")),
            }
        )
        .drop("_previous_ms", "_previous")
    )
