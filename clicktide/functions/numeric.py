"""Exact integer arithmetic. Summing just a few million epoch timestamps overflows 64 bits."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

WIDE_INTEGER = "decimal(38,0)"

_DIGIT_BITS = 21
_DIGIT_BASE = 1 << _DIGIT_BITS


def to_wide_integer(value: Column) -> Column:
    return value.cast(WIDE_INTEGER)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide integers, truncating toward zero."""
    return F.call_function("div", dividend, divisor)


def exact_mean(value: Column) -> Column:
    """Aggregate non-null integers into their mean, truncated toward zero."""
    return mean_of_sums(digit_sums(value))


def digit_sums(value: Column, window: WindowSpec | None = None) -> Column:
    """Count the values and sum each of their base 2 ** 21 digits, over a group or a window.

    The sums fit in 64 bits for up to 2 ** 41 values and are faster to compute than decimal sums.
    """
    value = value.cast("bigint")
    sums = {
        "count": F.count(value),
        "high": F.sum(F.shiftright(value, 2 * _DIGIT_BITS)),
        "middle": F.sum(F.shiftright(value, _DIGIT_BITS).bitwiseAND(_DIGIT_BASE - 1)),
        "low": F.sum(value.bitwiseAND(_DIGIT_BASE - 1)),
    }
    return F.struct(
        *(
            (agg if window is None else agg.over(window)).alias(name)
            for name, agg in sums.items()
        )
    )


def mean_of_sums(sums: Column) -> Column:
    """Compute the mean from :func:`digit_sums` by long division, truncated toward zero; null if the count is zero."""
    count = sums["count"]
    quotient = remainder = F.lit(0)
    for digit in ("high", "middle", "low"):
        dividend = remainder * _DIGIT_BASE + sums[digit]
        remainder = F.pmod(dividend, count)
        quotient = quotient * _DIGIT_BASE + integer_divide(dividend - remainder, count)
    return F.when(count > 0, quotient + ((quotient < 0) & (remainder > 0)).cast("int"))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate values into their weighted mean, truncated toward zero.

    Rows with a null value or weight are ignored. Returns null if the weights sum to zero.
    """
    total_weight = F.sum(F.when(value.isNotNull(), to_wide_integer(weight)))
    return F.when(
        total_weight != 0,
        integer_divide(F.sum(to_wide_integer(value) * weight), total_weight),
    )


def literal_array(items: Sequence, element_type: str) -> Column:
    """Build an array literal of numbers, strings or structs (from dicts), sent to the JVM as one JSON string."""
    return F.from_json(F.lit(json.dumps(list(items))), f"array<{element_type}>")


def with_range_index(
    df: DataFrame,
    output_col: str,
    value_col: str,
    bounds: Sequence,
    bound_type: str = "bigint",
) -> DataFrame:
    """Add ``output_col`` with the number of ascending ``bounds`` at or below ``value_col``, or 0 for a null value.

    Uses a binary search with one projection per step, which supports code generation, unlike a higher-order function.
    """
    df = df.withColumn(output_col, F.lit(0))
    for stride in (1 << bit for bit in reversed(range(len(bounds).bit_length()))):
        pivot = F.get(
            literal_array(bounds[stride - 1 :: 2 * stride], bound_type),
            F.col(output_col),
        )
        df = df.withColumn(
            output_col,
            2 * F.col(output_col) + F.when(pivot <= F.col(value_col), 1).otherwise(0),
        )
    return df
