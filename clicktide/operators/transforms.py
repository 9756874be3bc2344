"""Row-level transformations. They require no shuffle and support both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.text import split_fields


def explode_with_position(
    df: DataFrame, items: Column, position_col: str, item_col: str
) -> DataFrame:
    """Explode an array into one row per element, with its 1-based position. Null or empty arrays produce no rows."""
    return df.select("*", F.posexplode(items).alias(position_col, item_col)).withColumn(
        position_col, F.col(position_col) + 1
    )


def split_words(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split each line on single spaces into one row per ``word``, with its position in ``word_no``."""
    return explode_with_position(
        lines, split_fields(line_col, " "), "word_no", "word"
    ).drop(line_col)


def flatten(df: DataFrame, fields: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Unpivot ``fields`` into rows of ``field_no`` and ``field_text``, retaining the columns in ``keep``."""
    field_values = F.array(*(F.col(field).cast("string") for field in fields))
    return explode_with_position(df, field_values, "field_no", "field_text").select(
        *keep, "field_no", "field_text"
    )


def first_matching_route(routes: Mapping[str, Column], default: str) -> Column:
    """Return the name of the first route whose condition is true, or ``default`` if none matches."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in routes.items()), F.lit(default)
    )


def union_with_label(label: str, inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Union inputs by column name, adding each input's name as ``label`` and filling missing columns with null."""
    labelled_dfs = [
        df.select(F.lit(name).alias(label), "*") for name, df in inputs.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        labelled_dfs,
    )
