"""Spark SQL registration for the library's functions."""

from __future__ import annotations

from fractions import Fraction

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from clicktide.functions.text import split_fields_sql, string_hash_sql
from clicktide.session import register_module_by_value

register_module_by_value(__name__)


def register_functions(spark: SparkSession) -> None:
    """Register ``string_hash``, ``split_url`` and ``weighted_avg`` in the session.

    ``string_hash(text)`` is a scalar function and ``split_url(url)`` is a table function for
    ``LATERAL`` joins. Both are SQL UDFs, so Catalyst inlines them.

    ``weighted_avg(value, weight)`` is an aggregate, which cannot be a SQL UDF. It is defined in Python,
    so Spark loads each group into memory. For potentially large groups or streaming queries, use
    ``weighted_mean`` from :mod:`clicktide.functions.numeric`, which computes the same result with built-in sums.
    """
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION string_hash(text STRING) RETURNS INT
            RETURN {string_hash_sql("text")}"""
    )
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION split_url(url STRING)
            RETURNS TABLE (piece_no INT, piece STRING, piece_length INT)
            RETURN SELECT pos + 1, col, char_length(col) FROM posexplode({split_fields_sql("url", "?")})"""
    )
    spark.udf.register("weighted_avg", F.arrow_udf(_weighted_avg, "bigint"))


def _weighted_avg(values: pa.Array, weights: pa.Array) -> int:
    decimal_values, decimal_weights = (
        column.cast(pa.decimal256(19, 0)) for column in (values, weights)
    )
    weighted_sum = int(
        pc.sum(pc.multiply(decimal_values, decimal_weights), min_count=0).as_py()
    )
    total_weight = int(
        pc.sum(decimal_weights.filter(values.is_valid()), min_count=0).as_py()
    )
    return int(Fraction(weighted_sum, total_weight)) if total_weight else None
