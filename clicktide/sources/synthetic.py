"""Synthetic click data for demos and load tests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.time import SECOND
from clicktide.operators.skew import lane


def _generate_random_clicks(
    base_df: DataFrame, users: Sequence[str], urls: Sequence[str], seed: int
) -> DataFrame:
    def random_choice(name: str, choices: Sequence[str]) -> Column:
        return F.lit(list(choices))[
            lane(len(choices), "seq", F.lit(name), F.lit(seed))
        ].alias(name)

    random_int = F.hash("seq", F.lit(seed)).alias("number")
    return base_df.select(
        "seq",
        random_choice("user_id", users),
        random_choice("url", urls),
        "ts_ms",
        random_int,
    )


def generate_clicks(
    spark: SparkSession,
    num_rows: int,
    users: Sequence[str],
    urls: Sequence[str],
    start_ms: int = 0,
    seed: int = 0,
) -> DataFrame:
    """Generate clicks one second apart, each with a uniformly sampled user, URL and 32-bit ``number``."""
    base_df = spark.range(num_rows).select(
        F.col("id").alias("seq"), (start_ms + F.col("id") * SECOND).alias("ts_ms")
    )
    return _generate_random_clicks(base_df, users, urls, seed)


def stream_clicks(
    spark: SparkSession,
    rows_per_second: int,
    users: Sequence[str],
    urls: Sequence[str],
    seed: int = 0,
) -> DataFrame:
    """Generate the same clicks as :func:`generate_clicks` as an unbounded stream with current timestamps."""
    rate_df = spark.readStream.format("rate").load(rowsPerSecond=rows_per_second)
    return _generate_random_clicks(
        rate_df.select(
            F.col("value").alias("seq"), F.unix_millis("timestamp").alias("ts_ms")
        ),
        users,
        urls,
        seed,
    )
