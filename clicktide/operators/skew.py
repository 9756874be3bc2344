"""Data skew handling: hot key detection and salting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from math import ceil, sqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Smaller groups are never split. The default is low so that small test runs use the same plan as production.
MIN_TASK_ROWS_SETTING = "spark.clicktide.skew.minTaskRows"
DEFAULT_MIN_TASK_ROWS = 1_000

# The most rows of a single group that one task can sort efficiently.
MAX_TASK_ROWS = 4_000_000

# Limits on broadcast and collected data. They affect how work is distributed, never the results.
MAX_LARGE_GROUPS = 100_000
MAX_HOT_KEYS = 1_000
MAX_BROADCAST_ROWS = 100_000

SALT = "_lane"

_TASKS_PER_CORE = 16
_SAMPLES_PER_HOT_KEY = 128
_SAMPLES_PER_SIDE = 16
_SALTS_PER_SHARE = 4


def target_rows_per_task(spark: SparkSession, total_rows: int) -> int:
    """Return the target number of rows per task for a single group, given the total input size.

    At most ``MAX_LARGE_GROUPS`` groups can exceed this target, regardless of the input.
    """
    avg_task_rows = total_rows // (
        _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return max(
        _min_task_rows(spark),
        min(avg_task_rows, MAX_TASK_ROWS),
        total_rows // MAX_LARGE_GROUPS,
    )


def _min_task_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_TASK_ROWS_SETTING, str(DEFAULT_MIN_TASK_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def lane(num_salts: int | Column, *columns: Column | str) -> Column:
    """Hash ``columns`` to a salt from 0 to ``num_salts - 1``. It is deterministic, so task retries get the same salt."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_salts)).cast("int")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``MAX_BROADCAST_ROWS`` rows. Assumes narrow rows.

    Larger inputs are shuffled, and Spark splits any skewed partitions.
    """
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


@dataclass(frozen=True)
class HotKeys:
    """Salt counts for join keys too large for one task. Each key is stored under the side with more of its rows."""

    left: Mapping[object, int] = field(default_factory=dict)
    right: Mapping[object, int] = field(default_factory=dict)

    @classmethod
    def find(
        cls,
        left: DataFrame,
        right: DataFrame,
        key: str,
        *,
        buckets: Sequence[Column] = (),
        count_pairs: bool = True,
    ) -> HotKeys:
        """Sample both sides to find non-null keys whose input rows and joined pairs would fill a shuffle partition.

        ``buckets`` gives each side's additional join key, such as a time window; a key is then measured by its
        largest bucket. ``count_pairs`` can be disabled if the key is unique on one side.
        """
        spark = left.sparkSession
        sides = zip(
            (left, right), buckets or (F.lit(0),) * 2, (True, False), strict=True
        )
        keys_df = DataFrame.union(
            *(df.select(key, bucket, F.lit(is_left)) for df, bucket, is_left in sides)
        )
        keys_df = keys_df.toDF("key", "bucket", "is_left")
        total_rows = keys_df.count()
        num_partitions = get_shuffle_partitions(spark)
        threshold = max(
            _min_task_rows(spark),
            total_rows // min(num_partitions, MAX_HOT_KEYS),
            _SAMPLES_PER_HOT_KEY,
        )
        # Just sqrt(threshold) rows per side produce enough pairs to make a key hot, so the sample must detect those too.
        fraction = min(
            1.0,
            max(
                _SAMPLES_PER_HOT_KEY / threshold,
                count_pairs * _SAMPLES_PER_SIDE / sqrt(threshold),
            ),
        )
        grouped_sample = (
            keys_df.sample(fraction, seed=0)
            .filter("key IS NOT NULL")
            .groupBy("key", "bucket")
        )
        sample_counts = grouped_sample.agg(
            F.count_if("is_left").alias("left"),
            F.count_if(~F.col("is_left")).alias("right"),
        )
        left_rows, right_rows = (
            F.greatest(side, F.lit(1)) / fraction for side in ("left", "right")
        )
        join_cost = left_rows + right_rows + int(count_pairs) * left_rows * right_rows
        load = F.struct(
            join_cost.alias("work"), (F.col("left") >= F.col("right")).alias("is_left")
        )
        peak_loads = (
            sample_counts.filter(join_cost > threshold)
            .groupBy("key")
            .agg(F.max(load).alias("load"))
            .select("key", "load.*")
        )
        hot_keys = (
            peak_loads.orderBy(F.desc("work"), "key").limit(MAX_HOT_KEYS).collect()
        )
        salt_counts = {
            row.key: min(ceil(_SALTS_PER_SHARE * row.work / threshold), num_partitions)
            for row in hot_keys
        }
        return cls(
            *(
                {
                    row.key: salt_counts[row.key]
                    for row in hot_keys
                    if row.is_left == is_left
                }
                for is_left in (True, False)
            )
        )

    def all_on_left(self) -> HotKeys:
        """Assign all hot keys to the left side, for joins whose left rows must not be replicated."""
        return HotKeys({**self.left, **self.right})

    def salt(
        self, left: DataFrame, right: DataFrame, key: str
    ) -> tuple[DataFrame, DataFrame]:
        """Add the ``SALT`` join key. Hot keys are salted on their larger side and replicated per salt on the other."""
        return with_salt(left, key, self.left, self.right), with_salt(
            right, key, self.right, self.left
        )


def with_salt(
    df: DataFrame, key: str, spread: Mapping[object, int], copied: Mapping[object, int]
) -> DataFrame:
    """Add ``SALT``: a hashed salt for ``spread`` keys, one row per salt for ``copied`` keys, and 0 for all others."""

    def get_num_salts(salt_counts: Mapping[object, int]) -> Column:
        if not salt_counts:
            return F.lit(1)
        salt_count_map = F.map_from_arrays(
            F.lit(list(salt_counts)), F.lit(list(salt_counts.values()))
        )
        return F.when(
            F.col(key).isin(list(salt_counts)), salt_count_map[F.col(key)]
        ).otherwise(1)

    base_salt = lane(get_num_salts(spread), *df.columns)
    return df.withColumn(
        SALT,
        (
            F.explode(F.sequence(base_salt, base_salt + get_num_salts(copied) - 1))
            if copied
            else base_salt
        ),
    )


def with_group_aggregate(
    df: DataFrame, key: str, output_col: str, aggregate: Column, max_rows: int
) -> DataFrame:
    """Add a non-null aggregate of each row's group, without sorting a large group in one task.

    ``df`` must have distinct rows, no null keys and at most ``max_rows`` rows. This bounds the number of large
    groups, whose aggregates are broadcast while their rows are salted. Other groups use a plain window.
    """
    spark = df.sparkSession
    group_limit = target_rows_per_task(spark, max_rows)
    if max_rows <= group_limit:
        return df.withColumn(output_col, aggregate.over(Window.partitionBy(key)))
    group_stats = df.groupBy(key).agg(
        F.count("*").alias("_rows"), aggregate.alias("_of_large_group")
    )
    large_groups = group_stats.filter(F.col("_rows") > group_limit).drop("_rows")
    salt = F.when(
        F.col("_of_large_group").isNotNull(),
        lane(get_shuffle_partitions(spark), *df.columns),
    )
    value = F.coalesce("_of_large_group", aggregate.over(Window.partitionBy(key, salt)))
    return (
        df.join(F.broadcast(large_groups), key, "left")
        .withColumn(output_col, value)
        .drop("_of_large_group")
    )
