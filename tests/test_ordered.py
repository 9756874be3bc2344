"""Test that sliced windows match Spark's native window functions and keep every group small."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clicktide.operators.ordered import (
    SlicePlan,
    nth_smallest,
    previous,
    running_count,
    running_max,
    running_min,
    running_sum,
    trailing,
    with_ordered,
)
from clicktide.operators.payments import MatchTimeouts, build_timeline, with_episode
from clicktide.operators.skew import SALT, HotKeys, with_group_aggregate
from clicktide.operators.timers import plan_period_slices, aggregate_reporting_periods
from clicktide.session import overridden
from tests.support import assert_rows

ROWS = 6_000


@pytest.fixture(scope="module")
def events(spark):
    """Return skewed events: a third share one key and timestamp, and another third have a null key."""
    return spark.range(ROWS, numPartitions=3).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'busy' WHEN 1 THEN NULL ELSE string(id % 200) END AS user",
        "nullif(int(id % 2) * 10 - 1, 9) AS device",
        "if(id % 3 = 0, 5, hash(id) % 50) AS time",
        "xxhash64(id) AS seq",
        "if(id % 7 < 5, NULL, hash(id, 1)) AS value",
    )


@pytest.mark.parametrize("keys", [[], ["user"], ["device"], ["user", "device"]])
@pytest.mark.parametrize("frame_rows", [1, 3, 40])
def test_with_ordered_matches_native_window(events, keys, frame_rows):
    window = Window.partitionBy(*keys).orderBy("time", "seq")
    value = F.col("value")
    expected = events.withColumns(
        {
            "position": F.row_number().over(window),
            "total": F.sum(value).over(window),
            "record": F.max(value).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "lowest": F.min(F.struct(value, "seq")).over(window),
            "lagged": F.lag(value, frame_rows - 1).over(window),
            "recent": F.sum(value).over(window.rowsBetween(1 - frame_rows, 0)),
        }
    )
    actual = with_ordered(
        events,
        keys,
        ["time", "seq"],
        position=running_count(),
        total=running_sum(value),
        record=running_max(value, before=True),
        lowest=running_min(F.struct(value, "seq")),
        lagged=previous(value, frame_rows - 1),
        recent=trailing(F.sum(value), frame_rows),
    )
    assert SlicePlan.plan(events, keys, ["time", "seq"], frame_rows - 1).cuts
    assert_rows(actual, expected)


def test_only_hot_keys_are_sliced_even_with_tied_timestamps(events):
    boundaries = SlicePlan.plan(events, ["user"], ["time", "seq"]).cuts
    assert {boundary.key for boundary in boundaries} == {("busy",), (None,)}
    assert sum(boundary.key == ("busy",) for boundary in boundaries) >= 3


def test_hot_key_is_distributed_across_partitions(spark, events):
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        numbered_df = with_ordered(
            events, ["user"], ["time", "seq"], position=running_count()
        )
        sizes = numbered_df.groupBy(F.spark_partition_id(), "user").agg(
            F.count("position").alias("rows")
        )
        assert sizes.agg(F.max("rows")).first()[0] < ROWS / 6


def test_slice_plan_stays_valid_when_entire_slices_are_filtered_out(events):
    plan = SlicePlan.plan(events, ["user"], ["seq"])
    filtered_df = events.filter(F.abs(F.col("seq") / 2.0**63) > 0.8)
    expected = filtered_df.withColumn(
        "position", F.row_number().over(Window.partitionBy("user").orderBy("seq"))
    )
    assert_rows(plan.annotate(filtered_df, position=running_count()), expected)


def test_slice_plan_from_sample_splits_and_numbers_all_rows(events):
    plan = SlicePlan.plan(events.sample(1 / 4, seed=1), ["user"], ["seq"], one_in=4)
    expected = events.withColumn(
        "position", F.row_number().over(Window.partitionBy("user").orderBy("seq"))
    )
    assert_rows(plan.annotate(events, position=running_count()), expected)
    slice_sizes = plan.numbered(events, "slice").groupBy("user", "slice").count()
    assert slice_sizes.agg(F.max("count")).first()[0] < ROWS / 20


def test_slice_plan_rejects_lag_beyond_planned_lookback(events):
    with pytest.raises(ValueError, match="look back"):
        SlicePlan.plan(events, ["user"], ["seq"], lookback=1).annotate(
            events, lagged=previous("value", 2)
        )


def test_rejects_non_integer_sort_key_even_for_small_input(events):
    with pytest.raises(TypeError, match="integers"):
        with_ordered(events.limit(1), [], ["user"], position=running_count())


@pytest.mark.parametrize("position", [1, 1_000, ROWS // 2, ROWS])
def test_nth_smallest_is_exact(events, position):
    assert (
        nth_smallest(events, "time", position)
        == sorted(row.time for row in events.collect())[position - 1]
    )


def test_group_aggregate_matches_native_window(events):
    non_null_df = events.filter(F.col("user").isNotNull())
    expected = non_null_df.withColumn(
        "total", F.sum("time").over(Window.partitionBy("user"))
    )
    assert_rows(
        with_group_aggregate(non_null_df, "user", "total", F.sum("time"), ROWS),
        expected,
    )


@pytest.mark.parametrize("partitions", [2, 3, 4, 8, 16])
def test_hot_keys_are_salted_on_their_larger_join_side(spark, events, partitions):
    other_df = spark.range(3_000, numPartitions=partitions).selectExpr(
        "CASE WHEN id < 2 THEN 'busy' WHEN id < 1000 THEN string(id) ELSE '5' END AS user",
        "id",
    )
    hot_keys = HotKeys.find(events, other_df, "user")
    assert hot_keys == HotKeys(left={"busy": 8}, right={"5": 8})
    left, right = hot_keys.salt(events, other_df, "user")
    assert left.count() < 1.1 * ROWS
    assert_rows(
        left.join(right, ["user", SALT]).select("seq", "id"),
        events.join(other_df, "user").select("seq", "id"),
    )


def test_small_key_dominating_join_output_is_hot_unless_time_bucketed(spark):
    df = spark.range(500_000).selectExpr(
        "if(id % 300 = 0, 'pairs', string(id)) AS key", "id"
    )
    with overridden(spark, {"spark.sql.shuffle.partitions": "200"}):
        hot_keys = HotKeys.find(df, df, "key")
        assert {**hot_keys.left, **hot_keys.right} == {"pairs": 200}
        assert (
            HotKeys.find(df, df, "key", buckets=[F.expr("id div 1000")] * 2)
            == HotKeys()
        )


def test_continuously_active_user_is_sliced_at_period_boundaries(spark):
    views = spark.range(ROWS).selectExpr(
        "if(id % 3 = 0, 'busy', string(id % 500)) AS user",
        "id + hash(id) % 3 AS ts_ms",
        "1 AS views",
    )
    periods = []
    for user, ts_ms, _ in sorted(views.collect()):
        if not periods or periods[-1][0] != user or ts_ms > periods[-1][1] + 10:
            periods.append([user, ts_ms, 0])
        periods[-1][2] += 1
    assert_rows(aggregate_reporting_periods(views, "user", 10), periods)
    slice_sizes = (
        plan_period_slices(views, "user", 10)
        .numbered(views, "slice")
        .groupBy("user", "slice")
        .count()
    )
    assert slice_sizes.agg(F.max("count")).first()[0] < ROWS / 30


def test_hot_order_is_split_into_episodes_when_both_sides_have_timeouts(spark):
    records = spark.range(ROWS).selectExpr(
        "if(id % 3 = 0, 'busy', string(id % 500)) AS order_id",
        "id + id div 90 * 50 AS ts_ms",
        "int(id % 2) AS kind",
        "id AS record_id",
    )
    episode_sizes = (
        with_episode(
            build_timeline(records, MatchTimeouts(20, 20)), MatchTimeouts(20, 20)
        )
        .groupBy("order_id", "episode_ms")
        .count()
    )
    assert episode_sizes.agg(F.max("count")).first()[0] == 60
