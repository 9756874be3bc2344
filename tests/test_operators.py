"""Test batch operators with parameters and data shapes that the built-in jobs do not cover."""

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from clicktide.operators.custom import (
    TableAggregate,
    aggregate_to_rows,
    map_with_lifecycle,
)
from clicktide.operators.graph import find_connected_groups, page_rank
from clicktide.operators.joins import Interval, interval_join, interval_anti_join
from clicktide.operators.layout import shard_at_random, shard_by, shard_round_robin
from clicktide.operators.patterns import action_pairs, match_adjacent, match_active_rule
from clicktide.operators.skew import MAX_TASK_ROWS, HotKeys
from clicktide.operators.timers import aggregate_reporting_periods
from clicktide.operators.windows import (
    BOUNDS,
    TimeWindows,
    cumulating,
    sliding,
    count_views_per_window,
    aggregate_window_traffic,
)
from clicktide.plans import records, rules_sql
from clicktide.session import overridden
from clicktide.sources.tables import from_rows, read_table, read_views
from tests.support import assert_rows, query_rows, collect_rows


@pytest.mark.parametrize(
    "windows, bounds",
    [
        (sliding(7, 3), [(start, start + 7) for start in range(-30, 30, 3)]),
        (sliding(4, 4), [(start, start + 4) for start in range(-32, 32, 4)]),
        (
            cumulating(12, 3),
            [
                (start, start + length)
                for start in range(-24, 24, 12)
                for length in (3, 6, 9, 12)
            ],
        ),
    ],
)
def test_aggregates_sliding_tumbling_and_cumulating_windows(spark, windows, bounds):
    events = [
        (str(ts_ms * ts_ms % 5) if ts_ms % 4 else None, ts_ms)
        for ts_ms in range(-20, 20)
    ]
    df = from_rows(spark, [*events, ("0", None)], "user_id string, ts_ms bigint")
    users_by_window = {
        (start, end): [user for user, ts_ms in events if start <= ts_ms < end]
        for start, end in bounds
    }
    expected = [
        (*window, len(users), len(set(users) - {None}))
        for window, users in users_by_window.items()
        if users
    ]
    assert_rows(
        aggregate_window_traffic(df, windows).select(*BOUNDS, "views", "visitors"),
        expected,
    )
    assert_rows(count_views_per_window(df, windows, []), [row[:3] for row in expected])


@pytest.mark.parametrize("shape", [(10, 0), (10, 11), (10, 4, True)])
def test_rejects_invalid_window_parameters(shape):
    with pytest.raises(ValueError):
        TimeWindows(*shape)


@pytest.mark.parametrize("lower_ms, upper_ms", [(0, 0), (-3, 5), (4, 6), (-9, -2)])
def test_interval_joins_match_native_joins(spark, lower_ms, upper_ms):
    def build_input(name, seed):
        ts_expr = f"if(id % 17 = 0, NULL, hash(id, {seed}) % 200)"
        return spark.range(150).selectExpr(
            "nullif(id % 4, 3) AS key", f"id AS {name}_id", f"{ts_expr} AS {name}"
        )

    events = build_input("event", 1)
    anchors = build_input("anchor", 2)
    interval = Interval("anchor", "event", lower_ms, upper_ms)
    condition = (events["key"] == anchors["key"]) & interval.holds()
    expected_df = events.join(anchors, condition).drop(anchors["key"])
    for hot_keys in (HotKeys(), HotKeys(left={0: 3}, right={1: 5})):
        assert_rows(
            interval_join(events, anchors, "key", interval, hot_keys), expected_df
        )
        assert_rows(
            interval_anti_join(anchors, events, "key", interval, hot_keys),
            anchors.join(events, condition, "anti"),
        )


def test_match_adjacent_applies_per_step_conditions(spark):
    events = from_rows(
        spark,
        [("u", seq, name) for seq, name in enumerate("abcabxcabc")],
        "key string, seq int, name string",
    )
    matches = match_adjacent(
        events, "key", ["seq"], [F.col("name") == name for name in "abc"]
    )
    assert_rows(matches.select("matched.seq"), [([0, 1, 2],), ([7, 8, 9],)])


def test_rule_matches_are_unchanged_above_broadcast_limit(spark, odd_dir):
    pairs = action_pairs(
        read_table(spark, odd_dir, "user_actions", require=["user_id"])
    )
    matches = match_active_rule(
        pairs, read_table(spark, odd_dir, "action_rules"), max_broadcast=2
    )
    assert_rows(
        matches.select("seq", "user_id", "rule_id", "action1", "action2"),
        query_rows(odd_dir, rules_sql.RULE_MATCHES),
    )


def test_reporting_periods_continue_across_arrow_batches(spark):
    events = spark.range(100).selectExpr(
        "id % 2 AS key", "id div 2 AS ts_ms", "2 AS views"
    )
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert_rows(
            aggregate_reporting_periods(events, "key", 4),
            [(key, start, 10) for key in (0, 1) for start in range(0, 50, 5)],
        )


def test_long_chain_and_shared_ip_each_form_one_connected_component(spark):
    chain_edges = [
        (f"c{(link + step) * 389 % 701:03}", f"link-{link}")
        for link in range(700)
        for step in (0, 1)
    ]
    star_edges = [(f"s{index:03}", "shared") for index in range(700)]
    groups = find_connected_groups(
        from_rows(
            spark, [*chain_edges, *star_edges, ("", "own")], "user string, ip string"
        ),
        "user",
        "ip",
    )
    assert_rows(
        groups.groupBy("group_id", "group_size").count(),
        [("c000", 701, 701), ("s000", 700, 700), ("", 1, 1)],
    )


def test_page_rank_redistributes_dangling_node_scores(spark):
    edges = from_rows(
        spark, [("a", None), ("", "a"), ("alone", None)], "url string, source string"
    )
    base_score = 0.15 / 3 + 0.85 * (2 / 3) / 3
    scores = dict(collect_rows(page_rank(edges, "url", "source", iterations=1)))
    assert scores == pytest.approx(
        {"a": base_score, "": base_score + 0.85 / 3, "alone": base_score}
    )


def test_page_rank_handles_hub_linking_to_all_pages(spark):
    num_pages = 1_000
    edges = spark.range(num_pages).selectExpr(
        "string(id) AS url", "if(id > 0, '0', NULL) AS source"
    )
    hub_score = 1 / num_pages
    for _ in range(6):
        hub_score = (0.15 + 0.85 * (1 - hub_score)) / num_pages
    expected = {
        str(page): (1 - hub_score) / (num_pages - 1) for page in range(1, num_pages)
    } | {"0": hub_score}
    assert dict(
        collect_rows(page_rank(edges, "url", "source", iterations=6))
    ) == pytest.approx(expected, rel=1e-10)


def test_user_defined_table_aggregate(spark):
    min_max = TableAggregate(
        shrink=lambda values: F.array(F.array_min(values), F.array_max(values)),
        to_rows=lambda acc: F.arrays_zip(F.lit(["min", "max"]), acc),
    )
    result_df = aggregate_to_rows(
        spark.range(1_000).withColumn("odd", F.col("id") % 2), ["odd"], "id", min_max
    )
    assert_rows(
        result_df, [(0, "min", 0), (0, "max", 998), (1, "min", 1), (1, "max", 999)]
    )


@pytest.mark.parametrize("fails", [False, True])
def test_setup_and_teardown_run_once_per_task(spark, tmp_path, fails):
    def setup(partition_id):
        log = open(tmp_path / str(partition_id), "a")
        log.write("setup ")
        return log

    def map_batch(batch: pa.RecordBatch, log):
        log.write("rows ")
        if fails:
            raise RuntimeError("the mapping failed")
        return batch

    def teardown(log):
        log.write("teardown")
        log.close()

    mapped_df = map_with_lifecycle(
        spark.range(1, numPartitions=1 if fails else 2),
        "id bigint",
        map_batch,
        setup,
        teardown,
    )
    if fails:
        with pytest.raises(PythonException, match="the mapping failed"):
            mapped_df.collect()
        expected = {"0": "setup rows teardown"}
    else:
        assert_rows(mapped_df, [(0,)])
        expected = {"0": "setup teardown", "1": "setup rows teardown"}
    assert {log.name: log.read_text() for log in tmp_path.iterdir()} == expected


def test_url_length_counts_code_points(spark, data_dir):
    lengths = records.url_length_with_lifecycle(spark, data_dir).withColumn(
        "task_no", F.col("task_no") >= 0
    )
    assert_rows(
        lengths, query_rows(data_dir, "SELECT seq, length(url), true FROM page_views")
    )


@pytest.mark.parametrize(
    "job", [records.shard_by_key, records.shard_randomly, records.shard_evenly]
)
def test_every_row_is_written_to_its_shard_file(spark, odd_dir, tmp_path, job):
    job(spark, odd_dir).write.parquet(str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows(written_df.drop("shard_no"), read_views(spark, odd_dir))
    assert written_df.filter(
        F.substring("_metadata.file_name", 6, 5).cast("int") != F.col("shard_no")
    ).isEmpty()


def test_shards_are_balanced(spark, scale_dirs):
    data_dir = str(scale_dirs / "sf0.01")
    even_sizes = [
        size
        for _, size in collect_rows(
            records.shard_evenly(spark, data_dir).groupBy("shard_no").count()
        )
    ]
    assert len(even_sizes) == 4 and max(even_sizes) - min(even_sizes) <= 1
    random_sizes_df = (
        records.shard_randomly(spark, data_dir)
        .groupBy("shard_no")
        .agg(F.count("*"), F.count_if(F.col("user_id") == "u-kiosk"))
    )
    for sizes in list(zip(*collect_rows(random_sizes_df)))[1:]:
        assert all(
            abs(size - sum(sizes) / 4) <= 3 * sum(sizes) ** 0.5 for size in sizes
        )


def get_partition_sizes(df, *group_cols) -> list[tuple]:
    return collect_rows(
        df.withColumn("task", F.spark_partition_id())
        .groupBy("task", "shard_no", *group_cols)
        .count()
    )


def test_large_shard_is_split_across_dedicated_partitions(spark):
    num_rows = 2 * MAX_TASK_ROWS + 20_000
    parity = F.col("id") % 2
    sizes = get_partition_sizes(shard_by(spark.range(num_rows), 4, parity), parity)
    assert all(
        task % 4 == shard == shard_key and size <= MAX_TASK_ROWS
        for task, shard, shard_key, size in sizes
    )
    assert sum(size for *_, size in sizes) == num_rows
    random_sizes = get_partition_sizes(shard_at_random(spark.range(num_rows), 2, "id"))
    assert all(
        task % 2 == shard and size <= MAX_TASK_ROWS
        for task, shard, size in random_sizes
    )


def test_split_shards_support_null_and_negative_keys_and_arbitrary_columns(spark):
    df = spark.range(-50, 50).select(
        "id", F.create_map("id", "id").alias("map"), F.col("id").alias("a.b")
    )
    sharded_df = shard_by(
        df.union(df), 4, F.when(F.col("id") < 30, F.col("id")), parts=3
    )
    assert_rows(
        sharded_df.select("id", "shard_no"),
        [(key, key % 4 if key < 30 else 0) for key in range(-50, 50)] * 2,
    )


def test_large_round_robin_shards_stay_balanced_within_task_row_limit(spark):
    rows_per_shard = MAX_TASK_ROWS + 1
    sizes = get_partition_sizes(
        shard_round_robin(spark.range(2 * rows_per_shard + 1), 2, "id")
    )
    assert all(
        task % 2 == shard and size <= MAX_TASK_ROWS for task, shard, size in sizes
    )
    assert [sum(size for _, shard, size in sizes if shard == i) for i in (0, 1)] == [
        rows_per_shard + 1,
        rows_per_shard,
    ]
