"""Tests for streaming output timing with out-of-order data, restarts and micro-batch retries. All data is synthetic."""

import random
from functools import partial
from itertools import batched, count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from clicktide.operators.changelog import top_changelog
from clicktide.operators.joins import Interval
from clicktide.operators.lateness import TOO_LATE, with_watermark
from clicktide.operators.ordered import running_count, trailing, with_ordered
from clicktide.operators.patterns import action_pairs, match_active_rule
from clicktide.operators.payments import MatchTimeouts
from clicktide.operators.ranking import with_running_leader
from clicktide.operators.rolling import with_expiring_previous, with_rolling_max
from clicktide.operators.skew import HotKeys
from clicktide.operators.windows import (
    aggregate_sliding_count_windows,
    sliding,
    tumbling,
)
from clicktide.plans import orders_sql, timers, traffic, traffic_sql, words
from clicktide.plans.lateness import URL_COUNT_POLICY
from clicktide.plans.orders import stream_window_join
from clicktide.session import overridden
from clicktide.sinks.tables import SnapshotTable
from clicktide.sources.tables import SCHEMAS, from_rows
from clicktide.streaming.clock import EventClock, without_end_marker
from clicktide.streaming.joins import join_within_interval, join_within_windows
from clicktide.streaming.keyed import start_keyed_steps
from clicktide.streaming.lateness import start_corrected_counts
from clicktide.streaming.ordered import Continuation, start_ordered
from clicktide.streaming.patterns import (
    TIMEOUTS,
    start_match_next,
    start_reconciliation,
)
from clicktide.streaming.progress import LATE_ROWS
from clicktide.streaming.queries import (
    CHECKPOINT,
    COUNT_STATE_ROWS_SETTING,
    QUARANTINE,
    Outputs,
    start_appending,
    start_steps,
)
from clicktide.streaming.replay import MIN_BATCHES_SETTING
from clicktide.streaming.timers import drain_timers, event_time_timers, with_wall_clock
from clicktide.streaming.topics import start_click_relay, start_consumer
from clicktide.streaming.updates import (
    deduplicate_keep_first,
    start_leaderboard,
    start_updates,
)
from clicktide.streaming.windows import count_in_windows, start_sessions
from tests.support import (
    ManualStream,
    RestartingJob,
    assert_rows,
    query_rows,
    collect_rows,
)

EVENT_SCHEMA = "user_id string, ts_ms bigint"
IN_ORDER_CLOCK = EventClock()


@pytest.fixture
def new_feed(spark, tmp_path):
    feed_ids = count()
    return lambda schema: ManualStream(
        spark, tmp_path / f"feed-{next(feed_ids)}", schema
    )


@pytest.fixture
def new_job(spark, tmp_path):
    return partial(RestartingJob, spark, tmp_path / "job")


def test_window_is_emitted_after_watermark_passes_its_end(new_feed, new_job):
    feed = new_feed(EVENT_SCHEMA)
    job = new_job(
        partial(
            start_appending,
            count_in_windows(
                feed.stream, EventClock(2_000), tumbling(5_000), "user_id"
            ),
        )
    )
    feed.send(("bo", 1_000), ("bo", 6_000))
    assert_rows(job.step(), [])
    feed.send(("bo", 4_000), (None, 7_001))
    assert_rows(job.step(), [("bo", 0, 5_000, 2)])
    feed.end()
    assert_rows(job.step(), [("bo", 0, 5_000, 2), ("bo", 5_000, 10_000, 1)])


def test_event_at_session_end_extends_session_after_restart(new_feed, new_job):
    feed = new_feed(EVENT_SCHEMA)
    job = new_job(
        partial(start_sessions, feed.stream, IN_ORDER_CLOCK, "user_id", 1_000)
    )
    feed.send(("bo", 1_000), ("ann", 2_000))
    assert_rows(job.step(), [])
    feed.send(("bo", 2_000), (None, 9_000))
    assert_rows(job.step(), [("bo", 1_000, 3_000, 2), ("ann", 2_000, 3_000, 1)])


def test_timer_fires_only_when_event_time_reaches_it(new_feed, new_job):
    feed = new_feed(EVENT_SCHEMA)
    job = new_job(
        partial(
            start_appending,
            event_time_timers(feed.stream, IN_ORDER_CLOCK, "user_id", 10_000),
        )
    )
    feed.send(("bo", 1_000), ("bo", 1_000), (None, 10_999))
    assert_rows(job.step(), [("bo", "arrival", 1_000)] * 2)
    feed.send((None, 11_001))
    assert_rows(job.step().filter("kind = 'timer'"), [("bo", "timer", 11_000)])


def test_processing_time_timers_fire_while_stream_is_idle(spark, data_dir):
    rows = collect_rows(
        timers.stream_wall_clock_timers(spark, data_dir, delay_ms=2_000)
    )
    arrivals = [(user, time_ms) for user, kind, time_ms, _ in rows if kind == "arrival"]
    assert_rows(
        [(user,) for user, _ in arrivals],
        query_rows(data_dir, "SELECT user_id FROM page_views WHERE user_id NOTNULL"),
    )
    assert_rows(
        [(user, time_ms - 2_000) for user, kind, time_ms, _ in rows if kind == "timer"],
        set(arrivals),
    )
    assert all(emitted_ms >= time_ms for *_, time_ms, emitted_ms in rows)


def test_processing_time_session_closes_while_stream_is_idle(spark, new_feed, tmp_path):
    feed = new_feed("user_id string")
    job_dir = str(tmp_path / "job")
    feed.send(("bo",), ("bo",))
    stream = with_wall_clock(feed.stream)
    with overridden(spark, {COUNT_STATE_ROWS_SETTING: "true"}):
        drain_timers(
            start_sessions(
                stream, EventClock(time="arrival_ms"), "user_id", 1_500, job_dir
            )
        )
    sessions = Outputs(spark, job_dir).read()
    assert_rows(
        sessions.selectExpr("user_id", "session_end_ms - session_start_ms", "views"),
        [("bo", 1_500, 2)],
    )


def test_interval_join_emits_immediately_and_evicts_expired_state(
    spark, new_feed, new_job
):
    views = new_feed("user_id string, view_ms bigint")
    orders = new_feed("user_id string, order_ms bigint")
    interval = Interval("order_ms", "view_ms", -5_000, 10_000)
    job = new_job(
        partial(
            start_appending,
            join_within_interval(
                views.stream, orders.stream, "user_id", interval, IN_ORDER_CLOCK
            ),
        )
    )
    views.send(("bo", 15_000))
    assert_rows(job.step(), [])
    orders.send(("bo", 20_000), ("ann", 90_000))
    views.send(("mia", 90_000))
    assert_rows(job.step(), [("bo", 15_000, 20_000)])
    for side, user in (("left", "mia"), ("right", "ann")):
        state = spark.read.format("statestore").load(
            str(job.folder / CHECKPOINT), joinSide=side
        )
        assert {row.value[0] for row in state.collect()} == {user}


def test_window_join_emits_immediately_and_retains_only_open_windows(
    spark, new_feed, new_job
):
    orders = new_feed(EVENT_SCHEMA)
    views = new_feed("user_id string, view_ms bigint")
    job = new_job(
        join_within_windows(
            orders.stream,
            views.stream,
            "user_id",
            tumbling(10),
            IN_ORDER_CLOCK,
            "view_ms",
        )
    )
    state_table = SnapshotTable(spark, str(job.folder / "state" / "open"))
    orders.send(("bo", 1), ("bo", 19), (None, 19))
    views.send(("bo", 2), ("bo", 12), (None, 19), ("bo", 25))
    pairs = [("bo", 1, 2, 0, 10), ("bo", 19, 12, 10, 20)]
    assert_rows(job.step(), pairs)
    assert_rows(
        state_table.read().groupBy("window_start_ms").count(), [(10, 4), (20, 1)]
    )
    orders.send(("bo", 3), ("bo", 19), ("bo", 20))
    views.send(("bo", 4))
    assert_rows(job.step(), [*pairs, ("bo", 19, 12, 10, 20), ("bo", 20, 25, 20, 30)])
    assert_rows(state_table.read().groupBy("window_start_ms").count(), [(20, 2)])


def test_window_join_emits_each_pair_once_across_batches_and_salt_buckets(
    new_feed, new_job
):
    rng = random.Random(5)
    orders = new_feed(EVENT_SCHEMA)
    views = new_feed("user_id string, view_ms bigint")
    order_rows, view_rows = (
        [
            (rng.choice(["ann", "bo", "mia"]), time_ms - rng.randrange(5))
            for time_ms in range(-20, 40)
        ]
        for _ in range(2)
    )
    hot_keys = HotKeys({"ann": 3}, {"bo": 2})
    job = new_job(
        join_within_windows(
            orders.stream,
            views.stream,
            "user_id",
            sliding(10, 5),
            EventClock(4),
            "view_ms",
            hot_keys,
        )
    )
    for order_batch, view_batch in zip(
        batched(order_rows, 20), batched(view_rows, 27), strict=True
    ):
        orders.send(*order_batch)
        views.send(*view_batch)
        job.process()
    expected = [
        (user, order_ms, view_ms, start, start + 10)
        for user, order_ms in order_rows
        for viewer, view_ms in view_rows
        for start in range(-35, 40, 5)
        if user == viewer
        and start <= min(order_ms, view_ms)
        and max(order_ms, view_ms) < start + 10
    ]
    assert_rows(job.outputs.read(), expected)


def test_replayed_window_join_does_not_use_state_store(spark, odd_dir, tmp_path):
    pairs = stream_window_join(spark, odd_dir, output=str(tmp_path))
    assert_rows(pairs, query_rows(odd_dir, orders_sql.SAME_WINDOW_PAIRS))
    assert len(list((tmp_path / CHECKPOINT / "commits").glob("[0-9]*"))) >= 3
    assert not (tmp_path / CHECKPOINT / "state").exists()


ORDERED_OPERATORS = {
    "rolling maximum": lambda df, ordered: with_rolling_max(
        df, "user_id", "seq", "value", "ts_ms", ordered
    ),
    "expiring value": lambda df, ordered: with_expiring_previous(
        df, "user_id", ["ts_ms", "seq"], "value", 9, ordered
    ),
    "count window": lambda df, ordered: aggregate_sliding_count_windows(
        df, ["user_id"], ["seq"], 2, ordered, sum=trailing(F.sum("value"), 4)
    ),
    "watermark": lambda df, ordered: with_watermark(df, "seq", 2, "value", ordered),
    "running leader": lambda df, ordered: with_running_leader(
        df, "user_id", "seq", ordered
    ),
}


@pytest.mark.parametrize("name", ORDERED_OPERATORS)
def test_ordered_operators_match_batch_results_on_out_of_order_input(
    spark, new_feed, new_job, name
):
    rng = random.Random(0)
    operator = ORDERED_OPERATORS[name]
    schema = "seq bigint, user_id string, ts_ms bigint, value bigint"
    rows = [
        (
            seq,
            rng.choice(["busy"] * 9 + [None, *"abcde"]),
            seq // 3,
            rng.choice([None, *range(50)]),
        )
        for seq in range(900)
    ]
    feed = new_feed(schema)
    job = new_job(
        lambda folder: start_ordered(
            feed.stream, operator, folder, EventClock(disorder_ms=40)
        )
    )
    for batch_rows in batched(
        sorted(rows, key=lambda row: row[2] + rng.randint(0, 40)), 450
    ):
        feed.send(*batch_rows)
        job.process()
    assert 0 < job.outputs.read().count() < len(rows)
    feed.end()
    assert_rows(job.step(), operator(from_rows(spark, rows, schema), with_ordered))
    assert_rows(job.outputs.read(LATE_ROWS), [])


def test_ranking_changelog_preserves_state_across_batches(spark, new_feed, new_job):
    schema = "seq bigint, user_id string"
    views = list(enumerate("bacccabbaa"))
    feed = new_feed(schema)

    def process_batch(batch, state):
        batch.emit(
            top_changelog(
                batch.rows, "user_id", "seq", 2, Continuation(batch, state), batch.cache
            )
        )

    job = new_job(partial(start_keyed_steps, feed.stream, ["user_id"], process_batch))
    for batch_rows in batched(views, 5):
        feed.send(*batch_rows)
        job.process()
    assert_rows(
        job.outputs.read(),
        top_changelog(from_rows(spark, views, schema), "user_id", "seq", 2),
    )


def test_rows_behind_watermark_are_routed_to_late_output(new_feed, new_job):
    feed = new_feed(EVENT_SCHEMA)
    job = new_job(
        lambda folder: start_ordered(
            feed.stream, lambda df, _: df, folder, EventClock(10)
        )
    )
    feed.send(("a", 5), ("b", 100))
    assert_rows(job.step(), [("a", 5)])
    feed.send(("just in time", 90), ("late", 89), ("c", 101))
    assert_rows(job.step(), [("a", 5), ("just in time", 90)])
    assert_rows(job.outputs.read(LATE_ROWS), [("late", 89)])


def test_retry_of_batch_that_failed_after_writing_is_idempotent(new_feed, new_job):
    feed = new_feed(EVENT_SCHEMA)
    failures = [RuntimeError("lost before the commit")]

    def process_batch(batch, state):
        batch.emit(
            Continuation(batch, state)(
                batch.rows, ["user_id"], ["ts_ms"], position=running_count()
            )
        )
        if batch.number and failures:
            raise failures.pop()

    job = new_job(partial(start_keyed_steps, feed.stream, ["user_id"], process_batch))
    feed.send(("bo", 10))
    job.process()
    feed.send(("bo", 20))
    with pytest.raises(StreamingQueryException, match="lost before the commit"):
        job.process()
    feed.send(("bo", 30))
    assert_rows(job.step(), [("bo", 10, 1), ("bo", 20, 2), ("bo", 30, 3)])


def test_keyed_state_uses_state_store_and_updates_incrementally(
    spark, new_feed, tmp_path
):
    feed = new_feed(EVENT_SCHEMA)
    job_dir = tmp_path / "job"

    def with_position(df, ordered):
        return ordered(df, ["user_id"], ["ts_ms"], position=running_count())

    query = start_ordered(feed.stream, with_position, str(job_dir))
    try:
        for rows in ([(str(user), 1) for user in range(1_000)], [("7", 2)]):
            feed.send(*rows)
            query.processAllAvailable()
    finally:
        query.stop()
    later_progress = [
        p for p in query.recentProgress if p.batchId >= 2 and p.numInputRows
    ]
    assert later_progress and all(
        p.stateOperators[0].numRowsUpdated == 1 and p.numInputRows <= 2
        for p in later_progress
    )
    assert (
        spark.read.format("statestore").load(str(job_dir / CHECKPOINT)).count() == 1_000
    )
    assert spark.read.parquet(str(job_dir / "state" / "changes")).count() == 1
    assert_rows(Outputs(spark, str(job_dir)).read().filter("ts_ms = 2"), [("7", 2, 2)])


def test_write_failure_fails_query(new_feed, new_job):
    feed = new_feed(EVENT_SCHEMA)
    error_col = F.when(F.col("ts_ms") > 0, F.raise_error(F.lit("disk full"))).otherwise(
        1
    )
    feed.send(("bo", 10))
    job = new_job(
        partial(
            start_steps,
            feed.stream,
            lambda batch: batch.emit(batch.rows.withColumn("x", error_col)),
        )
    )
    with pytest.raises(StreamingQueryException, match="disk full"):
        job.process()


def test_timeout_is_emitted_after_deadline(new_feed, new_job):
    feed = new_feed("seq bigint, order_id string, step string, ts_ms bigint")
    conditions = (F.col("step") == name for name in ("create", "pay"))
    job = new_job(
        partial(
            start_match_next,
            feed.stream,
            IN_ORDER_CLOCK,
            "order_id",
            "seq",
            *conditions,
            100,
        )
    )
    feed.send((1, "a", "create", 0), (2, "b", "create", 0), (3, "c", "modify", 99))
    assert_rows(job.step(TIMEOUTS), [])
    feed.send((4, "a", "pay", 99), (5, "b", "pay", 100))
    assert_rows(job.step().select("order_id", "closed_by.seq"), [("a", 4)])
    assert_rows(
        job.outputs.read(TIMEOUTS).select("order_id", "deadline_ms"), [("b", 100)]
    )


def test_reconciliation_waits_for_the_slower_stream(new_feed, new_job):
    app, provider = (
        new_feed(f"{name} bigint, order_id string, ts_ms bigint")
        for name in ("seq", "notice_id")
    )
    job = new_job(
        partial(
            start_reconciliation,
            app.stream,
            provider.stream,
            IN_ORDER_CLOCK,
            MatchTimeouts(),
        )
    )
    app.send((1, "a", 1_000), (2, "b", 2_000))
    app.end()
    assert_rows(job.step(), [])
    provider.send((7, "a", 3_000), (8, "c", 6_000))
    assert_rows(job.step(), [("a", "matched", 1, 7, 3_000)])
    provider.send((7, "a", 3_000), (8, "c", 6_000))
    provider.end()
    assert_rows(
        job.step().select("order_id", "outcome"),
        [("a", "matched"), ("b", "provider_missing"), ("c", "app_missing")],
    )


def test_late_events_update_count_until_window_expires(new_feed, new_job):
    feed = new_feed("line_no bigint, line string")
    job = new_job(partial(start_corrected_counts, feed.stream, URL_COUNT_POLICY))
    line_numbers, expected = count(), []
    for timestamps, new_firings in [
        ([1_000, 2_000, "soon"], []),
        ([12_000, 8_000], [(10_000, 0, 2), (10_000, 1, 3)]),
        ([7_000, 72_000], [(10_000, 2, 4), (20_000, 0, 1)]),
        ([9_000, 15_000, 35_000], [(20_000, 1, 2), (40_000, 1, 1)]),
    ]:
        feed.send(
            *((next(line_numbers), f"bo, ./home, {time_ms}") for time_ms in timestamps)
        )
        expected += new_firings
        assert_rows(job.step().select("window_end_ms", "firing", "views"), expected)
    feed.end()
    assert_rows(
        job.step().select("window_end_ms", "firing", "views"),
        [*expected, (80_000, 0, 1)],
    )
    assert_rows(
        job.outputs.read(TOO_LATE).select("ts_ms", "watermark_ms"), [(9_000, 70_000)]
    )
    assert_rows(job.outputs.read(QUARANTINE), [(2, "bo, ./home, soon", "bad_time")])


def test_running_job_loads_new_rules(spark, new_feed, new_job, tmp_path):
    feed = new_feed(SCHEMAS["user_actions"])
    rules_path = str(tmp_path / "rules")

    def match_rules(actions, ordered):
        return match_active_rule(
            action_pairs(actions, ordered), spark.read.parquet(rules_path)
        )

    job = new_job(partial(start_ordered, feed.stream, match_rules))
    with job.running() as process:
        from_rows(
            spark, [(1, "login", "pay", 0)], SCHEMAS["action_rules"]
        ).write.parquet(rules_path)
        feed.send((1, "bo", "login", 1), (2, "bo", "pay", 2))
        process()
        from_rows(
            spark, [(2, "pay", "logout", 3)], SCHEMAS["action_rules"]
        ).write.parquet(rules_path, mode="append")
        feed.send((3, "bo", "logout", 3), (4, "bo", "login", 4), (5, "bo", "pay", 5))
        process()
    assert_rows(job.outputs.read().select("seq", "rule_id"), [(2, 1), (3, 2)])


def test_leaderboard_updates_after_each_batch(new_feed, new_job):
    feed = new_feed("user_id string, url string")
    job = new_job(partial(start_leaderboard, feed.stream, "user_id", "url", 2))
    with job.running() as process:
        for users, leaders in [
            ("aaabbc", "ab"),
            ("cc", "ac"),
            ("bb", "ba"),
            ("d", "ba"),
        ]:
            feed.send(*((user, "./home") for user in users))
            process()
            assert_rows(
                job.outputs.read_latest().drop("views"), enumerate(leaders, start=1)
            )
    assert sorted(
        path.name for path in (job.folder / "state" / "leaders").iterdir()
    ) == ["version-2", "version-3"]


def test_deduplicates_across_batches(new_feed, new_job):
    feed = new_feed("seq bigint, url string")
    deduplicated = deduplicate_keep_first(
        without_end_marker(feed.stream), ["url"], "seq"
    )
    job = new_job(partial(start_updates, deduplicated))
    feed.send((3, None), (2, "a"), (1, "a"))
    job.process()
    feed.send((4, "a"), (5, None), (6, "b"))
    assert_rows(job.step(), [(1, "a"), (3, None), (6, "b")])


def test_consumer_resumes_from_saved_offsets(spark, new_feed, new_job):
    feed = new_feed(SCHEMAS["topic_records"])
    job = new_job(
        partial(
            start_consumer,
            feed.stream,
            from_rows(spark, [(0, 11)], "partition_id bigint, next_offset bigint"),
        )
    )
    feed.send((10, 0, b"read before", 0), (12, 0, b"first", 0))
    job.process()
    feed.send((12, 0, b"first", 0), (15, 0, b"second", 0), (0, 1, b"new partition", 0))
    assert_rows(
        job.step().select("message"), [("first",), ("second",), ("new partition",)]
    )


def test_relay_publishes_to_custom_sink_and_quarantines_invalid_payloads(
    new_feed, new_job
):
    feed = new_feed(SCHEMAS["topic_records"])
    published = []
    job = new_job(
        lambda folder: start_click_relay(
            feed.stream, folder, lambda df: published.extend(collect_rows(df))
        )
    )
    feed.send(
        *(
            (offset, 0, payload, 0)
            for offset, payload in enumerate(
                [b"bo, ./a, 5", b"\xff", b"bo,./a,-5", None]
            )
        )
    )
    rejected = job.step(QUARANTINE).select("payload", "problem")
    assert_rows(
        rejected,
        [(b"\xff", "too_few_fields"), (b"bo,./a,-5", "bad_year"), (None, "no_payload")],
    )
    assert published == [
        (0, 0, "Event{user='bo', url='./a', timestamp=1970-01-01 00:00:00.005}")
    ]


def test_word_counts_accumulate_across_new_files(spark, tmp_path):
    source = tmp_path / "texts"
    source.mkdir()
    for name, text, totals in [
        ("1.txt", "to be\n", {"to": 1, "be": 1}),
        ("2.txt", "to do", {"to": 2, "be": 1, "do": 1}),
    ]:
        (source / name).write_text(text)
        assert_rows(
            words.stream_word_count(
                spark, "", source=str(source), output=str(tmp_path / "job")
            ),
            totals.items(),
        )


@pytest.mark.parametrize("batches", [1, 10])
def test_replay_result_is_independent_of_batch_count(spark, odd_dir, batches):
    with overridden(spark, {MIN_BATCHES_SETTING: str(batches)}):
        assert_rows(
            traffic.stream_url_view_count(spark, odd_dir),
            query_rows(odd_dir, traffic_sql.URL_WINDOW_COUNTS),
        )


def test_replay_rejects_output_directory_of_previous_job(spark, empty_dir, tmp_path):
    traffic.stream_url_view_count(spark, empty_dir, output=str(tmp_path))
    with pytest.raises(FileExistsError):
        traffic.stream_url_view_count(spark, empty_dir, output=str(tmp_path))
