"""Tests that run jobs on small synthetic inputs and check them against hand-computed results."""

import pytest
from pyspark.sql import functions as F

from clicktide.plans import (
    lateness,
    logins,
    orders,
    payments,
    profiles,
    rankings,
    rules,
    sessions,
    tables,
    timers,
    traffic,
)
from tests import odd_tables
from tests.support import assert_rows

HOME, CART = "./home", "./cart"

# Sample click log: (user, url) for nine page views, one per second.
CLICKS = [
    ("Mary", "./home"),
    ("Alice", "./cart"),
    ("Bob", "./prod?id=100"),
    ("Bob", "./cart"),
    ("Bob", "./home"),
    ("Mary", "./home"),
    ("Bob", "./cart"),
    ("Bob", "./home"),
    ("Bob", "./prod?id=100"),
]


def numbered(rows):
    return [(seq, *row) for seq, row in enumerate(rows, start=1)]


def make_page_views(user, *timestamps):
    return [(user, HOME, time_ms, 0) for time_ms in timestamps]


@pytest.fixture(scope="module")
def click_log(tmp_path_factory):
    views = [
        (seq, user, url, seq * 1_000, seq * 1_000)
        for seq, user, url in numbered(CLICKS)
    ]
    return odd_tables.write(tmp_path_factory.mktemp("clicks"), page_views=views)


def select_bob_rows(df, *columns):
    return df.filter(F.col("user_id") == "Bob").select(*columns)


def test_top_urls_break_ties_by_url(spark, click_log):
    top_urls = rankings.sliding_top_urls(spark, click_log).drop("window_start_ms")
    rank_one_rows = [(5_000, 1, CART, 2), (10_000, 1, HOME, 4), (15_000, 1, HOME, 3)]
    assert_rows(
        top_urls,
        rank_one_rows
        + [(5_000, 2, HOME, 1), (10_000, 2, CART, 3), (15_000, 2, CART, 1)],
    )


def test_window_averages_and_views_per_visitor(spark, click_log):
    assert_rows(
        select_bob_rows(traffic.window_avg_timestamp(spark, click_log), "avg_ts_ms"),
        [(3_500,), (7_250,)],
    )
    assert_rows(
        traffic.window_pv_per_uv(spark, click_log).filter("window_start_ms = 0"),
        [(0, 10_000, 9, 3, 3.0)],
    )


def test_inactivity_equal_to_gap_does_not_split_session(spark, click_log):
    bob_sessions = select_bob_rows(
        sessions.user_sessions(spark, click_log, gap_ms=1_000),
        "session_start_ms",
        "session_end_ms",
        "views",
    )
    assert_rows(bob_sessions, [(3_000, 6_000, 3), (7_000, 10_000, 3)])


def test_window_frame_covers_last_four_views(spark, click_log):
    frame_stats = select_bob_rows(
        profiles.moving_frame_stats(spark, click_log), "avg_ts_ms", "max_url_length"
    )
    assert_rows(
        frame_stats,
        [(3_000, 13), (3_500, 13), (4_000, 13), (4_750, 13), (6_000, 6), (7_250, 13)],
    )


def test_periodic_reports_are_cumulative_and_scheduled_from_view_time(spark, click_log):
    expected = [
        ("Bob", 6_000, 3),
        ("Bob", 10_000, 6),
        ("Mary", 4_000, 1),
        ("Mary", 9_000, 2),
        ("Alice", 5_000, 1),
    ]
    assert_rows(timers.stream_periodic_pv(spark, click_log, period_ms=3_000), expected)


def test_changelog_emits_insert_per_user_and_update_pair_per_subsequent_view(
    spark, click_log
):
    change_counts = (
        profiles.user_count_changelog(spark, click_log).groupBy("change_kind").count()
    )
    assert_rows(change_counts, [("+I", 3), ("-U", 6), ("+U", 6)])


def test_sql_functions(spark, click_log):
    assert_rows(
        tables.sql_split_url(spark, click_log).select("piece_length"), [(6,)] * 11
    )
    hashes = tables.sql_string_hash(spark, click_log).drop("seq").distinct()
    assert_rows(hashes, [("Mary", 2_390_779), ("Alice", 63_350_368), ("Bob", 66_965)])
    averages = tables.sql_weighted_average(spark, click_log).select(
        "user_id", "avg_ts_ms"
    )
    assert_rows(averages, [("Bob", 6_000), ("Mary", 3_500), ("Alice", 2_000)])


def test_most_active_user_breaks_ties_by_latest_view(spark, click_log):
    leaders = rankings.most_active_user(spark, click_log).filter("seq <= 4 OR seq = 6")
    expected = [
        (1, "Mary", 1),
        (2, "Alice", 1),
        (3, "Bob", 1),
        (4, "Bob", 2),
        (6, "Bob", 3),
    ]
    assert_rows(leaders.select("seq", "leader_id", "leader_views"), expected)


def test_interval_join_bounds_are_inclusive(spark, tmp_path):
    views = numbered(
        make_page_views("Bob", 14_999, 15_000, 30_000, 30_001)
        + make_page_views("Alice", 20_000)
    )
    data = odd_tables.write(
        tmp_path, page_views=views, order_events=[(1, "Bob", "o-1", "create", 20_000)]
    )
    assert_rows(
        orders.stream_interval_join(spark, data).select("view_ts_ms"),
        [(15_000,), (30_000,)],
    )


def test_order_paid_exactly_at_deadline_times_out(spark, tmp_path):
    events = [
        ("a", "create", 1_000),
        ("b", "create", 2_000),
        ("a", "modify", 10_000),
        ("a", "pay", 900_999),
        ("b", "pay", 902_000),
    ]
    data = odd_tables.write(
        tmp_path, order_events=numbered(("Bob", *event) for event in events)
    )
    outcomes = orders.order_timeouts(spark, data).select(
        "order_id", "outcome", "deadline_ms"
    )
    assert_rows(outcomes, [("a", "paid", 901_000), ("b", "timed_out", 902_000)])


def test_stale_timer_from_earlier_record_expires_later_record(spark, tmp_path):
    app = numbered(
        [("a", "phone", 1_000), ("b", "phone", 2_000), ("a", "phone", 5_500)]
    )
    provider = [
        (7, "a", "gateway", "success", 3_000),
        (8, "a", "gateway", "success", 6_500),
    ]
    outcomes = payments.reconcile_payments(
        spark, odd_tables.write(tmp_path, app_payments=app, provider_payments=provider)
    )
    expected = [
        ("a", "matched", 1, 7, 3_000),
        ("a", "provider_missing", 3, None, 6_000),
        ("a", "app_missing", None, 8, 6_500),
        ("b", "provider_missing", 2, None, 7_000),
    ]
    assert_rows(outcomes, expected)


def test_successful_login_resets_failure_sequence_and_matches_overlap(spark, tmp_path):
    attempts = [("Alice", kind) for kind in ("fail", "success", "fail", "fail")] + [
        ("Bob", "fail")
    ] * 4
    data = odd_tables.write(
        tmp_path,
        login_events=[
            (seq, user, None, kind, seq) for seq, user, kind in numbered(attempts)
        ],
    )
    assert_rows(
        logins.login_fail_sequences(spark, data).select("first_seq", "user_id"),
        [(5, "Bob"), (6, "Bob")],
    )


def test_new_rule_replaces_previous_rule(spark, tmp_path):
    steps = [
        ("Alice", "login"),
        ("Alice", "pay"),
        ("Bob", "login"),
        ("Bob", "order"),
        ("Mary", "login"),
        ("Mary", "pay"),
    ]
    actions = [(seq, user, action, seq) for seq, user, action in numbered(steps)]
    data = odd_tables.write(
        tmp_path,
        user_actions=actions,
        action_rules=[(1, "login", "pay", 0), (2, "login", "order", 3)],
    )
    assert_rows(
        rules.stream_rule_match(spark, data).select("user_id", "rule_id"),
        [("Alice", 1), ("Bob", 2)],
    )


def test_late_views_emit_partial_counts_when_watermark_advances(spark, tmp_path):
    data = odd_tables.write(
        tmp_path,
        page_views=numbered(
            make_page_views("Bob", 1_000, 10_000, 2_000, 10_000, 3_000, 10_001, 4_000)
        ),
    )
    reports = lateness.state_window_count(spark, data).select(
        "window_end_ms", "firing", "fired_seq", "views"
    )
    assert_rows(
        reports,
        [
            (10_000, 1, 2, 1),
            (10_000, 2, 6, 2),
            (10_000, 3, None, 1),
            (20_000, 1, None, 3),
        ],
    )
