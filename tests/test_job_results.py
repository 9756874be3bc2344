"""Compare every exact-result job with a SQL or brute-force reference on realistic, edge-case and empty tables."""

import pytest

from clicktide.plans import (
    ingest,
    ingest_sql,
    lateness,
    lateness_sql,
    logins,
    logins_sql,
    orders,
    orders_sql,
    payments,
    payments_sql,
    profiles,
    profiles_sql,
    rankings,
    rankings_sql,
    records,
    records_sql,
    rules,
    rules_sql,
    sessions,
    sessions_sql,
    tables,
    tables_sql,
    timers,
    timers_sql,
    traffic,
    traffic_sql,
    words,
    words_sql,
)
from tests import brute_force, odd_tables
from tests.support import assert_rows, assert_same_table, collect_rows, run_sql

SQL_VERSIONS = {
    words.word_count: words_sql.WORD_TOTALS,
    words.running_word_count: words_sql.RUNNING_WORD_COUNTS,
    words.stream_word_count: words_sql.WORD_TOTALS,
    records.project_users: records_sql.VIEW_USERS,
    records.filter_user_views: records_sql.KIOSK_VIEWS,
    records.flatten_fields: records_sql.VIEW_FIELDS,
    records.conditional_flatten: records_sql.WATCHED_USER_FIELDS,
    records.process_fan_out: records_sql.VIEW_MESSAGES,
    records.shard_by_key: records_sql.PARITY_SHARDS,
    ingest.parse_click_lines: ingest_sql.PARSED_LINES,
    ingest.hourly_traffic_report: ingest_sql.HOURLY_TRAFFIC,
    ingest.stream_drop_resent_views: ingest_sql.DEDUPLICATED_VIEWS,
    traffic.window_avg_timestamp: traffic_sql.WINDOW_MEAN_TIMES,
    traffic.window_pv_per_uv: traffic_sql.VIEWS_PER_VISITOR,
    traffic.arrival_hourly_counts: traffic_sql.ARRIVAL_HOUR_COUNTS,
    traffic.arrival_sliding_counts: traffic_sql.ARRIVAL_SLIDING_COUNTS,
    traffic.count_windows: traffic_sql.TUMBLING_COUNT_WINDOWS,
    traffic.sliding_count_windows: traffic_sql.SLIDING_COUNT_WINDOWS,
    traffic.stream_user_window_counts: traffic_sql.USER_WINDOW_COUNTS,
    traffic.stream_url_view_count: traffic_sql.URL_WINDOW_COUNTS,
    traffic.stream_cumulate_counts: traffic_sql.CUMULATING_WINDOW_COUNTS,
    traffic.stream_window_uv: traffic_sql.WINDOW_VISITORS,
    traffic.stream_window_pv_per_uv: traffic_sql.VIEWS_PER_VISITOR,
    traffic.stream_avg_every_five: traffic_sql.COUNT_WINDOW_MEANS,
    sessions.user_sessions: sessions_sql.EVENT_TIME_SESSIONS,
    sessions.arrival_sessions: sessions_sql.ARRIVAL_TIME_SESSIONS,
    sessions.stream_sessions_restart: sessions_sql.EVENT_TIME_SESSIONS,
    sessions.session_conversion: sessions_sql.CONVERSION_BY_ENTRY_PAGE,
    rankings.sliding_top_urls: rankings_sql.SLIDING_TOP_URLS,
    rankings.top_urls_backfill: rankings_sql.SLIDING_TOP_URLS,
    rankings.stream_window_top_urls: rankings_sql.SLIDING_TOP_URLS,
    rankings.sliding_top_users: rankings_sql.SLIDING_TOP_USERS,
    rankings.window_top_users: rankings_sql.WINDOW_TOP_USERS,
    rankings.stream_window_top_users: rankings_sql.WINDOW_TOP_USERS,
    rankings.window_top_two_counts: rankings_sql.WINDOW_LARGEST_COUNTS,
    rankings.stream_top_users: rankings_sql.OVERALL_TOP_USERS,
    rankings.most_active_user: rankings_sql.RUNNING_LEADERS,
    rankings.stream_most_active_user: rankings_sql.RUNNING_LEADERS,
    lateness.watermark_audit: lateness_sql.ROW_WATERMARKS,
    lateness.watermark_delay_report: lateness_sql.TIMELINESS_BY_DELAY,
    lateness.closed_window_counts: lateness_sql.CLOSED_WINDOW_COUNTS,
    lateness.state_window_count: lateness_sql.PARTIAL_REPORTS,
    lateness.late_side_output: lateness_sql.TOO_LATE_LINES,
    lateness.union_feeds_watermark: lateness_sql.COMBINED_WATERMARKS,
    lateness.stream_late_data_counts: lateness_sql.CORRECTED_COUNTS,
    lateness.stream_feed_counts_export: lateness_sql.FORMATTED_FEED_COUNTS,
    lateness.late_correction_merge: lateness_sql.REPAIRED_COUNTS,
    orders.window_join: orders_sql.SAME_WINDOW_PAIRS,
    orders.stream_window_join: orders_sql.SAME_WINDOW_PAIRS,
    orders.window_cogroup: orders_sql.COGROUPED_TIMES,
    orders.stream_window_cogroup: orders_sql.COGROUPED_TIMES,
    orders.stream_interval_join: orders_sql.VIEWS_AROUND_ORDERS,
    orders.stream_order_attribution: orders_sql.LAST_VIEWS_BEFORE_ORDERS,
    orders.order_timeouts: orders_sql.PAYMENT_OUTCOMES,
    orders.stream_order_timeouts: orders_sql.PAYMENT_OUTCOMES,
    payments.connect_payment_feeds: payments_sql.LABELLED_PAYMENTS,
    payments.reconcile_payment_pairs: payments_sql.RECONCILED_PAYMENTS,
    payments.stream_full_history_join: payments_sql.SAME_ORDER_PAIRS,
    payments.order_settlement_report: payments_sql.ORDER_STATUSES,
    logins.login_fail_sequences: logins_sql.CONSECUTIVE_FAILURES,
    logins.stream_login_fail_alerts: logins_sql.FAILURE_ALERTS,
    logins.stream_disordered_login_alerts: logins_sql.ALERTS_AND_LATE_ATTEMPTS,
    logins.orders_after_failed_logins: logins_sql.ORDERS_AFTER_SUSPECT_LOGINS,
    rules.literal_rule_counts: rules_sql.RULE_HITS,
    rules.stream_rule_match: rules_sql.RULE_MATCHES,
    profiles.rolling_max_view: profiles_sql.ROLLING_MAXIMA,
    profiles.stream_rolling_max_view: profiles_sql.ROLLING_MAXIMA,
    profiles.expiring_last_url: profiles_sql.URL_STATE_WITH_TTL,
    profiles.moving_average: profiles_sql.MOVING_MEAN_TIMES,
    profiles.moving_frame_stats: profiles_sql.MOVING_FRAME_STATS,
    profiles.stream_moving_frame_stats: profiles_sql.MOVING_FRAME_STATS,
    profiles.user_count_changelog: profiles_sql.COUNT_CHANGES,
    profiles.stream_user_count_changelog: profiles_sql.COUNT_CHANGES,
    profiles.stream_user_profile: profiles_sql.USER_PROFILES,
    timers.arrival_time_timers: timers_sql.ARRIVAL_TIME_TIMERS,
    timers.stream_event_time_timers: timers_sql.EVENT_TIME_TIMERS,
    tables.csv_table_export: tables_sql.CRAWLER_CLICKS,
    tables.csv_table_user_counts: tables_sql.CLICKS_PER_USER,
    tables.sql_tumble_counts: tables_sql.TUMBLING_COUNTS,
    tables.sql_hop_counts: tables_sql.HOPPING_COUNTS,
    tables.sql_cumulate_counts: tables_sql.CUMULATING_COUNTS,
    tables.stream_sql_window_report: tables_sql.WINDOW_REPORT,
    tables.sql_string_hash: tables_sql.USER_HASHES,
    tables.sql_split_url: tables_sql.URL_PARTS,
    tables.sql_weighted_average: tables_sql.WEIGHTED_MEAN_TIMES,
    tables.stream_weighted_average: tables_sql.WEIGHTED_MEAN_TIMES,
    tables.stream_sql_views: tables_sql.ALL_AND_FILTERED_VIEWS,
}

PYTHON_VERSIONS = {
    ingest.stream_topic_consume: brute_force.consumed_messages,
    ingest.stream_topic_etl: brute_force.relayed_messages,
    ingest.stream_topic_user_totals: brute_force.user_totals,
    logins.linked_accounts: brute_force.account_groups,
    payments.reconcile_payments: brute_force.payment_decisions,
    payments.stream_reconcile_payments: brute_force.payment_decisions,
    rankings.top_users_changelog: brute_force.ranking_changes,
    rankings.stream_top_users_changelog: brute_force.ranking_changes,
    rules.purchase_funnel: brute_force.funnel,
    timers.stream_periodic_pv: brute_force.periodic_totals,
}


@pytest.mark.parametrize("job", SQL_VERSIONS)
def test_job_matches_sql_reference(spark, data_dir, job):
    assert_same_table(
        job(spark, data_dir).toArrow(), run_sql(data_dir, SQL_VERSIONS[job])
    )


@pytest.mark.parametrize("job", PYTHON_VERSIONS)
def test_job_matches_brute_force_reference(spark, data_dir, job):
    assert_rows(job(spark, data_dir), PYTHON_VERSIONS[job](data_dir))


def test_url_rank_matches_page_rank_reference(spark, data_dir):
    scores = collect_rows(rankings.url_rank(spark, data_dir))
    expected = brute_force.compute_url_ranks(data_dir)
    assert len(scores) == len(expected)
    assert dict(scores) == pytest.approx(expected, rel=1e-10)


@pytest.mark.parametrize("places", [1, 4])
def test_ranking_changelog_with_custom_top_n(spark, odd_dir, places):
    assert_rows(
        rankings.top_users_changelog(spark, odd_dir, places=places),
        brute_force.ranking_changes(odd_dir, places),
    )


@pytest.mark.parametrize(
    "job", [payments.reconcile_payments, payments.stream_reconcile_payments]
)
@pytest.mark.parametrize(
    "app_wait_ms, provider_wait_ms", [(0, 0), (5_000, 5_000), (1_000, 400_000)]
)
def test_reconciliation_with_custom_timeouts(
    spark, odd_dir, job, app_wait_ms, provider_wait_ms
):
    timeouts = {"app_wait_ms": app_wait_ms, "provider_wait_ms": provider_wait_ms}
    assert_rows(
        job(spark, odd_dir, **timeouts),
        brute_force.payment_decisions(odd_dir, **timeouts),
    )


@pytest.mark.parametrize(
    "steps, within_ms", [(["login", "login", "order", "pay"], 1_000), (["pay"], 0)]
)
def test_funnel_with_custom_steps(spark, odd_dir, steps, within_ms):
    funnel_df = rules.purchase_funnel(spark, odd_dir, steps=steps, within_ms=within_ms)
    assert_rows(funnel_df, brute_force.funnel(odd_dir, steps, within_ms))


@pytest.mark.parametrize(
    "job",
    [
        ingest.hourly_traffic_report,
        lateness.stream_late_data_counts,
        logins.stream_login_fail_alerts,
        orders.stream_window_join,
        orders.window_join,
        sessions.stream_sessions_restart,
        sessions.user_sessions,
        traffic.stream_window_pv_per_uv,
        traffic.window_pv_per_uv,
    ],
)
def test_job_handles_int64_boundary_timestamps(spark, tmp_path, job):
    data_dir = odd_tables.write(tmp_path, **odd_tables.build_boundary_tables())
    assert_same_table(
        job(spark, data_dir).toArrow(), run_sql(data_dir, SQL_VERSIONS[job])
    )
