"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest

from clicktide.plans import (
    lateness,
    orders,
    payments,
    profiles,
    rankings,
    records,
    sessions,
    tables,
    traffic,
)
from clicktide.session import overridden

EXPECTED_SHUFFLES = {
    records.filter_user_views: 0,
    records.process_fan_out: 0,
    tables.sql_split_url: 0,
    tables.sql_string_hash: 0,
    tables.sql_hop_counts: 1,
    tables.sql_cumulate_counts: 1,
    tables.sql_weighted_average: 1,
    traffic.window_avg_timestamp: 1,
    profiles.moving_frame_stats: 1,
    profiles.expiring_last_url: 1,
    orders.window_join: 2,
    payments.order_settlement_report: 2,
    rankings.sliding_top_urls: 2,
    sessions.user_sessions: 2,
    sessions.session_conversion: 3,
    lateness.watermark_audit: 3,
}


@pytest.fixture
def plan_of(spark, shop_dir, capsys):
    def explain(job) -> str:
        with overridden(
            spark,
            {
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.maxMetadataStringLength": "999",
            },
        ):
            job(spark, shop_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("job", EXPECTED_SHUFFLES)
def test_job_runs_in_jvm_with_expected_shuffle_count(plan_of, job):
    plan = plan_of(job)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)
    assert len(re.findall(r"\bExchange ", plan)) == EXPECTED_SHUFFLES[job]


def test_predicate_pushdown_and_column_pruning(plan_of):
    assert "EqualTo(user_id,u-kiosk)" in plan_of(records.filter_user_views)
    assert "In(user_id, [u-crawler,u-kiosk])" in plan_of(records.conditional_flatten)
    assert "ReadSchema: struct<url:string,ts_ms:bigint>" in plan_of(
        rankings.sliding_top_urls
    )


def test_ranking_applies_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(rankings.sliding_top_urls))


def test_slice_totals_push_down_hot_key_filter(plan_of):
    assert re.search(
        r"PushedFilters: .*(In|EqualTo)\(user_id,.*u-kiosk",
        plan_of(traffic.count_windows),
    )


def test_most_active_user_reuses_materialized_counts_without_reshuffling(plan_of):
    plan = plan_of(rankings.most_active_user)
    assert "page_views" not in plan and "hashpartitioning(user_id" not in plan
