"""Test that sketches stay within their error bounds and models beat their baselines on held-out rows."""

from bisect import bisect_left, bisect_right
from collections import Counter
from statistics import mean

import pytest

from clicktide.plans import estimates, predictions
from clicktide.plans.common_sql import floor_to, windowed
from tests import odd_tables
from tests.support import assert_rows, query_rows, collect_rows


@pytest.fixture(scope="module")
def shop_dir(scale_dirs):
    """Return a dataset large enough to push the sketches out of exact mode and to train the models."""
    return str(scale_dirs / "sf0.1")


def assert_visitors_close(result_df, exact_rows):
    estimated = {row[:-1]: row[-1] for row in collect_rows(result_df)}
    assert_rows(estimated, [row[:-1] for row in exact_rows])
    for *group_key, visitors in exact_rows:
        assert estimated[tuple(group_key)] == pytest.approx(
            visitors, rel=0.05, abs=min(visitors, 2)
        )


def test_approx_sliding_uv_is_within_tolerance(spark, data_dir):
    exact_sql = f"""SELECT window_start_ms, window_end_ms, count(*), count(DISTINCT user_id)
                FROM {windowed("page_views", 3_600_000, 300_000)} GROUP BY ALL"""
    assert_visitors_close(
        estimates.approx_sliding_uv(spark, data_dir), query_rows(data_dir, exact_sql)
    )


def test_url_visitor_sketches_merge_across_hours(spark, data_dir):
    exact_sql = f"""SELECT url, count(*), count(DISTINCT {floor_to("ts_ms", 3_600_000)}), count(DISTINCT user_id)
                FROM page_views WHERE user_id || url || ts_ms IS NOT NULL GROUP BY url"""
    assert_visitors_close(
        estimates.approx_url_visitors_rollup(spark, data_dir),
        query_rows(data_dir, exact_sql),
    )


def test_approx_frequent_urls_are_within_error_bounds(spark, data_dir):
    reported = {
        (hour, url): rest
        for hour, url, *rest in collect_rows(
            estimates.approx_frequent_urls(spark, data_dir)
        )
    }
    exact_sql = f"""SELECT {floor_to("ts_ms", 3_600_000)} AS hour, url, count(*),
                       sum(count(*)) OVER (PARTITION BY hour)::BIGINT
                FROM page_views WHERE url || ts_ms IS NOT NULL GROUP BY hour, url"""
    for hour, url, views, hour_views in query_rows(data_dir, exact_sql):
        if (hour, url) in reported:
            assert reported.pop((hour, url)) == [
                hour_views,
                pytest.approx(views, abs=hour_views / 200),
            ]
            assert views >= hour_views / 200
        else:
            assert views < hour_views / 100
    assert not reported


def test_approx_delay_quantiles_are_within_rank_error(spark, data_dir):
    exact_sql = f"""SELECT {floor_to("arrival_ms", 3_600_000)}, list_sort(list(arrival_ms - ts_ms))
                FROM page_views WHERE ts_ms IS NOT NULL GROUP BY ALL"""
    delays = dict(query_rows(data_dir, exact_sql))
    rows = collect_rows(estimates.approx_delay_quantiles(spark, data_dir))
    assert_rows(
        [row[:3] for row in rows],
        [(hour, pct, len(delays[hour])) for hour in delays for pct in (50, 90, 95, 99)],
    )
    for hour, pct, views, delay_ms in rows:
        min_rank = bisect_left(delays[hour], delay_ms) + 1
        max_rank = bisect_right(delays[hour], delay_ms)
        tolerance = 0.002 * views + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= views * pct / 100 <= max_rank + tolerance
        )


def test_order_timeout_model_scores_and_ranks_held_out_orders(spark, data_dir):
    labels_sql = """
        WITH created AS (
            SELECT order_id, min(ts_ms) AS created_ms FROM order_events
            WHERE event_type = 'create' AND order_id || ts_ms IS NOT NULL GROUP BY order_id
        )
        SELECT *, NOT EXISTS (
            SELECT 1 FROM order_events e
            WHERE e.order_id = created.order_id AND event_type = 'pay' AND ts_ms - created_ms BETWEEN 0 AND 899999
        )
        FROM created WHERE created_ms > (SELECT quantile_disc(created_ms, 0.5) FROM created)
    """
    scored = collect_rows(predictions.order_timeout_model(spark, data_dir))
    assert_rows([row[:3] for row in scored], query_rows(data_dir, labels_sql))
    assert all(0 <= risk <= 1 for *_, risk in scored)
    if len(scored) >= 500:
        paid = sorted(risk for *_, timed_out, risk in scored if not timed_out)
        unpaid = [risk for *_, timed_out, risk in scored if timed_out]
        roc_auc = (
            mean(bisect_left(paid, risk) + bisect_right(paid, risk) for risk in unpaid)
            / 2
            / len(paid)
        )
        assert roc_auc >= 0.75
        assert mean(paid + unpaid) == pytest.approx(len(unpaid) / len(scored), abs=0.03)


def test_order_timeout_model_does_not_leak_future_events(spark, scale_dirs, tmp_path):
    source_dir = str(scale_dirs / "sf0.01")
    scored = collect_rows(predictions.order_timeout_model(spark, source_dir))
    first_id, first_ms, _, first_risk = min(scored, key=lambda row: row[1])
    truncated_dir = odd_tables.write(
        tmp_path,
        order_events=query_rows(
            source_dir,
            f"FROM order_events WHERE ts_ms <= {first_ms} OR event_type = 'create'",
        ),
        page_views=query_rows(source_dir, f"FROM page_views WHERE ts_ms <= {first_ms}"),
    )
    rescored = {
        order_id: risk
        for order_id, *_, risk in collect_rows(
            predictions.order_timeout_model(spark, truncated_dir)
        )
    }
    assert rescored[first_id] == pytest.approx(first_risk, abs=1e-6)


def test_next_action_model_covers_holdout_and_beats_majority_baseline(spark, data_dir):
    actions = query_rows(
        data_dir,
        "SELECT * EXCLUDE arrival_ms FROM user_actions WHERE user_id || action_name IS NOT NULL ORDER BY seq",
    )
    train_size = 4 * len(actions) // 5
    train_counts = Counter(action for *_, action in actions[:train_size])
    predicted = collect_rows(predictions.next_action_model(spark, data_dir))
    assert_rows([row[:3] for row in predicted], actions[train_size:])
    assert all(prediction in train_counts for *_, prediction in predicted)
    if len(predicted) >= 1_000:
        baseline = mean(
            action == max(train_counts, key=train_counts.get)
            for *_, action, _ in predicted
        )
        assert (
            mean(action == prediction for *_, action, prediction in predicted)
            >= baseline + 0.12
        )


@pytest.mark.parametrize(
    "names, guesses", [(["a"], [None]), (["a"] * 200 + ["unseen"] * 50, ["a"] * 50)]
)
def test_next_action_model_does_not_train_on_holdout(spark, tmp_path, names, guesses):
    data_dir = odd_tables.write(
        tmp_path, user_actions=[(seq, "bo", name, 0) for seq, name in enumerate(names)]
    )
    assert [
        row.predicted_action
        for row in predictions.next_action_model(spark, data_dir).collect()
    ] == guesses
