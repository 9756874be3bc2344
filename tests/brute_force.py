"""Brute-force Python reference implementations for results that cannot be expressed in SQL."""

import heapq
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import pairwise, zip_longest

from tests.support import query_rows

PADDING = "".join(map(chr, range(0x21)))


def group_by_key(rows):
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(tuple(values))
    return groups.items()


def ranking_changes(data_dir, places=2):
    counts, top = Counter(), []
    for seq, user in query_rows(
        data_dir,
        "SELECT seq, user_id FROM page_views WHERE user_id || url IS NOT NULL ORDER BY seq",
    ):
        counts[user] += 1
        candidates = {user, *(name for name, _ in top)}
        previous_top, top = (
            top,
            sorted(
                ((name, counts[name]) for name in candidates),
                key=lambda e: (-e[1], e[0]),
            )[:places],
        )
        for rank, (old, new) in enumerate(zip_longest(previous_top, top), start=1):
            if old is None:
                yield (seq, rank, "+I", *new)
            elif old != new:
                yield (seq, rank, "-U", *old)
                yield (seq, rank, "+U", *new)


def periodic_totals(data_dir, period_ms=10_000):
    views = query_rows(
        data_dir,
        "SELECT user_id, ts_ms FROM page_views WHERE user_id || ts_ms IS NOT NULL ORDER BY ts_ms",
    )
    for user, timestamps in group_by_key(views):
        report_ms = timestamps[0][0] + period_ms
        for view_count, (ts_ms,) in enumerate(timestamps):
            if ts_ms > report_ms:
                yield user, report_ms, view_count
                report_ms = ts_ms + period_ms
        yield user, report_ms, len(timestamps)


def payment_decisions(data_dir, app_wait_ms=5_000, provider_wait_ms=0):
    app, provider, timer = range(3)
    records = query_rows(
        data_dir,
        f"""SELECT * FROM (SELECT order_id, ts_ms, {app}, seq FROM app_payments
                           UNION SELECT order_id, ts_ms, {provider}, notice_id FROM provider_payments)
            WHERE order_id || ts_ms IS NOT NULL""",
    )
    for order_id, event_queue in group_by_key(records):
        heapq.heapify(event_queue)
        pending = {}
        while event_queue:
            ts_ms, source, record_id = heapq.heappop(event_queue)
            if source != timer:
                pending[source] = record_id
            if len(pending) == 2 or (pending and source == timer):
                outcome = (
                    "matched"
                    if len(pending) == 2
                    else "provider_missing" if app in pending else "app_missing"
                )
                yield order_id, outcome, pending.pop(app, None), pending.pop(
                    provider, None
                ), ts_ms
            elif source != timer:
                heapq.heappush(
                    event_queue,
                    (
                        ts_ms + (app_wait_ms if source == app else provider_wait_ms),
                        timer,
                        0,
                    ),
                )


def account_groups(data_dir):
    edges = query_rows(
        data_dir,
        "SELECT user_id, ip FROM login_events WHERE event_type = 'fail' AND user_id || ip IS NOT NULL",
    )
    ips_by_user = dict(group_by_key(edges))
    users_by_ip = dict(group_by_key(edge[::-1] for edge in edges))
    while ips_by_user:
        component, stack = [], [next(iter(ips_by_user))]
        while stack:
            user = stack.pop()
            if user in ips_by_user:
                component.append(user)
                stack += [
                    neighbor
                    for (ip,) in ips_by_user.pop(user)
                    for (neighbor,) in users_by_ip.pop(ip, [])
                ]
        component_id = min(component)
        yield from ((user, component_id, len(component)) for user in component)


def compute_url_ranks(data_dir):
    views = query_rows(
        data_dir,
        "SELECT user_id, url, ts_ms FROM page_views WHERE user_id || url || ts_ms IS NOT NULL ORDER BY ts_ms, seq",
    )
    transitions = {url: [] for _, url, _ in views}
    for _, user_views in group_by_key(views):
        for (source, source_ms), (target, target_ms) in pairwise(user_views):
            if source != target and target_ms - source_ms <= 120_000:
                transitions[source].append(target)
    scores = {url: 1 / len(transitions) for url in transitions}
    for _ in range(20):
        contributions = Counter()
        for source, targets in transitions.items():
            for target in targets:
                contributions[target] += scores[source] / len(targets)
        dangling_mass = sum(
            scores[url] for url, targets in transitions.items() if not targets
        )
        scores = {
            url: 0.15 / len(transitions)
            + 0.85 * (contributions[url] + dangling_mass / len(transitions))
            for url in transitions
        }
    return scores


def _decode_records(data_dir):
    records = query_rows(
        data_dir,
        "SELECT DISTINCT partition_id, record_offset, payload, sent_at FROM topic_records",
    )
    for partition, offset, payload, sent_at in records:
        yield partition, offset, (
            None if payload is None else payload.decode(errors="replace")
        ), sent_at


def consumed_messages(data_dir):
    commits_sql = "SELECT partition_id, next_offset FROM group_offsets WHERE group_id = 'consumer-group' ORDER BY commit_id"
    start_offsets = dict(query_rows(data_dir, commits_sql))
    return [
        record
        for record in _decode_records(data_dir)
        if record[1] >= start_offsets.get(record[0], float("inf"))
    ]


def relayed_messages(data_dir):
    for partition, offset, text, _ in _decode_records(data_dir):
        user, url, ts_ms, *_ = [
            field.strip(PADDING) for field in (text or "").split(",")
        ] + ["", ""]
        if re.fullmatch("[+-]?[0-9]+", ts_ms) and 0 <= int(ts_ms) < 253_402_300_800_000:
            timestamp = (
                datetime(1970, 1, 1) + timedelta(milliseconds=int(ts_ms))
            ).isoformat(" ", "milliseconds")
            yield partition, offset, "published", f"Event{{user='{user}', url='{url}', timestamp={timestamp}}}"
        else:
            yield partition, offset, "rejected", None


def user_totals(data_dir):
    clicks = []
    for partition, offset, text, _ in _decode_records(data_dir):
        user, url, ts_ms, *_ = [
            field.strip(PADDING) for field in (text or "").split(",")
        ] + ["", ""]
        if re.fullmatch("[+-]?[0-9]+", ts_ms) and -(2**63) <= int(ts_ms) < 2**63:
            clicks.append((user, int(ts_ms), -partition, -offset, url))
    for user, user_clicks in group_by_key(clicks):
        ts_ms, *_, url = max(user_clicks)
        yield user, len(user_clicks), ts_ms, url, int(
            Fraction(sum(click[0] for click in user_clicks), len(user_clicks))
        )


def funnel(data_dir, steps=("browse", "add", "order", "pay"), within_ms=900_000):
    actions_sql = "SELECT user_id, action_name, arrival_ms FROM user_actions WHERE user_id NOTNULL ORDER BY arrival_ms, seq"
    users_by_step = [[] for _ in steps]
    for user, user_actions in group_by_key(query_rows(data_dir, actions_sql)):
        for start, (first_action, start_ms) in enumerate(user_actions):
            depth = int(first_action == steps[0])
            for name, arrival_ms in user_actions[start + 1 :]:
                depth += (
                    0 < depth < len(steps)
                    and name == steps[depth]
                    and arrival_ms - start_ms < within_ms
                )
            for users in users_by_step[:depth]:
                users.append(user)
    for step_number, (name, users) in enumerate(zip(steps, users_by_step), start=1):
        yield step_number, name, len(users), len(set(users)), (
            len(set(users)) / len(set(users_by_step[0])) if users_by_step[0] else None
        )


def split_late(rows, max_delay_ms, time_index):
    """Split rows, given in arrival order, into on-time and late rows. Rows with a null timestamp are dropped."""
    on_time, late, max_ts_ms = [], [], float("-inf")
    for row in rows:
        if row[time_index] is not None:
            (late if row[time_index] < max_ts_ms - max_delay_ms else on_time).append(
                row
            )
            max_ts_ms = max(max_ts_ms, row[time_index])
    return on_time, late
