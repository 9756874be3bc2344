"""Jobs that analyze failed logins to detect attacks on accounts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.time import MINUTE, SECOND
from clicktide.operators.graph import find_connected_groups
from clicktide.operators.joins import as_of_join
from clicktide.operators.ordered import OrderedWindowFn, with_ordered
from clicktide.operators.patterns import match_adjacent, with_preceding_run_length
from clicktide.operators.transforms import union_with_label
from clicktide.sources.tables import filter_not_null, read_table
from clicktide.storage import materialize, scratch_folder
from clicktide.streaming.clock import EventClock
from clicktide.streaming.ordered import start_ordered
from clicktide.streaming.progress import LATE_ROWS
from clicktide.streaming.replay import replay, replay_ordered

_EVENT_ORDER = ("ts_ms", "seq")
_PREVIOUS_TIME_COLUMNS = ("first_ts_ms", "second_ts_ms")


def _read_login_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "login_events", require=["user_id", "ts_ms"])


def _is_failed_login() -> Column:
    return F.col("event_type") == "fail"


def login_fail_sequences(
    spark: SparkSession, data_dir: str, *, failures: int = 3
) -> DataFrame:
    """Find every sequence of ``failures`` consecutive failed logins per user, with its attempts as an array."""
    matches = match_adjacent(
        _read_login_attempts(spark, data_dir),
        "user_id",
        _EVENT_ORDER,
        [_is_failed_login()] * failures,
    )
    attempts = F.transform("matched", lambda attempt: attempt.dropFields("event_type"))
    return matches.select(
        F.col("matched")[0]["seq"].alias("first_seq"),
        "user_id",
        attempts.alias("attempts"),
    )


def stream_login_fail_alerts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Stream login events and emit an alert whenever a user has three consecutive failures."""
    alerts = replay_ordered(
        _read_login_attempts(spark, data_dir).drop("ip"),
        "ts_ms",
        third_failures,
        output,
        event_time=True,
    )
    return alerts.selectExpr(
        "seq AS third_seq", "user_id", *_PREVIOUS_TIME_COLUMNS, "ts_ms AS third_ts_ms"
    )


def stream_disordered_login_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    disorder_ms: int = 2 * SECOND,
    output: str | None = None,
) -> DataFrame:
    """Detect three consecutive failures in an out-of-order login stream, and return the alerts and late events."""
    clock = EventClock(disorder_ms, arrival="seq")
    with replay(
        _read_login_attempts(spark, data_dir), order="seq", output=output, mark_end=True
    ) as feed:
        outputs = feed.run(
            partial(start_ordered, feed.stream, third_failures, clock=clock)
        )
    labeled_events = union_with_label(
        "kind", {"alert": outputs.read(), "late": outputs.read(LATE_ROWS)}
    )
    return labeled_events.select(
        "seq", "kind", "user_id", "ip", "event_type", "ts_ms", *_PREVIOUS_TIME_COLUMNS
    )


def third_failures(
    attempts: DataFrame, ordered: OrderedWindowFn = with_ordered
) -> DataFrame:
    """Return each third consecutive failed login with the two prior timestamps. For streams, use ``start_ordered``."""
    matches = match_adjacent(
        filter_not_null(attempts, "user_id", "ts_ms"),
        "user_id",
        _EVENT_ORDER,
        [_is_failed_login()] * 3,
        ordered,
    )
    previous_times = (
        F.col("matched")[i]["ts_ms"].alias(name)
        for i, name in enumerate(_PREVIOUS_TIME_COLUMNS)
    )
    return matches.select(*attempts.columns, *previous_times)


def orders_after_failed_logins(
    spark: SparkSession,
    data_dir: str,
    *,
    min_failures: int = 3,
    within_ms: int = 15 * MINUTE,
) -> DataFrame:
    """Flag orders created soon after a successful login preceded by at least ``min_failures`` consecutive failures."""
    suspect_logins = (
        with_preceding_run_length(
            _read_login_attempts(spark, data_dir),
            "user_id",
            _EVENT_ORDER,
            _is_failed_login(),
        )
        .filter(
            (F.col("event_type") == "success") & (F.col("run_length") >= min_failures)
        )
        .drop("event_type")
        .withColumnsRenamed(
            {"seq": "login_seq", "ts_ms": "login_ms", "run_length": "failures"}
        )
    )
    new_orders = (
        read_table(spark, data_dir, "order_events", require=["user_id", "ts_ms"])
        .filter(F.col("event_type") == "create")
        .select(
            F.col("seq").alias("create_seq"),
            "order_id",
            "user_id",
            F.col("ts_ms").alias("created_ms"),
        )
    )
    with scratch_folder(spark, "suspect-logins") as scratch:
        suspect_logins = materialize(suspect_logins, "logins", scratch)
        joined = as_of_join(
            new_orders,
            suspect_logins,
            ["user_id"],
            "created_ms",
            "create_seq",
            "login_ms",
            "login_seq",
        )
        flagged_orders = joined.filter(
            F.try_subtract("created_ms", "login_ms") < within_ms
        ).drop("login_seq")
        return materialize(flagged_orders, "flagged-orders")


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts whose failed logins share IP addresses, to show an attack's scope."""
    failed_logins = read_table(
        spark, data_dir, "login_events", require=["user_id", "ip"]
    ).filter(_is_failed_login())
    return find_connected_groups(
        failed_logins, member="user_id", via="ip"
    ).withColumnRenamed("group_size", "group_users")
