"""Reconciliation of app payment records against provider notifications."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.time import SECOND
from clicktide.operators import payments
from clicktide.operators.payments import MatchTimeouts
from clicktide.operators.skew import HotKeys
from clicktide.operators.transforms import union_with_label
from clicktide.plans.orders import PAYMENT_TIMEOUT_MS
from clicktide.sources.tables import read_table
from clicktide.storage import materialize, scratch_folder
from clicktide.streaming.joins import join_unbounded, load_or_find_hot_keys
from clicktide.streaming.patterns import start_reconciliation
from clicktide.streaming.replay import replay

APP_WAIT_MS = 5 * SECOND


def _read_payment_logs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "app_payments"), read_table(
        spark, data_dir, "provider_payments"
    )


def connect_payment_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the app and provider payment logs into a common schema, labelling each row with its origin."""
    app, provider = _read_payment_logs(spark, data_dir)
    feeds = {
        "app": app.withColumnRenamed("seq", "record_id"),
        "provider": provider.withColumnRenamed("notice_id", "record_id"),
    }
    return union_with_label("origin", feeds).select(
        "origin", "record_id", "order_id", "channel", "pay_status", "ts_ms"
    )


def reconcile_payment_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    app_wait_ms: int = APP_WAIT_MS,
    provider_wait_ms: int = 0,
) -> DataFrame:
    """Return all pairs of app and provider records that match within the timeouts, plus all unmatched records."""
    return payments.match_within_timeouts(
        *_read_payment_logs(spark, data_dir),
        MatchTimeouts(app_wait_ms, provider_wait_ms),
    )


def reconcile_payments(
    spark: SparkSession,
    data_dir: str,
    *,
    app_wait_ms: int = APP_WAIT_MS,
    provider_wait_ms: int = 0,
) -> DataFrame:
    """Reproduce the streaming reconciliation's one-to-one matches and alerts in batch."""
    timeouts = MatchTimeouts(app_wait_ms, provider_wait_ms)
    timeline = payments.build_timeline(
        payments.union_payment_records(*_read_payment_logs(spark, data_dir)), timeouts
    )
    with scratch_folder(spark, "timelines") as scratch:
        replayed = payments.replay_timeline(
            materialize(timeline, "entries", scratch), timeouts
        )
        return materialize(payments.decisions(replayed), "decisions")


def stream_reconcile_payments(
    spark: SparkSession,
    data_dir: str,
    *,
    app_wait_ms: int = APP_WAIT_MS,
    provider_wait_ms: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Match the app and provider streams one-to-one, emitting an alert when a record times out unmatched."""
    timeouts = MatchTimeouts(app_wait_ms, provider_wait_ms)
    with replay(
        *_read_payment_logs(spark, data_dir),
        order="ts_ms",
        output=output,
        mark_end=True,
    ) as feed:
        return feed.run(
            partial(start_reconciliation, *feed.streams, feed.clock, timeouts)
        ).read()


def stream_full_history_join(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Join the app and provider streams on ``order_id`` with no time bound."""
    app, provider = _read_payment_logs(spark, data_dir)
    app_records = app.select(
        "order_id", F.col("seq").alias("app_seq"), F.col("ts_ms").alias("app_ts_ms")
    )
    notifications = provider.select(
        "order_id", "notice_id", F.col("ts_ms").alias("provider_ts_ms")
    )
    with replay(
        app_records, notifications, order=["app_ts_ms", "provider_ts_ms"], output=output
    ) as feed:
        hot_keys = load_or_find_hot_keys(
            feed.folder, partial(HotKeys.find, app_records, notifications, "order_id")
        )
        return feed.append(join_unbounded(*feed.streams, "order_id", hot_keys))


def order_settlement_report(
    spark: SparkSession, data_dir: str, *, within_ms: int = PAYMENT_TIMEOUT_MS
) -> DataFrame:
    """Derive each order's settlement status from order events, app payments and provider notifications."""
    return payments.reconcile_orders(
        read_table(spark, data_dir, "order_events"),
        *_read_payment_logs(spark, data_dir),
        within_ms,
    )
