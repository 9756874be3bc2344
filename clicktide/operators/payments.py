"""Reconciliation of the shop app's payment records with payment provider notices."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.time import saturating_add_ms
from clicktide.operators.joins import Interval, interval_join, interval_anti_join
from clicktide.operators.ordered import SlicePlan, previous, running_max, with_ordered
from clicktide.operators.skew import HotKeys
from clicktide.operators.transforms import first_matching_route, union_with_label
from clicktide.session import register_module_by_value
from clicktide.sources.tables import filter_not_null

register_module_by_value(__name__)

MATCHED = "matched"
PROVIDER_MISSING = "provider_missing"
APP_MISSING = "app_missing"

# Entry kinds on an order's timeline, numbered in processing order for entries with the same timestamp.
APP = 0
PROVIDER = 1
APP_ALARM = 2
PROVIDER_ALARM = 3
ALARMS = (APP_ALARM, PROVIDER_ALARM)

TIMELINE_ORDER = ("ts_ms", "kind", "record_id")

_ALARM_KIND_OFFSET = APP_ALARM - APP
_REMOVED_TYPE = "struct<ts_ms: bigint, kind: int, record_id: bigint>"


@dataclass(frozen=True)
class MatchTimeouts:
    """How long a record from each source waits for a match from the other source."""

    app_ms: int = 5_000
    provider_ms: int = 0

    def __post_init__(self) -> None:
        if min(self.app_ms, self.provider_ms) < 0:
            raise ValueError("waiting times cannot be negative")


def match_within_timeouts(
    app_df: DataFrame, provider_df: DataFrame, timeouts: MatchTimeouts
) -> DataFrame:
    """Return all pairs of an app record and a notice that match within the timeouts, plus all unmatched records."""
    app_records = app_df.select(
        "order_id", F.col("seq").alias("app_seq"), F.col("ts_ms").alias("app_ts_ms")
    )
    notices = provider_df.select(
        "order_id", "notice_id", F.col("ts_ms").alias("provider_ts_ms"), "pay_status"
    ).distinct()
    interval = Interval(
        "provider_ts_ms", "app_ts_ms", -timeouts.app_ms, timeouts.provider_ms
    )
    hot_keys = HotKeys.find(
        app_df, provider_df, "order_id", buckets=[interval.bucket(F.col("ts_ms"))] * 2
    )
    outcomes = union_with_label(
        "outcome",
        {
            MATCHED: interval_join(
                app_records, notices, "order_id", interval, hot_keys
            ),
            PROVIDER_MISSING: interval_anti_join(
                app_records, notices, "order_id", interval.reversed(), hot_keys
            ),
            APP_MISSING: interval_anti_join(
                notices, app_records, "order_id", interval, hot_keys
            ),
        },
    )
    return outcomes.select(
        "order_id",
        "outcome",
        "app_seq",
        "app_ts_ms",
        "notice_id",
        "provider_ts_ms",
        "pay_status",
    )


def reconcile_orders(
    orders: DataFrame, app_df: DataFrame, provider_df: DataFrame, pay_within_ms: int
) -> DataFrame:
    """Return one ``verdict`` per order found in any of the three logs, using a union and aggregation instead of joins."""
    combined_df = union_with_label(
        "origin",
        {
            "order": orders.select("order_id", "event_type", "ts_ms"),
            "app": app_df.select("order_id"),
            "provider": provider_df.select(
                "order_id", "notice_id", "pay_status"
            ).distinct(),
        },
    )

    def get_first_event_time(event_type: str) -> Column:
        return F.min(F.when(F.col("event_type") == event_type, F.col("ts_ms")))

    created_ms = F.col("created_ms")
    paid_ms = F.col("paid_ms")
    charges = F.col("charges")
    verdict_conditions = {
        "unknown_order": created_ms.isNull(),
        "charged_twice": charges > 1,
        "charged_unpaid": paid_ms.isNull() & (charges == 1),
        "unpaid": paid_ms.isNull(),
        "unconfirmed": (F.col("app_records") == 0) | (charges == 0),
        "paid_late": paid_ms > saturating_add_ms(created_ms, pay_within_ms - 1),
    }
    return (
        filter_not_null(combined_df, "order_id")
        .groupBy("order_id")
        .agg(
            get_first_event_time("create").alias("created_ms"),
            get_first_event_time("pay").alias("paid_ms"),
            F.count_if(F.col("origin") == "app").alias("app_records"),
            F.count_if(F.col("pay_status") == "success").alias("charges"),
        )
        .withColumn("verdict", first_matching_route(verdict_conditions, "settled"))
    )


def union_payment_records(app_df: DataFrame, provider_df: DataFrame) -> DataFrame:
    """Union the app and provider logs, batch or streaming, with each record's ``kind`` and ``record_id``."""
    return (
        app_df.withColumnRenamed("seq", "record_id")
        .withColumn("kind", F.lit(APP))
        .unionByName(
            provider_df.withColumnRenamed("notice_id", "record_id").withColumn(
                "kind", F.lit(PROVIDER)
            ),
            allowMissingColumns=True,
        )
    )


def build_timeline(records: DataFrame, timeouts: MatchTimeouts) -> DataFrame:
    """Deduplicate valid records and add each one's potential timeout alarm, capped at the maximum timestamp."""
    deduplicated_df = (
        filter_not_null(records, "order_id", "ts_ms")
        .select("order_id", *TIMELINE_ORDER)
        .distinct()
    )
    app_due_ms, provider_due_ms = (
        saturating_add_ms(F.col("ts_ms"), timeout_ms)
        for timeout_ms in (timeouts.app_ms, timeouts.provider_ms)
    )
    due_ms = F.when(F.col("kind") == APP, app_due_ms).otherwise(provider_due_ms)
    alarm = F.struct(
        due_ms.alias("ts_ms"),
        (F.col("kind") + _ALARM_KIND_OFFSET).alias("kind"),
        "record_id",
    )
    return deduplicated_df.select(
        "order_id", F.inline(F.array(F.struct(*TIMELINE_ORDER), alarm))
    )


def replay_timeline(timeline: DataFrame, timeouts: MatchTimeouts) -> DataFrame:
    """Match records one-to-one, annotating each entry with the pending record it ``removed``, if any.

    Each order has at most one pending record. A record from the other source removes it as matched, a record
    from the same source silently overwrites it, and any alarm for the order removes it as unmatched.
    """
    return (
        _replay_with_lookback(timeline)
        if timeouts.provider_ms == 0
        else _replay_sequentially(timeline, timeouts)
    )


def decisions(replayed_timeline: DataFrame) -> DataFrame:
    """Return one row per removal in a replayed timeline, with its ``outcome`` and the IDs of the records involved."""

    def get_record_id(kind: int) -> Column:
        is_current_kind = F.col("kind") == kind
        is_removed_kind = F.col("removed.kind") == kind
        return F.when(is_current_kind, F.col("record_id")).when(
            is_removed_kind, F.col("removed.record_id")
        )

    missing_conditions = {
        PROVIDER_MISSING: F.col("notice_id").isNull(),
        APP_MISSING: F.col("app_seq").isNull(),
    }
    outcome = first_matching_route(missing_conditions, MATCHED).alias("outcome")
    return (
        filter_not_null(replayed_timeline, "removed")
        .withColumns(
            {"app_seq": get_record_id(APP), "notice_id": get_record_id(PROVIDER)}
        )
        .select(
            "order_id",
            outcome,
            "app_seq",
            "notice_id",
            F.col("ts_ms").alias("decided_ms"),
        )
    )


def _replay_with_lookback(timeline: DataFrame) -> DataFrame:
    """Replay a timeline with a zero provider timeout, using only the two entries before each entry.

    Notices are cleared before the next app record, so every app record becomes pending and hot orders can be split.
    A matched notice's alarm fires when nothing else can be pending, so it does not need to be filtered out.
    """
    kind = F.col("kind")
    prev_entry = F.col("_last")
    second_prev_kind = F.col("_kind_before_last")
    removes_app = (prev_entry["kind"] == APP) & (kind != APP)
    removes_notice = (
        (prev_entry["kind"] == PROVIDER)
        & ~second_prev_kind.eqNullSafe(APP)
        & kind.isin(*ALARMS)
    )
    lag_cols = {
        "_last": previous(F.struct(*TIMELINE_ORDER)),
        "_kind_before_last": previous(kind, 2),
    }
    lagged_df = with_ordered(timeline, ["order_id"], TIMELINE_ORDER, **lag_cols)
    return lagged_df.select(
        *timeline.columns,
        F.when(removes_app | removes_notice, prev_entry).alias("removed"),
    )


def with_episode(timeline: DataFrame, timeouts: MatchTimeouts) -> DataFrame:
    """Add ``episode_ms``, the start time of the order's current episode.

    A gap longer than both timeouts starts a new episode, because no record can still be pending after it.
    """
    slice_plan = SlicePlan.plan(timeline, ["order_id"], TIMELINE_ORDER, lookback=1)
    time_ms = F.col("ts_ms")
    is_same_episode = F.col("_previous_ms") >= saturating_add_ms(
        time_ms, -max(timeouts.app_ms, timeouts.provider_ms)
    )
    lagged_df = slice_plan.annotate(timeline, _previous_ms=previous(time_ms))
    episode_start_ms = F.when(is_same_episode, None).otherwise(time_ms)
    return slice_plan.annotate(
        lagged_df, episode_ms=running_max(episode_start_ms)
    ).drop("_previous_ms")


def _replay_sequentially(timeline: DataFrame, timeouts: MatchTimeouts) -> DataFrame:
    """Replay each episode in a single task.

    When records from both sources can be pending, each entry depends on all earlier entries in its episode.
    """
    episodes = with_episode(timeline, timeouts).repartition("order_id", "episode_ms")
    sorted_df = episodes.sortWithinPartitions("order_id", *TIMELINE_ORDER)
    schema = f"order_id string, ts_ms bigint, kind int, record_id bigint, removed {_REMOVED_TYPE}"
    return sorted_df.select("order_id", *TIMELINE_ORDER).mapInArrow(
        _scan_timelines, schema
    )


def _scan_timelines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``removed`` to sorted timeline entries and drop the alarms of records that matched on arrival.

    Every record is followed by its own alarm, so no state carries over between episodes.
    """
    removed_type = pa.struct(
        [("ts_ms", pa.int64()), ("kind", pa.int32()), ("record_id", pa.int64())]
    )
    pending = None
    alarms_to_skip = set()
    for batch in batches:
        removals, keep_mask = [], []
        for entry in zip(*(batch[name].to_pylist() for name in TIMELINE_ORDER)):
            _, kind, record_id = entry
            removed = None
            keep_mask.append((kind, record_id) not in alarms_to_skip)
            if not keep_mask[-1]:
                alarms_to_skip.remove((kind, record_id))
            elif kind in ALARMS:
                removed, pending = pending, None
            elif pending is not None and pending[1] != kind:
                removed, pending = pending, None
                alarms_to_skip.add((kind + _ALARM_KIND_OFFSET, record_id))
            else:
                pending = entry
            removals.append(removed)
        yield batch.append_column("removed", pa.array(removals, removed_type)).filter(
            pa.array(keep_mask, pa.bool_())
        )
