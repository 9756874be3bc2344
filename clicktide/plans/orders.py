"""Jobs that join orders to page views and detect payment timeouts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.time import MINUTE, SECOND, floor_to
from clicktide.operators.joins import Interval, cogroup_times, join_in_windows
from clicktide.operators.patterns import match_next
from clicktide.operators.skew import HotKeys
from clicktide.operators.transforms import union_with_label
from clicktide.operators.windows import BOUNDS, tumbling
from clicktide.sources.tables import read_table, read_views
from clicktide.streaming.clock import EventClock
from clicktide.streaming.joins import (
    cogroup_within_windows,
    join_within_interval,
    join_within_windows,
    load_or_find_hot_keys,
)
from clicktide.streaming.patterns import (
    GOAL,
    TIMEOUTS,
    start_attribution,
    start_match_next,
)
from clicktide.streaming.progress import LATE_ROWS
from clicktide.streaming.replay import replay, replay_events

PAYMENT_TIMEOUT_MS = 15 * MINUTE

_PAIR_ID_COLUMNS = ("order_seq", "view_seq", "user_id")
_PAIR_DETAIL_COLUMNS = ("order_id", "order_ts_ms", "url", "view_ts_ms")


def _read_orders_and_views(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    orders = read_table(spark, data_dir, "order_events", require=["user_id", "ts_ms"])
    views = read_views(spark, data_dir, require=["user_id", "ts_ms"])
    return (
        orders.withColumn("order_seq", F.col("seq")).withColumnRenamed(
            "ts_ms", "order_ts_ms"
        ),
        views.withColumn("view_seq", F.col("seq")).withColumnRenamed(
            "ts_ms", "view_ts_ms"
        ),
    )


def window_join(
    spark: SparkSession, data_dir: str, *, size_ms: int = 5 * SECOND
) -> DataFrame:
    """Join order events to views by user and tumbling window."""
    orders, views = _read_orders_and_views(spark, data_dir)
    joined = join_in_windows(
        orders, views, "user_id", tumbling(size_ms), "order_ts_ms", "view_ts_ms"
    )
    return joined.select(*_PAIR_ID_COLUMNS, *BOUNDS, *_PAIR_DETAIL_COLUMNS)


def stream_window_join(
    spark: SparkSession,
    data_dir: str,
    *,
    size_ms: int = 5 * SECOND,
    disorder_ms: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run a stream-stream join of order events and views by user and tumbling window."""
    orders, views = _read_orders_and_views(spark, data_dir)
    time_cols = ["order_ts_ms", "view_ts_ms"]
    find_hot_keys = partial(
        HotKeys.find,
        orders,
        views,
        "user_id",
        buckets=[floor_to(F.col(c), size_ms) for c in time_cols],
    )
    with replay_events(
        orders,
        views,
        times=time_cols,
        disorder_ms=disorder_ms,
        output=output,
        mark_end=False,
    ) as feed:
        hot_keys = load_or_find_hot_keys(feed.folder, find_hot_keys)
        windows = tumbling(size_ms)
        columns = [*_PAIR_ID_COLUMNS, *BOUNDS, *_PAIR_DETAIL_COLUMNS]
        start_query = join_within_windows(
            *feed.streams,
            "user_id",
            windows,
            feed.clock,
            "view_ts_ms",
            hot_keys,
            columns,
        )
        return feed.run(start_query).read()


def window_cogroup(
    spark: SparkSession, data_dir: str, *, size_ms: int = 5 * SECOND
) -> DataFrame:
    """Cogroup order and view timestamps by user and tumbling window, including groups where one side is empty."""
    orders = read_table(spark, data_dir, "order_events")
    views = read_views(spark, data_dir)
    return cogroup_times(
        "user_id", tumbling(size_ms), order_times=orders, view_times=views
    )


def stream_window_cogroup(
    spark: SparkSession,
    data_dir: str,
    *,
    size_ms: int = 5 * SECOND,
    disorder_ms: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Cogroup timestamps from the order and view streams by user and tumbling window."""
    table_names = {"order_times": "order_events", "view_times": "page_views"}
    tables = (
        read_table(spark, data_dir, name).select("seq", "user_id", "ts_ms")
        for name in table_names.values()
    )
    with replay_events(*tables, disorder_ms=disorder_ms, output=output) as feed:
        streams = dict(zip(table_names, feed.streams))
        return feed.append(
            cogroup_within_windows("user_id", tumbling(size_ms), feed.clock, **streams)
        )


def stream_interval_join(
    spark: SparkSession,
    data_dir: str,
    *,
    before_ms: int = 5 * SECOND,
    after_ms: int = 10 * SECOND,
    disorder_ms: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Join streams of new orders and views by user, from ``before_ms`` before each order to ``after_ms`` after it."""
    orders, views = _read_orders_and_views(spark, data_dir)
    new_orders = orders.filter(F.col("event_type") == "create").drop("event_type")
    join_interval = Interval("order_ts_ms", "view_ts_ms", -before_ms, after_ms)
    time_cols = ["view_ts_ms", "order_ts_ms"]
    with replay_events(
        views,
        new_orders,
        times=time_cols,
        disorder_ms=disorder_ms,
        output=output,
        mark_end=False,
    ) as feed:
        hot_keys = load_or_find_hot_keys(
            feed.folder, partial(join_interval.busy_keys, views, new_orders, "user_id")
        )
        joined = join_within_interval(
            *feed.streams, "user_id", join_interval, feed.clock, hot_keys
        )
        return feed.append(joined.select(*_PAIR_ID_COLUMNS, *_PAIR_DETAIL_COLUMNS))


def stream_order_attribution(
    spark: SparkSession,
    data_dir: str,
    *,
    within_ms: int = 2 * MINUTE,
    disorder_ms: int = 5 * SECOND,
    output: str | None = None,
) -> DataFrame:
    """Run last-touch attribution of new orders to views on out-of-order streams; late rows go to a side output."""
    orders = read_table(spark, data_dir, "order_events", require=["user_id", "ts_ms"])
    new_orders = orders.filter(F.col("event_type") == "create").drop("event_type")
    views = read_views(spark, data_dir, require=["user_id", "ts_ms"])
    clock = EventClock(disorder_ms, arrival="seq")
    with replay(
        new_orders, views, order="seq", output=output, mark_end=True, in_step=False
    ) as feed:
        outputs = feed.run(
            partial(start_attribution, *feed.streams, clock, "user_id", within_ms)
        )
    attributions = outputs.read()
    outcomes = {
        "attributed": attributions.filter("touch IS NOT NULL"),
        "unattributed": attributions.filter("touch IS NULL"),
        "late": outputs.read(LATE_ROWS).filter(F.col("role") == GOAL),
    }
    return union_with_label("outcome", outcomes).selectExpr(
        "seq AS order_seq",
        "order_id",
        "user_id",
        "outcome",
        "touch.seq AS view_seq",
        "touch.url",
    )


def order_timeouts(
    spark: SparkSession, data_dir: str, *, within_ms: int = PAYMENT_TIMEOUT_MS
) -> DataFrame:
    """Classify each order creation as paid or timed out, based on whether a payment followed within ``within_ms``."""
    events = read_table(spark, data_dir, "order_events", require=["order_id", "ts_ms"])
    is_create, is_pay = (F.col("event_type") == name for name in ("create", "pay"))
    return _select_payment_outcomes(
        match_next(events, "order_id", ["ts_ms", "seq"], is_create, is_pay, within_ms)
    )


def stream_order_timeouts(
    spark: SparkSession,
    data_dir: str,
    *,
    within_ms: int = PAYMENT_TIMEOUT_MS,
    output: str | None = None,
) -> DataFrame:
    """Match new orders to payments on a stream, writing paid and timed-out orders to separate outputs."""
    is_create, is_pay = (F.col("event_type") == name for name in ("create", "pay"))
    with replay(
        read_table(spark, data_dir, "order_events"),
        order="ts_ms",
        output=output,
        mark_end=True,
    ) as feed:
        start_query = partial(
            start_match_next,
            feed.stream,
            feed.clock,
            "order_id",
            "seq",
            is_create,
            is_pay,
            within_ms,
        )
        outputs = feed.run(start_query)
    return _select_payment_outcomes(
        outputs.read().unionByName(outputs.read(TIMEOUTS), allowMissingColumns=True)
    )


def _select_payment_outcomes(orders: DataFrame) -> DataFrame:
    is_paid = F.col("closed_by").isNotNull()
    return orders.select(
        F.col("seq").alias("create_seq"),
        "order_id",
        F.when(is_paid, F.col("closed_by.user_id"))
        .otherwise(F.col("user_id"))
        .alias("user_id"),
        F.when(is_paid, "paid").otherwise("timed_out").alias("outcome"),
        "deadline_ms",
        F.col("closed_by.seq").alias("pay_seq"),
        F.col("closed_by.ts_ms").alias("paid_ms"),
    )
