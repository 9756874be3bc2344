"""Model training and scoring on a chronological train/test split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.models.next_action import NextActionModel, with_history
from clicktide.models.order_timeout import TimeoutModel, label_orders, with_trail
from clicktide.operators.ordered import nth_smallest
from clicktide.plans.orders import PAYMENT_TIMEOUT_MS
from clicktide.sources.tables import read_table, read_views
from clicktide.storage import materialize, scratch_folder


def order_timeout_model(
    spark: SparkSession, data_dir: str, *, within_ms: int = PAYMENT_TIMEOUT_MS
) -> DataFrame:
    """Score the later half of the orders for payment timeout risk, as of their creation time.

    To avoid label leakage, training uses only orders whose outcome was known by the end of the first half.
    """
    events = read_table(spark, data_dir, "order_events")
    with scratch_folder(spark, "labels") as scratch:
        labelled = materialize(label_orders(events, within_ms), "orders", scratch)
        cutoff_ms = _get_value_at(labelled, "created_ms", (labelled.count() + 1) // 2)
        orders = materialize(
            with_trail(labelled, read_views(spark, data_dir)), "order-trails", scratch
        )
        model = TimeoutModel.fit(
            orders.filter(F.col("created_ms") <= cutoff_ms - within_ms)
        )
        scored = model.score(orders.filter(F.col("created_ms") > cutoff_ms))
        return materialize(
            scored.select("order_id", "created_ms", "timed_out", "risk"), "order-risks"
        )


def next_action_model(
    spark: SparkSession, data_dir: str, *, depth: int = 2, training_percent: int = 80
) -> DataFrame:
    """Train on the earliest actions, then predict each remaining action from the user's preceding actions."""
    actions = read_table(
        spark, data_dir, "user_actions", require=["user_id", "action_name"]
    ).drop("arrival_ms")
    last_training_seq = _get_value_at(
        actions, "seq", actions.count() * training_percent // 100
    )
    is_training = F.coalesce(F.col("seq") <= last_training_seq, F.lit(False))
    with scratch_folder(spark, "examples") as scratch:
        examples = materialize(
            with_history(actions, depth), "action-histories", scratch
        )
        model = NextActionModel.fit(examples.filter(is_training), depth, folder=scratch)
        return materialize(
            model.predict(examples.filter(~is_training)).drop("history"),
            "predicted-actions",
        )


def _get_value_at(df: DataFrame, column: str, position: int) -> Column:
    """Return the value at the 1-based ``position`` in ascending order as a literal, or null for position 0."""
    return F.lit(nth_smallest(df, column, position) if position else None).cast(
        "bigint"
    )
