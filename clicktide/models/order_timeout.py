"""Predict at creation time whether an order will time out without payment."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.time import MINUTE, floor_to
from clicktide.operators.ordered import previous, with_ordered
from clicktide.sources.tables import filter_not_null

TRAIL_STEPS = 3
TRAIL_MS = 10 * MINUTE

_HASHED_FEATURES = 1 << 12


def label_orders(order_events: DataFrame, timeout_ms: int) -> DataFrame:
    """Return one row per created order: ``timed_out`` and its first creation's ``created_ms``, ``seq`` and ``user_id``.

    An on-time payment falls in the same ``timeout_ms``-wide time bucket as the creation or in the next one, so
    events are pre-aggregated to one row per order and bucket before the per-order window is applied.
    """
    event_type = F.col("event_type")
    pay_ms = F.when(event_type == "pay", F.col("ts_ms"))
    buckets = (
        filter_not_null(order_events, "order_id", "ts_ms")
        .filter(event_type.isin("create", "pay"))
        .groupBy("order_id", floor_to(F.col("ts_ms"), timeout_ms).alias("bucket_ms"))
        .agg(
            F.min(
                F.when(event_type == "create", F.struct("ts_ms", "seq", "user_id"))
            ).alias("creation"),
            F.min(pay_ms).alias("first_pay_ms"),
            F.max(pay_ms).alias("last_pay_ms"),
        )
    )
    order_window = Window.partitionBy("order_id").orderBy("bucket_ms")
    created_ms = F.col("creation.ts_ms")
    paid_on_time = (F.col("last_pay_ms") >= created_ms) | (
        F.lead("first_pay_ms").over(order_window) < created_ms + timeout_ms
    )
    return (
        buckets.withColumns(
            {
                "timed_out": ~F.coalesce(paid_on_time, F.lit(False)),
                "created_ms": F.min(created_ms).over(order_window),
            }
        )
        .filter(F.col("created_ms") == created_ms)
        .select(
            "order_id", "created_ms", "creation.seq", "creation.user_id", "timed_out"
        )
    )


def with_trail(orders: DataFrame, views: DataFrame) -> DataFrame:
    """Add ``trail``: the user's last few events (site sections viewed or orders created) up to the order's creation."""
    section = F.regexp_extract(F.coalesce("url", F.lit("")), r"^[./]*([^/?]*)", 1)
    events = (
        filter_not_null(views, "user_id", "ts_ms")
        .select(
            "user_id",
            "ts_ms",
            "seq",
            F.lit(0).alias("is_order"),
            F.concat(F.lit("/"), section).alias("step"),
        )
        .unionByName(
            orders.withColumns(
                {
                    "ts_ms": F.col("created_ms"),
                    "is_order": F.lit(1),
                    "step": F.lit("order"),
                }
            ),
            allowMissingColumns=True,
        )
    )
    lag_cols = {
        f"back_{offset}": previous(F.struct("ts_ms", "step"), offset)
        for offset in range(1, TRAIL_STEPS + 1)
    }

    def build_term(name: str) -> Column:
        is_recent = F.col("user_id").isNotNull() & (
            F.col(name)["ts_ms"] >= F.col("ts_ms") - TRAIL_MS
        )
        return F.concat(
            F.lit(f"{name}="), F.when(is_recent, F.col(name)["step"]).otherwise("none")
        )

    lagged = with_ordered(events, ["user_id"], ["ts_ms", "is_order", "seq"], **lag_cols)
    return lagged.filter(F.col("is_order") == 1).select(
        *orders.columns, F.array(*map(build_term, lag_cols)).alias("trail")
    )


def _with_features(orders: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="trail", outputCol="features", numFeatures=_HASHED_FEATURES
    ).transform(orders)


@dataclass(frozen=True)
class TimeoutModel:
    """A logistic regression on ``trail``, falling back to a smoothed base rate if the training data lacks a class."""

    base_rate: float
    regression: LogisticRegressionModel | None

    @classmethod
    def fit(cls, orders: DataFrame) -> TimeoutModel:
        """Fit the model on orders with ``trail`` and ``timed_out`` columns."""
        num_orders, num_timeouts = orders.agg(
            F.count("*"), F.count_if("timed_out")
        ).first()
        regression = None
        if 0 < num_timeouts < num_orders:
            # This L2 penalty is a standard normal prior on each weight, which limits overfitting to rare sections.
            estimator = LogisticRegression(
                regParam=1 / num_orders, standardization=False, maxIter=30, tol=1e-4
            )
            regression = estimator.fit(
                _with_features(orders).withColumn(
                    "label", F.col("timed_out").cast("double")
                )
            )
        return cls((num_timeouts + 1) / (num_orders + 2), regression)

    def score(self, orders: DataFrame) -> DataFrame:
        """Add ``risk``, the probability of a timeout, using only the ``trail`` column."""
        if self.regression is None:
            return orders.withColumn("risk", F.lit(self.base_rate))
        scored = self.regression.transform(_with_features(orders))
        return scored.select(
            *orders.columns, vector_to_array("probability")[1].alias("risk")
        )
