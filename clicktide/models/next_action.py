"""Predict a user's next action from their most recent actions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.operators.ordered import previous, with_ordered
from clicktide.operators.skew import broadcast_if_small
from clicktide.storage import Folder, materialize


def with_history(actions: DataFrame, depth: int) -> DataFrame:
    """Add ``history``: the user's previous ``depth`` actions, most recent first and padded with nulls."""
    lag_cols = {
        f"_action_{offset}": previous("action_name", offset)
        for offset in range(1, depth + 1)
    }
    lagged = with_ordered(actions, ["user_id"], ["seq"], **lag_cols)
    return lagged.select(*actions.columns, F.array(*lag_cols).alias("history"))


def _context(length: int) -> Column:
    return F.slice("history", 1, length)


@dataclass(frozen=True)
class NextActionModel:
    """A Markov chain with back-off that predicts the next action from the longest context with enough support.

    ``rules`` has one row per ``context``, with its most frequent ``next_action``, that action's ``confidence``
    and the context's ``support``. The empty context holds the most frequent action overall.
    """

    rules: DataFrame
    depth: int

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        depth: int,
        min_support: int = 30,
        *,
        folder: Folder | None = None,
    ) -> NextActionModel:
        """Fit the model on rows with a ``history`` and the ``action_name`` that followed.

        The rules are materialized in ``folder`` (the shared folder by default), which must outlive the model.
        """
        contexts = F.array(*(_context(length) for length in range(depth + 1)))
        transition_counts = (
            examples.groupBy("history", "action_name")
            .count()
            .withColumn("context", F.explode(contexts))
            .groupBy("context", "action_name")
            .agg(F.sum("count").alias("count"))
        )
        rules = (
            transition_counts.groupBy("context")
            .agg(
                F.min(F.struct(-F.col("count"), "action_name"))["action_name"].alias(
                    "next_action"
                ),
                (F.max("count") / F.sum("count")).alias("confidence"),
                F.sum("count").alias("support"),
            )
            .filter((F.col("support") >= min_support) | (F.size("context") == 0))
        )
        return cls(materialize(rules, "next-action-rules", folder), depth)

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add ``predicted_action`` to rows with a ``history``. It is null only if the training data was empty."""
        lookup = broadcast_if_small(self.rules.select("context", "next_action"))
        prediction = (
            self.rules.filter(F.size("context") == 0).select("next_action").scalar()
        )
        joined = examples
        for length in range(1, self.depth + 1):
            rules = lookup.withColumnRenamed("next_action", f"_guess_{length}")
            joined = joined.join(
                rules, _context(length) == F.col("context"), "left"
            ).drop("context")
            prediction = F.coalesce(f"_guess_{length}", prediction)
        return joined.select(*examples.columns, prediction.alias("predicted_action"))
