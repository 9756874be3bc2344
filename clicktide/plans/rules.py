"""Behaviour rule matching and funnel analysis over user actions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.time import MINUTE
from clicktide.operators.funnels import compute_funnel_depth
from clicktide.operators.ordered import OrderedWindowFn
from clicktide.operators.patterns import (
    action_pairs,
    count_rule_hits,
    match_active_rule,
)
from clicktide.sources.tables import from_rows, read_table
from clicktide.storage import scratch_folder
from clicktide.streaming.replay import replay_ordered


def literal_rule_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Sequence[Sequence[str]] = (("login", "pay"), ("login", "order")),
) -> DataFrame:
    """Count the matches and distinct users for each of the given rules over the full action history."""
    pairs = action_pairs(
        read_table(spark, data_dir, "user_actions", require=["user_id"])
    )
    return count_rule_hits(
        pairs, from_rows(spark, rules, "action1 string, action2 string")
    )


def stream_rule_match(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Flag users in a stream whose last two actions match the active rule.

    The rule table is reloaded for every micro-batch, so new rules take effect without a restart.
    """

    def match_rules(actions: DataFrame, ordered: OrderedWindowFn) -> DataFrame:
        matched = match_active_rule(
            action_pairs(actions, ordered), read_table(spark, data_dir, "action_rules")
        )
        return matched.select("seq", "user_id", "rule_id", "action1", "action2")

    return replay_ordered(
        read_table(spark, data_dir, "user_actions", require=["user_id"]),
        "seq",
        match_rules,
        output,
    )


def purchase_funnel(
    spark: SparkSession,
    data_dir: str,
    *,
    steps: Sequence[str] = ("browse", "add", "order", "pay"),
    within_ms: int = 15 * MINUTE,
) -> DataFrame:
    """Measure drop-off by counting the funnel entries and distinct users that reach each step within ``within_ms``."""
    actions = read_table(spark, data_dir, "user_actions", require=["user_id"])
    conditions = [F.col("action_name") == name for name in steps]
    with scratch_folder(spark, "funnel") as scratch:
        funnel_entries = compute_funnel_depth(
            actions, "user_id", ["arrival_ms", "seq"], conditions, within_ms, scratch
        )
        steps_reached = funnel_entries.select(
            "user_id", F.explode(F.sequence(F.lit(1), "steps")).alias("step_no")
        )
        count_rows = (
            steps_reached.groupBy("step_no")
            .agg(F.count("*"), F.count_distinct("user_id"))
            .collect()
        )
    counts_by_step = {step_no: counts for step_no, *counts in count_rows}
    rows = [
        (step_no, name, *counts_by_step.get(step_no, (0, 0)))
        for step_no, name in enumerate(steps, start=1)
    ]
    funnel = from_rows(
        spark, rows, "step_no int, action_name string, starts bigint, users bigint"
    )
    return funnel.withColumn(
        "conversion_rate", F.try_divide("users", F.lit(rows[0][-1]))
    )
