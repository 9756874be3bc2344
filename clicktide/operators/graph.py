"""Iterative graph algorithms. Checkpoints go to shared storage, so losing an executor only repeats one step."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.operators.skew import SALT, HotKeys, with_group_aggregate, with_salt
from clicktide.session import overridden
from clicktide.sources.tables import from_rows
from clicktide.storage import Folder, materialize, scratch_folder

_ITERATIONS_PER_CHECKPOINT = 5
_FLOWS_PER_TASK = 1_000_000

# Prefix real node IDs so they cannot collide with the virtual hub node.
_NODE_PREFIX = ">"
_HUB = ""


def find_connected_groups(links_df: DataFrame, member: str, via: str) -> DataFrame:
    """Find connected components of members linked by shared ``via`` values. Neither column may be null.

    Returns one row per member, with the component's smallest member as ``group_id`` and its ``group_size``.

    Members that share a value are linked to the smallest of them rather than pairwise, so a frequent value
    adds only one edge per member. The edges are then reduced to a star forest by the large-star and small-star steps
    of Kiveris et al. (2014). The number of rounds grows with the logarithm of a component's size, not its diameter.
    """
    with scratch_folder(links_df.sparkSession, "components") as scratch:
        distinct_df = materialize(
            links_df.select(F.col(member).alias("child"), via).distinct(),
            "links",
            scratch,
        )
        # No step adds edges, so this is an upper bound on the row count of every table below.
        max_rows = 2 * distinct_df.count()
        edges_df = _clean_edges(
            with_group_aggregate(distinct_df, via, "parent", F.min("child"), max_rows)
        )
        while True:
            edges_df = materialize(edges_df, "edges", scratch)
            if _is_star_forest(edges_df):
                break
            edges_df = _small_star(_large_star(edges_df, max_rows), max_rows)
        components_df = (
            distinct_df.select("child", F.col("child").alias("parent"))
            .unionByName(edges_df)
            .groupBy(F.col("child").alias(member))
            .agg(F.min("parent").alias("group_id"))
        )
        result_df = with_group_aggregate(
            components_df, "group_id", "group_size", F.count("*"), max_rows
        )
        return materialize(result_df.select(member, "group_id", "group_size"), "groups")


def _clean_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.select("child", "parent")
        .filter(F.col("child") != F.col("parent"))
        .distinct()
    )


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.select(
        F.stack(F.lit(2), "child", "parent", "parent", "child").alias(
            "node", "neighbour"
        )
    )


def _large_star(edges_df: DataFrame, max_rows: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    adjacency_df = with_group_aggregate(
        _symmetrize_edges(edges_df), "node", "smallest", F.min("neighbour"), max_rows
    )
    larger_df = adjacency_df.filter(F.col("neighbour") > F.col("node"))
    return _clean_edges(
        larger_df.select(
            F.col("neighbour").alias("child"),
            F.least("node", "smallest").alias("parent"),
        )
    )


def _small_star(edges_df: DataFrame, max_rows: int) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    parents_df = with_group_aggregate(
        edges_df, "child", "smallest", F.min("parent"), max_rows
    )
    new_child = F.when(F.col("parent") == F.col("smallest"), F.col("child")).otherwise(
        F.col("parent")
    )
    return _clean_edges(
        parents_df.select(new_child.alias("child"), F.col("smallest").alias("parent"))
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    degrees_df = (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(
            F.count("*").alias("edges"),
            F.count_if(F.col("neighbour") < F.col("node")).alias("parents"),
        )
    )
    return degrees_df.filter((F.col("parents") > 0) & (F.col("edges") > 1)).isEmpty()


def page_rank(
    visits_df: DataFrame,
    node_col: str,
    source_col: str,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute each node's PageRank ``score`` over a fixed number of iterations. Scores sum to 1.

    Each row is a visit to the string node ID in ``node_col`` from ``source_col``, which is null for external traffic.
    A node's score is distributed in proportion to its outgoing transition counts, or uniformly if it has none.

    The uniform component of the scores is stored in a virtual hub node. Each iteration is then a
    single join and sum, with no global aggregation in between.
    """
    spark = visits_df.sparkSession
    with scratch_folder(spark, "page-rank") as scratch:
        edge_cols = [
            F.concat(F.lit(_NODE_PREFIX), name).alias(alias)
            for name, alias in ((source_col, "node"), (node_col, "target"))
        ]
        edges_df = materialize(
            visits_df.groupBy(*edge_cols).agg(F.count("*").alias("moves")),
            "moves",
            scratch,
        )
        edge_count, node_count = edges_df.agg(
            F.count("*"), F.count_distinct("target")
        ).first()
        uniform_prob = 1 / max(node_count, 1)
        weights_df = materialize(
            _compute_transition_weights(edges_df, edge_count, uniform_prob, damping),
            "flows",
            scratch,
        )
        scores_df = _run_power_iteration(
            weights_df,
            edge_count + 2 * node_count + 1,
            uniform_prob,
            damping,
            iterations,
            scratch,
        )
        hub_score = scores_df.filter(F.col("node") == _HUB).select("score").scalar()
        node_id = F.substr("node", F.lit(len(_NODE_PREFIX) + 1))
        ranks_df = scores_df.filter(F.col("node") != _HUB).select(
            node_id.alias(node_col), (F.col("score") + hub_score).alias("score")
        )
        return materialize(ranks_df, "ranks")


def _run_power_iteration(
    weights_df: DataFrame,
    max_edges: int,
    uniform_prob: float,
    damping: float,
    iterations: int,
    scratch: Folder,
) -> DataFrame:
    """Iteratively propagate scores along weighted edges. Edges are partitioned once; only scores are reshuffled."""
    spark = weights_df.sparkSession
    scores_df = from_rows(spark, [(_HUB, uniform_prob)], "node string, score double")
    teleport = F.when(F.col("target") == _HUB, (1 - damping) * uniform_prob).otherwise(
        0.0
    )
    # Partitioning is fixed across iterations, so adaptive query execution has nothing to optimize.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, max_edges // _FLOWS_PER_TASK
    )
    with overridden(
        spark,
        {
            "spark.sql.shuffle.partitions": str(num_partitions),
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        hot_keys = HotKeys.find(weights_df, scores_df, "node", count_pairs=False).left
        join_keys = ["node", SALT] if hot_keys else ["node"]
        partitioned_df = (
            with_salt(weights_df, "node", spread=hot_keys, copied={})
            .repartition(*join_keys)
            .persist()
        )
        try:
            for iteration in range(1, iterations + 1):
                salted_scores_df = with_salt(
                    scores_df, "node", spread={}, copied=hot_keys
                )
                scores_df = (
                    partitioned_df.join(
                        salted_scores_df.hint("shuffle_hash"), join_keys
                    )
                    .groupBy("target")
                    .agg(
                        (F.sum(F.col("score") * F.col("share")) + teleport).alias(
                            "score"
                        )
                    )
                    .withColumnRenamed("target", "node")
                )
                if (
                    iteration % _ITERATIONS_PER_CHECKPOINT == 0
                    or iteration == iterations
                ):
                    scores_df = materialize(scores_df, "scores", scratch)
        finally:
            partitioned_df.unpersist()
    return scores_df


def _compute_transition_weights(
    edges_df: DataFrame, edge_count: int, uniform_prob: float, damping: float
) -> DataFrame:
    """Compute the fraction (``share``) of each node's own score propagated to each ``target`` per iteration."""

    def edge_columns(node: Column, target: Column, weight: Column) -> list[Column]:
        return [node.alias("node"), target.alias("target"), weight.alias("share")]

    hub, target = F.lit(_HUB), F.col("target")
    internal_df = edges_df.filter(F.col("node").isNotNull())
    weighted_df = with_group_aggregate(
        internal_df, "node", "leaving", F.sum("moves"), edge_count
    )
    nodes_df = edges_df.select(target).distinct()
    dangling_df = nodes_df.join(
        internal_df.select(F.col("node").alias("target")).distinct(), "target", "anti"
    )
    return (
        weighted_df.select(
            *edge_columns(
                F.col("node"), target, damping * F.col("moves") / F.col("leaving")
            )
        )
        .unionByName(
            dangling_df.select(
                *edge_columns(target, hub, F.lit(damping * uniform_prob))
            )
        )
        # Every node's score implicitly includes the hub's, so duplicate each edge with the hub as its source.
        .withColumn("node", F.explode(F.array("node", hub)))
        # Zero-weight edges keep nodes with no incoming edges in the result.
        .unionByName(nodes_df.select(*edge_columns(hub, target, F.lit(0.0))))
        .unionByName(
            from_rows(
                edges_df.sparkSession,
                [(_HUB, _HUB, 0.0)],
                "node string, target string, share double",
            )
        )
        .groupBy("node", "target")
        .agg(F.sum("share").alias("share"))
    )
