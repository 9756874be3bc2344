"""Assign documents to equal-sized shards using balanced label propagation, co-locating linked documents.

Linked documents are first distributed evenly, then moved to the shard that holds most of their neighbours, subject
to quotas (Ugander and Backstrom, 2013). Unlinked documents then fill each shard to its exact size. The assignment
uses only built-in DataFrame operations on metadata rows, without the text.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.llm.runtime import (
    skew_join_totals,
    shuffle_partitions,
    materialize_step,
    text_bytes,
    text_digest,
    with_lookup_columns,
)
from clicktide.storage import Folder, scratch_folder

RECORD_OVERHEAD_BYTES = 8


def _with_group_row_number(
    df: DataFrame, output_col: str, id_cols: Sequence[str], *, within=(), first_by=()
) -> DataFrame:
    """Add a zero-based row number per group, ordered by ``first_by`` and then in deterministic hash order.

    Each group is split into hash buckets (``lane``) that are numbered in parallel. Only the bucket counts are
    accumulated in a single partition.
    """
    row_hash = F.xxhash64(F.lit(output_col), *id_cols)
    bucket_cols = [*within, *first_by, "lane"]
    df = df.withColumn(
        "lane", F.pmod(row_hash, F.lit(4 * shuffle_partitions(df.sparkSession)))
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy(*within).orderBy(*first_by, "lane")
    ) - F.col("count")
    bucket_offsets = (
        df.groupBy(*bucket_cols)
        .count()
        .select(*bucket_cols, preceding_count.alias("lane_start"))
    )
    numbered = df.withColumn(
        output_col,
        F.row_number().over(
            Window.partitionBy(*bucket_cols).orderBy(row_hash, *id_cols)
        )
        - 1,
    )
    return (
        numbered.join(bucket_offsets, bucket_cols)
        .withColumn(output_col, F.col("lane_start") + F.col(output_col))
        .drop("lane", "lane_start")
    )


def _build_edges(
    nodes: DataFrame, links: DataFrame | None, scratch: Folder
) -> DataFrame:
    """Build edges in both directions for every link. Duplicate texts form a star, so n copies have n - 1 links."""
    hubs = (
        nodes.groupBy("digest")
        .agg(F.min("node").alias("other"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    pairs = skew_join_totals(nodes, hubs, "digest").select("node", "other")
    if links is not None:
        node_ids = nodes.groupBy("doc_id").agg(F.min("node").alias("node"))
        linked_pairs = skew_join_totals(
            links.select("doc_id", "linked_id"), node_ids, "doc_id"
        )
        linked_pairs = skew_join_totals(
            linked_pairs, node_ids.toDF("linked_id", "other"), "linked_id"
        ).select("node", "other")
        endpoints = F.greatest("node", "other").alias("node"), F.least(
            "node", "other"
        ).alias("other")
        pairs = pairs.union(linked_pairs).select(*endpoints).distinct()
    bidirectional = pairs.filter("node != other").selectExpr(
        "stack(2, node, other, other, node) AS (node, neighbour)"
    )
    bidirectional = materialize_step(bidirectional, "links", scratch)
    degrees = bidirectional.groupBy("node").count()
    edges = skew_join_totals(
        skew_join_totals(bidirectional, degrees, "node"),
        degrees.toDF("neighbour", "their_count"),
        "neighbour",
    )
    has_higher_degree = (F.col("count") > F.col("their_count")) | (
        (F.col("count") == F.col("their_count")) & (F.col("node") < F.col("neighbour"))
    )
    neighbour_log_degree = F.log(4.0, "their_count").cast("int")
    edges = edges.select(
        "node",
        "neighbour",
        has_higher_degree.alias("is_busier"),
        neighbour_log_degree.alias("crowd"),
    )
    return materialize_step(edges, "edges", scratch)


def _propose_moves(edges: DataFrame, assignment: DataFrame) -> DataFrame:
    """Return the nodes whose move to another shard would reduce the edge cut.

    ``cost`` is the change in cut edges. Ties go to the lower ``crowd``, the smallest log-scaled degree among the
    node's neighbours, so small groups are completed before a large one that may not fit uses up the capacity.
    """
    neighbour_shards = edges.join(assignment.toDF("neighbour", "target"), "neighbour")
    votes = neighbour_shards.groupBy("node", "target").agg(
        F.count("*").alias("count"), F.min("crowd").alias("crowd")
    )
    best_target = F.max_by(
        "target",
        F.col("count") + F.pmod(F.xxhash64("node", "target"), F.lit(4096)) / 4096,
    )
    local_edge_count = F.sum(
        F.when(F.col("target") == F.col("shard"), F.col("count")).otherwise(0)
    )
    votes_by_node = votes.join(assignment, "node").groupBy("node", "shard")
    cost = local_edge_count - F.max("count")
    return votes_by_node.agg(
        best_target.alias("target"), cost.alias("cost"), F.min("crowd").alias("crowd")
    ).filter("cost < 0")


def _compute_move_quotas(candidates: DataFrame, free_capacity: Column) -> DataFrame:
    """Compute the move quota per (shard, target) pair: one-for-one swaps plus any moves that fit in free capacity."""
    flows = candidates.selectExpr(
        "stack(2, shard, target, true, target, shard, false) AS (shard, target, leaving)"
    )
    demand = flows.groupBy("shard", "target").agg(
        F.count_if("leaving").alias("wanted"),
        F.count_if(~F.col("leaving")).alias("returning"),
    )
    swaps = F.least("wanted", "returning")
    surplus = F.col("wanted") - swaps
    preceding_surplus = (
        F.sum(surplus).over(Window.partitionBy("target").orderBy("shard")) - surplus
    )
    granted = F.greatest(
        F.least(surplus, free_capacity[F.col("target")] - preceding_surplus), F.lit(0)
    )
    return demand.select("shard", "target", (swaps + granted).alias("quota"))


def _remaining_capacity(assignment: DataFrame, capacities: list[int]) -> list[int]:
    shard_sizes = dict(assignment.groupBy("shard").count().collect())
    return [
        capacity - shard_sizes.get(shard, 0)
        for shard, capacity in enumerate(capacities)
    ]


def _moves(candidates: DataFrame, free_capacity: list[int]) -> DataFrame:
    """Select the candidate moves that fit within their quota, prioritising the largest edge cut reduction."""
    ranked = _with_group_row_number(
        candidates,
        "turn",
        ["node"],
        within=["shard", "target"],
        first_by=["cost", "crowd"],
    )
    return (
        ranked.join(
            _compute_move_quotas(candidates, F.lit(free_capacity)), ["shard", "target"]
        )
        .filter("turn < quota")
        .select("node", "target")
    )


def _has_feasible_move(proposals: DataFrame, free_capacity: list[int]) -> bool:
    """Return whether any target shard has free capacity or any two shards have nodes to swap."""
    shard_pairs = proposals.groupBy(
        F.least("shard", "target"), F.greatest("shard", "target")
    )
    is_feasible = (F.max(F.lit(free_capacity)[F.col("target")]) > 0) | (
        F.min("target") < F.max("target")
    )
    return shard_pairs.agg(is_feasible.alias("is_open")).filter("is_open").count() > 0


def _propagate_labels(
    edges: DataFrame, capacities: list[int], max_steps: int, scratch: Folder
) -> tuple[DataFrame, list[int]]:
    """Return the shard of each linked node and the remaining capacity of each shard.

    Neighbours never move in the same step, so every move reduces the edge cut.
    """
    initial_assignment = edges.select(
        "node", (F.col("node") % len(capacities)).cast("int").alias("shard")
    ).distinct()
    assignment = materialize_step(initial_assignment, "placed", scratch)
    proposals = None
    free_capacity = _remaining_capacity(assignment, capacities)
    for step in range(max_steps):
        was_idle = proposals is not None
        if not was_idle:
            proposals = materialize_step(
                _propose_moves(edges, assignment), "wishes", scratch
            )
            if not _has_feasible_move(proposals, free_capacity):
                break
        # If two neighbours both propose a move, defer the higher-degree node on even steps and the other on odd steps.
        low_priority_edges = edges.filter(F.col("is_busier") == (step % 2 == 0))
        deferred = (
            low_priority_edges.join(
                proposals.select(F.col("node").alias("neighbour")), "neighbour"
            )
            .select("node")
            .distinct()
        )
        candidates = materialize_step(
            proposals.join(deferred, "node", "left_anti"), "movers", scratch
        )
        moves = materialize_step(_moves(candidates, free_capacity), "moves", scratch)
        if not moves.isEmpty():
            updated = assignment.join(moves, "node", "left").select(
                "node", F.coalesce("target", "shard").alias("shard")
            )
            assignment = materialize_step(updated, "placed", scratch)
            proposals = None
            free_capacity = _remaining_capacity(assignment, capacities)
        elif was_idle:
            break
    return assignment, free_capacity


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    links: DataFrame | None = None,
    *,
    max_steps: int = 8,
) -> DataFrame:
    """Return each row's ``doc_id``, ``digest``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (contiguous from 0).

    Shard row counts differ by at most one. Duplicate texts are linked, as are the id pairs in ``links``,
    a table of ``doc_id`` and ``linked_id``. A group too large for its shard overflows into other shards. The result
    depends only on the input rows and the number of shuffle partitions.

    A null text is treated as empty. Duplicate rows and rows with a null id each get their own slot. Links with
    a null or unknown endpoint are ignored, and a link to a duplicate id resolves to one of its rows. Other columns
    are not read.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    size = F.length(text_bytes()).cast("bigint") + RECORD_OVERHEAD_BYTES
    metadata_cols = ["doc_id", "digest", "size", "text_crc32"]
    metadata = documents.select(
        "doc_id", text_digest(), size, F.crc32(text_bytes())
    ).toDF(*metadata_cols)
    with scratch_folder(documents.sparkSession, "sharding") as scratch:
        nodes = materialize_step(
            _with_group_row_number(
                materialize_step(metadata, "facts", scratch),
                "node",
                ["doc_id", "digest"],
            ),
            "nodes",
            scratch,
        )
        rows_per_shard, remainder = divmod(nodes.count(), num_shards)
        capacities = [
            rows_per_shard + (shard < remainder) for shard in range(num_shards)
        ]
        linked_assignment, free_capacity = _propagate_labels(
            _build_edges(nodes, links, scratch), capacities, max_steps, scratch
        )

        unlinked = _with_group_row_number(
            nodes.join(linked_assignment, "node", "left_anti"), "turn", ["node"]
        )
        full_shards = F.filter(
            F.lit(list(accumulate(free_capacity))), lambda end: end <= F.col("turn")
        )
        unlinked_assignment = unlinked.withColumn("shard", F.size(full_shards)).drop(
            "turn"
        )
        assignment = materialize_step(
            nodes.join(linked_assignment, "node").unionByName(unlinked_assignment),
            "shards",
        )
    return _with_group_row_number(
        assignment, "slot", ["node"], within=["shard"]
    ).select(*metadata_cols, "shard", "slot")


def write_shards(
    documents: DataFrame, assignment: DataFrame, path: str, *, file_rows: int = 100_000
) -> None:
    """Write id, text and slot to new ``shard=N`` Parquet partitions, with ``file_rows`` consecutive slots per file."""
    texts = documents.select(
        text_digest().alias("digest"), text_bytes().cast("string").alias("text")
    )
    joined = with_lookup_columns(
        assignment, texts.dropDuplicates(["digest"]), digest=F.col("digest")
    )
    partitioned = joined.select("doc_id", "text", "shard", "slot").repartition(
        "shard", F.expr(f"slot div {file_rows}")
    )
    writer = partitioned.sortWithinPartitions("shard", "slot").write.option(
        "maxRecordsPerFile", file_rows
    )
    writer.partitionBy("shard").parquet(path)
