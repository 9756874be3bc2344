"""Cluster near-duplicate documents with MinHash LSH.

Identical texts are deduplicated first. Texts that share an LSH bucket are then shuffled into a comparison group
(``tile``), which compares signatures and full shingle sets and emits only spanning edges, so candidate pairs are never
materialized. Buckets with the same lowest id (``home``) share their tiles, so each text is replicated a few times
rather than once per band.

Oversized buckets are split across several tiles. If their members end up in more than one component, a second pass
compares the unresolved members, block by block, with each other and with the largest component. No candidate is
skipped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.llm.arrays import mix64
from clicktide.llm.components import connected_components
from clicktide.llm.minhash import MinHash
from clicktide.llm.runtime import (
    Columns,
    skew_join_totals,
    shuffle_partitions,
    materialize_step,
    text_bytes,
    text_digest,
    rebatch_by_group,
    with_text_block_columns,
    with_lookup_columns,
)
from clicktide.llm.texts import BLOCK_BYTES, TextBlock, to_list_array, row_blocks
from clicktide.storage import Folder, scratch_folder

# Minimum bytes that a text counts toward a block's size. This bounds the number of signatures compared per tile.
_MIN_WEIGHT = 4_096


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return one sketch per distinct text, with its lowest id. One byte per MinHash value suffices for comparison."""

    def sketch_block(block: TextBlock) -> Columns:
        shingle_sets = minhash.shingle_sets(block)
        signatures = minhash.signatures(shingle_sets)
        buckets = to_list_array(
            np.arange(len(block) + 1) * minhash.bands,
            minhash.buckets(signatures).ravel(),
        )
        short_signatures = list(
            map(bytes, mix64(signatures.astype(np.uint64)).astype(np.uint8))
        )
        return (
            list(map(len, shingle_sets)),
            np.maximum(block.lengths, _MIN_WEIGHT),
            short_signatures,
            buckets,
        )

    schema = "n_shingles bigint, weight bigint, signature binary, buckets array<bigint>"
    sketches = with_text_block_columns(texts, schema, sketch_block)
    agg_exprs = [
        F.first(name).alias(name)
        for name in ("n_shingles", "weight", "signature", "buckets")
    ]
    return sketches.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), *agg_exprs)


def _find_bucket_collisions(sketches: DataFrame) -> DataFrame:
    """Return the members of buckets with more than one document, with each bucket's lowest id as ``home``."""
    members = sketches.select("doc_id", "weight", F.explode("buckets").alias("bucket"))
    id_ranges = members.groupBy("bucket").agg(
        F.min("doc_id").alias("home"), F.max("doc_id").alias("highest")
    )
    return skew_join_totals(
        members, id_ranges.filter("home < highest").drop("highest"), "bucket"
    )


def _compute_block_counts(assignments: DataFrame, block_bytes: int) -> DataFrame:
    """Count the blocks each ``home`` needs for documents inside its component (hosts) and outside it (guests)."""
    in_home_component = F.col("component") == F.col("home")
    conditions = {"host_blocks": in_home_component, "guest_blocks": ~in_home_component}
    return assignments.groupBy("home").agg(
        *(
            F.ceil(
                F.sum(F.when(condition, F.least("weight", F.lit(block_bytes))))
                / block_bytes
            ).alias(name)
            for name, condition in conditions.items()
        )
    )


def _build_block_pairs(
    assignments: DataFrame, block_counts: DataFrame, *, guests_meet: bool
) -> DataFrame:
    """Assign documents to tiles, pairing each block outside the ``home`` component (guest) with each inside (host).

    If ``guests_meet`` is set, guest blocks are also paired with each other.
    """
    n_host_blocks = F.col("host_blocks")
    n_guest_blocks = F.col("guest_blocks")
    block = F.col("block")
    in_home_component = F.col("component") == F.col("home")
    salt = F.xxhash64("doc_id", "home")
    first_partner = F.when(in_home_component | F.lit(guests_meet), 0).otherwise(
        n_guest_blocks
    )
    last_partner = (
        F.when(in_home_component, n_guest_blocks).otherwise(
            n_guest_blocks + n_host_blocks
        )
        - 1
    )
    tile_key = F.xxhash64(
        "home", F.least(block, "partner"), F.greatest(block, "partner")
    )
    return (
        skew_join_totals(assignments, block_counts, "home")
        .withColumn(
            "block",
            F.when(
                in_home_component, n_guest_blocks + F.pmod(salt, n_host_blocks)
            ).otherwise(F.pmod(salt, n_guest_blocks)),
        )
        .withColumn("partner", F.explode(F.sequence(first_partner, last_partner)))
        .filter("partner != block")
        .select("doc_id", "component", tile_key.alias("tile"))
    )


def _find_links_in_block_pairs(
    batches: Iterable[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in rebatch_by_group(batches, "tile"):
        edges = []
        for tiles in row_blocks(
            np.add.reduceat(pc.binary_length(batch["text"]).to_numpy(), offsets[:-1]),
            BLOCK_BYTES,
        ):
            bounds = offsets[tiles.start : tiles.stop + 1]
            rows = batch[bounds[0] : bounds[-1]]
            shingle_sets = minhash.shingle_sets(TextBlock(rows["text"].to_pylist()))
            signatures = np.frombuffer(
                b"".join(rows["signature"].to_pylist()), np.uint8
            ).reshape(len(rows), -1)
            components = rows["component"].to_numpy()
            for start, end in pairwise(bounds - bounds[0]):
                edges += minhash.spanning_links(
                    components[start:end],
                    signatures[start:end],
                    shingle_sets[start:end],
                )
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T.copy()), ["high", "low"]
        )


def _verify_candidates(
    tiles: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    return (
        tiles.join(candidates, "doc_id")
        .repartition(shuffle_partitions(tiles.sparkSession), "tile")
        .sortWithinPartitions("tile", "component")
        .mapInArrow(
            partial(_find_links_in_block_pairs, minhash=minhash),
            "high bigint, low bigint",
        )
    )


def _find_unresolved_members(
    members: DataFrame, components: DataFrame, scratch: Folder
) -> DataFrame:
    """Return the members of buckets that still span multiple components, with the largest component as ``home``."""
    labelled = members.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labelled = labelled.select(
        "bucket",
        "doc_id",
        "weight",
        F.coalesce("component", "doc_id").alias("component"),
    )
    labelled = materialize_step(labelled, "known", scratch)
    sizes = labelled.groupBy("bucket", "component").count()
    largest = F.max_by("component", F.struct("count", "component")).alias("home")
    unresolved = (
        sizes.groupBy("bucket")
        .agg(largest, F.count("*").alias("components"))
        .filter("components > 1")
    )
    return (
        skew_join_totals(labelled, unresolved, "bucket")
        .select("home", "doc_id", "component", "weight")
        .distinct()
    )


def _find_duplicate_components(
    texts: DataFrame,
    sketches: DataFrame,
    exact_edges: DataFrame,
    minhash: MinHash,
    block_bytes: int,
    scratch: Folder,
) -> DataFrame:
    members = materialize_step(_find_bucket_collisions(sketches), "members", scratch)
    signatures = sketches.select("doc_id", "digest", "signature").join(
        members.select("doc_id").distinct(), "doc_id"
    )
    candidates = texts.join(
        signatures.hint("shuffle_hash"), ["doc_id", "digest"]
    ).dropDuplicates(["digest"])
    candidates = materialize_step(candidates.drop("digest"), "candidates", scratch)

    assignments = members.select(
        "home", "doc_id", F.col("doc_id").alias("component"), "weight"
    ).distinct()
    block_counts = materialize_step(
        _compute_block_counts(assignments, block_bytes), "blocks", scratch
    )
    edges = _verify_candidates(
        _build_block_pairs(assignments, block_counts, guests_meet=False),
        candidates,
        minhash,
    )
    components = connected_components(edges.union(exact_edges), scratch)

    split_groups = block_counts.filter("guest_blocks > 1")
    if split_groups.isEmpty():
        return components
    split_members = members.join(split_groups, "home", "left_semi")
    assignments = materialize_step(
        _find_unresolved_members(split_members, components, scratch), "visits", scratch
    )
    tiles = _build_block_pairs(
        assignments, _compute_block_counts(assignments, block_bytes), guests_meet=True
    )
    return connected_components(
        _verify_candidates(tiles, candidates, minhash).union(components), scratch
    )


def find_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash(), *, block_bytes: int = 4 << 20
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the cluster's lowest ``doc_id``) and ``kept`` (true for that document).

    Texts are split on ASCII whitespace and ASCII letters are case-folded. Every edge is verified against the full
    sets of shingle hashes. A tile holds two blocks of about ``block_bytes``. ``documents`` is scanned several times,
    so it should be a materialized table.

    A text without words has no shingles and no edges. Rows that share an id are treated as one document with the edges
    of all its texts. A row with a null id has no edges and a null component, and is kept.
    """
    doc_id = F.col("doc_id").cast("bigint")
    texts = documents.select(
        doc_id, text_digest().alias("digest"), text_bytes().alias("text")
    )
    with scratch_folder(documents.sparkSession, "near-duplicate-search") as scratch:
        sketches = materialize_step(
            _compute_sketches(texts, minhash), "sketches", scratch
        )
        canonical_docs = sketches.select(
            "digest", F.col("doc_id").alias("original"), "n_shingles"
        )
        doc_index = materialize_step(
            texts.drop("text").distinct().join(canonical_docs, "digest"),
            "documents",
            scratch,
        )
        is_eligible = "n_shingles > 0 AND doc_id IS NOT NULL"
        exact_edges = doc_index.filter(is_eligible).select("doc_id", "original")
        components = _find_duplicate_components(
            texts,
            sketches.filter(is_eligible),
            exact_edges,
            minhash,
            block_bytes,
            scratch,
        )
        labelled = doc_index.join(
            components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        component_id = F.coalesce("component", "doc_id").alias("component_id")
        clusters = materialize_step(
            labelled.select("doc_id", "digest", "n_shingles", component_id),
            "near-duplicates",
        )
    clustered_docs = with_lookup_columns(
        documents, clusters, doc_id=doc_id, digest=text_digest()
    )
    return clustered_docs.withColumn("kept", doc_id.eqNullSafe(F.col("component_id")))
