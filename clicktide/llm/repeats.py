"""Find long repeated substrings in a corpus by suffix sorting its prefix-free parse.

Identical windows start with the same phrase suffix and so share a closing trigger. The dictionary is therefore sharded
by closing trigger, and each shard sorts its own part of the suffix array:

1. Parse all texts, shuffling only a short hash of each trigger. A phrase with a unique trigger has no repeats.
2. Extract the remaining candidate phrases with their trailing context. Deduplicate them, keeping the first occurrence.
3. Sort each shard's windows and emit the first occurrence of each distinct window.
4. Mark every other window in a candidate phrase from step 1 as a repeat.

Only first occurrences are joined back, so a passage with a billion duplicates is never joined to those duplicates.
Hashes are only used to select candidates; matches are decided by comparing bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.llm.arrays import (
    fingerprints,
    duplicate_run_mask,
    merge_spans,
    mix64,
    segment_ids,
    run_start_mask,
)
from clicktide.llm.prefix_free import (
    HASHED_BYTES,
    sort_context_windows,
    parse,
    trigger_width,
)
from clicktide.llm.runtime import (
    Columns,
    shuffle_partitions,
    materialize_step,
    text_bytes,
    text_digest,
    rebatch_by_group,
    with_arrow_columns,
    with_lookup_columns,
)
from clicktide.llm.texts import (
    SPANS_TYPE,
    TextBlock,
    list_lengths,
    to_list_array,
    row_blocks,
    to_binary_array,
    text_blocks,
)
from clicktide.storage import Folder, scratch_folder

_DOCUMENT_KEY = ["doc_id", "variant"]
_POSITIONS_SCHEMA = "doc_id bigint, variant int, place bigint"

# "place" is the bit-packed position of a run of windows: start << 32 | window count << 16 | trigger offset.
_OCCURRENCE_DTYPE = np.dtype(
    [("key", "<u4"), ("variant", "<i4"), ("doc_id", "<i8"), ("place", "<i8")]
)
_KNOWN_DUPLICATE = 1
_PARSE_BATCH_BYTES = 8 << 20
_OCCURRENCES_PER_BUCKET = 500_000
_BUCKETS_PER_TASK = 16


def _text_variant() -> Column:
    """Return a text hash that distinguishes different texts with the same ``doc_id``."""
    return F.hash(text_bytes())


def _extract_occurrences(
    documents: pa.RecordBatch, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all phrase occurrences in the documents and the hashes of their closing triggers."""
    occurrences, hashes = [], []
    for row_slice, block in text_blocks(documents["text"]):
        phrases = parse(block, window)
        text_idx = block.text_at(phrases.starts)
        records = np.zeros(len(phrases.starts), _OCCURRENCE_DTYPE)
        for name in _DOCUMENT_KEY:
            records[name] = documents[name][row_slice].to_numpy()[text_idx]
        records["place"] = (
            (phrases.starts - block.offsets[text_idx]) << 32
            | phrases.windows << 16
            | phrases.leads
        )
        occurrences.append(records)
        widths = np.full(len(text_idx), trigger_width(window))
        hashes.append(fingerprints(block.data, phrases.starts + phrases.leads, widths))
    return np.concatenate(occurrences), np.concatenate(hashes)


def _bucket_occurrences(
    batches: Iterable[pa.RecordBatch], window: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Bucket occurrences by trigger hash. If a trigger repeats locally, one keeps its bucket and the rest are salted."""
    for batch in batches:
        for row_slice in row_blocks(
            pc.binary_length(batch["text"]).to_numpy(), _PARSE_BATCH_BYTES
        ):
            occurrences, hashes = _extract_occurrences(batch[row_slice], window)
            order = np.argsort(hashes, kind="stable")
            is_run_start = run_start_mask(hashes[order])
            duplicate_idx = order[~is_run_start]
            doc_ids, positions = (
                occurrences[name][duplicate_idx].view(np.uint64)
                for name in ("doc_id", "place")
            )
            hashes[duplicate_idx] = mix64(mix64(doc_ids) + positions)
            occurrences["key"] = hashes >> np.uint64(33) << np.uint64(1)
            occurrences["key"][
                order[duplicate_run_mask(is_run_start)]
            ] |= _KNOWN_DUPLICATE
            bucket_ids = ((hashes & np.uint64(0xFFFFFFFF)) % np.uint64(buckets)).astype(
                np.int64
            )
            order = np.argsort(bucket_ids << 32 | np.arange(len(bucket_ids)))
            bucket_starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
            packed = to_binary_array(
                occurrences[order].tobytes(),
                np.append(bucket_starts, len(order)) * _OCCURRENCE_DTYPE.itemsize,
            )
            yield pa.record_batch(
                {
                    "bucket": bucket_ids[order[bucket_starts]],
                    "sightings": packed.cast(pa.binary()),
                }
            )


def _filter_repeated_occurrences(bucket: pa.Table) -> pa.Table:
    occurrences = np.frombuffer(
        b"".join(bucket["sightings"].to_pylist()), _OCCURRENCE_DTYPE
    )
    order = np.argsort(occurrences["key"])
    keys = occurrences["key"][order]
    repeated = occurrences[
        order[
            duplicate_run_mask(run_start_mask(keys >> 1))
            | (keys & _KNOWN_DUPLICATE == 1)
        ]
    ]
    return pa.table({name: repeated[name].copy() for name in (*_DOCUMENT_KEY, "place")})


def _find_candidates(texts_df: DataFrame, window: int) -> DataFrame:
    """Return, per document, the packed positions of phrases whose closing trigger may occur more than once."""
    avg_phrase_bytes = (trigger_width(window) - HASHED_BYTES + 1) / 2
    estimated_phrases = (
        texts_df.agg(F.sum(F.length("text"))).first()[0] or 0
    ) / avg_phrase_bytes
    num_buckets = max(
        _BUCKETS_PER_TASK * shuffle_partitions(texts_df.sparkSession),
        math.ceil(estimated_phrases / _OCCURRENCES_PER_BUCKET),
    )
    assign_buckets = partial(_bucket_occurrences, window=window, buckets=num_buckets)
    occurrences_df = texts_df.mapInArrow(
        assign_buckets, "bucket bigint, sightings binary"
    )
    positions_df = occurrences_df.groupBy("bucket").applyInArrow(
        _filter_repeated_occurrences, _POSITIONS_SCHEMA
    )
    return positions_df.groupBy(*_DOCUMENT_KEY).agg(
        F.collect_set("place").alias("suspects")
    )


def _deduplicate_contexts(contexts_df: DataFrame) -> DataFrame:
    first_occurrence = F.min(F.struct(*_DOCUMENT_KEY, "start")).alias("origin")
    return (
        contexts_df.groupBy("context", "lead")
        .agg(first_occurrence)
        .select("context", "lead", "origin.*")
    )


def _deduplicate_candidate_documents(
    texts_df: DataFrame, suspects: DataFrame
) -> DataFrame:
    """Deduplicate candidate documents by text, keeping the lowest ``doc_id``; later copies hold no first occurrences."""
    candidate_docs_df = texts_df.join(suspects.hint("shuffle_hash"), _DOCUMENT_KEY)
    earliest = F.min_by(F.struct(*candidate_docs_df.columns), "doc_id").alias(
        "earliest"
    )
    return candidate_docs_df.groupBy(text_digest()).agg(earliest).select("earliest.*")


def _extract_contexts(unique_docs_df: DataFrame, window: int) -> DataFrame:
    """Extract the text covered by each candidate phrase's windows, deduplicate it, and assign a shard by trigger."""
    positions_df = unique_docs_df.withColumn("place", F.explode("suspects"))
    position = F.col("place")
    start = F.shiftright(position, 32)
    window_count = F.shiftright(position, 16).bitwiseAND(0xFFFF)
    context = F.substring(
        "text", (start + 1).cast("int"), (window_count + window - 1).cast("int")
    )
    contexts_df = positions_df.withColumns(
        {"start": start, "context": context, "lead": position.bitwiseAND(0xFFFF)}
    )
    trigger = F.substring(
        "context", (F.col("lead") + 1).cast("int"), trigger_width(window)
    )
    return _deduplicate_contexts(contexts_df).withColumn("shard", F.xxhash64(trigger))


def _split_skewed_shards(
    contexts_df: DataFrame, window: int, max_contexts: int, scratch: Folder
) -> DataFrame:
    """Explode shards with more than ``max_contexts`` contexts into single windows, resharded by window hash."""
    skewed_shards_df = materialize_step(
        contexts_df.groupBy("shard").count().filter(F.col("count") > max_contexts),
        "crowded",
        scratch,
    )
    offset = F.col("offset")
    windows_df = (
        contexts_df.join(skewed_shards_df, "shard", "left_semi")
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.length("context") - window))
        )
        .withColumn("context", F.substring("context", offset + 1, window))
        .withColumns({"lead": F.col("lead") - offset, "start": F.col("start") + offset})
    )
    resharded_df = _deduplicate_contexts(windows_df).withColumn(
        "shard", F.xxhash64("context")
    )
    return contexts_df.join(skewed_shards_df, "shard", "left_anti").unionByName(
        resharded_df
    )


def _find_first_occurrences(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the first occurrence of each distinct window, merging consecutive windows into runs."""
    for batch, _ in rebatch_by_group(batches, "shard"):
        doc_ids, variants, starts, trigger_offsets = (
            batch[name].to_numpy() for name in (*_DOCUMENT_KEY, "start", "lead")
        )
        context_idx, offsets, is_run_start = sort_context_windows(
            TextBlock(batch["context"].to_pylist()), trigger_offsets, window
        )
        # Identical windows are the same distance from their triggers, so trigger position determines which is first.
        corpus_order = np.lexsort((starts + trigger_offsets, variants, doc_ids))
        corpus_ranks = np.argsort(corpus_order)
        earliest = np.sort(
            np.minimum.reduceat(
                corpus_ranks[context_idx] << 32 | offsets, np.flatnonzero(is_run_start)
            )
        )
        run_starts, run_ends = merge_spans(earliest, earliest + 1)
        row_idx = corpus_order[run_starts >> 32]
        positions = (starts[row_idx] + (run_starts & 0xFFFFFFFF)) << 32 | (
            run_ends - run_starts
        ) << 16
        yield pa.record_batch(
            {
                "doc_id": doc_ids[row_idx],
                "variant": variants[row_idx],
                "place": positions,
            }
        )


def _compute_repeated_spans(
    suspects: pa.Array, firsts: pa.Array, window: int
) -> Iterator[Columns]:
    """Subtract first occurrences from the candidate windows and merge the remainder into byte spans."""

    def unpack_runs(position_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        positions = position_lists.flatten().to_numpy()
        starts = segment_ids(list_lengths(position_lists)) << 32 | positions >> 32
        return starts, starts + (positions >> 16 & 0xFFFF)

    (candidate_starts, candidate_ends), (first_starts, first_ends) = unpack_runs(
        suspects
    ), unpack_runs(firsts)
    starts, ends = np.sort(np.append(candidate_starts, first_ends)), np.sort(
        np.append(candidate_ends, first_starts)
    )
    starts, ends = merge_spans(starts[starts < ends], ends[starts < ends] + window - 1)
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    yield [
        to_list_array(
            np.searchsorted(starts >> 32, np.arange(len(suspects) + 1)), spans
        )
    ]


def find_repeats(
    documents: DataFrame, min_bytes: int = 100, *, max_shard_contexts: int = 20_000
) -> DataFrame:
    """Add a ``repeats`` column: the merged spans of all substrings of ``min_bytes`` UTF-8 bytes that occur earlier.

    An earlier occurrence is in a document with a lower ``doc_id``, or at a lower offset in the same document.
    Substrings may overlap but never cross document boundaries. ``max_shard_contexts`` limits how much a task sorts at
    once and does not affect the result. ``documents`` is scanned several times, so it should be materialized.

    Null, empty and short texts have no repeats. Rows with the same id and text count as one document and get the same
    spans; different texts with the same id are ordered deterministically by hash. Rows with a null id are excluded
    from matching.
    """
    if not HASHED_BYTES <= min_bytes <= 0xFFFF:
        raise ValueError(f"min_bytes must be from {HASHED_BYTES} to {0xFFFF}")
    doc_id = F.col("doc_id").cast("bigint")
    texts_df = documents.filter(doc_id.isNotNull()).select(
        doc_id, _text_variant().alias("variant"), text_bytes().alias("text")
    )
    with scratch_folder(documents.sparkSession, "repeat-search") as scratch:
        candidates_df = materialize_step(
            _find_candidates(texts_df, min_bytes), "suspects", scratch
        )
        unique_docs_df = materialize_step(
            _deduplicate_candidate_documents(texts_df, candidates_df),
            "originals",
            scratch,
        )
        contexts_df = materialize_step(
            _extract_contexts(unique_docs_df, min_bytes), "contexts", scratch
        )
        first_occurrences_df = (
            _split_skewed_shards(contexts_df, min_bytes, max_shard_contexts, scratch)
            .repartition("shard")
            .sortWithinPartitions("shard")
            .mapInArrow(
                partial(_find_first_occurrences, window=min_bytes), _POSITIONS_SCHEMA
            )
            .groupBy(*_DOCUMENT_KEY)
            .agg(F.collect_list("place").alias("firsts"))
        )
        compute_spans = partial(_compute_repeated_spans, window=min_bytes)
        joined_df = candidates_df.join(first_occurrences_df, _DOCUMENT_KEY, "left")
        spans_df = with_arrow_columns(
            joined_df,
            f"repeats {SPANS_TYPE}",
            compute_spans,
            F.col("suspects"),
            F.col("firsts"),
        )
        spans_df = materialize_step(
            spans_df.filter(F.size("repeats") > 0).select(*_DOCUMENT_KEY, "repeats"),
            "repeats",
        )
    result_df = with_lookup_columns(
        documents, spans_df, doc_id=doc_id, variant=_text_variant()
    )
    return result_df.withColumn(
        "repeats", F.coalesce("repeats", F.array().cast(SPANS_TYPE))
    )
