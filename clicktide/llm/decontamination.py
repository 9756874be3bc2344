"""Detect benchmark contamination in a training corpus.

Each task builds an FM-index per shard of its documents and runs a backward search for every benchmark n-gram.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.llm.arrays import (
    merge_spans,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from clicktide.llm.fm_index import PADDING, FMIndex
from clicktide.llm.runtime import (
    Columns,
    WorkerLocal,
    materialize_step,
    text_bytes,
    text_digest,
    with_text_block_columns,
    with_lookup_columns,
)
from clicktide.llm.texts import ALPHANUMERIC, SPANS_TYPE, TextBlock
from clicktide.storage import scratch_folder

_FIELDS = f"n_words bigint, n_hit bigint, item_ids array<string>, leaks {SPANS_TYPE}"
_END_OF_TEXT = 1
_FIRST_WORD_ID = 2


class _BenchmarkIndex:
    """Index of distinct benchmark n-grams, stored as rows of word IDs, and the items that contain each one."""

    def __init__(
        self, item_ids: list[str | None], texts: list[bytes], window_words: int
    ):
        words = TextBlock(texts).words(ALPHANUMERIC)
        encoded = words.strings().dictionary_encode()
        ngram_counts = np.minimum(
            words.counts, np.maximum(words.counts - window_words + 1, 1)
        )
        item_idx = segment_ids(ngram_counts)
        positions = concat_ranges(words.offsets[1:] - ngram_counts, ngram_counts)[
            :, None
        ] + np.arange(1 - window_words, 1)
        ngrams = np.where(
            positions >= words.offsets[item_idx, None],
            encoded.indices.to_numpy()[positions.clip(0)],
            PADDING,
        )
        self._vocabulary = encoded.dictionary
        self._item_ids = item_ids
        self._windows, inverse, counts = np.unique(
            ngrams, axis=0, return_inverse=True, return_counts=True
        )
        self._items = item_idx[np.argsort(inverse)]
        self._item_offsets = lengths_to_offsets(counts)

    def search(
        self, shard: TextBlock, known_items: pa.Array, known_leaks: pa.Array
    ) -> Columns:
        words = shard.words(ALPHANUMERIC)
        encoded = words.strings().dictionary_encode()
        index = FMIndex(
            np.insert(
                encoded.indices.to_numpy() + _FIRST_WORD_ID,
                words.offsets[1:],
                _END_OF_TEXT,
            )
        )
        doc_starts = words.offsets + np.arange(len(shard) + 1)

        shard_word_ids = pc.index_in(self._vocabulary, encoded.dictionary).fill_null(
            len(encoded.dictionary)
        )
        symbols = np.append(
            shard_word_ids.to_numpy() + _FIRST_WORD_ID, np.int32(PADDING)
        )
        ngram_idx, starts = index.find(symbols[self._windows])
        ends = starts + (self._windows[ngram_idx] != PADDING).sum(axis=1)

        known_starts, known_ends = shard.spans(known_leaks)
        separator_counts = shard.text_at(known_starts)
        span_starts, span_ends = merge_spans(
            np.append(
                starts, np.searchsorted(words.starts, known_starts) + separator_counts
            ),
            np.append(
                ends, np.searchsorted(words.starts, known_ends) + separator_counts
            ),
        )
        doc_idx = np.searchsorted(doc_starts, span_starts, "right") - 1
        hit_counts = np.bincount(doc_idx, span_ends - span_starts, len(shard)).astype(
            np.int64
        )
        leaks = shard.span_lists(
            words.starts[span_starts - doc_idx], words.ends[span_ends - doc_idx - 1]
        )
        item_ids = self._item_lists(
            np.searchsorted(doc_starts, starts, "right") - 1, ngram_idx, known_items
        )
        return words.counts, hit_counts, item_ids, leaks

    def _item_lists(
        self, doc_idx: np.ndarray, ngram_idx: np.ndarray, known_items: pa.Array
    ) -> list[list[str]]:
        item_ids_by_doc = [set(item_ids or ()) for item_ids in known_items.to_pylist()]
        doc_idx, ngram_idx = np.divmod(np.unique(doc_idx << 32 | ngram_idx), 1 << 32)
        counts = self._item_offsets[ngram_idx + 1] - self._item_offsets[ngram_idx]
        pairs = (
            np.repeat(doc_idx, counts) << 32
            | self._items[concat_ranges(self._item_offsets[ngram_idx], counts)]
        )
        for doc, item in zip(*np.divmod(np.unique(pairs), 1 << 32)):
            item_ids_by_doc[doc].add(self._item_ids[item])
        return [sorted(item_ids - {None}) for item_ids in item_ids_by_doc]


def _broadcast(items_df: DataFrame, window_words: int) -> WorkerLocal:
    table = items_df.toArrow()
    return WorkerLocal(
        items_df.sparkSession,
        _BenchmarkIndex,
        *(column.to_pylist() for column in table.columns),
        window_words,
    )


def _search_benchmark_block(
    documents: DataFrame,
    benchmark: WorkerLocal,
    shard_bytes: int,
    known_df: DataFrame | None = None,
) -> DataFrame:
    """Search the documents for one benchmark block, merging in the matches from other blocks in ``known_df``."""
    known_cols = F.lit(None).cast("array<string>"), F.lit(None).cast(SPANS_TYPE)
    if known_df is not None:
        documents = with_lookup_columns(documents, known_df, digest=text_digest())
        known_cols = (F.col("item_ids"), F.col("leaks"))
    return with_text_block_columns(
        documents,
        _FIELDS,
        lambda *args: benchmark.get().search(*args),
        *known_cols,
        block_bytes=shard_bytes,
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    shard_bytes: int = 2 << 20,
    broadcast_bytes: int = 4 << 20,
) -> DataFrame:
    """Match documents against a benchmark, adding ``n_words``, ``n_hit``, ``item_ids`` and ``leaks`` columns.

    The benchmark needs ``item_id`` and ``text`` columns. Words are runs of digits, letters and non-ASCII characters,
    with ASCII case folding. An n-gram is ``window_words`` consecutive words of an item, or the whole item if it is
    shorter. ``n_hit`` counts the words covered by any n-gram match, ``leaks`` holds their merged byte spans, and
    ``item_ids`` holds the distinct IDs of the matched items, sorted as strings.

    A benchmark of up to ``broadcast_bytes`` is searched in one pass without a shuffle. A larger one is hash-partitioned
    into blocks of about that size, with one pass per block. Null or empty documents have no words or leaks, and null
    or empty items have no n-grams. Items with a null ID contribute to ``leaks`` but are omitted from ``item_ids``.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    items_df = benchmark.select(
        F.col("item_id").cast("string"), text_bytes().alias("text")
    ).distinct()
    total_bytes = items_df.agg(
        F.sum(F.length("text") + F.coalesce(F.length("item_id"), F.lit(0)) + 8)
    ).first()[0]
    block_count = math.ceil((total_bytes or 1) / broadcast_bytes)
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(block_count))
    *other_block_dfs, last_block_df = (
        items_df.filter(block_id == i) for i in range(block_count)
    )
    if not other_block_dfs:
        return _search_benchmark_block(
            documents, _broadcast(last_block_df, window_words), shard_bytes
        )

    with scratch_folder(documents.sparkSession, "leak-search") as scratch:
        match_dfs = []
        for block_df in other_block_dfs:
            broadcast_index = _broadcast(block_df, window_words)
            match_df = _search_benchmark_block(
                documents.select("text"), broadcast_index, shard_bytes
            ).filter("n_hit > 0")
            match_df = match_df.select(
                text_digest().alias("digest"), "item_ids", "leaks"
            ).dropDuplicates(["digest"])
            match_dfs.append(materialize_step(match_df, "block", scratch))
            broadcast_index.release()
        agg_exprs = [
            F.flatten(F.collect_list(name)).alias(name)
            for name in ("item_ids", "leaks")
        ]
        known_df = materialize_step(
            reduce(DataFrame.union, match_dfs).groupBy("digest").agg(*agg_exprs),
            "leaks",
        )
    return _search_benchmark_block(
        documents, _broadcast(last_block_df, window_words), shard_bytes, known_df
    )
