"""Count tokens without re-tokenizing repeated words or shuffling words.

Each text is split only where the tokenizer's own pre-tokenizer is guaranteed to split, so its token count is the sum
over those pre-tokens. Frequent pre-tokens are looked up in a broadcast table and the rest in a per-worker cache.
Only cache misses are encoded.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from clicktide.llm.arrays import SlotTable, fingerprints, lengths_to_offsets
from clicktide.llm.runtime import WorkerLocal, sample_texts, with_text_block_columns
from clicktide.llm.texts import TextBlock, Words, text_blocks

_SAMPLE_TASKS = 8
_ENCODE_BATCH_SIZE = 4_096
_PROBE_TEXT = (
    "It's 12.5 o'clock,  and we'll see:\n\n naïve re-use (twice)!\nÉtude? ".encode()
)

_VISIBLE_ASCII = bytes(0x20 < value < 0x7F for value in range(256))
_LETTER = bytes(bytes([value]).isalpha() for value in range(256))
_PUNCTUATION = bytes(value in b".,;:!?" for value in range(256))
# In UTF-8, non-ASCII whitespace starts with one of these four lead bytes.
_NON_SPACE_LEAD_BYTE = bytes(
    value > 0x20 and value not in b"\xc2\xe1\xe2\xe3" for value in range(256)
)


def pre_tokenize(block: TextBlock) -> Words:
    """Split before a word's leading space, at the start of a whitespace run, and before trailing punctuation."""

    def byte_mask(table: bytes) -> np.ndarray:
        return np.frombuffer(block.data.translate(table), bool)

    data = np.frombuffer(block.data, np.uint8)
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = is_space[:-1] & byte_mask(_NON_SPACE_LEAD_BYTE)[1:]
    is_boundary[1:-1] |= (
        byte_mask(_VISIBLE_ASCII)[:-1] & (is_space | (data == ord("\n")))[1:]
    )
    is_boundary[1:-1] |= byte_mask(_LETTER)[:-1] & byte_mask(_PUNCTUATION)[1:]
    separators = block.offsets[1:] - 1
    is_boundary[block.offsets] = is_boundary[separators] = True
    bounds = np.flatnonzero(is_boundary)
    separator_indices = np.searchsorted(bounds, separators)
    starts = np.delete(bounds[:-1], separator_indices)
    ends = np.delete(bounds[1:], separator_indices)
    return Words(block.data, starts, ends, np.searchsorted(starts, block.offsets))


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encoded_lengths(tokenizer: Tokenizer, pre_tokens: Iterable[bytes]) -> np.ndarray:
    """Return the token count of each pre-token. Batching them as pre-tokenized input reduces per-call overhead."""
    lengths = [np.zeros(0, np.int64)]
    for batch in batched(
        (pre_token.decode(errors="replace") for pre_token in pre_tokens),
        _ENCODE_BATCH_SIZE,
    ):
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        lengths.append(
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
        )
    return np.concatenate(lengths)


class TokenCounter:
    """Per-worker token counter with a table of frequent pre-tokens and a cache, both keyed by 64-bit fingerprint."""

    def __init__(
        self, definition: str, keys: np.ndarray, lengths: np.ndarray, cache_slots: int
    ):
        self.tokenizer = _load_tokenizer(definition)
        self.frequent = SlotTable(keys, lengths)
        self.cache = SlotTable.with_room(cache_slots)

    def count(self, block: TextBlock) -> np.ndarray:
        pre_tokens = pre_tokenize(block)
        keys = pre_tokens.hashes()
        lengths = self.frequent.get(keys).astype(np.int64)
        table_misses = np.flatnonzero(lengths == SlotTable.MISSING)
        lengths[table_misses] = self.cache.get(keys[table_misses])
        cache_misses = table_misses[lengths[table_misses] == SlotTable.MISSING]
        new_keys, first_indices, inverse = np.unique(
            keys[cache_misses], return_index=True, return_inverse=True
        )
        spans = zip(
            pre_tokens.starts[cache_misses[first_indices]].tolist(),
            pre_tokens.ends[cache_misses[first_indices]].tolist(),
        )
        new_lengths = _encoded_lengths(
            self.tokenizer, (block.data[start:end] for start, end in spans)
        )
        self.cache.put(new_keys, new_lengths)
        lengths[cache_misses] = new_lengths[inverse]
        return np.diff(lengths_to_offsets(lengths)[pre_tokens.offsets])


def build_token_count_table(
    documents: DataFrame, definition: str, max_entries: int, sample_size: int
) -> SlotTable:
    """Build a lookup table of token counts for up to ``max_entries`` pre-tokens that recur in a document sample.

    A fixed number of tasks each emit their most frequent pre-tokens, and only those candidates are merged.
    """
    tokenizer = WorkerLocal(documents.sparkSession, _load_tokenizer, definition)

    def find_frequent_pre_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequencies: Counter[bytes] = Counter()
        for batch in batches:
            for _, block in text_blocks(batch["text"]):
                frequencies.update(
                    pre_tokenize(block).strings().to_numpy(zero_copy_only=False)
                )
                if len(frequencies) > 2 * max_entries:
                    frequencies = Counter(dict(frequencies.most_common(max_entries)))
        frequent = TextBlock(
            [
                pre_token
                for pre_token, count in frequencies.most_common(max_entries)
                if count > 1
            ]
        )
        columns = {
            "key": fingerprints(
                frequent.data, frequent.offsets[:-1], frequent.lengths
            ).view(np.int64),
            "length": _encoded_lengths(tokenizer.get(), frequent.texts).astype(
                np.int32
            ),
            "count": np.array(
                [frequencies[pre_token] for pre_token in frequent.texts], np.float32
            ),
        }
        yield pa.record_batch(columns)

    sample = sample_texts(documents, sample_size).repartition(_SAMPLE_TASKS)
    candidates = sample.mapInArrow(
        find_frequent_pre_tokens, "key bigint, length int, count float"
    ).toArrow()
    totals = candidates.group_by(["key", "length"]).aggregate([("count", "sum")])
    top_entries = totals.sort_by([("count_sum", "descending")])[:max_entries]
    table = SlotTable.with_room(4 * len(top_entries))
    table.put(
        top_entries["key"].to_numpy().view(np.uint64), top_entries["length"].to_numpy()
    )
    return table


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str,
    *,
    table_entries: int = 1 << 18,
    cache_slots: int = 1 << 22,
    sample_size: int = 8_000,
) -> DataFrame:
    """Add ``n_tokens``: the ``tokenizers`` library's token count for each full text, without added special tokens.

    ``tokenizer_file`` is read on the driver. It must define a tokenizer that splits on whitespace and punctuation,
    as word-level and byte-level BPE do; one that fails this check on a probe text raises ``ValueError``. The broadcast
    uses 36 bytes per table entry and each worker's cache 9 bytes per slot. The table, cache and sample sizes affect
    only performance. A null or empty text has 0 tokens, and invalid UTF-8 bytes count as replacement characters.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    probes = [
        _PROBE_TEXT,
        *pre_tokenize(TextBlock([_PROBE_TEXT])).strings().to_pylist(),
    ]
    full_count, *part_counts = _encoded_lengths(_load_tokenizer(definition), probes)
    if full_count != sum(part_counts):
        raise ValueError(
            f"{tokenizer_file} makes tokens that reach across words, so they cannot be counted apart"
        )
    table = build_token_count_table(documents, definition, table_entries, sample_size)
    counter = WorkerLocal(
        documents.sparkSession,
        TokenCounter,
        definition,
        table.keys,
        table.values,
        cache_slots,
    )
    return with_text_block_columns(
        documents, "n_tokens bigint", lambda block: [counter.get().count(block)]
    )
