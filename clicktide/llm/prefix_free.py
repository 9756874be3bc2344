"""Prefix-free parsing and suffix sorting based on it (Boucher et al., 2019).

A trigger is a fixed-width string selected by a rolling hash of its content. A phrase spans from one trigger to the end
of the next. Every text suffix starts with a phrase suffix, and because a phrase suffix contains exactly one trigger,
at its end, no phrase suffix is a prefix of another. Text suffixes can therefore be sorted by phrase suffix, which only
requires a suffix array of the distinct phrases, and then by the parse suffix that follows.

This module compares suffixes only up to the length of a *window*, the minimum length of a repeat.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from clicktide.llm.arrays import (
    ODD_MULTIPLIER,
    duplicate_run_mask,
    leading_bytes,
    sliding_uint64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_start_mask,
)
from clicktide.llm.texts import TextBlock

HASHED_BYTES = 8


class Phrases(NamedTuple):
    """Per-phrase offset of the first window, window count, and distance from that offset to the closing trigger."""

    starts: np.ndarray
    windows: np.ndarray
    leads: np.ndarray


def trigger_width(window: int) -> int:
    """Return the largest trigger width for which every window is guaranteed to contain a complete trigger."""
    return (window + HASHED_BYTES + 1) // 2


def find_triggers(data: bytes, width: int) -> np.ndarray:
    """Return the offsets of ``width``-byte substrings whose minimum rolling hash is at the first or last position.

    Unlike a ``hash % p == 0`` rule, this bounds the gap between triggers: the minimum hash in a window always starts
    or ends a trigger inside that window. Phrases are therefore short for any input.
    """
    if len(data) < width:
        return np.zeros(0, np.int64)
    hashes64 = sliding_uint64(data)[:-HASHED_BYTES] * ODD_MULTIPLIER
    hashes = min_hashes = (hashes64 >> np.uint64(32)).astype(np.uint32)
    covered, span = 1, width - HASHED_BYTES + 1
    while covered < span:
        step = min(covered, span - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    return np.flatnonzero(
        (hashes[: len(min_hashes)] == min_hashes) | (hashes[span - 1 :] == min_hashes)
    )


def parse(block: TextBlock, window: int) -> Phrases:
    """Assign each window in the block to the phrase that ends with the window's first trigger."""
    width = trigger_width(window)
    triggers = find_triggers(block.data, width)
    text_idx = block.text_at(triggers)
    after_prev_trigger = np.append(0, triggers + 1)[:-1]
    first_start = np.maximum.reduce(
        [after_prev_trigger, block.offsets[text_idx], triggers + width - window]
    )
    last_start = np.minimum(triggers, block.offsets[text_idx + 1] - 1 - window)
    has_windows = first_start <= last_start
    return Phrases(
        first_start[has_windows],
        (last_start - first_start + 1)[has_windows],
        (triggers - first_start)[has_windows],
    )


def rank_strings(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return each byte range's lexicographic rank (the number of smaller ranges), refining ties 7 bytes at a time."""
    uint64_view = sliding_uint64(data)
    ranks = np.zeros(len(starts), np.int64)
    sorted_pos = tied_idx = np.arange(len(starts))
    depth = 0
    while len(tied_idx):
        remaining = np.minimum(lengths[tied_idx] - depth, 8)
        keys = leading_bytes(
            uint64_view[starts[tied_idx] + depth], np.minimum(remaining, 7)
        ).byteswap() | remaining.astype(np.uint64)
        order = np.lexsort((keys, ranks[tied_idx])) if depth else np.argsort(keys)
        tied_idx = tied_idx[order]
        is_run_start = run_start_mask(ranks[tied_idx], keys[order])
        ranks[tied_idx] = np.maximum.accumulate(sorted_pos * is_run_start)
        still_tied = duplicate_run_mask(is_run_start) & (remaining[order] == 8)
        sorted_pos = sorted_pos[still_tied]
        tied_idx = tied_idx[still_tied]
        depth = depth + 7
    return ranks


def _ranges_equal(
    data: bytes, left_starts: np.ndarray, right_starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    uint64_view = sliding_uint64(data)
    is_equal = np.ones(len(left_starts), bool)
    active_idx = np.arange(len(left_starts))
    depth = 0
    while len(active_idx):
        diff_bits = (
            uint64_view[left_starts[active_idx] + depth]
            ^ uint64_view[right_starts[active_idx] + depth]
        )
        is_equal[active_idx] = (
            leading_bytes(diff_bits, lengths[active_idx] - depth) == 0
        )
        depth += 8
        active_idx = active_idx[is_equal[active_idx] & (lengths[active_idx] > depth)]
    return is_equal


def sort_context_windows(
    contexts: TextBlock, trigger_offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort the windows of all contexts. A context is a phrase plus the following text that its windows cover.

    Return, in suffix order, each window's context index, its offset within that context, and whether it differs from
    the previous window.
    """
    data = contexts.data
    starts = contexts.offsets[:-1]
    phrase_lengths = trigger_offsets + trigger_width(window)

    _, unique_idx, phrase_ids = np.unique(
        rank_strings(data, starts, phrase_lengths),
        return_index=True,
        return_inverse=True,
    )
    suffix_counts = trigger_offsets[unique_idx] + 1
    suffix_starts = concat_ranges(starts[unique_idx], suffix_counts)
    phrase_ends = starts + phrase_lengths
    dictionary_ranks = rank_strings(
        data,
        suffix_starts,
        np.repeat(phrase_ends[unique_idx], suffix_counts) - suffix_starts,
    )

    # Parse suffixes sort in the same order as their underlying text, so phrase ids from other shards are not needed.
    parse_ranks = rank_strings(data, phrase_ends, contexts.lengths - phrase_lengths)

    window_counts = contexts.lengths - window + 1
    context_idx = segment_ids(window_counts)
    offsets = concat_ranges(0, window_counts)
    suffix_ranks = dictionary_ranks[
        lengths_to_offsets(suffix_counts)[phrase_ids[context_idx]] + offsets
    ]
    order = np.argsort(suffix_ranks << 32 | parse_ranks[context_idx])
    context_idx = context_idx[order]
    offsets = offsets[order]
    is_run_start = run_start_mask(suffix_ranks[order])

    tied_idx = np.flatnonzero(~is_run_start)
    current_context = context_idx[tied_idx]
    prev_context = context_idx[tied_idx - 1]
    remaining_lengths = window + offsets[tied_idx] - phrase_lengths[current_context]
    is_run_start[tied_idx] = ~_ranges_equal(
        data, phrase_ends[current_context], phrase_ends[prev_context], remaining_lengths
    )
    return context_idx, offsets, is_run_start
