"""FM-index over the word IDs of one shard, with vectorized phrase search."""

from __future__ import annotations

import numpy as np

from clicktide.llm.arrays import (
    duplicate_run_mask,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_start_mask,
)

PADDING = -1


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes. The last symbol must be unique."""
    size, prefix_len = len(symbols), 2
    order = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    slots = suffixes = np.arange(size)
    keys = symbols.astype(np.int64) << 32 | np.roll(symbols, -1)
    while len(slots):
        sort_idx = np.argsort(keys)
        suffixes = suffixes[sort_idx]
        is_run_start = run_start_mask(keys[sort_idx])
        order[slots], ranks[suffixes] = suffixes, np.maximum.accumulate(
            slots * is_run_start
        )
        is_tied = duplicate_run_mask(is_run_start)
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        keys = ranks[suffixes] << 32 | ranks[suffixes + prefix_len]
        prefix_len *= 2
    return order


class RankBitVector:
    """Bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._ones_before[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        low_mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & low_mask
        )


class WaveletTree:
    """Wavelet tree in wavelet matrix layout: one bit vector per level, least significant bit first.

    In this layout the leaves are the stably sorted symbols, so a top-down traversal returns a symbol's rank plus the
    count of smaller symbols, as required by the FM-index LF mapping.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus the equal symbols before each position.

        ``symbols`` defaults to the symbol stored at each position.
        """
        for level, bits in enumerate(self._levels):
            ones = bits.rank(positions)
            is_one = bits.at(positions) if symbols is None else symbols >> level & 1
            positions = np.where(is_one, bits.zeros + ones, positions - ones)
        return positions


class FMIndex:
    """FM-index over a sequence of positive integer symbols.

    Stores the Burrows-Wheeler transform and a suffix array sampled every ``sample_every`` text positions.
    """

    def __init__(self, symbols: np.ndarray, sample_every: int = 8):
        text = np.append(symbols, 0).astype(np.int32)
        order = suffix_array(text)
        is_sampled = order % sample_every == 0
        self._size, self._largest = len(text), text.max()
        self._preceding = WaveletTree(text[order - 1])
        self._sampled = RankBitVector(is_sampled)
        self._samples = order[is_sampled]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and text position of every match.

        Each row of ``phrases`` is one phrase. Shorter phrases are left-padded with ``PADDING``.
        """
        bounds = np.zeros((2, len(phrases)), np.int64)
        active = np.flatnonzero(phrases.max(axis=1) <= self._largest)
        bounds[1, active] = self._size
        for column in phrases.T[::-1]:
            active = active[
                (column[active] != PADDING) & (bounds[0, active] < bounds[1, active])
            ]
            bounds[:, active] = self._preceding.sorted_rank(
                bounds[:, active], column[active]
            )
        counts = bounds[1] - bounds[0]
        return segment_ids(counts), self._locate(concat_ranges(bounds[0], counts))

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve each row to its text position by applying the LF mapping until a sampled suffix is reached."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.sorted_rank(rows[~is_sampled])
            steps = steps + 1
        return positions
