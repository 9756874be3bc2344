"""Shingling, MinHash signatures, LSH banding and task-local candidate verification."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from clicktide.llm.arrays import (
    mix64,
    lengths_to_offsets,
    run_start_mask,
    window_hashes,
)
from clicktide.llm.texts import NOT_WHITE_SPACE, TextBlock

_HASH_BATCH_SIZE = 256
_TOLERATED_DEVIATIONS = 6


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for matching texts whose word shingle sets have a Jaccard similarity of at least ``percent``.

    A pair with similarity s shares no band with probability ``(1 - s ** band_rows) ** bands``. With the defaults, this
    false negative rate is 5e-7 at the threshold and 1e-10 at 85 percent.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 48
    band_rows: int = 6

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(f"cannot use {self}")

    @property
    def hash_count(self) -> int:
        return self.bands * self.band_rows

    def shingle_sets(self, block: TextBlock) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes. Short texts are padded to one shingle."""
        words = block.words(NOT_WHITE_SPACE)
        width = self.shingle_words
        hashes = window_hashes(
            np.insert(words.hashes(), np.repeat(words.offsets[1:], width - 1), 0), width
        )
        starts = words.offsets[:-1] + np.arange(len(block)) * (width - 1)
        ends = starts + np.minimum(
            words.counts, np.maximum(words.counts - width + 1, 1)
        )
        sorted_hashes = (np.sort(hashes[start:end]) for start, end in zip(starts, ends))
        return [shingles[run_start_mask(shingles)] for shingles in sorted_hashes]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's MinHash signature using the universal hash family ``a * x + b`` modulo 2 ** 32."""
        a, b = (
            mix64(np.arange(1, 2 * self.hash_count + 1, dtype=np.uint64))
            .astype(np.uint32)
            .reshape(2, -1)
        )
        a |= 1
        min_hashes = np.full(
            (len(shingle_sets), self.hash_count), np.iinfo(np.uint32).max, np.uint32
        )
        for signature, shingles in zip(min_hashes, shingle_sets):
            keys = shingles.astype(np.uint32)[:, None]
            for start in range(0, len(keys), _HASH_BATCH_SIZE):
                hashes = keys[start : start + _HASH_BATCH_SIZE] * a
                hashes += b
                np.minimum(signature, hashes.min(axis=0), out=signature)
        return min_hashes

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return a 64-bit LSH bucket key for each signature and band."""
        keys = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(self.band_rows):
            keys = mix64(keys + signatures[:, row :: self.band_rows])
        return keys.view(np.int64)

    def spanning_links(
        self, components: np.ndarray, signatures: np.ndarray, sets: list[np.ndarray]
    ) -> Iterator[tuple]:
        """Yield edges between the given components that form a spanning forest of their similarity graph.

        Each text is compared to candidates with a sufficiently similar signature, best first, skipping any it is
        already connected to. A cluster of n near-duplicates therefore takes about n set comparisons.
        """
        threshold = self.percent / 100
        min_matches = self.hash_count * threshold - _TOLERATED_DEVIATIONS * math.sqrt(
            self.hash_count * threshold * (1 - threshold)
        )
        labels = components.copy()
        for row in range(1, len(labels)):
            other_rows = np.flatnonzero(labels[:row] != labels[row])
            match_counts = (signatures[other_rows] == signatures[row]).sum(
                axis=1, dtype=np.int32
            )
            is_candidate = match_counts >= min_matches
            pending = other_rows[is_candidate][np.argsort(-match_counts[is_candidate])]
            batch_size = 1
            while len(pending):
                batch, pending, batch_size = (
                    pending[:batch_size],
                    pending[batch_size:],
                    8 * batch_size,
                )
                for other_row in batch[
                    self._similar(sets[row], [sets[other_row] for other_row in batch])
                ]:
                    low, high = sorted((labels[row], labels[other_row]))
                    if low != high:
                        yield high, low
                        labels[labels == high] = low
                pending = pending[labels[pending] != labels[row]]

    def _similar(
        self, query_set: np.ndarray, candidate_sets: list[np.ndarray]
    ) -> np.ndarray:
        sizes = np.array(list(map(len, candidate_sets)))
        shingles = np.concatenate(candidate_sets)
        in_query = (
            query_set.take(np.searchsorted(query_set, shingles), mode="clip")
            == shingles
        )
        intersection_sizes = np.add.reduceat(
            in_query, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return 100 * intersection_sizes >= self.percent * (
            len(query_set) + sizes - intersection_sizes
        )
