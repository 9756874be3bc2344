"""NumPy building blocks for working on many texts at once inside a task."""

from __future__ import annotations

import numpy as np

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, with the constants of the SplitMix64 finalizer."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where segments of these lengths begin when laid end to end, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of segments laid end to end, the number of its segment."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and length, laid end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Mark the rows that differ from the row before in any column."""
    heads = np.zeros(len(columns[0]), bool)
    heads[:1] = True
    for column in columns:
        heads[1:] |= column[1:] != column[:-1]
    return heads


def duplicate_run_mask(heads: np.ndarray) -> np.ndarray:
    """Mark the rows whose run has more than one row."""
    return ~(heads & np.roll(heads, -1))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join half-open spans that overlap or touch. The result is in order."""
    starts, ends = np.sort(starts), np.sort(ends)
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > ends[:-1]
    return starts[opens], ends[np.roll(opens, -1)]


def sliding_uint64(data: bytes) -> np.ndarray:
    """The eight bytes at every offset of ``data`` and at its end, as little-endian integers padded with zeros."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def leading_bytes(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Keep only the first ``counts`` bytes of each value from :func:`octets`."""
    return values & _LOW_BYTE_MASKS[np.minimum(counts, 8)]


def fingerprints(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, the same in every process."""
    loads = sliding_uint64(data)
    hashes = mix64(leading_bytes(loads[starts], lengths))
    long = np.flatnonzero(lengths > 8)
    if len(long):
        further = (lengths[long] - 1) // 8
        owner = np.repeat(long, further)
        skip = concat_ranges(1, further) * 8
        parts = mix64(leading_bytes(loads[starts[owner] + skip], lengths[owner] - skip))
        hashes[long] += np.add.reduceat(
            mix64(parts + skip.astype(np.uint64)), lengths_to_offsets(further)[:-1]
        )
    return hashes + lengths.astype(np.uint64) * ODD_MULTIPLIER


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` consecutive fingerprints from each position that has as many left."""
    count = max(len(values) - width + 1, 0)
    hashes = values[:count].copy()
    for step in range(1, width):
        hashes *= ODD_MULTIPLIER
        hashes += values[step : step + count]
    return mix64(hashes)


class SlotTable:
    """A hash table of fixed size from 64-bit hashes to small numbers. A new key evicts the one in its slot."""

    MISSING = -1
    LARGEST = 127

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.keys, self.values = keys, values

    @classmethod
    def with_room(cls, slots: int) -> SlotTable:
        size = 1 << max(slots - 1, 1).bit_length()
        return cls(np.zeros(size, np.uint64), np.full(size, cls.MISSING, np.int8))

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(np.int64) & (len(self.keys) - 1)

    def get(self, keys: np.ndarray) -> np.ndarray:
        slots = self._slots(keys)
        return np.where(
            self.keys[slots] == keys, self.values[slots], np.int8(self.MISSING)
        )

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Store the values up to ``LARGEST``. Of keys that share a slot, the earliest gets it."""
        fitting = np.flatnonzero(values <= self.LARGEST)
        slots, earliest = np.unique(self._slots(keys[fitting]), return_index=True)
        self.keys[slots], self.values[slots] = (
            keys[fitting[earliest]],
            values[fitting[earliest]],
        )
