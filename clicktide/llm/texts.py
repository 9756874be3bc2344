"""Pack blocks of whole texts into contiguous UTF-8 buffers and split them into words."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clicktide.llm.arrays import fingerprints, lengths_to_offsets

BLOCK_BYTES = 1 << 20
SPANS_TYPE = "array<struct<start:int,end:int>>"
WHITE_SPACE = b" \t\n\v\f\r"

# Lookup tables marking which byte values are part of a word. Both include all non-ASCII characters.
NOT_WHITE_SPACE = bytes(value not in WHITE_SPACE for value in range(256))
ALPHANUMERIC = bytes(value > 127 or bytes([value]).isalnum() for value in range(256))


class Words(NamedTuple):
    """Word byte ranges in ``data``. The words of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return fingerprints(self.data, self.starts, self.ends - self.starts)

    def strings(self) -> pa.Array:
        bounds = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return to_binary_array(self.data, bounds).take(np.arange(0, len(bounds) - 1, 2))


class TextBlock:
    """Texts concatenated into one buffer, each followed by a newline so that no word spans two texts."""

    def __init__(self, texts: list[bytes]):
        self.texts = texts
        self.data = b"\n".join([*texts, b""])
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.offsets = lengths_to_offsets(self.lengths + 1)

    def __len__(self) -> int:
        return len(self.texts)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each buffer position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def words(self, word_bytes: bytes, *, lower: bool = True) -> Words:
        """Return the maximal runs of bytes marked in ``word_bytes``. ``lower`` lowercases ASCII letters only."""
        in_word = np.frombuffer(b"\0" + self.data.translate(word_bytes), bool)
        bounds = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = bounds[0::2].copy()
        ends = bounds[1::2].copy()
        return Words(
            self.data.lower() if lower else self.data,
            starts,
            ends,
            np.searchsorted(starts, self.offsets),
        )

    def span_lists(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Convert sorted buffer spans to one ``SPANS_TYPE`` value per text, relative to the start of that text."""
        text_offsets = self.offsets[self.text_at(starts)]
        bounds = [
            pa.array(bound - text_offsets, pa.int32()) for bound in (starts, ends)
        ]
        return to_list_array(
            np.searchsorted(starts, self.offsets),
            pa.StructArray.from_arrays(bounds, ["start", "end"]),
        )

    def spans(self, span_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Convert the output of :meth:`span_lists` back to buffer spans. A null list is treated as empty."""
        text_offsets = np.repeat(self.offsets[:-1], list_lengths(span_lists))
        starts, ends = span_lists.flatten().flatten()
        return text_offsets + starts.to_numpy(), text_offsets + ends.to_numpy()


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the bytes between consecutive offsets as a zero-copy Arrow array."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_lengths(values: pa.Array) -> np.ndarray:
    return values.value_lengths().fill_null(0).to_numpy()


def row_blocks(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Split rows into consecutive blocks of total size at most ``max_size``. An oversized row gets its own block."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[slice, TextBlock]]:
    """Split binary texts into blocks and yield ``(row_slice, block)`` pairs. Texts must not be null."""
    for row_slice in row_blocks(pc.binary_length(texts).to_numpy(), block_bytes):
        yield row_slice, TextBlock(texts[row_slice].to_pylist())
