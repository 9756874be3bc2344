"""SentencePiece BPE encoding (via backtracking) and decoding.

BPE merging produces the only tokenization in which every pair of adjacent tokens is compatible. The encoder therefore
tries the longest matching token first, falls back to shorter ones, and backtracks when none is compatible with the
previous token. Dead-end positions are recorded in a bitset and never revisited, which keeps the running time linear.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from clicktide.llm.arrays import lengths_to_offsets, concat_ranges
from clicktide.llm.piece_tables import (
    NO_TOKEN,
    PairCompatibilityChecker,
    LongestMatchAutomaton,
    Tables,
    compile_tables,
    get_normal_pieces,
)
from clicktide.llm.runtime import (
    Columns,
    WorkerLocal,
    with_text_block_columns,
    with_arrow_columns,
)
from clicktide.llm.texts import (
    BLOCK_BYTES,
    TextBlock,
    list_lengths,
    to_list_array,
    row_blocks,
    to_binary_array,
)

SPACE_MARK = "▁"

# Below this many active segments, a vectorized step is slower than processing each segment individually.
_MIN_VECTORIZED_SEGMENTS = 128


class Encoder:
    def __init__(self, model_bytes: bytes, tables: Tables):
        self._model = SentencePieceProcessor(model_proto=model_bytes)
        self._tables = tables
        self._lengths = tables["lengths"]
        self._matches = LongestMatchAutomaton(tables)
        self._compatibility = PairCompatibilityChecker(tables)
        self._length_list, self._shorter_list = (
            self._lengths.tolist(),
            self._matches.next_shorter.tolist(),
        )
        self._byte_tokens = np.array(
            [self._model.piece_to_id(f"<0x{value:02X}>") for value in range(256)],
            np.int32,
        )

    def encode(self, texts: list[bytes]) -> pa.Array:
        """Split texts at boundaries that no piece can span, and encode each distinct segment once."""
        normalized = [
            self._model.normalize(text).decode() if text else "" for text in texts
        ]
        text_offsets = lengths_to_offsets(
            np.fromiter(map(len, normalized), np.int64, len(texts))
        )
        code_points = np.frombuffer("".join(normalized).encode("utf-32-le"), "<u4")
        symbols = self._tables["symbol_of"][code_points]
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self._tables["joinable"][symbols[:-1], symbols[1:]]
        is_boundary[text_offsets] = True
        bounds = np.flatnonzero(is_boundary)
        segments = to_binary_array(code_points, 4 * bounds).dictionary_encode()
        inverse = segments.indices.to_numpy()
        unique_idx = np.empty(len(segments.dictionary), np.int64)
        unique_idx[inverse] = np.arange(len(inverse))
        lengths = bounds[unique_idx + 1] - bounds[unique_idx]
        tokens, offsets = self._encode_segments(
            code_points[concat_ranges(bounds[unique_idx], lengths)],
            lengths_to_offsets(lengths),
        )
        counts = np.diff(offsets)[inverse]
        return to_list_array(
            lengths_to_offsets(counts)[np.searchsorted(bounds, text_offsets)],
            tokens[concat_ranges(offsets[inverse], counts)],
        )

    def _encode_segments(
        self, code_points: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated tokens of all segments and the token offsets of each segment."""
        is_multichar = np.diff(bounds) > 1
        starts = bounds[:-1][is_multichar]
        ends = bounds[1:][is_multichar]
        single_char_idx = bounds[:-1][~is_multichar]
        token_by_end = self._backtrack(
            self._matches.scan(self._tables["symbol_of"][code_points], starts, ends),
            starts,
            ends,
        )
        token_by_end[single_char_idx] = self._tables["token_of"][
            code_points[single_char_idx]
        ]

        unknown_idx = single_char_idx[token_by_end[single_char_idx] == NO_TOKEN]
        fallback_bytes = [
            chr(code_point).encode() for code_point in code_points[unknown_idx].tolist()
        ]
        counts = (token_by_end != NO_TOKEN).astype(np.int64)
        counts[unknown_idx] = list(map(len, fallback_bytes))
        tokens = np.repeat(token_by_end.astype(np.int32), counts)
        tokens[tokens == NO_TOKEN] = self._byte_tokens[
            np.frombuffer(b"".join(fallback_bytes), np.uint8)
        ]
        return tokens, lengths_to_offsets(counts)[bounds]

    def _backtrack(
        self, longest_matches: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Search all segments in lockstep. Return the token ending at each character; this array doubles as the stack."""
        token_by_end = np.full(len(longest_matches) - 1, NO_TOKEN)
        dead_end_bits = np.zeros(len(token_by_end) // 8 + 1, np.uint8)
        pos, token = starts, longest_matches[starts]
        while len(pos) >= _MIN_VECTORIZED_SEGMENTS:
            last_pos = pos + self._lengths[token] - 1
            shorter_token = self._matches.next_shorter[token]
            prev_token = np.where(pos > starts, token_by_end[pos - 1], NO_TOKEN)
            is_valid = dead_end_bits[last_pos >> 3] >> (last_pos & 7) & 1 == 0
            check_idx = np.flatnonzero(is_valid & (prev_token != NO_TOKEN))
            is_valid[check_idx] = self._compatibility.holds(
                prev_token[check_idx], token[check_idx]
            )
            token_by_end[last_pos[is_valid]] = token[is_valid]
            backtrack_idx = np.flatnonzero(~is_valid & (shorter_token == NO_TOKEN))
            dead_end = pos[backtrack_idx] - 1
            np.bitwise_or.at(
                dead_end_bits, dead_end >> 3, (1 << (dead_end & 7)).astype(np.uint8)
            )
            token_by_end[dead_end] = NO_TOKEN
            pos = np.where(is_valid, last_pos + 1, pos)
            token = np.where(is_valid, longest_matches[last_pos + 1], shorter_token)
            pos[backtrack_idx] -= self._lengths[prev_token[backtrack_idx]]
            token[backtrack_idx] = prev_token[backtrack_idx]
            is_active = pos < ends
            pos = pos[is_active]
            token = token[is_active]
            starts = starts[is_active]
            ends = ends[is_active]
        for start, end in zip(starts, ends):
            tokens = self._backtrack_one(longest_matches[start:end].tolist())
            token_by_end[start:end] = NO_TOKEN
            token_by_end[start + np.cumsum(self._lengths[tokens]) - 1] = tokens
        return token_by_end

    def _backtrack_one(self, longest_matches: list[int]) -> list[int]:
        """Run the same search on a single segment. Used when too few remain for vectorization to pay off."""
        is_compatible = self._compatibility.holds_for
        lengths = self._length_list
        next_shorter = self._shorter_list
        tokens = []
        dead_end_bits = bytearray(len(longest_matches) // 8 + 1)
        pos = 0
        token = longest_matches[0]
        while True:
            end = pos + lengths[token]
            if not dead_end_bits[end >> 3] >> (end & 7) & 1 and (
                not tokens or is_compatible(tokens[-1], token)
            ):
                tokens.append(token)
                if end == len(longest_matches):
                    return tokens
                pos, token = end, longest_matches[end]
            elif (token := next_shorter[token]) == NO_TOKEN:
                dead_end_bits[pos >> 3] |= 1 << (pos & 7)
                token = tokens.pop()
                pos -= lengths[token]


class Decoder:
    def __init__(self, model_bytes: bytes):
        model = SentencePieceProcessor(model_proto=model_bytes)
        normal_pieces = get_normal_pieces(model)

        def decode_token(token: int, is_first: bool) -> bytes:
            piece = model.id_to_piece(token)
            if model.is_byte(token):
                return bytes([int(piece[1:-1], 16)])
            if piece in normal_pieces and not is_first:
                return piece.replace(SPACE_MARK, " ").encode()
            return model.decode([token]).encode()

        self._size = len(model)
        self._visible = ~np.array(
            [model.is_control(token) for token in range(self._size)]
        )
        self._surfaces = pa.array(
            [
                decode_token(token, is_first)
                for is_first in (False, True)
                for token in range(self._size)
            ]
        )

    def decode(self, id_lists: pa.Array) -> list[str]:
        ids = id_lists.flatten().fill_null(NO_TOKEN).to_numpy().astype(np.int64)
        visible_idx = np.flatnonzero(
            (ids >= 0) & (ids < self._size) & self._visible[ids % self._size]
        )
        offsets = np.searchsorted(
            visible_idx, lengths_to_offsets(list_lengths(id_lists))
        )
        ids = ids[visible_idx]
        # Strip the leading space that the encoder added to the first piece of each text.
        ids[offsets[:-1][np.diff(offsets) > 0]] += self._size
        joined = pc.binary_join(to_list_array(offsets, self._surfaces.take(ids)), b"")
        return [_decode_utf8_lossy(data) for data in joined.to_pylist()]


def _decode_utf8_lossy(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))


def _compile_and_validate_tables(model_bytes: bytes) -> Tables:
    """Compile the lookup tables and verify that the encoder matches SentencePiece on the model's own vocabulary."""
    model = SentencePieceProcessor(model_proto=model_bytes)
    tables = compile_tables(model)
    test_texts = [
        "".join(pieces)
        for pieces in batched([*get_normal_pieces(model), "\U0010fffd"], 64)
    ]
    if Encoder(model_bytes, tables).encode(
        [text.encode() for text in test_texts]
    ).to_pylist() != model.encode(test_texts):
        raise ValueError(
            "only BPE models with byte fallback and without user-defined symbols can be encoded"
        )
    return tables


def encode_pieces(
    documents: DataFrame, model_file: str, *, with_decoded: bool = False
) -> DataFrame:
    """Add an ``ids`` column matching the sentencepiece library's output without BOS/EOS ids. Requires no shuffle.

    The library is only used to load the model and normalize text; the model file is read on the driver.
    ``with_decoded`` also adds ``decoded`` in the same pass, equivalent to :func:`decode_pieces`. Null or empty text
    produces no ids, and invalid UTF-8 bytes are encoded as replacement characters.
    """
    model_bytes = Path(model_file).read_bytes()
    encoder = WorkerLocal(
        documents.sparkSession,
        Encoder,
        model_bytes,
        _compile_and_validate_tables(model_bytes),
    )
    decoder = WorkerLocal(documents.sparkSession, Decoder, model_bytes)

    def encode_block(block: TextBlock) -> Columns:
        ids = encoder.get().encode(block.texts)
        return [ids, decoder.get().decode(ids)] if with_decoded else [ids]

    return with_text_block_columns(
        documents, "ids array<int>" + ", decoded string" * with_decoded, encode_block
    )


def decode_pieces(encoded_df: DataFrame, model_file: str) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from the ``ids`` column.

    A null list decodes to an empty string. Control, null and out-of-vocabulary ids are skipped, and each invalid
    UTF-8 byte becomes a replacement character.
    """
    decoder = WorkerLocal(
        encoded_df.sparkSession, Decoder, Path(model_file).read_bytes()
    )

    def decode_batch(id_lists: pa.Array) -> Iterator[Columns]:
        for row_slice in row_blocks(list_lengths(id_lists), BLOCK_BYTES):
            yield [decoder.get().decode(id_lists[row_slice])]

    return with_arrow_columns(encoded_df, "decoded string", decode_batch, F.col("ids"))
