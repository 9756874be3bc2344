"""Lookup tables for the backtracking encoder, compiled from a SentencePiece BPE vocabulary."""

from __future__ import annotations

from functools import cache
from itertools import pairwise

import numpy as np
from sentencepiece import SentencePieceProcessor

from clicktide.llm.arrays import SlotTable, mix64, segment_ids, concat_ranges

NO_TOKEN = -1

_INFINITE_RANK = np.iinfo(np.int32).max
_NUM_CODE_POINTS = 0x110000
_SCAN_CHUNK_LENGTH = 48

Tables = dict[str, np.ndarray]


def get_normal_pieces(model: SentencePieceProcessor) -> dict[str, int]:
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    return {
        model.id_to_piece(token): token
        for token in range(len(model))
        if not any(check(token) for check in special_checks)
    }


def compile_tables(model: SentencePieceProcessor) -> Tables:
    """Build the encoder tables by replaying each piece's BPE merges and storing reachable pieces in a reversed trie."""
    ids = get_normal_pieces(model)
    alphabet = sorted(
        {character for piece in ids if len(piece) > 1 for character in piece}
    )
    if not ids.keys() >= set(alphabet):
        raise ValueError("the model has pieces whose characters are no pieces")
    symbols = {character: symbol for symbol, character in enumerate(alphabet, 1)}
    ranks = np.unique(
        [-model.get_score(token) for token in range(len(model))], return_inverse=True
    )[1].tolist()

    # For each piece and merge step: the rank of the next merge, and the first and last token before that merge.
    history = np.full((len(model), max(map(len, ids)), 3), _INFINITE_RANK, np.int32)
    lengths = np.zeros(len(model), np.int64)
    merges = {}
    suffixes = {"": NO_TOKEN}
    joinable = np.zeros((len(symbols) + 1,) * 2, bool)
    for piece, token in ids.items():
        if piece[0] not in symbols:
            continue
        parts, steps = list(piece), []
        while candidates := [
            (ranks[ids[a + b]], pos)
            for pos, (a, b) in enumerate(pairwise(parts))
            if a + b in ids
        ]:
            rank, pos = min(candidates)
            steps.append((rank, ids[parts[0]], ids[parts[-1]]))
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        if len(parts) > 1:
            continue
        history[token, : len(piece)] = [*steps, (_INFINITE_RANK, token, token)]
        lengths[token], suffixes[piece] = len(piece), token
        for split in range(1, len(piece)):
            suffixes.setdefault(piece[split:], NO_TOKEN)
            joinable[symbols[piece[split - 1]], symbols[piece[split]]] = True
            if piece[:split] in ids and piece[split:] in ids:
                merges[ids[piece[:split]] << 32 | ids[piece[split:]]] = ranks[token]

    states = {suffix: state for state, suffix in enumerate(sorted(suffixes, key=len))}
    char_to_symbol = np.zeros(_NUM_CODE_POINTS, np.uint16)
    char_to_token = np.full(_NUM_CODE_POINTS, NO_TOKEN, np.int32)
    for character in (piece for piece in ids if len(piece) == 1):
        char_to_symbol[ord(character)], char_to_token[ord(character)] = (
            symbols.get(character, 0),
            ids[character],
        )
    return {
        "history": history,
        "merges": np.array(
            [*sorted(merges.items()), (np.iinfo(np.int64).max, _INFINITE_RANK)]
        ).T.copy(),
        "trie": np.array(
            [
                (
                    len(suffix),
                    states[suffix[1:]],
                    symbols.get(suffix[:1], 0),
                    suffixes[suffix],
                )
                for suffix in states
            ]
        ).T,
        "lengths": lengths,
        "joinable": joinable,
        "symbol_of": char_to_symbol,
        "token_of": char_to_token,
    }


class LongestMatchAutomaton:
    """An Aho-Corasick automaton that scans right to left to find the longest piece starting at each position."""

    def __init__(self, tables: Tables):
        depths, parents, symbols, tokens = tables["trie"]
        self._reach = int(depths[-1])
        self._moves = np.zeros(
            (len(depths), len(tables["joinable"])), np.min_scalar_type(len(depths))
        )
        self._longest = tokens.copy()
        failure = np.zeros(len(depths), np.int64)
        for depth in range(1, self._reach + 1):
            level = np.flatnonzero(depths == depth)
            failure[level] = self._moves[parents[level], symbols[level]]
            self._moves[parents[level], symbols[level]] = level
            self._moves[level] = self._moves[failure[level]]
            self._longest[level] = np.where(
                tokens[level] == NO_TOKEN, self._longest[failure[level]], tokens[level]
            )
        self.next_shorter = np.full(len(tables["lengths"]), NO_TOKEN)
        self.next_shorter[tokens[tokens != NO_TOKEN]] = self._longest[
            failure[tokens != NO_TOKEN]
        ]

    def scan(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the longest piece at each segment position. Long segments are scanned in overlapping chunks."""
        chunk_counts = -((starts - ends) // _SCAN_CHUNK_LENGTH)
        segment_idx = segment_ids(chunk_counts)
        chunk_starts = (
            starts[segment_idx] + concat_ranges(0, chunk_counts) * _SCAN_CHUNK_LENGTH
        )
        positions = (
            np.minimum(
                chunk_starts + _SCAN_CHUNK_LENGTH + self._reach, ends[segment_idx]
            )
            - 1
        )
        longest_matches = np.full(len(symbols) + 1, NO_TOKEN)
        states = np.zeros(len(positions), np.int64)
        while len(positions):
            states = self._moves[states, symbols[positions]]
            in_chunk = positions < chunk_starts + _SCAN_CHUNK_LENGTH
            longest_matches[positions[in_chunk]] = self._longest[states[in_chunk]]
            is_active = positions > chunk_starts
            positions = positions[is_active] - 1
            chunk_starts = chunk_starts[is_active]
            states = states[is_active]
        return longest_matches


class PairCompatibilityChecker:
    """Checks whether BPE-encoding the concatenation of two adjacent pieces produces the same two pieces."""

    def __init__(self, tables: Tables, cache_slots: int = 1 << 21):
        self._history = tables["history"]
        self._pairs, self._ranks = tables["merges"]
        self._cache = SlotTable.with_room(cache_slots)
        self._rank_of = dict(zip(self._pairs.tolist(), self._ranks.tolist()))
        self._steps_of = cache(
            lambda token: self._history[token, : tables["lengths"][token]].tolist()
        )

    def holds_for(self, left: int, right: int) -> bool:
        """Return whether a single pair is compatible, avoiding the overhead of vectorized operations."""
        left_steps = iter(self._steps_of(left))
        right_steps = iter(self._steps_of(right))
        (left_rank, _, left_edge), (right_rank, right_edge, _) = next(left_steps), next(
            right_steps
        )
        while True:
            boundary_rank = self._rank_of.get(
                left_edge << 32 | right_edge, _INFINITE_RANK
            )
            if left_rank > boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == _INFINITE_RANK:
                return True
            if left_rank <= right_rank:
                left_rank, _, left_edge = next(left_steps)
            else:
                right_rank, right_edge, _ = next(right_steps)

    def holds(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = mix64((left << 32 | right).view(np.uint64))
        results = self._cache.get(keys)
        cache_misses = np.flatnonzero(results == SlotTable.MISSING)
        if len(cache_misses):
            results[cache_misses] = self._merge_again(
                left[cache_misses], right[cache_misses]
            )
            self._cache.put(keys[cache_misses], results[cache_misses])
        return results.astype(bool)

    def _merge_again(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges by rank, leftmost first on ties. Return True where none crosses the boundary."""
        is_compatible = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        left_step = right_step = np.zeros(len(left), np.int64)
        while len(pair_idx):
            left_rank, _, left_edge = self._history[left[pair_idx], left_step].T
            right_rank, right_edge, _ = self._history[right[pair_idx], right_step].T
            boundary_key = left_edge.astype(np.int64) << 32 | right_edge
            merge_idx = np.searchsorted(self._pairs, boundary_key)
            boundary_rank = np.where(
                self._pairs[merge_idx] == boundary_key,
                self._ranks[merge_idx],
                _INFINITE_RANK,
            )
            crosses_boundary = (boundary_rank < left_rank) & (
                boundary_rank <= right_rank
            )
            is_compatible[pair_idx[crosses_boundary]] = False
            left_first = left_rank <= right_rank
            is_active = ~crosses_boundary & (
                np.minimum(left_rank, right_rank) < _INFINITE_RANK
            )
            left_step = left_step + left_first
            right_step = right_step + ~left_first
            pair_idx = pair_idx[is_active]
            left_step = left_step[is_active]
            right_step = right_step[is_active]
        return is_compatible
