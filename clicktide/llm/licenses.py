"""Fuzzy matching of short license notices.

A notice that allows k edits is split into k + 1 seeds, so any match must contain at least one exact seed. A single
Aho-Corasick pass finds all seeds, and the expensive fuzzy match runs only around those hits.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame

from clicktide.llm.arrays import lengths_to_offsets
from clicktide.llm.runtime import Columns, WorkerLocal, with_text_block_columns
from clicktide.llm.texts import ALPHANUMERIC, TextBlock, Words

MATCHES_TYPE = "array<struct<label:string,phrase:string,word:bigint,start:int,end:int,edits:int,score:double>>"

_MIN_SEED_LENGTH = 3


class Notice(NamedTuple):
    label: str
    phrase: str
    max_edits: int


# Names and boilerplate phrases of common licenses.
LICENSE_NAMES = (
    Notice("mit", "mit license", 1),
    Notice("apache", "apache license", 1),
    Notice("gpl", "general public license", 2),
)
DEFAULT_NOTICES = (
    *LICENSE_NAMES,
    Notice("mit", "permission is hereby granted, free of charge", 4),
    Notice("agpl", "affero general public license", 2),
    Notice("lgpl", "lesser general public license", 2),
    Notice("mpl", "mozilla public license", 2),
    Notice("epl", "eclipse public license", 2),
    Notice("bsd", "bsd license", 0),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice(
        "unlicense", "free and unencumbered software released into the public domain", 5
    ),
    Notice("cc", "creative commons", 1),
    Notice("cc-by", "cc by 4.0", 0),
    Notice("cc-by-nc", "cc by-nc", 0),
    Notice("cc-by-nd", "cc by-nd", 0),
    Notice("cc-by-sa", "cc by-sa", 0),
    Notice("all-rights-reserved", "all rights reserved", 2),
)


def _join_words(words: Words) -> str:
    """Concatenate the words with a space after each, decoded as Latin-1 so that each byte is one character."""
    data = np.frombuffer(words.data, np.uint8).copy()
    keep_mask = np.frombuffer(words.data.translate(ALPHANUMERIC), bool).copy()
    data[words.ends], keep_mask[words.ends] = ord(" "), True
    return data[keep_mask].tobytes().decode("latin-1")


def _normalize_phrase(phrase: str) -> str:
    return _join_words(TextBlock([phrase.encode()]).words(ALPHANUMERIC))[:-1]


class _LicenseScanner:
    def __init__(self, notices: Sequence[tuple[str, str, int]]):
        self._notices = [Notice(*notice) for notice in notices]
        self._phrases = [_normalize_phrase(notice.phrase) for notice in self._notices]
        self._patterns = []
        refs_by_seed = defaultdict(list)
        for notice_idx, (notice, phrase) in enumerate(
            zip(self._notices, self._phrases)
        ):
            n_seeds = notice.max_edits + 1
            self._patterns.append(
                [
                    regex.compile(f"(?:{regex.escape(phrase)}){{e<={k}}}")
                    for k in range(n_seeds)
                ]
            )
            for start, end in pairwise(
                len(phrase) * i // n_seeds for i in range(n_seeds + 1)
            ):
                refs_by_seed[phrase[start:end]].append((notice_idx, end - 1))
        self._seeds = ahocorasick.Automaton()
        for seed, refs in refs_by_seed.items():
            self._seeds.add_word(seed, refs)
        self._seeds.make_automaton()

    def _verified(
        self, text: str, bounds: np.ndarray, notice_idx: int, start: int
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(edits, start_word, end_word, notice_idx)`` for each whole-word match of a notice near ``start``."""
        max_edits = self._notices[notice_idx].max_edits
        phrase_length = len(self._phrases[notice_idx])
        end = start + phrase_length + 1
        start_low, start_high = bounds.searchsorted(
            [start - max_edits, start + max_edits + 1]
        )
        end_low, end_high = bounds.searchsorted([end - max_edits, end + max_edits + 1])
        for start_word in range(start_low, start_high):
            for end_word in range(max(end_low, start_word + 1), end_high):
                passage = text[bounds[start_word] : bounds[end_word] - 1]
                for edits in range(abs(len(passage) - phrase_length), max_edits + 1):
                    if self._patterns[notice_idx][edits].fullmatch(passage):
                        yield edits, start_word, end_word, notice_idx
                        break

    def scan(self, block: TextBlock) -> Columns:
        words = block.words(ALPHANUMERIC)
        text = _join_words(words)
        bounds = lengths_to_offsets(words.ends - words.starts + 1)
        candidates = {
            (notice_idx, pos - offset)
            for pos, refs in self._seeds.iter(text)
            for notice_idx, offset in refs
        }
        verified_matches = {
            match
            for candidate in candidates
            for match in self._verified(text, bounds, *candidate)
        }
        matches = [[] for _ in block.texts]
        covered_words = set()
        for edits, start_word, end_word, notice_idx in sorted(verified_matches):
            row = block.text_at(words.starts[start_word])
            match_words = {
                (notice_idx, word_idx) for word_idx in range(start_word, end_word)
            }
            if end_word <= words.offsets[row + 1] and (
                not edits or covered_words.isdisjoint(match_words)
            ):
                covered_words |= match_words
                label, phrase, _ = self._notices[notice_idx]
                span = (
                    words.starts[start_word] - block.offsets[row],
                    words.ends[end_word - 1] - block.offsets[row],
                )
                score = 1 - edits / len(self._phrases[notice_idx])
                matches[row].append(
                    (
                        label,
                        phrase,
                        start_word - words.offsets[row],
                        *span,
                        edits,
                        score,
                    )
                )
        return words.counts, [
            sorted(row_matches, key=lambda match: match[2]) for row_matches in matches
        ]


def scan_licenses(
    documents: DataFrame, notices: Sequence[Notice] = DEFAULT_NOTICES
) -> DataFrame:
    """Add the columns ``n_words`` and ``notices`` (license matches in text order) without a shuffle.

    Texts and phrases are normalized to alphanumeric words, so ASCII case, punctuation and line breaks do not count
    as edits. A match is a sequence of whole words within a byte-level Levenshtein distance of ``max_edits`` from the
    phrase. It contains the index of its first ``word``, its byte span in the original text, its ``edits`` and a
    ``score``, the unedited fraction of the phrase. All exact matches are returned; a fuzzy match is dropped if it
    overlaps a better or earlier match of the same notice. A null or empty text has no words and no matches.
    """
    if not notices:
        raise ValueError("name at least one notice")
    for notice in notices:
        if (
            not 0
            <= notice.max_edits
            < len(_normalize_phrase(notice.phrase)) // _MIN_SEED_LENGTH
        ):
            raise ValueError(
                f"{notice.phrase!r} is too short to allow {notice.max_edits} edits"
            )
    scanner = WorkerLocal(
        documents.sparkSession,
        _LicenseScanner,
        list(dict.fromkeys(map(tuple, notices))),
    )
    return with_text_block_columns(
        documents,
        f"n_words bigint, notices {MATCHES_TYPE}",
        lambda block: scanner.get().scan(block),
    )
