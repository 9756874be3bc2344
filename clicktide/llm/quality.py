"""Quality rules, run as a cascade in which a rejected document skips all later rules."""

from __future__ import annotations

import operator
import time
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.llm.arrays import (
    duplicate_run_mask,
    merge_spans,
    mix64,
    segment_ids,
    concat_ranges,
    run_start_mask,
    window_hashes,
)
from clicktide.llm.runtime import Columns, sample_texts, with_text_block_columns
from clicktide.llm.texts import NOT_WHITE_SPACE, WHITE_SPACE, TextBlock, text_blocks

REPEAT_WINDOW_WORDS = 8
SYMBOLS = b"#*$%&|<>"

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_DIGITS_AND_MARKS = bytes(
    value
    for value in range(128)
    if not bytes([value]).isalpha() and value not in WHITE_SPACE
)

Measure = Callable[[list[bytes]], Sequence[int]]


def n_words(texts: list[bytes]) -> list[int]:
    """Runs of characters other than ASCII white space."""
    return [(b" " + text).translate(NOT_WHITE_SPACE).count(b"\0\1") for text in texts]


def word_chars(texts: list[bytes]) -> list[int]:
    """Code points inside words."""
    return [
        len(text.translate(None, WHITE_SPACE + _CONTINUATION_BYTES)) for text in texts
    ]


def n_symbols(texts: list[bytes]) -> list[int]:
    return [len(text) - len(text.translate(None, SYMBOLS)) for text in texts]


def n_letter_words(texts: list[bytes]) -> list[int]:
    """Words with a letter. Any character beyond ASCII counts as one."""
    return n_words([text.translate(None, _DIGITS_AND_MARKS) for text in texts])


def n_echo_words(texts: list[bytes]) -> list[int]:
    """Words that equal the word before."""
    return [
        sum(map(operator.eq, words, words[1:])) for words in map(bytes.split, texts)
    ]


def _worded_lines(text: bytes) -> list[bytes]:
    return list(filter(bytes.strip, text.split(b"\n")))


def n_lines(texts: list[bytes]) -> list[int]:
    """Lines with a word."""
    return [len(_worded_lines(text)) for text in texts]


def n_dup_lines(texts: list[bytes]) -> list[int]:
    """Lines with a word that equal an earlier line."""
    return [len(lines) - len(set(lines)) for lines in map(_worded_lines, texts)]


def n_repeat_words(texts: list[bytes]) -> np.ndarray:
    """Words inside a window of eight that the text holds twice or more. Windows are compared by 64-bit hashes."""
    words = TextBlock(texts).words(NOT_WHITE_SPACE, lower=False)
    window_counts = np.maximum(words.counts - REPEAT_WINDOW_WORDS + 1, 0)
    firsts = concat_ranges(words.offsets[:-1], window_counts)
    text = segment_ids(window_counts)
    keys = window_hashes(words.hashes(), REPEAT_WINDOW_WORDS)[firsts] ^ mix64(
        text.astype(np.uint64)
    )
    order = np.argsort(keys)
    repeated = order[duplicate_run_mask(run_start_mask(keys[order]))]
    # Adding the text's number leaves a gap between texts, across which no spans merge.
    starts = firsts[repeated] + text[repeated]
    starts, ends = merge_spans(starts, starts + REPEAT_WINDOW_WORDS)
    holder = (
        np.searchsorted(words.offsets + np.arange(len(texts) + 1), starts, "right") - 1
    )
    return np.bincount(holder, ends - starts, len(texts)).astype(np.int64)


class Rule(NamedTuple):
    """``rejects`` gets one array for each of the measures, and marks the documents that fail."""

    name: str
    measures: tuple[Measure, ...]
    rejects: Callable[..., np.ndarray]


TOO_SHORT = Rule("too_short", (n_words,), lambda words: words < 20)
REPETITIVE = Rule(
    "repetitive",
    (n_repeat_words, n_words),
    lambda repeated, words: 100 * repeated > 30 * words,
)
DEFAULT_RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule(
        "symbol_heavy",
        (n_symbols, word_chars),
        lambda symbols, chars: 100 * symbols > 5 * chars,
    ),
    Rule(
        "repeated_lines",
        (n_dup_lines, n_lines),
        lambda repeated, lines: 100 * repeated > 50 * lines,
    ),
    Rule(
        "stuttering",
        (n_echo_words, n_words),
        lambda echoes, words: 100 * echoes > 30 * words,
    ),
    Rule(
        "few_letters",
        (n_letter_words, n_words),
        lambda lettered, words: 100 * lettered < 60 * words,
    ),
    Rule(
        "odd_word_length",
        (word_chars, n_words),
        lambda chars, words: (chars < 2 * words) | (chars > 20 * words),
    ),
)


class _MeasureCache:
    """The measures of a block, each taken at most once per text and only when asked for."""

    def __init__(self, block: TextBlock):
        self._texts = block.texts
        self._values: dict[Measure, np.ndarray] = {}

    def of(self, measure: Measure, rows: np.ndarray) -> np.ndarray:
        values = self._values.setdefault(measure, np.full(len(self._texts), -1))
        missing = rows[values[rows] < 0]
        if len(missing):
            values[missing] = measure([self._texts[row] for row in missing])
        return values[rows]

    def failing(self, rule: Rule, rows: np.ndarray) -> np.ndarray:
        return rule.rejects(*(self.of(measure, rows) for measure in rule.measures))


def order_rules(
    rules: Sequence[Rule],
    seconds: Mapping[Measure, float],
    outcomes: Mapping[int, float],
) -> list[Rule]:
    """Keep choosing the rule that rejects the most remaining documents per second of further measuring.

    ``outcomes`` counts documents by the set of rules they fail, with bit ``i`` for rule ``i``. So a rule gets no
    credit for what an earlier one rejects, and is not charged for a measure that an earlier one took.
    """
    waiting, unpaid, order = dict(enumerate(rules)), dict(seconds), []

    def merit(number: int) -> tuple[float, float]:
        cost = (
            sum(unpaid.get(measure, 0.0) for measure in waiting[number].measures) + 1e-9
        )
        return (
            sum(count for failed, count in outcomes.items() if failed >> number & 1)
            / cost,
            -cost,
        )

    while waiting:
        best = max(waiting, key=merit)
        order.append(waiting.pop(best))
        outcomes = {
            failed: count
            for failed, count in outcomes.items()
            if not failed >> best & 1
        }
        unpaid = {
            measure: cost
            for measure, cost in unpaid.items()
            if measure not in order[-1].measures
        }
    return order


def plan_cascade(
    documents: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_size: int = 2_000,
) -> list[Rule]:
    """Time every measure and try every rule on about ``sample_size`` documents, and order the rules by that."""
    if len(rules) > 63:
        raise ValueError("a cascade takes at most 63 rules")
    measures = list(
        dict.fromkeys(measure for rule in rules for measure in rule.measures)
    )
    schema = pa.schema(
        {"kind": pa.string(), "number": pa.int64(), "amount": pa.float64()}
    )

    def trial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block in text_blocks(batch["text"]):
                measured = _MeasureCache(block)
                rows = np.arange(len(block))
                found = []
                for number, measure in enumerate(measures):
                    began = time.process_time()
                    measured.of(measure, rows)
                    found.append(("cost", number, time.process_time() - began))
                failed = np.zeros(len(block), np.int64)
                for number, rule in enumerate(rules):
                    failed[measured.failing(rule, rows)] |= 1 << number
                found += [
                    ("outcome", bits, float(n))
                    for bits, n in zip(*np.unique(failed, return_counts=True))
                ]
                yield pa.record_batch(list(map(list, zip(*found))), schema=schema)

    trials = sample_texts(documents, sample_size).mapInArrow(
        trial, "kind string, number bigint, amount double"
    )
    totals = trials.groupBy("kind", "number").agg(F.sum("amount")).collect()
    seconds = {
        measures[number]: amount for kind, number, amount in totals if kind == "cost"
    }
    return order_rules(
        rules,
        seconds,
        {number: amount for kind, number, amount in totals if kind == "outcome"},
    )


def run_cascade(
    documents: DataFrame, rules: Sequence[Rule], report: Sequence[Measure] = ()
) -> DataFrame:
    """Apply the rules in the given order. See :func:`judge_quality` for the result."""

    def judge(block: TextBlock) -> Columns:
        measured = _MeasureCache(block)
        verdicts = np.full(len(block), None)
        everyone = remaining = np.arange(len(block))
        for rule in rules:
            failing = measured.failing(rule, remaining)
            verdicts[remaining[failing]] = rule.name
            remaining = remaining[~failing]
        return [
            *(measured.of(measure, everyone) for measure in report),
            np.isin(everyone, remaining),
            verdicts,
        ]

    fields = [
        *(f"{measure.__name__} bigint" for measure in report),
        "kept boolean",
        "rejected_by string",
    ]
    return with_text_block_columns(documents, ", ".join(fields), judge)


def judge_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    *,
    report: Sequence[Measure] = (),
    sample_size: int = 2_000,
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` and a column for each measure in ``report``. Nothing is shuffled.

    Every document is judged, each on its own. The sample only orders the rules, so it can change which failed rule
    ``rejected_by`` names, but never ``kept``. Reported measures are taken of all documents, rejected or not.
    All measures of a null or empty text are 0, and the default rules reject it.
    """
    return run_cascade(documents, plan_cascade(documents, rules, sample_size), report)
