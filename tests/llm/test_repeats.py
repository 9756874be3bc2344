import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clicktide.llm import jobs
from clicktide.llm.arrays import concat_ranges
from clicktide.llm.prefix_free import sort_context_windows, parse
from clicktide.llm.repeats import find_repeats
from clicktide.llm.spans import remove_spans
from clicktide.llm.texts import TextBlock
from clicktide.storage import materialize
from tests.llm import brute_force
from tests.llm.corpus import make_documents_df, collect_by_id, generate_text

repetitive_bytes = st.lists(
    st.sampled_from([b"a", b"ab", b"\0", b"\n", b"abcdefghij", b"\xff" * 9])
).map(b"".join)


@settings(deadline=None, database=None)
@given(st.lists(repetitive_bytes, min_size=1, max_size=5), st.integers(8, 30))
def test_prefix_free_parsing_yields_sorted_corpus_windows(texts, window):
    block = TextBlock(texts)
    phrases = parse(block, window)
    assert list(concat_ranges(phrases.starts, phrases.windows)) == list(
        concat_ranges(block.offsets[:-1], np.maximum(block.lengths - window + 1, 0))
    )
    contexts = [
        block.data[start : start + count + window - 1]
        for start, count, _ in zip(*phrases)
    ]
    context_ids, offsets, differs_from_previous = sort_context_windows(
        TextBlock(contexts), phrases.leads, window
    )
    actual = [
        contexts[context_id][start : start + window]
        for context_id, start in zip(context_ids, offsets)
    ]
    assert actual == sorted(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    assert list(differs_from_previous) == [
        current != previous for current, previous in zip(actual, [None, *actual])
    ]


@pytest.mark.parametrize("max_shard_contexts", [20_000, 2])
def test_repeats_match_brute_force_with_and_without_shard_splitting(
    documents, texts, max_shard_contexts
):
    actual = collect_by_id(
        find_repeats(documents, max_shard_contexts=max_shard_contexts), "repeats"
    )
    assert actual == brute_force.repeats(texts, 100)


def test_highly_repetitive_text(spark):
    rng = random.Random(3)
    texts = {
        doc_id: "".join(rng.choices(["ab", "a", "bbbbbbb"], k=rng.randint(0, 150)))
        for doc_id in range(60)
    }
    actual = collect_by_id(
        find_repeats(make_documents_df(spark, texts), 33, max_shard_contexts=10),
        "repeats",
    )
    assert actual == brute_force.repeats(texts, 33)


def test_length_threshold_is_exact_and_null_or_duplicate_ids_are_handled(spark):
    shared = generate_text(7, 80).encode("ascii", "ignore").decode()
    rows = [
        (1, shared),
        (1, shared),
        (2, f"<{shared[:99]}>"),
        (3, f"[{shared[:100]}]"),
        (3, "other"),
        (None, shared),
    ]
    actual = find_repeats(make_documents_df(spark, rows)).collect()
    assert len(actual) == len(rows)
    assert [(row.text, row.repeats) for row in actual if row.repeats] == [
        (rows[3][1], [(1, 101)])
    ]


def test_remove_spans_optionally_respects_character_boundaries(spark):
    spans_df = make_documents_df(spark, {1: "aé漢b"}).selectExpr(
        "*", "array(named_struct('start', 2, 'end', 4)) AS spans"
    )
    assert collect_by_id(remove_spans(spans_df, "spans"), "remainder") == {1: b"ab"}
    assert collect_by_id(
        remove_spans(spans_df, "spans", whole_characters=False), "remainder"
    ) == {1: b"a\xc3\xbc\xa2b"}


def test_remove_spans_handles_many_spans_in_one_long_text(spark):
    n_spans = 200_000
    spans_expr = f"transform(sequence(0, {n_spans - 1}), n -> named_struct('start', 20 * n + 5, 'end', 20 * n + 20)) AS spans"
    spans_df = materialize(
        make_documents_df(spark, {1: "kept and this is cut" * n_spans}).selectExpr(
            "*", spans_expr
        ),
        "marked",
    )
    assert collect_by_id(remove_spans(spans_df, "spans"), "remainder") == {
        1: b"kept " * n_spans
    }


def test_repeated_passages_job_reports_removal_stats_and_remainder_hash(
    spark, shop_dir, table_texts
):
    expected = {}
    for doc_id, spans in brute_force.repeats(table_texts, 100).items():
        remainder = bytearray(text_bytes := table_texts[doc_id].encode())
        for start, end in reversed(spans):
            del remainder[start:end]
        expected[doc_id] = (
            len(text_bytes),
            len(text_bytes) - len(remainder),
            len(spans),
            brute_force.digest(remainder),
        )
    assert (
        collect_by_id(
            jobs.repeated_passages(spark, shop_dir),
            "n_bytes",
            "n_removed",
            "n_spans",
            "kept_sha256",
        )
        == expected
    )
