import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clicktide.llm.decontamination import find_contamination
from clicktide.llm.fm_index import PADDING, FMIndex
from clicktide.llm.spans import remove_spans
from clicktide.sources.tables import from_rows
from tests.llm import brute_force
from tests.llm.corpus import make_documents_df, collect_by_id, generate_text

BENCHMARK_ITEMS = [
    (10, generate_text(1, 60).upper()),
    (9, generate_text(1, 25)),
    (9, "same LINE"),
    (2, "one"),
    (3, None),
    (4, "?!"),
    (None, "two words"),
    (5, generate_text(99, 40)),
    (6, generate_text(30, 12)),
]


def make_benchmark_df(spark, items):
    return from_rows(spark, items, "item_id bigint, text string")


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 4), max_size=200),
    st.lists(st.lists(st.integers(1, 9), min_size=1, max_size=4), min_size=1),
)
def test_fm_index_finds_all_occurrences(text, phrases):
    padded = np.array([[PADDING] * (4 - len(phrase)) + phrase for phrase in phrases])
    matches = sorted(zip(*FMIndex(np.array(text, np.int32)).find(padded)))
    positions = range(len(text))
    assert matches == [
        (i, start)
        for i, phrase in enumerate(phrases)
        for start in positions
        if text[start : start + len(phrase)] == phrase
    ]


@pytest.mark.parametrize(
    "sizes",
    [{}, {"shard_bytes": 2_000, "broadcast_bytes": 400}],
    ids=["whole", "in blocks"],
)
def test_contamination_matches_brute_force(spark, documents, texts, sizes):
    actual = collect_by_id(
        find_contamination(
            documents, make_benchmark_df(spark, BENCHMARK_ITEMS * 2), **sizes
        ),
        "n_words",
        "n_hit",
        "item_ids",
    )
    assert actual == {
        doc_id: brute_force.leaks(text, BENCHMARK_ITEMS, 10)
        for doc_id, text in texts.items()
    }


def test_spans_are_merged_and_never_cross_documents(spark):
    documents = (
        make_documents_df(spark, {1: "Né: A, b c-d! kept a", 2: "b kept"})
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    contamination = find_contamination(
        documents, make_benchmark_df(spark, [(1, "a b"), (2, "c d")])
    )
    assert collect_by_id(
        remove_spans(contamination, "leaks"), "leaks", "remainder"
    ) == {
        1: ([(5, 13)], "Né: ! kept a".encode()),
        2: ([], b"b kept"),
    }


def test_empty_benchmark_produces_no_matches(spark, documents):
    assert set(
        collect_by_id(
            find_contamination(documents, make_benchmark_df(spark, [])), "n_hit"
        ).values()
    ) == {0}
