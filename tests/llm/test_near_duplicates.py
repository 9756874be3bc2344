import random

import numpy as np

from clicktide.llm import jobs
from clicktide.llm.components import connected_components
from clicktide.llm.minhash import MinHash
from clicktide.llm.near_duplicates import find_near_duplicates
from clicktide.llm.texts import TextBlock
from clicktide.sources.tables import from_rows
from clicktide.storage import scratch_folder
from tests.llm import brute_force
from tests.llm.corpus import (
    mutate_text,
    make_documents_df,
    collect_by_id,
    generate_text,
)


def test_near_duplicate_groups_match_brute_force(documents, texts):
    actual = collect_by_id(
        find_near_duplicates(documents), "n_shingles", "component_id", "kept"
    )
    expected = brute_force.near_duplicates(texts, 5)
    assert actual == {
        doc_id: (size, group, group == doc_id)
        for doc_id, (size, group) in expected.items()
    }


def test_tiling_large_buckets_preserves_all_edges(spark):
    base_text = generate_text(1, 150)
    variants = [mutate_text(base_text, seed, 8) for seed in range(60)]
    texts = dict(
        enumerate(
            [
                *variants,
                *(mutate_text(text, 100 + n, 8) for n, text in enumerate(variants)),
            ]
        )
    )
    expected = brute_force.near_duplicates(texts, 2)
    assert 10 < len({group for _, group in expected.values()}) < 100
    groups_df = find_near_duplicates(
        make_documents_df(spark, texts), MinHash(2), block_bytes=8_192
    )
    assert collect_by_id(groups_df, "n_shingles", "component_id") == expected


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_handled(spark):
    rows = [(1, "a b c d e"), (2, "A b c d"), (3, "a b c")]
    rows += [(4, "x"), (4, "x"), (5, "x"), (5, "y"), (6, "y"), (None, "x")]
    actual = find_near_duplicates(make_documents_df(spark, rows), MinHash(1)).collect()
    assert len(actual) == len(rows)
    expected_components = {1: 1, 2: 1, 3: 3, 4: 4, 5: 4, 6: 4, None: None}
    assert {
        (row.doc_id, row.component_id) for row in actual
    } == expected_components.items()
    assert {row.doc_id for row in actual if row.kept} == {1, 3, 4, None}


def test_minhash_signatures_estimate_jaccard_similarity():
    minhash = MinHash(1)
    texts = [
        " ".join(f"{pair}-{n}" for n in range(start, start + 90))
        for pair in range(100)
        for start in (0, 10)
    ]
    signatures = minhash.signatures(
        minhash.shingle_sets(TextBlock([text.encode() for text in texts]))
    )
    estimates = (signatures[0::2] == signatures[1::2]).mean(axis=1)
    assert abs(estimates.mean() - 0.8) < 0.01
    assert estimates.std() < 1.3 * np.sqrt(0.8 * 0.2 / minhash.hash_count)


def test_connected_components_on_long_chain_and_large_star(spark):
    nodes = random.Random(1).sample(range(-200, 200), 300)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *((nodes[100], node) for node in nodes[100:250]),
        (nodes[299], None),
    ]
    with scratch_folder(spark, "test") as scratch:
        actual = dict(
            connected_components(
                from_rows(spark, edges * 2, "a bigint, b bigint"), scratch
            ).collect()
        )
    expected = brute_force.find_connected_components(nodes, edges[:-1])
    assert actual == {
        node: component_id
        for node, component_id in expected.items()
        if node != component_id
    }


def test_near_duplicate_groups_job_uses_two_word_shingles(spark, shop_dir, table_texts):
    actual = collect_by_id(
        jobs.near_duplicate_groups(spark, shop_dir), "n_shingles", "component_id"
    )
    assert actual == brute_force.near_duplicates(table_texts, 2)
