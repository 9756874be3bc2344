import random
import zlib
from collections import Counter, defaultdict

from clicktide.llm import jobs
from clicktide.llm.sharding import assign_shards, write_shards
from clicktide.sources.tables import from_rows
from tests.llm.corpus import make_documents_df


def assert_balanced_and_contiguous(rows, n_shards: int) -> None:
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(n_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


def test_duplicate_texts_are_colocated_up_to_shard_capacity(spark):
    texts = dict(
        enumerate(
            ["hot"] * 300
            + [f"copy {n % 60}" for n in range(200)]
            + [f"own {n}" for n in range(403)]
        )
    )
    rows = assign_shards(make_documents_df(spark, texts), 6).collect()
    assert_balanced_and_contiguous(rows, 6)
    shard_counts_by_text = defaultdict(Counter)
    for row in rows:
        shard_counts_by_text[texts[row.doc_id]][row.shard] += 1
    ((hot_shard, _),) = shard_counts_by_text.pop("hot").most_common(1)
    assert not any(
        texts[row.doc_id].startswith("own") for row in rows if row.shard == hot_shard
    )
    assert (
        sum(len(shard_counts) > 1 for shard_counts in shard_counts_by_text.values())
        <= 2
    )


def test_link_aware_sharding_reduces_edge_cut_when_all_shards_are_full(spark):
    rng = random.Random(0)
    edges = [
        (node, node // 10 * 10 + rng.randrange(10))
        for node in range(400)
        for _ in range(4)
    ]
    edges_df = from_rows(
        spark, [*edges, (1, None), (2, 9_999)], "doc_id bigint, linked_id bigint"
    )
    rows = assign_shards(
        make_documents_df(spark, {node: str(node) for node in range(400)}),
        4,
        edges_df,
        max_steps=6,
    ).collect()
    assert_balanced_and_contiguous(rows, 4)
    shard_by_id = {row.doc_id: row.shard for row in rows}
    random_edge_cut = 0.75 * sum(a != b for a, b in edges)
    assert (
        sum(shard_by_id[a] != shard_by_id[b] for a, b in edges) < 0.5 * random_edge_cut
    )


def test_write_shards_keeps_all_rows_including_duplicates_and_nulls(
    spark, texts, tmp_path
):
    rows = [*texts.items(), (7, "twice"), (7, "twice"), (None, "no id"), (None, None)]
    documents = make_documents_df(spark, rows).selectExpr(
        "*", "'x' AS shard", "1 AS node", "2 AS size"
    )
    write_shards(
        documents, assign_shards(documents, 3), str(tmp_path / "shards"), file_rows=10
    )
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert_balanced_and_contiguous(written_rows, 3)
    assert Counter((row.doc_id, row.text) for row in written_rows) == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_empty_table_yields_no_assignments(spark):
    assert assign_shards(make_documents_df(spark, {}), 3).collect() == []


def test_document_shards_job_reports_per_document_metadata(
    spark, shop_dir, table_texts
):
    rows = jobs.document_shards(spark, shop_dir).collect()
    assert_balanced_and_contiguous(rows, 24)
    assert {
        row.doc_id: (row.size, row.text_crc32, row.law, row.grown_shard) for row in rows
    } == {
        doc_id: (len(text.encode()) + 8, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in table_texts.items()
    }
