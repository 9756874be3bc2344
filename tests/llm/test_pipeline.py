from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from clicktide.llm.tables import PIECE_MODEL, tokenizer_path
from clicktide.sources.tables import from_rows
from tests.llm.corpus import mutate_text, generate_text

SCHEMA = "doc_id bigint, text string, kept string, n_chars bigint"
SHARED = generate_text(1, 60)
LEAKED = generate_text(2, 14).rstrip(",.")
TEXTS = {
    1: generate_text(10, 200),
    2: generate_text(10, 200),
    3: mutate_text(generate_text(10, 200), 0, 2),
    4: f"{generate_text(11, 50)} ({SHARED})",
    5: f"{generate_text(12, 50)} [{SHARED}]",
    6: f"{generate_text(13, 50)} [{LEAKED}]",
    7: SHARED,
    8: "too short",
    9: None,
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, None if doc_id % 2 else "mine", text and len(text))
        for doc_id, text in TEXTS.items()
    ]
    from_rows(spark, rows, SCHEMA).write.parquet(str(data_dir / "documents.parquet"))
    from_rows(spark, [(1, LEAKED)], "item_id bigint, text string").write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


def test_pipeline_applies_all_stages_and_preserves_clean_text(spark, corpus_dir):
    tokenizer = SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))
    actual = {
        row.doc_id: tokenizer.decode(row.ids)
        for row in corpus_pipeline.run(spark, corpus_dir).collect()
    }
    assert actual == {
        1: TEXTS[1],
        4: TEXTS[4],
        5: f"{generate_text(12, 50)} []",
        6: f"{generate_text(13, 50)} []",
    }


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_preserve_schema_and_keep_metadata_consistent(spark, corpus_dir, name):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    result = dict(corpus_pipeline.STAGES)[name](spark, docs.union(docs), corpus_dir)
    assert result.dtypes == docs.dtypes
    for row in result.collect():
        assert (row.kept, row.n_chars) == (
            None if row.doc_id % 2 else "mine",
            row.text and len(row.text),
        )


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_preserve_duplicate_rows_null_ids_and_long_texts(
    spark, corpus_dir, name
):
    texts = [
        (1, generate_text(20, 80)),
        (1, generate_text(20, 80)),
        (None, generate_text(21, 80)),
        (2, generate_text(22, 200_000)),
    ]
    docs = from_rows(
        spark, [(doc_id, text, None, None) for doc_id, text in texts], SCHEMA
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, corpus_dir)
    tokenizer = SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))
    actual = (
        (row.doc_id, tokenizer.decode(row.ids) if "ids" in row else row.text)
        for row in result.collect()
    )
    assert Counter(actual) == Counter(texts)


def test_pipeline_returns_no_rows_when_all_documents_are_rejected(spark, tmp_path):
    from_rows(spark, [(None, None, None, None)], SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    from_rows(spark, [], "item_id bigint, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
