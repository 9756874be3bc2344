"""Shared contract tests for all operators that add columns to documents."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from clicktide.llm.decontamination import find_contamination
from clicktide.llm.licenses import scan_licenses
from clicktide.llm.near_duplicates import find_near_duplicates
from clicktide.llm.pieces import encode_pieces
from clicktide.llm.quality import judge_quality
from clicktide.llm.repeats import find_repeats
from clicktide.llm.tables import PIECE_MODEL, WORD_TOKENIZER, tokenizer_path
from clicktide.llm.token_counts import count_tokens
from clicktide.llm.toxicity import fit_toxicity, score_toxicity
from clicktide.sources.tables import from_rows
from tests.llm.corpus import generate_text

OPERATORS = {
    "score": lambda df: score_toxicity(
        df, fit_toxicity(df, df.selectExpr("doc_id", "doc_id % 2 AS toxic"))
    ),
    "repeats": find_repeats,
    "leaks": lambda df: find_contamination(
        df, df.withColumnRenamed("doc_id", "item_id")
    ),
    "n_tokens": lambda df: count_tokens(df, tokenizer_path(WORD_TOKENIZER)),
    "kept": judge_quality,
    "ids": lambda df: encode_pieces(df, tokenizer_path(PIECE_MODEL), with_decoded=True),
    "n_shingles": find_near_duplicates,
    "notices": scan_licenses,
}
MAP_ONLY = ["score", "leaks", "n_tokens", "kept", "ids", "notices"]
PASSTHROUGH_COLUMNS = [
    "digest",
    "variant",
    "label",
    "count",
    "weight",
    "_found_doc_id",
    "a.b `c`",
]


@pytest.mark.parametrize("added", OPERATORS)
def test_handles_nulls_duplicates_invalid_utf8_and_column_name_collisions(spark, added):
    # The last text is deliberately invalid UTF-8.
    text = generate_text(1, 40).encode()
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (2, b"other"),
        (None, text),
        (None, None),
        (3, None),
        (4, b"a\xff \xc3"),
    ]
    documents = from_rows(spark, rows, "doc_id int, text binary").withColumn(
        "text", F.col("text").cast("string")
    )
    documents = documents.select(
        "*",
        *(F.lit("mine").alias(name) for name in [added.upper(), *PASSTHROUGH_COLUMNS])
    )
    result = OPERATORS[added](documents).withColumn(
        "text", F.col("text").cast("binary")
    )
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    actual = result.collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert all(row[name] == "mine" for row in actual for name in PASSTHROUGH_COLUMNS)
    assert all(row[added] not in (None, "mine") for row in actual)
    assert len({str(row[added]) for row in actual if row.doc_id == 1}) == 1


@pytest.mark.parametrize("added", OPERATORS)
@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no text"])
def test_handles_empty_table_and_null_text(spark, added, rows):
    documents = from_rows(spark, rows, "doc_id bigint, text string")
    assert len(OPERATORS[added](documents).select(added).collect()) == len(rows)


@pytest.mark.parametrize("added", MAP_ONLY)
def test_plan_has_no_shuffle_and_one_python_udf_evaluation(documents, added, capsys):
    OPERATORS[added](documents.filter("length(text) < 1000")).filter(
        F.col(added).isNotNull()
    ).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == 1
