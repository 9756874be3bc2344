"""Convert raw documents to token ids: filter, drop near-duplicates, remove repeated and benchmark passages, and encode.

Each stage takes ``(spark, docs, sf_dir)``. All but the last return the columns of ``docs``.

Every stage processes full texts of any length and returns no rows for an empty table. Rows with the same id and text
count as one document: they are kept, dropped or edited together. When identical texts have different ids, the lowest
id takes precedence. Until the last stage, columns other than ``text`` and ``n_chars`` pass through unchanged, nulls
included, even if an operator outputs a column of the same name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.llm.decontamination import find_contamination
from clicktide.llm.near_duplicates import find_near_duplicates
from clicktide.llm.pieces import encode_pieces
from clicktide.llm.quality import judge_quality
from clicktide.llm.repeats import find_repeats
from clicktide.llm.runtime import columns_except, materialize_step
from clicktide.llm.spans import remove_spans
from clicktide.llm.tables import PIECE_MODEL, read_text_table, tokenizer_path
from clicktide.storage import scratch_folder


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Pack all columns except ``text`` into a struct so that operator outputs cannot overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct(*columns_except(docs, ["text"])).alias("other")
    )


def _unpack_columns(packed: DataFrame, docs: DataFrame, **overrides) -> DataFrame:
    columns = {"text": F.col("text"), **overrides}
    return packed.select(
        *(columns.get(name, F.col("other")[name]).alias(name) for name in docs.columns)
    )


def _remove_document_spans(
    annotated: DataFrame, spans_col: str, docs: DataFrame
) -> DataFrame:
    """Remove the spans, update ``n_chars``, and drop edited documents that have no words left."""
    has_no_spans = F.size(spans_col) == 0
    remainder = F.col("remainder").cast("string")
    cleaned = remove_spans(annotated, spans_col).filter(
        has_no_spans | remainder.rlike(r"[\p{L}\p{N}]")
    )
    return _unpack_columns(
        cleaned,
        docs,
        text=F.when(has_no_spans, F.col("text")).otherwise(remainder),
        n_chars=F.when(has_no_spans, F.col("other.n_chars")).otherwise(
            F.length(remainder)
        ),
    )


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows that pass every quality rule. Null and empty texts are dropped."""
    return _unpack_columns(judge_quality(_pack_columns(docs)).filter("kept"), docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, and every row with no words or a null id."""
    return _unpack_columns(
        find_near_duplicates(_pack_columns(docs)).filter("kept"), docs
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each 100-byte substring. Rows without repeats are unchanged."""
    return _remove_document_spans(find_repeats(_pack_columns(docs)), "repeats", docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every passage that matches the benchmark. Uncontaminated rows are unchanged."""
    return _remove_document_spans(
        find_contamination(
            _pack_columns(docs), read_text_table(spark, sf_dir, "benchmark")
        ),
        "leaks",
        docs,
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return ``doc_id``, ``ids`` and ``n_tokens``. A null or empty text has no token ids."""
    encoded = encode_pieces(docs, tokenizer_path(PIECE_MODEL))
    return encoded.select(
        "doc_id", "ids", F.size("ids").cast("bigint").alias("n_tokens")
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("sentencepiece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each reads the previous stage's Parquet output from the shared folder."""
    docs = read_text_table(spark, sf_dir)
    with scratch_folder(spark, "corpus-pipeline") as scratch_dir:
        for stage_number, (name, stage) in enumerate(STAGES, 1):
            docs = materialize_step(
                stage(spark, docs, sf_dir),
                name,
                scratch_dir if stage_number < len(STAGES) else None,
            )
    return docs
