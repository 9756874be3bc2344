"""Jobs that run each operator over a full table and report counts and checksums instead of transformed text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.llm import quality
from clicktide.llm.decontamination import find_contamination
from clicktide.llm.licenses import LICENSE_NAMES, scan_licenses
from clicktide.llm.minhash import MinHash
from clicktide.llm.near_duplicates import find_near_duplicates
from clicktide.llm.pieces import encode_pieces
from clicktide.llm.repeats import find_repeats
from clicktide.llm.runtime import text_bytes
from clicktide.llm.sharding import assign_shards
from clicktide.llm.spans import remove_spans
from clicktide.llm.tables import (
    PIECE_MODEL,
    WORD_TOKENIZER,
    read_text_table,
    tokenizer_path,
)
from clicktide.llm.token_counts import count_tokens
from clicktide.llm.toxicity import fit_toxicity, score_toxicity


def _n_bytes() -> Column:
    return F.length(text_bytes()).cast("bigint").alias("n_bytes")


def _count(values: Column | str) -> Column:
    return F.size(values).cast("bigint")


def _list_sha256(name: str) -> Column:
    return F.sha2(F.array_join(F.col(name).cast("array<string>"), ","), 256)


def toxicity_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.3
) -> DataFrame:
    """Train a toxicity model with a quarter of the labels held out, then score every document."""
    documents = read_text_table(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_toxicity(
        documents, read_text_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= threshold).cast("int")
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, *, min_bytes: int = 100
) -> DataFrame:
    """Report how much of each document duplicates earlier text, with a checksum of the deduplicated bytes."""
    repeats = find_repeats(read_text_table(spark, data_dir), min_bytes)
    return remove_spans(repeats, "repeats", whole_characters=False).select(
        "doc_id",
        _n_bytes(),
        (_n_bytes() - F.length("remainder")).alias("n_removed"),
        _count("repeats").alias("n_spans"),
        F.sha2("remainder", 256).alias("kept_sha256"),
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, *, window_words: int = 10
) -> DataFrame:
    """Report how many words of each document overlap the benchmark, with a count and checksum of the matched items."""
    benchmark = read_text_table(spark, data_dir, "benchmark")
    return find_contamination(
        read_text_table(spark, data_dir), benchmark, window_words=window_words
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _count("item_ids").alias("n_items"),
        _list_sha256("item_ids").alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_shards(
    spark: SparkSession, data_dir: str, *, shards: int = 24
) -> DataFrame:
    """Assign documents to shards balanced by row count, co-locating identical texts.

    ``law`` is the balancing metric. Changing the shard count requires a full reassignment, so ``grown_shard`` is null.
    """
    return assign_shards(read_text_table(spark, data_dir), shards).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str = WORD_TOKENIZER,
    limit: int = 2048,
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context length ``limit``."""
    documents = read_text_table(spark, data_dir).withColumn("n_bytes", _n_bytes())
    counts = count_tokens(documents, tokenizer_path(tokenizer))
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    metrics = [
        quality.n_words,
        quality.word_chars,
        quality.n_symbols,
        quality.n_dup_lines,
        quality.n_repeat_words,
    ]
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = quality.TOO_SHORT.rejects(n_words) | quality.REPETITIVE.rejects(
        n_repeat_words, n_words
    )
    return quality.judge_quality(
        read_text_table(spark, data_dir), report=metrics
    ).select(
        "doc_id",
        *(metric.__name__ for metric in metrics),
        base_failed.alias("base_failed"),
        "kept",
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, *, model: str = PIECE_MODEL
) -> DataFrame:
    """Encode and decode every document, and report checksums of the token ids and the decoded text."""
    return encode_pieces(
        read_text_table(spark, data_dir), tokenizer_path(model), with_decoded=True
    ).select(
        "doc_id",
        _count("ids").alias("n_tokens"),
        _list_sha256("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 2
) -> DataFrame:
    """Label each document with the lowest id in its near-duplicate cluster, using word bigrams by default."""
    clusters = find_near_duplicates(
        read_text_table(spark, data_dir), MinHash(shingle_words)
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "kept")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it mentions. Base columns cover only exact ``LICENSE_NAMES`` matches."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")

    notices = F.col("notices")
    base_phrases = [notice.phrase for notice in LICENSE_NAMES]
    base_matches = F.filter(
        notices,
        lambda match: (match["edits"] == 0) & match["phrase"].isin(base_phrases),
    )
    return scan_licenses(read_text_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _count(base_matches).alias("n_base"),
        F.array_min(base_matches["word"]).alias("first_word"),
        F.array_max(base_matches["word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(notices).alias("labels"),
        F.coalesce(F.array_max(notices["score"]), F.lit(0.0)).alias("score"),
    )
