"""Read text tables and resolve tokenizer file paths."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from clicktide.sources.tables import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_text_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_path(path: str) -> str:
    """Resolve a relative path against ``TOKENIZER_DIR``. Absolute paths are returned unchanged."""
    return (
        path
        if Path(path).is_absolute()
        else str(Path(os.environ["TOKENIZER_DIR"], path))
    )
