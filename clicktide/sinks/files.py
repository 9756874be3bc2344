"""Sinks for plain text files and CSV tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.storage import Folder, materialize, new_path, scratch_folder

BYTE_ORDER_MARK = "\ufeff"

# `monotonically_increasing_id` stores the row index within a partition in its low 33 bits.
_ROW_IN_PARTITION_MASK = (1 << 33) - 1

# These options preserve quotes, backslashes and surrounding whitespace in a CSV round trip.
_LOSSLESS_CSV = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_lines(lines: DataFrame, path: str | None = None) -> str:
    """Write the ``line`` column unchanged as UTF-8 text files in a new folder, and return its path.

    Readers strip a file's leading byte order mark (BOM), so an extra one is prepended if the first line starts with it.
    """
    path = path or new_path(lines.sparkSession, "lines")
    line = F.col("line")
    row_in_file = F.monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION_MASK)
    needs_extra_bom = (row_in_file == 0) & line.startswith(BYTE_ORDER_MARK)
    escaped_line = F.when(
        needs_extra_bom, F.concat(F.lit(BYTE_ORDER_MARK), line)
    ).otherwise(line)
    # `explode` is an optimizer barrier: it stops Spark from assigning IDs to literal rows before partitioning them.
    exploded = lines.select(F.explode(F.array(line)).alias("line"))
    exploded.select(escaped_line.alias("line")).write.option(
        "maxRecordsPerFile", 0
    ).text(path)
    return path


def apply_to_text_files(
    load_lines: Callable[[], DataFrame],
    source: str | None,
    compute: Callable[[str], DataFrame],
) -> DataFrame:
    """Apply ``compute`` to the text files at ``source``, falling back to a temporary export of ``load_lines()``."""
    if source:
        return compute(source)
    lines = load_lines()
    with scratch_folder(lines.sparkSession, "export") as temp_dir:
        return materialize(
            compute(export_lines(lines, (temp_dir / "lines").path)), "result"
        )


def create_csv_table(spark: SparkSession, name: str, schema: str, path: str) -> None:
    """Register a headerless CSV folder as a temp view for ``INSERT INTO`` and ``SELECT``. Empty fields are null."""
    Folder(spark, path).create()
    spark.read.schema(schema).options(**_LOSSLESS_CSV).csv(
        path
    ).createOrReplaceTempView(name)
