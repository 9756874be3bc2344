"""Read text files and parse click lines in the format ``user, url, epoch milliseconds``."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.text import parse_long, trim_padding
from clicktide.functions.time import event_time
from clicktide.sinks.tables import SnapshotTable
from clicktide.sources.tables import create_file_stream_reader, from_rows

CLICK_FIELDS = ("user_id", "url", "ts_ms")
READ_ORDER_COLUMNS = ("file_no", "block_start", "row_no")


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read the UTF-8 text files at ``path`` into a ``line`` column, one row per line."""
    return spark.read.schema("line string").text(path)


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream the UTF-8 text files at ``path`` into a ``line`` column, one row per line."""
    return create_file_stream_reader(spark, "line string").text(path)


def stream_lines_with_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Stream lines like :func:`stream_lines`, adding the file metadata required by :func:`with_read_order`."""
    metadata_cols = F.col("_metadata.file_path").alias("file"), F.col(
        "_metadata.file_block_start"
    ).alias("block_start")
    return stream_lines(spark, path).select("line", *metadata_cols)


def with_read_order(lines_df: DataFrame) -> DataFrame:
    """Add the integer ``READ_ORDER_COLUMNS`` to an unshuffled micro-batch, ordering files by natural sort of name.

    The batch's file names, which Spark has already listed, are collected to the driver and broadcast.
    """
    files = [file for (file,) in lines_df.select("file").distinct().collect()]
    files.sort(key=lambda file: re.sub(r"\d+", lambda match: match[0].zfill(20), file))
    file_order_df = from_rows(
        lines_df.sparkSession, enumerate(files), "file_no int, file string"
    )
    return lines_df.withColumn("row_no", F.monotonically_increasing_id()).join(
        F.broadcast(file_order_df), "file"
    )


def parse_clicks(lines_df: DataFrame) -> DataFrame:
    """Parse the ``line`` column of a batch or stream, adding ``user_id``, ``url``, ``ts_ms`` and ``problem``.

    Fields are split on commas, with no support for quoting, and trimmed; fields after the third are
    ignored. For a malformed line, ``problem`` holds the error reason.
    """
    error_reason = F.when(F.col("_time_text").isNull(), "too_few_fields").when(
        F.col("ts_ms").isNull(), "bad_time"
    )
    return _with_fields(lines_df).select(
        *lines_df.columns, *CLICK_FIELDS, error_reason.alias("problem")
    )


def parse_csv_clicks(lines_df: DataFrame) -> DataFrame:
    """Parse like :func:`parse_clicks`, but with CSV rules: require exactly three fields and read empty ones as null."""
    error_reason = (
        F.when(F.col("_time_text").isNull(), "too_few_fields")
        .when(F.col("_rest").isNotNull(), "too_many_fields")
        .when(F.col("ts_ms").isNull() & (F.col("_time_text") != ""), "bad_time")
    )
    string_cols = (
        F.nullif(F.col(name), F.lit("")).alias(name) for name in ("user_id", "url")
    )
    return _with_fields(lines_df).select(
        *lines_df.columns, *string_cols, "ts_ms", error_reason.alias("problem")
    )


def validate_time(parsed_df: DataFrame, is_in_range: Column) -> DataFrame:
    """Flag out-of-range timestamps in ``problem`` so that a single bad record does not fail the job."""
    return parsed_df.withColumn(
        "problem", F.coalesce("problem", F.when(~is_in_range, "time_out_of_range"))
    )


def _with_fields(lines_df: DataFrame) -> DataFrame:
    field_names = ("user_id", "url", "_time_text", "_rest")
    fields = {
        name: trim_padding(F.get("_pieces", index))
        for index, name in enumerate(field_names)
    }
    split_df = lines_df.withColumn(
        "_pieces", F.split("line", ",", len(field_names))
    ).withColumns(fields)
    parsed_struct = F.struct(
        *field_names, parse_long(F.col("_time_text")).alias("ts_ms")
    )
    # The generator stops Spark from duplicating the parsing expressions in every downstream filter.
    return split_df.select(*lines_df.columns, F.inline(F.array(parsed_struct)))


@dataclass(frozen=True)
class IngestResult:
    """Valid clicks as typed rows, and quarantined lines with their raw text and ``problem``."""

    clicks: DataFrame
    quarantine: DataFrame


def split_valid_and_invalid(df: DataFrame) -> IngestResult:
    """Split parsed lines into valid clicks and quarantined rows."""
    is_valid = F.col("problem").isNull()
    return IngestResult(
        df.filter(is_valid).drop("line", "problem"),
        df.filter(~is_valid).drop(*CLICK_FIELDS),
    )


def ingest(
    parsed_df: DataFrame, output_path: str, *, strict: bool = False
) -> IngestResult:
    """Write parsed lines to a typed table and a quarantine table in a single pass over the input.

    With ``strict``, the first invalid line fails the job and nothing is published.
    """
    is_valid = F.col("problem").isNull()
    error_expr = F.raise_error(
        F.concat_ws(": ", F.lit("bad click line"), "problem", "line")
    )
    routed_df = parsed_df.withColumns(
        {
            "table": F.when(is_valid, "clicks").otherwise(
                error_expr if strict else "quarantine"
            ),
            "line": F.when(~is_valid, F.col("line")),
        }
    )
    snapshot_df = SnapshotTable(parsed_df.sparkSession, output_path).replace(
        routed_df, partition_by=["table"]
    )
    return IngestResult(
        snapshot_df.filter(F.col("table") == "clicks").drop("table", "line", "problem"),
        snapshot_df.filter(F.col("table") == "quarantine").drop("table", *CLICK_FIELDS),
    )


def create_click_views(spark: SparkSession, name: str, path: str) -> None:
    """Register temp views over headerless CSV click files: ``name`` for valid rows, ``<name>_malformed`` for the rest.

    The columns are ``user_id``, ``url``, ``ts_ms`` and the derived ``event_time``. The files are parsed
    as text because Spark's CSV reader skips blank lines, accepts non-ASCII digits, and validates
    the field count against only the columns that a query selects.
    """
    result = split_valid_and_invalid(parse_csv_clicks(read_lines(spark, path)))
    result.clicks.withColumn(
        "event_time", event_time(F.col("ts_ms"))
    ).createOrReplaceTempView(name)
    result.quarantine.createOrReplaceTempView(f"{name}_malformed")
