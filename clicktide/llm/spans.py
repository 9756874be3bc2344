"""Remove byte spans from texts using built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.llm.runtime import text_bytes


def _align_to_char_boundary(data: Column, position: Column, step: int) -> Column:
    """Shift ``position`` by ``step`` while it points at a UTF-8 continuation byte, at most three times."""
    aligned = position + 3 * step
    for distance in (2, 1, 0):
        candidate = position + distance * step
        aligned = F.when(
            F.substring(data, candidate + 1, 1).between(F.lit(b"\x80"), F.lit(b"\xbf")),
            aligned,
        ).otherwise(candidate)
    return aligned


def remove_spans(
    documents: DataFrame, spans_col: str, *, whole_characters: bool = True
) -> DataFrame:
    """Add ``remainder``, the UTF-8 bytes of each text that lie outside the sorted spans in ``spans_col``.

    With ``whole_characters``, any character that overlaps a span is removed entirely, so the remainder is valid text.
    A null span list is treated as empty.
    """

    def concat_gaps(data: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            if whole_characters:
                start = _align_to_char_boundary(data, start, 1)
                end = _align_to_char_boundary(data, end, -1)
            return F.substring(data, start + 1, end - start).cast("string")

        starts = F.array_prepend(F.col(spans_col)["end"], 0)
        ends = F.array_append(F.col(spans_col)["start"], F.length(data))
        # array_join only accepts strings, but it preserves their bytes.
        return F.array_join(F.zip_with(starts, ends, extract_gap), "").cast("binary")

    # Spark copies a binary column on every read (once per span here). Binding it to a lambda variable avoids that.
    remainder = F.transform(F.array(text_bytes()), concat_gaps)[0]
    return documents.withColumn(
        "remainder", F.when(F.size(spans_col) > 0, remainder).otherwise(text_bytes())
    )
