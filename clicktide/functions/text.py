"""Native Spark expressions for splitting, parsing, hashing and formatting strings."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicktide.functions.time import format_utc

# The line formats that downstream consumers parse.
EVENT_FORMAT = "Event{user='%s', url='%s', timestamp=%s}"
URL_COUNT_FORMAT = "UrlViewCount{url='%s', count=%s, windowStart=%s, windowEnd=%s}"

_PADDING = "".join(map(chr, range(0x21)))


def sql_string(text: str) -> str:
    """Quote and escape ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def trim_padding(text: Column) -> Column:
    """Trim characters up to U+0020 from both ends. Non-breaking spaces are preserved."""
    return F.btrim(text, F.lit(_PADDING))


def parse_long(text: Column) -> Column:
    """Parse an optional sign and ASCII digits as a signed 64-bit integer. Return null for any other input."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))


def decode_utf8(payload: Column) -> Column:
    """Decode UTF-8 bytes, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def split_fields_sql(col_name: str, delimiter: str) -> str:
    """Build the SQL expression for :func:`split_fields`."""
    if len(delimiter) != 1:
        raise ValueError("the delimiter must be a single character")
    trimmed = f"trim(TRAILING {sql_string(delimiter)} FROM `{col_name}`)"
    return f"if({trimmed} = '' AND `{col_name}` != '', array(), split({trimmed}, {sql_string(re.escape(delimiter))}))"


def split_fields(col_name: str, delimiter: str) -> Column:
    """Split the named column on ``delimiter``, dropping only trailing empty fields.

    A string of only delimiters yields an empty array, while an empty string yields one empty field.
    """
    return F.expr(split_fields_sql(col_name, delimiter))


def string_hash_sql(col_name: str) -> str:
    """Build the SQL expression for :func:`string_hash`. Code points above U+FFFF are hashed as surrogate pairs."""
    return f"""
        aggregate(
            split(`{col_name}`, ''),
            0L,
            (hash, letter) -> if(
                ascii(letter) < {0x10000},
                hash * 31 + ascii(letter),
                (hash * 31 + {0xD800} + (ascii(letter) - {0x10000}) div 1024) * 31 + {0xDC00} + ascii(letter) % 1024
            ) & {0xFFFFFFFF},
            hash -> int(shiftright(shiftleft(hash, 32), 32))
        )
    """


def string_hash(col_name: str) -> Column:
    """Compute the signed 32-bit ``String.hashCode`` used by JVM services: ``31 * h + unit`` over UTF-16 code units."""
    return F.expr(string_hash_sql(col_name))


def to_string_or_null_literal(value: Column) -> Column:
    """Cast the value to a string, replacing null with the literal ``"null"``."""
    return F.coalesce(value.cast("string"), F.lit("null"))


def _format_template(template: str, *values: Column) -> Column:
    """Format like ``format_string``, but return null if any value is null and avoid parsing the template per row."""
    prefix, *suffixes = template.split("%s")
    parts = [
        part
        for value, suffix in zip(values, suffixes, strict=True)
        for part in (value, F.lit(suffix))
    ]
    return F.concat(F.lit(prefix), *parts)


def render_event(user: Column, url: Column, time_ms: Column) -> Column:
    """Format a page view as a line of text; null if its timestamp is outside the years 1970 to 9999."""
    return _format_template(
        EVENT_FORMAT,
        to_string_or_null_literal(user),
        to_string_or_null_literal(url),
        format_utc(time_ms),
    )


def render_url_count(
    url: Column, count: Column, start_ms: Column, end_ms: Column
) -> Column:
    """Format a URL's windowed count as a line of text; null if either bound is outside the years 1970 to 9999."""
    return _format_template(
        URL_COUNT_FORMAT,
        to_string_or_null_literal(url),
        to_string_or_null_literal(count),
        format_utc(start_ms),
        format_utc(end_ms),
    )
