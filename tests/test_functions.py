"""Edge-case tests for column expressions and SQL functions."""

from bisect import bisect_right
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from clicktide.functions.numeric import exact_mean, weighted_mean, with_range_index
from clicktide.functions.sql import register_functions
from clicktide.functions.text import (
    parse_long,
    render_url_count,
    split_fields,
    string_hash,
)
from clicktide.functions.time import (
    LAST_CALENDAR_MS,
    floor_to,
    format_utc,
    next_multiple,
)
from clicktide.sources.tables import from_rows
from tests.support import assert_rows

LONG_MAX = 2**63 - 1
LONG_MIN = -(2**63)


def assert_maps(spark, data_type, expression, expected):
    df = from_rows(spark, [(value,) for value in expected], f"x {data_type}")
    assert_rows(df.select("x", expression), expected.items())


def test_floor_to_rounds_negative_timestamps_down(spark):
    assert_maps(
        spark,
        "bigint",
        floor_to(F.col("x"), 10),
        {-11: -20, -10: -10, -1: -10, 0: 0, 19: 10, None: None},
    )


def test_next_multiple_returns_null_on_overflow(spark):
    assert_maps(
        spark,
        "bigint",
        next_multiple(F.col("x"), 10),
        {-1: 0, 10: 20, LONG_MAX: None, LONG_MIN: LONG_MIN + 8},
    )


def test_format_utc_ignores_session_time_zone(spark):
    expected = {
        0: "1970-01-01 00:00:00.000",
        1_741_487_400_050: "2025-03-09 02:30:00.050",
        LAST_CALENDAR_MS: "9999-12-31 23:59:59.999",
        LAST_CALENDAR_MS + 1: None,
        LONG_MAX: None,
        -1: None,
        None: None,
    }
    assert_maps(spark, "bigint", format_utc(F.col("x")), expected)


def test_render_url_count_includes_window_bounds(spark):
    bounds = "windowStart=1970-01-01 00:00:00.000, windowEnd=1970-01-01 00:00:10.000"
    expected = {
        "./a": f"UrlViewCount{{url='./a', count=4, {bounds}}}",
        None: f"UrlViewCount{{url='null', count=4, {bounds}}}",
    }
    assert_maps(
        spark,
        "string",
        render_url_count(F.col("x"), F.lit(4), F.lit(0), F.lit(10_000)),
        expected,
    )


def test_parse_long_accepts_only_ascii_int64(spark):
    valid = {"+007": 7, "-0": 0, str(LONG_MAX): LONG_MAX, str(LONG_MIN): LONG_MIN}
    invalid = dict.fromkeys(
        ["", "+", "1.0", " 1", "1\n", "\u0661", "1L", str(LONG_MAX + 1), None]
    )
    assert_maps(spark, "string", parse_long(F.col("x")), valid | invalid)


@pytest.mark.parametrize("delimiter", [" ", "?", "\\", "'"])
def test_split_fields_drops_only_trailing_empty_fields(spark, delimiter):
    expected = {"": [""], "_": [], "___": [], "_a": ["", "a"], "a__b__": ["a", "", "b"]}
    cases = {text.replace("_", delimiter): fields for text, fields in expected.items()}
    assert_maps(spark, "string", split_fields("x", delimiter), cases | {None: None})


def test_string_hash_matches_java_hash_code(spark):
    texts = [
        "",
        "ab",
        "\x00",
        "e\u0301",
        "\uffff",
        "\U00010000",
        "a\U0001f98a\U0010ffff",
        "z" * 200,
    ]
    jvm_hash = F.reflect(F.lit("java.util.Objects"), F.lit("hashCode"), "x").cast("int")
    df = from_rows(spark, [(text,) for text in texts], "x string")
    assert_rows(df.select("x", string_hash("x")), df.select("x", jvm_hash))


@pytest.mark.parametrize("count", [0, 1, 2, 7, 8, 5_000])
def test_range_index_matches_bisect_right(spark, count):
    bounds = [3 * (index // 2) for index in range(count)]
    indexed_df = with_range_index(spark.range(-2, 8_000), "number", "id", bounds)
    assert_rows(
        indexed_df, [(value, bisect_right(bounds, value)) for value in range(-2, 8_000)]
    )


def test_exact_mean_truncates_toward_zero_without_overflow(spark):
    groups = [
        [-7, 0],
        [7, 0],
        [-1, 1],
        [-4, -4],
        [LONG_MAX] * 5,
        [LONG_MIN] * 5,
        [LONG_MIN, LONG_MAX],
        [LONG_MIN, -2, 2**41],
    ]
    rows = [
        (group_id, value)
        for group_id, values in enumerate([*groups, []])
        for value in [*values, None]
    ]
    means_df = (
        from_rows(spark, rows, "number int, x bigint")
        .groupBy("number")
        .agg(exact_mean(F.col("x")))
    )
    assert_rows(
        means_df,
        enumerate(
            [int(Fraction(sum(values), len(values))) for values in groups] + [None]
        ),
    )


def test_column_and_sql_weighted_means_agree_on_raw_rows(spark):
    groups = {
        "plain": ([(10, 1), (20, 3), (None, 9), (9, None)], 17),
        "negative": ([(-10, 1), (-20, 3)], -17),
        "negative weights": ([(10, -1), (20, -3)], 17),
        "huge": ([(LONG_MAX, 2**31 - 1), (LONG_MAX - 1, 2**31 - 1)], LONG_MAX - 1),
        "largest": ([(LONG_MAX, 3)], LONG_MAX),
        "cancelling": ([(5, 1), (7, -1)], None),
        "empty": ([(None, 1)], None),
    }
    df = from_rows(
        spark,
        [(name, *pair) for name, (rows, _) in groups.items() for pair in rows],
        "k string, v bigint, w int",
    )
    expected = [(name, mean) for name, (_, mean) in groups.items()]
    register_functions(spark)
    assert_rows(df.groupBy("k").agg(weighted_mean(F.col("v"), F.col("w"))), expected)
    assert_rows(
        spark.sql("SELECT k, weighted_avg(v, w) FROM {t} GROUP BY k", t=df), expected
    )
