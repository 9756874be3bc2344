"""Word counts over lines of text."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.operators.ordered import SlicePlan, running_count
from clicktide.operators.transforms import split_words
from clicktide.sinks.files import apply_to_text_files
from clicktide.sinks.keyvalue import KeyValueTable
from clicktide.sources.lines import read_lines, stream_lines
from clicktide.sources.tables import read_table
from clicktide.streaming.feeds import IDLE, follow
from clicktide.streaming.replay import replay
from clicktide.streaming.updates import start_totals

_LINE_SAMPLING_INTERVAL = 16


def word_count(
    spark: SparkSession, data_dir: str, *, source: str | None = None
) -> DataFrame:
    """Count word occurrences in the text files at ``source``, by default an export of ``text_lines``."""

    def count_words(path: str) -> DataFrame:
        return (
            split_words(read_lines(spark, path))
            .groupBy("word")
            .agg(F.count("*").alias("occurrences"))
        )

    return apply_to_text_files(
        partial(read_table, spark, data_dir, "text_lines"), source, count_words
    )


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a running count per word, ordered by line number and word position."""
    lines = read_table(spark, data_dir, "text_lines")
    # A sample is enough to choose slice boundaries for frequent words, so planning avoids tokenizing every line.
    sampled_words = split_words(lines.sample(1 / _LINE_SAMPLING_INTERVAL, seed=1))
    slice_plan = SlicePlan.plan(
        sampled_words, ["word"], ["line_no", "word_no"], one_in=_LINE_SAMPLING_INTERVAL
    )
    return slice_plan.annotate(split_words(lines), running_count=running_count())


def stream_word_count(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    until: str = IDLE,
    output: str | None = None,
) -> DataFrame:
    """Incrementally update word counts from text files arriving at ``source``, or from a replay of ``text_lines``.

    Rerunning with the same ``source`` and ``output`` reads only new files.
    """
    if source:
        line_feed = follow(stream_lines(spark, source), output=output, until=until)
    else:
        line_feed = replay(
            read_table(spark, data_dir, "text_lines"), order="line_no", output=output
        )
    with line_feed as feed:
        totals_table = KeyValueTable(spark, (feed.folder / "totals").path, ["word"])
        feed.run(
            partial(
                start_totals,
                split_words(feed.stream),
                "word",
                "occurrences",
                totals_table,
            )
        )
    return totals_table.content(spark, "word string, occurrences bigint")
