"""DuckDB SQL equivalents of the plans in :mod:`clicktide.plans.words`."""

from clicktide.plans.common_sql import split_text

_WORDS = f"""(
    SELECT line_no, generate_subscripts(words, 1)::INT AS word_no, unnest(words) AS word
    FROM (SELECT line_no, {split_text("line", " ")} AS words FROM text_lines)
)"""

WORD_TOTALS = f"SELECT word, count(*) AS occurrences FROM {_WORDS} GROUP BY word"

RUNNING_WORD_COUNTS = f"""
    SELECT *, row_number() OVER (PARTITION BY word ORDER BY line_no, word_no) AS running_count FROM {_WORDS}
"""
