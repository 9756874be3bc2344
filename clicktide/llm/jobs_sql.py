"""Equivalent DuckDB queries for the jobs that can be expressed in SQL."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT DISTINCT id::VARCHAR AS item_id, width, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' '))) AS phrase
    FROM (SELECT *, least(len(words), 10) AS width FROM split WHERE kind = 'item' AND len(words) > 0)
), numbered AS (
    SELECT id AS doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split WHERE kind = 'document'
), following AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM numbered
), passages AS (
    SELECT doc_id, place, array_to_string(words[1:width], ' ') AS phrase
    FROM following, (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit FROM passages JOIN windows USING (phrase))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits ON id = doc_id
WHERE kind = 'document'
"""

QUALITY_VERDICTS = r"""
WITH split AS (
    SELECT doc_id, text, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
), following AS (
    SELECT *, word = lag(word) OVER reading AS is_echo,
           list(word) OVER (reading ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS passage
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
), covered AS (
    SELECT *, bool_or(recurs) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING) AS is_repeated
    FROM (SELECT *, len(passage) = 8 AND count(*) OVER (PARTITION BY doc_id, passage) > 1 AS recurs FROM following)
), by_word AS (
    SELECT doc_id, sum(length(word)) AS chars, count_if(is_repeated) AS repeated, count_if(is_echo) AS echoes,
           count_if(regexp_matches(word, '[A-Za-z]|[^\x00-\x7F]')) AS lettered
    FROM covered GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(chars, 0)::BIGINT AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeated, 0)::BIGINT AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed AND 100 * n_symbols <= 5 * chars AND 100 * n_dup_lines <= 50 * len(lines)
           AND 100 * echoes <= 30 * n_words AND 100 * lettered >= 60 * n_words
           AND chars BETWEEN 2 * n_words AND 20 * n_words AS kept
FROM split LEFT JOIN by_word USING (doc_id)
"""
