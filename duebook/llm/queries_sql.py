"""DuckDB SQL for the corpus queries whose results it can state. The tests compare the two."""

QUALITY_VERDICTS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           regexp_extract_all(coalesce(text, ''), '[^\n]*[^\x20\x09-\x0D][^\n]*') AS lines
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, word, word = lag(word) OVER along AS is_doubled,
           word || ' ' || lead(word, 1) OVER along || ' ' || lead(word, 2) OVER along
                || ' ' || lead(word, 3) OVER along || ' ' || lead(word, 4) OVER along AS five
    FROM places WINDOW along AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT *, five IS NOT NULL AND count(*) OVER (PARTITION BY doc_id, five) > 1 AS starts_repeat FROM windows
), covered AS (
    SELECT *, bool_or(starts_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS is_repeated
    FROM repeats
), tallies AS (
    SELECT doc_id, sum(length(word)) AS chars, count_if(is_repeated) AS repeated, count_if(is_doubled) AS doubled
    FROM covered GROUP BY doc_id
), measured AS (
    SELECT doc_id, body, len(words) AS n_words, coalesce(chars, 0)::BIGINT AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeated, 0)::BIGINT AS n_repeat_words, coalesce(doubled, 0) AS n_doubled
    FROM split LEFT JOIN tallies USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT (base_failed
            OR (n_dup_lines > 2 AND 10 * n_dup_lines > n_words)
            OR 100 * n_doubled > 30 * n_words
            OR 100 * n_symbols > 5 * length(body)
            OR 100 * len(regexp_extract_all(body, '\p{Lu}')) > 35 * length(body)
            OR 100 * len(regexp_extract_all(body, '[0-9]')) > 50 * length(body)
            OR word_chars NOT BETWEEN 2 * n_words AND 15 * n_words) AS kept
FROM measured
"""
