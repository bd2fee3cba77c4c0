"""Brute-force reference implementations of the corpus queries in DuckDB SQL."""

from chatterloom.llm.words import WORD_PATTERN

_WORDS = f"regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}')"

REPEATED_PASSAGES = f"""
WITH words AS (
    SELECT doc_id, unnest(own) AS word, generate_subscripts(own, 1) AS place, len(own) AS n_words
    FROM (SELECT doc_id, {_WORDS} AS own FROM documents)
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
    FROM words
), marked AS (
    SELECT doc_id, word, place, place + 19 <= n_words
        AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone
    FROM marked
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""
