"""DuckDB SQL for term counts, TF-IDF weights and UMass coherence."""

from chatterloom.plans.features_sql import MODELLING_TEXT, POST_LANGUAGE
from chatterloom.plans.inputs_sql import WORD_CHARS


def tokens(texts_sql: str) -> str:
    """Build SQL that tokenises (row_id, clean_text) rows into (row_id, place, token) rows."""
    return f"""
    SELECT row_id, generate_subscripts(found, 1) AS place, unnest(found) AS token
    FROM (SELECT row_id, regexp_extract_all(clean_text, '[{WORD_CHARS}]{{2,}}') AS found
          FROM ({texts_sql}))"""


def term_counts(tokens_sql: str) -> str:
    """Build SQL that counts unigrams and bigrams per row_id."""
    return f"""
    SELECT row_id, term, CAST(count(*) AS INTEGER) AS occurrences
    FROM (
        SELECT row_id, unnest([token, token || ' ' || neighbour]) AS term
        FROM (SELECT *, lead(token) OVER (PARTITION BY row_id ORDER BY place) AS neighbour
              FROM ({tokens_sql})))
    WHERE term IS NOT NULL GROUP BY ALL"""


def vocabulary(counts_sql: str, documents_table: str, size: int) -> str:
    """Build SQL that selects a vocabulary of up to `size` terms for `documents_table`."""
    return f"""
    SELECT term, count(*) AS doc_freq, CAST(sum(occurrences) AS BIGINT) AS occurrences,
        ln((1 + (SELECT count(*) FROM {documents_table})) / (1 + count(*))) + 1 AS idf
    FROM ({counts_sql}) SEMI JOIN {documents_table} USING (row_id) GROUP BY term
    HAVING count(*) BETWEEN 5 AND (SELECT count(*) FROM {documents_table}) / 2
    ORDER BY 3 DESC, term LIMIT {size}"""


TOPIC_TERM_COUNTS = term_counts(
    f"SELECT * FROM ({tokens(MODELLING_TEXT)}) ANTI JOIN stop_words ON word = token"
)

_VOCABULARY_CTES = f"""
english AS (SELECT row_id FROM ({POST_LANGUAGE}) WHERE lang = 'en'),
counted AS ({TOPIC_TERM_COUNTS}),
vocabulary AS ({vocabulary("FROM counted", "english", 5_000)})"""

TOPIC_VOCABULARY = f"WITH {_VOCABULARY_CTES} FROM vocabulary"

TFIDF_WEIGHTS = f"""
WITH {_VOCABULARY_CTES}
SELECT row_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY row_id)) AS weight
FROM (SELECT row_id, term, (1 + ln(counted.occurrences)) * idf AS raw
      FROM counted JOIN vocabulary USING (term))"""

UMASS_COHERENCE = f"""
WITH {_VOCABULARY_CTES},
held AS (
    SELECT row_id, keyword, term
    FROM counted JOIN posts USING (row_id) SEMI JOIN english USING (row_id)
    SEMI JOIN vocabulary USING (term)),
top AS (
    SELECT keyword, term,
        row_number() OVER (PARTITION BY keyword ORDER BY count(*) DESC, term) AS place
    FROM held WHERE keyword IS NOT NULL GROUP BY keyword, term QUALIFY place <= 10),
holders AS (
    SELECT top.keyword, term, place, list(row_id) AS ids FROM top JOIN held USING (term)
    GROUP BY ALL),
scores AS (
    SELECT a.keyword, avg(ln((len(list_intersect(a.ids, b.ids)) + 1) / len(a.ids))) AS coherence
    FROM holders a JOIN holders b ON a.keyword = b.keyword AND a.place < b.place GROUP BY ALL)
SELECT keyword, top_terms, coherence, avg(coherence) OVER () AS mean_coherence
FROM (SELECT keyword, list(term ORDER BY place) AS top_terms FROM top GROUP BY keyword)
LEFT JOIN scores USING (keyword)"""
