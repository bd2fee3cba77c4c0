"""DuckDB SQL for the text, language and engagement features."""

from html.entities import html5

from chatterloom.functions.entities import LEGACY_ENTITY_NAMES, LOW_CODE_POINT_CHARS
from chatterloom.functions.structure import EMOJI
from chatterloom.plans.cleaning_sql import CLEAN_SHORT_POSTS
from chatterloom.plans.inputs_sql import (
    URL_PATTERN,
    NON_BLANK_POSTS,
    WHITESPACE_CHARS,
    WORD_CHARS,
    to_lowercase,
    normalise_text,
    trim_whitespace,
)

_LETTER, _UPPER = r"\p{L}", r"\p{Lu}"

DENSE_POST_ID = f"""
SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS post_id FROM ({NON_BLANK_POSTS})"""

# HTML entities mapped to their code points, e.g. 'amp;=38 #128=8364'.
_HTML_ENTITIES = " ".join(
    f"{name}={','.join(str(ord(character)) for character in text)}"
    for name, text in {
        **html5,
        **{f"#{n}": text for n, text in enumerate(LOW_CODE_POINT_CHARS)},
    }.items()
)

MODELLING_TEXT = f"""
WITH entities AS (
    SELECT split_part(entry, '=', 1) AS name, coalesce(array_to_string(list_transform(
        regexp_extract_all(split_part(entry, '=', 2), '[0-9]+'),
        lambda code: chr(CAST(code AS INTEGER))), ''), '') AS text
    FROM (SELECT unnest(string_split('{_HTML_ENTITIES}', ' ')) AS entry)),
pieces AS (
    SELECT *, regexp_extract(piece, '^#([0-9]+|[xX][0-9a-fA-F]+);?') AS number,
        TRY_CAST('0' || lower(trim(number, '#;')) AS BIGINT) AS code,
        regexp_extract(piece, '^[A-Za-z0-9]+;') AS full_name,
        regexp_extract(piece, '^({"|".join(LEGACY_ENTITY_NAMES)})') AS bare_name
    FROM (SELECT row_id, unnest(string_split(content, '&')) AS piece,
            generate_subscripts(string_split(content, '&'), 1) AS place
          FROM ({NON_BLANK_POSTS}))),
decoded AS (
    SELECT row_id, string_agg(CASE
        WHEN place = 1 THEN piece
        WHEN number <> '' THEN coalesce(low.text, CASE
            WHEN code IS NULL OR code > 1114111 OR code BETWEEN 55296 AND 57343 THEN chr(65533)
            WHEN code BETWEEN 64976 AND 65007 OR code % 65536 >= 65534 THEN ''
            ELSE chr(CAST(code AS INTEGER)) END) || substr(piece, length(number) + 1)
        ELSE coalesce(
            whole.text || substr(piece, length(full_name) + 1),
            bare.text || substr(piece, length(bare_name) + 1), '&' || piece)
        END, '' ORDER BY place) AS text
    FROM pieces
    LEFT JOIN entities low ON low.name = '#' || code
    LEFT JOIN entities whole ON whole.name = full_name
    LEFT JOIN entities bare ON bare.name = bare_name
    GROUP BY row_id)
SELECT row_id, {normalise_text("text")} AS cased_text, {to_lowercase("cased_text")} AS clean_text
FROM decoded"""


def _count_matches_sql(pattern: str) -> str:
    return f"CAST(len(regexp_extract_all(content, '{pattern}')) AS INTEGER)"


TEXT_STRUCTURE = f"""
SELECT row_id, CAST(length(content) AS INTEGER) AS char_len,
    {_count_matches_sql(f"[^{WHITESPACE_CHARS}]+")} AS word_count,
    {_count_matches_sql(f"[^{WHITESPACE_CHARS}]")} / word_count AS avg_word_len,
    {_count_matches_sql(f"#[{WORD_CHARS}]")} AS hashtag_count, {_count_matches_sql(f"@[{WORD_CHARS}]")} AS mention_count,
    {_count_matches_sql(URL_PATTERN)} AS url_count, {_count_matches_sql(EMOJI)} AS emoji_count,
    {_count_matches_sql(_UPPER)} / greatest({_count_matches_sql(_LETTER)}, 1) AS uppercase_ratio,
    {_count_matches_sql("!")} AS exclaim_count, {_count_matches_sql("[?]")} AS question_count
FROM ({NON_BLANK_POSTS})"""

DATE_PARTS = f"""
SELECT row_id, CAST(year(published_date) AS INTEGER) AS pub_year,
    CAST(month(published_date) AS INTEGER) AS pub_month,
    CAST(isodow(published_date) - 1 AS INTEGER) AS pub_dayofweek,
    CASE WHEN isodow(published_date) >= 6 THEN 1 ELSE 0 END AS pub_is_weekend
FROM ({NON_BLANK_POSTS})"""

_MIN_LENGTH_PREDICATE = f"length({trim_whitespace('content')}) >= 3"

POST_LANGUAGE = f"""
WITH totals AS (
    SELECT row_id, lang, sum(weight) AS total
    FROM (SELECT row_id, unnest(regexp_extract_all(clean_text, '{_LETTER}+')) AS word
          FROM ({MODELLING_TEXT}))
    JOIN language_cues USING (word) GROUP BY ALL),
best AS (SELECT row_id, first(lang ORDER BY total DESC, lang) AS winner FROM totals GROUP BY ALL)
SELECT row_id, coalesce(CASE WHEN {_MIN_LENGTH_PREDICATE} THEN winner END, 'unknown') AS lang,
    lang = 'en' AS sentiment_reliable
FROM ({NON_BLANK_POSTS}) LEFT JOIN best USING (row_id)"""


def _trigrams_sql(key_col: str, text_expr: str, source_sql: str) -> str:
    return f"""
    SELECT {key_col}, unnest(list_transform(
        list_zip(chars[:-3], chars[2:], chars[3:], true), lambda run: run[1] || run[2] || run[3]
    )) AS gram
    FROM (SELECT {key_col}, regexp_extract_all({text_expr}, '(?s).') AS chars FROM ({source_sql}))"""


_TRIGRAM_COUNTS_CTE = f"""
counts AS (
    SELECT lang, gram, count(*) AS occurrences
    FROM ({_trigrams_sql("lang", to_lowercase("post_text"), CLEAN_SHORT_POSTS)})
    WHERE regexp_full_match(lang, '[a-z][a-z]') GROUP BY ALL),
sizes AS (
    SELECT lang, sum(occurrences) + (SELECT count(DISTINCT gram) FROM counts) AS size
    FROM counts GROUP BY lang)"""

LANGUAGE_TRIGRAM_PROFILE = f"""
WITH {_TRIGRAM_COUNTS_CTE}
SELECT lang, gram, occurrences, ln((occurrences + 1) / size) AS log_prob
FROM counts JOIN sizes USING (lang)"""

DETECT_LANGUAGE = f"""
WITH {_TRIGRAM_COUNTS_CTE},
known AS (
    FROM ({_trigrams_sql("row_id", "clean_text", MODELLING_TEXT)}) SEMI JOIN counts USING (gram)),
numerators AS (
    SELECT row_id, lang, sum(ln(occurrences + 1)) AS evidence
    FROM known JOIN counts USING (gram) GROUP BY ALL),
candidates AS (
    SELECT *, unnest((SELECT list(lang) FROM sizes)) AS lang
    FROM (SELECT row_id, count(*) AS grams FROM known GROUP BY row_id)),
scores AS (
    SELECT row_id, lang, coalesce(evidence, 0) - grams * ln(size) AS score
    FROM candidates JOIN sizes USING (lang) LEFT JOIN numerators USING (row_id, lang)),
best AS (
    SELECT row_id, first(lang ORDER BY score DESC, lang) AS lang, max(score) AS log_likelihood
    FROM scores GROUP BY ALL)
SELECT post.row_id, coalesce(lang, 'unknown') AS lang, log_likelihood
FROM ({NON_BLANK_POSTS}) post LEFT JOIN best ON best.row_id = post.row_id AND {_MIN_LENGTH_PREDICATE}"""


def with_engagement(posts_sql: str) -> str:
    """Build SQL that adds all engagement features, ranking within the given posts."""
    return f"""
    SELECT *, CAST(round(engagement_pct, 4) >= 0.75 AS INTEGER) AS engagement_high,
        CASE WHEN engagement_raw = 0 THEN 'none' WHEN engagement_raw < platform_median THEN 'med'
            ELSE 'high' END AS engagement_tier
    FROM (
        SELECT *, ln(1 + engagement_raw) AS engagement_log,
            (rank() OVER (PARTITION BY platform ORDER BY engagement_raw)
                + (count(*) OVER (PARTITION BY platform, engagement_raw) - 1) / 2)
                / count(*) OVER (PARTITION BY platform) AS engagement_pct,
            median(nullif(engagement_raw, 0)) OVER (PARTITION BY platform) AS platform_median
        FROM (SELECT *, greatest(engagement_score, 0) AS engagement_raw FROM ({posts_sql})))"""


RANKED_POSTS = with_engagement(NON_BLANK_POSTS)

ENGAGEMENT_PERCENTILE = f"""
SELECT row_id, platform, engagement_raw, engagement_log, engagement_pct, engagement_high
FROM ({RANKED_POSTS})"""

ENGAGEMENT_TIER = (
    f"SELECT row_id, platform, platform_median, engagement_tier FROM ({RANKED_POSTS})"
)
