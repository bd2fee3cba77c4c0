"""DuckDB SQL for the feature store summary, lookups and full-text search."""

from chatterloom.plans.features_sql import MODELLING_TEXT, with_engagement
from chatterloom.plans.sentiment_sql import SCORED_POSTS

_POSTS_WITH_FEATURES = with_engagement(SCORED_POSTS)


def _tokens(text_expr: str) -> str:
    return rf"regexp_extract_all(lower({text_expr}), '[\p{{L}}\p{{N}}]+')"


_TOKEN_POSITIONS = f"""
SELECT field, row_id, unnest(found) AS token,
    CAST(generate_subscripts(found, 1) - 1 AS INTEGER) AS place
FROM (
    SELECT row_id, unnest(['clean_text', 'keyword', 'platform']) AS field,
        {_tokens("unnest([clean_text, keyword, platform])")} AS found
    FROM posts JOIN ({MODELLING_TEXT}) USING (row_id))"""

FULLTEXT_INDEX = f"""
SELECT field, token, row_id, list_sort(list(place)) AS positions
FROM ({_TOKEN_POSITIONS}) GROUP BY ALL"""

FULLTEXT_SEARCH = f"""
WITH wanted AS (
    SELECT keyword AS search_phrase, len(found) AS size, unnest(found) AS token,
        generate_subscripts(found, 1) AS step
    FROM (SELECT keyword, {_tokens("keyword")} AS found FROM tracked_keywords)),
starts AS (
    SELECT search_phrase, row_id FROM wanted JOIN ({_TOKEN_POSITIONS}) USING (token)
    WHERE field = 'clean_text' GROUP BY search_phrase, size, row_id, place - step
    HAVING count(*) = size)
SELECT search_phrase, row_id, platform, CAST(count(*) AS INTEGER) AS hits
FROM starts JOIN posts USING (row_id) GROUP BY ALL"""


def _contains_tokens(phrase: str, *fields: str) -> str:
    """Build a predicate that matches `phrase` in any of the space-delimited token fields.

    End `phrase` with a space for a whole-token match, or omit the space for a prefix match.
    """
    predicates = (
        f"contains({field}, ' {phrase}')" for field in fields or ("said", "tag", "site")
    )
    return f"({' OR '.join(predicates)})"


def _join_padded_tokens(text_expr: str) -> str:
    return f"concat(' ', array_to_string({_tokens(text_expr)}, ' '), ' ')"


FULLTEXT_BOOLEAN_SEARCH = f"""
SELECT search_no, row_id, platform, keyword FROM (
    SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS search_no, unnest([
        {_contains_tokens("nim ")},
        {_contains_tokens("verbalux ", "said")} AND NOT {_contains_tokens("verbalux ", "tag")},
        {_contains_tokens("image ", "site")} AND ({_contains_tokens("pric")} OR {_contains_tokens("cash flow ")}),
        {_contains_tokens("scam ")} OR {_contains_tokens("broken ")} AND {_contains_tokens("outreach ", "tag")}
            AND NOT {_contains_tokens("today ")},
        ({_contains_tokens("task rob", "said")} OR {_contains_tokens("café ", "said")})
            AND NOT ({_contains_tokens("good ")} OR {_contains_tokens("great ")}),
        {_contains_tokens("video ")} AND {_contains_tokens("erv ")} AND {_contains_tokens("rank")}
            AND NOT {_contains_tokens("not good ")} AND NOT {_contains_tokens("audit ")}]) AS found
    FROM (
        SELECT row_id, platform, keyword, {_join_padded_tokens("clean_text")} AS said,
            {_join_padded_tokens("keyword")} AS tag, {_join_padded_tokens("platform")} AS site
        FROM posts JOIN ({MODELLING_TEXT}) USING (row_id)))
WHERE found"""

MATCH_VS_SUBSTRING = f"""
WITH texts AS ({MODELLING_TEXT}), found AS (FROM ({FULLTEXT_SEARCH}) JOIN texts USING (row_id))
SELECT keyword AS search_phrase,
    (SELECT count(*) FROM found WHERE found.search_phrase = keyword) AS token_posts,
    (SELECT count(*) FROM texts WHERE contains(clean_text, lower(keyword))) AS substring_posts,
    (SELECT count(*) FROM found
     WHERE found.search_phrase = keyword AND contains(clean_text, lower(keyword))) AS both_posts
FROM tracked_keywords"""

LOOKUP_PLATFORM_KEYWORD = f"""
SELECT row_id, author, published_date, clean_text, sentiment_label, engagement_pct
FROM ({_POSTS_WITH_FEATURES}) JOIN ({MODELLING_TEXT}) USING (row_id)
WHERE platform = 'video' AND keyword = 'NIM'"""

LOOKUP_BY_FACETS = f"""
SELECT row_id, platform, keyword, author, published_date, engagement_score, sentiment_score
FROM (SELECT *, max(published_date) OVER () - published_date AS age FROM ({_POSTS_WITH_FEATURES}))
WHERE sentiment_label = 'negative' AND engagement_tier = 'high' AND age <= 28"""

LOAD_FEATURE_STORE = f"""
SELECT platform, keyword, count(*) AS posts, min(published_date) AS first_date,
    max(published_date) AS last_date,
    count(*) FILTER (sentiment_label = 'positive') AS positive_posts,
    count(*) FILTER (engagement_tier = 'high') AS high_tier_posts,
    CAST(sum(len(list_distinct({_tokens("clean_text")}))) AS BIGINT) AS index_entries
FROM ({_POSTS_WITH_FEATURES}) JOIN ({MODELLING_TEXT}) USING (row_id) GROUP BY platform, keyword"""
