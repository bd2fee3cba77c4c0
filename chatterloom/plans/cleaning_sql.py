"""DuckDB SQL for the cleaned sources and the pools."""

from chatterloom.plans.inputs_sql import (
    WORD_CHARS,
    parse_date,
    replace_all,
    normalise_text,
    trim_whitespace,
    strip_html_tags,
)


def _deduplicate_sql(table: str) -> str:
    return f"SELECT min(row_id) AS row_id, * EXCLUDE (row_id) FROM {table} GROUP BY ALL"


def clean_comments_sql(source_sql: str) -> str:
    return f"""
    SELECT * REPLACE (
        {trim_whitespace("keyword")} AS keyword, {trim_whitespace("video_id")} AS video_id,
        {normalise_text(strip_html_tags("video_title"))} AS video_title,
        {normalise_text(strip_html_tags("comment_text"))} AS comment_text, {trim_whitespace("author")} AS author,
        {parse_date("published_date")} AS published_date, coalesce(like_count, 0) AS like_count)
    FROM ({source_sql}) WHERE video_id IS NOT NULL"""


def clean_images_sql(source_sql: str) -> str:
    return f"""
    SELECT * REPLACE (
        {trim_whitespace("keyword")} AS keyword, {trim_whitespace("post_id")} AS post_id,
        {normalise_text(strip_html_tags("caption"))} AS caption, {trim_whitespace("author")} AS author,
        {parse_date("published_date")} AS published_date, coalesce(like_count, 0) AS like_count,
        coalesce(comment_count, 0) AS comment_count, {strip_html_tags("post_url")} AS post_url)
    FROM ({source_sql}) WHERE post_id IS NOT NULL"""


_SHORT_POST_NUMERIC_COLUMNS = (
    "post_hour",
    "post_day",
    "reach",
    "retweet_count",
    "likes",
    "klout",
    "location_id",
)

CLEAN_VIDEO_COMMENTS = clean_comments_sql(_deduplicate_sql("video_comments"))
CLEAN_IMAGE_POSTS = clean_images_sql(_deduplicate_sql("image_posts"))
CLEAN_SHORT_POSTS = f"""
SELECT * REPLACE (
    {", ".join(f"{trim_whitespace(c)} AS {c}" for c in ("tweet_id", "weekday_name", "lang", "user_id"))},
    {", ".join(f"coalesce({c}, 0) AS {c}" for c in _SHORT_POST_NUMERIC_COLUMNS)},
    CASE WHEN NOT isnan(sentiment) THEN sentiment ELSE 0 END AS sentiment,
    {normalise_text(strip_html_tags("post_text"))} AS post_text)
FROM ({_deduplicate_sql("short_posts")}) WHERE tweet_id IS NOT NULL AND user_id IS NOT NULL"""


def _clean_category_or_text_sql(column: str, text_expr: str) -> str:
    is_categorical = (
        f"SELECT count(DISTINCT {column}) < least(100, 0.3 * count(*)) FROM pages"
    )
    return f"CASE WHEN ({is_categorical}) THEN {trim_whitespace(column)} ELSE {text_expr} END AS {column}"


CLEAN_ANY_TABLE = f"""
SELECT page_id, {_clean_category_or_text_sql("url", strip_html_tags("url"))},
    {_clean_category_or_text_sql("html", normalise_text(strip_html_tags("html")))}
FROM pages"""


def _audit_sql(
    table: str,
    cleaned_sql: str,
    text_col: str,
    numeric_cols: tuple[str, ...],
    has_date: bool,
) -> str:
    filled_count = " + ".join(
        f"CAST(coalesce(isnan(raw.{c}), true) AS INTEGER)" for c in numeric_cols
    )
    unparsed_count = (
        "count(raw.published_date) - count(clean.published_date)" if has_date else "0"
    )
    return f"""(
    WITH clean AS ({cleaned_sql}), distinct_rows AS ({_deduplicate_sql(table)})
    SELECT '{table}' AS source, (SELECT count(*) FROM {table}) AS rows_in,
        (SELECT count(*) FROM {table}) - (SELECT count(*) FROM distinct_rows) AS repeats_dropped,
        (SELECT count(*) FROM distinct_rows) - count(*) AS missing_id_dropped,
        count(*) AS rows_out, count(*) - count(raw.{text_col}) AS texts_filled,
        count(raw.{text_col}) FILTER (clean.{text_col} = '') AS texts_emptied,
        CAST(coalesce(sum({filled_count}), 0) AS BIGINT) AS numbers_filled, {unparsed_count} AS dates_unparsed,
        count(*) - (SELECT count(*) FROM ({_deduplicate_sql("clean")})) AS repeats_left
    FROM clean JOIN {table} raw USING (row_id))"""


CLEAN_AUDIT = " UNION ALL ".join(
    [
        _audit_sql(
            "video_comments",
            CLEAN_VIDEO_COMMENTS,
            "comment_text",
            ("like_count",),
            True,
        ),
        _audit_sql(
            "image_posts",
            CLEAN_IMAGE_POSTS,
            "caption",
            ("like_count", "comment_count"),
            True,
        ),
        _audit_sql(
            "short_posts",
            CLEAN_SHORT_POSTS,
            "post_text",
            (*_SHORT_POST_NUMERIC_COLUMNS, "sentiment"),
            False,
        ),
    ]
)


def _mark_word_boundaries(expr: str) -> str:
    """Build SQL that lowercases text and adds markers at both ends and around non-word characters."""
    marked = replace_all(f"lower({expr})", f"([^{WORD_CHARS}])", r"EDGE\1EDGE")
    return f"'EDGE' || {marked} || 'EDGE'"


DERIVE_KEYWORD = f"""
SELECT row_id, (
    SELECT first(keyword ORDER BY priority, keyword) FROM tracked_keywords
    WHERE contains(marked_text, {_mark_word_boundaries("keyword")})
) AS keyword
FROM (SELECT row_id, {_mark_word_boundaries("post_text")} AS marked_text FROM ({CLEAN_SHORT_POSTS}))"""

EDA_POOL = f"""
SELECT 'eda' AS pool, 'short' AS platform, row_id, keyword, post_text AS content, user_id AS author,
    CAST(NULL AS DATE) AS published_date, likes + retweet_count AS engagement_score
FROM ({CLEAN_SHORT_POSTS}) JOIN ({DERIVE_KEYWORD}) USING (row_id) WHERE keyword IS NOT NULL"""

BUILD_UNIFIED_POOLS = f"""
{EDA_POOL}
UNION ALL
SELECT 'modelling', 'video', row_id, keyword, comment_text, author, published_date, like_count
FROM ({CLEAN_VIDEO_COMMENTS})
UNION ALL
SELECT 'modelling', 'image', row_id, keyword, caption, author, published_date,
    like_count + comment_count
FROM ({CLEAN_IMAGE_POSTS})"""
