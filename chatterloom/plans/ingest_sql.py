"""DuckDB SQL for the master tables and their daily growth."""

from chatterloom.plans.cleaning_sql import clean_comments_sql, clean_images_sql


def _response_items_sql(platform: str) -> str:
    return f"""
    SELECT response_id, keyword, CAST(fetched_at AS DATE) AS collected_at, body,
        unnest(items) AS item, generate_subscripts(items, 1) AS item_no
    FROM (
        SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body,
            json_extract(body, '$.items[*]') AS items
        FROM (SELECT DISTINCT * FROM api_responses WHERE platform = '{platform}'))"""


def _json_integer_sql(json_expr: str, field: str) -> str:
    return (
        f"CASE WHEN json_type({json_expr}, '$.{field}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST({json_expr} ->> '{field}' AS BIGINT) END"
    )


FETCHED_COMMENTS = f"""
SELECT * FROM (
    SELECT response_id, item_no, keyword, collected_at, body ->> '$.video.id.videoId' AS video_id,
        body ->> '$.video.snippet.title' AS video_title, said ->> 'textDisplay' AS comment_text,
        said ->> 'authorDisplayName' AS author, said ->> 'publishedAt' AS published_date,
        {_json_integer_sql("said", "likeCount")} AS like_count
    FROM (SELECT *, json_extract(item, '$.snippet.topLevelComment.snippet') AS said
          FROM ({_response_items_sql("video")})))
WHERE video_id IS NOT NULL
QUALIFY bool_and(comment_text || author || published_date || like_count IS NOT NULL)
    OVER (PARTITION BY response_id ORDER BY item_no)"""

FETCHED_IMAGES = f"""
SELECT response_id, item_no, keyword, collected_at, item ->> 'id' AS post_id,
    item ->> 'caption' AS caption, item ->> 'ownerUsername' AS author,
    item ->> 'timestamp' AS published_date, {_json_integer_sql("item", "likesCount")} AS like_count,
    {_json_integer_sql("item", "commentsCount")} AS comment_count, item ->> 'url' AS post_url
FROM ({_response_items_sql("image")})"""

COMMENT_KEY = "video_id, author, comment_text"


def master(history_sql: str, fetched_sql: str, key_cols: str) -> str:
    """Build SQL keeping the first row per key: history by `row_id`, then fetched rows by arrival."""
    return f"""
    SELECT * FROM (({history_sql}) UNION ALL BY NAME ({fetched_sql}))
    QUALIFY row_number() OVER (
        PARTITION BY {key_cols} ORDER BY row_id NULLS LAST, collected_at, response_id, item_no) = 1"""


def pooled(comments_sql: str, images_sql: str) -> str:
    """Build modelling pool SQL from both master tables, keeping response ID and collection date."""
    return f"""
    SELECT 'video' AS platform, video_id AS source_key, keyword, comment_text AS content, author,
        published_date, like_count AS engagement_score, response_id, collected_at
    FROM ({clean_comments_sql(comments_sql)})
    UNION ALL
    SELECT 'image', post_id, keyword, caption, author, published_date, like_count + comment_count,
        response_id, collected_at
    FROM ({clean_images_sql(images_sql)})"""


_COMMENT_MASTER = master("FROM video_comments", FETCHED_COMMENTS, COMMENT_KEY)
_IMAGE_MASTER = master("FROM image_posts", FETCHED_IMAGES, "post_id")

COLLECTED_POOL = pooled(_COMMENT_MASTER, _IMAGE_MASTER)

COLLECT_VIDEO_COMMENTS = f"""
SELECT {COMMENT_KEY}, keyword, video_title, published_date, like_count, collected_at
FROM ({_COMMENT_MASTER})"""

COLLECT_IMAGE_POSTS = f"""
SELECT post_id, keyword, caption, author, published_date, like_count, comment_count, post_url,
    collected_at
FROM ({_IMAGE_MASTER})"""

APPEND_AUDIT = f"""
WITH fetches AS (
    SELECT 'video' AS platform, collected_at,
        row_number() OVER (PARTITION BY {COMMENT_KEY} ORDER BY collected_at NULLS FIRST) AS nth
    FROM video_comments
    UNION ALL
    SELECT 'image', collected_at,
        row_number() OVER (PARTITION BY post_id ORDER BY collected_at NULLS FIRST)
    FROM image_posts),
per_day AS (
    SELECT platform, collected_at, count(*) AS fetched, count(*) FILTER (nth = 1) AS added
    FROM fetches GROUP BY ALL)
SELECT *, CAST(sum(added) OVER (PARTITION BY platform ORDER BY collected_at NULLS FIRST) AS BIGINT)
    AS master_rows
FROM per_day"""

_AS_OF_RUN_PREDICATE = (
    "platform = runs.platform AND (response_id IS NULL OR collected_at <= run_date)"
)

DAILY_COLLECTION_RUN = f"""
WITH comments AS ({_COMMENT_MASTER}), images AS ({_IMAGE_MASTER}),
pool AS ({pooled("FROM comments", "FROM images")}),
masters AS (
    SELECT 'video' AS platform, response_id, collected_at FROM comments
    UNION ALL SELECT 'image', response_id, collected_at FROM images),
fetches AS (
    SELECT 'video' AS platform, collected_at FROM ({FETCHED_COMMENTS})
    UNION ALL SELECT 'image', collected_at FROM ({FETCHED_IMAGES})),
runs AS (
    SELECT DISTINCT CAST(fetched_at AS DATE) AS run_date, unnest(['video', 'image']) AS platform
    FROM api_responses)
SELECT run_date, platform,
    (SELECT count(*) FROM fetches WHERE platform = runs.platform AND collected_at = run_date)
        AS fetched,
    (SELECT count(response_id) FROM masters
     WHERE platform = runs.platform AND collected_at = run_date) AS added,
    (SELECT count(*) FROM masters WHERE {_AS_OF_RUN_PREDICATE}) AS master_rows,
    (SELECT count(*) FROM pool WHERE {_AS_OF_RUN_PREDICATE}) AS pool_rows,
    (SELECT count(*) FROM pool WHERE {_AS_OF_RUN_PREDICATE} AND content <> '') AS pool_non_empty,
    (SELECT CAST(coalesce(sum(engagement_score), 0) AS BIGINT) FROM pool WHERE {_AS_OF_RUN_PREDICATE})
        AS pool_engagement
FROM runs"""
