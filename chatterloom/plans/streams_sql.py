"""DuckDB SQL for the expected output of the streaming jobs after all input is processed."""

from chatterloom.plans.ingest_sql import (
    COMMENT_KEY,
    FETCHED_COMMENTS,
    FETCHED_IMAGES,
    master,
    pooled,
)
from chatterloom.plans.inputs_sql import NON_BLANK_POSTS, parse_date, truncate_to_week
from chatterloom.plans.trends_sql import weekly_sentiment

STREAM_APPEND_COMMENTS = f"""
FROM video_comments QUALIFY row_number() OVER (PARTITION BY {COMMENT_KEY} ORDER BY row_id) = 1"""

_POOL_WITHOUT_HISTORY = pooled(
    master("FROM video_comments WHERE false", FETCHED_COMMENTS, COMMENT_KEY),
    master("FROM image_posts WHERE false", FETCHED_IMAGES, "post_id"),
)

STREAM_RESPONSES_TO_POOL = f"""
SELECT * EXCLUDE (response_id, collected_at) FROM ({_POOL_WITHOUT_HISTORY})"""

STREAM_LATE_CONTENT = f"""
SELECT collected_at,
    CASE WHEN delay IS NULL THEN 'undated' WHEN delay > 84 THEN 'late' ELSE 'on_time' END AS route,
    count(*) AS comments, CAST(max(delay) AS INTEGER) AS max_delay_days
FROM (SELECT collected_at, collected_at - {parse_date("published_date")} AS delay FROM video_comments)
GROUP BY ALL"""

_DATED_POSTS = f"""
SELECT *, {truncate_to_week("published_date")} AS week FROM ({NON_BLANK_POSTS})
WHERE published_date IS NOT NULL"""

STREAM_WEEKLY_VOLUME = f"""
SELECT week, platform, count(*) AS posts FROM ({_DATED_POSTS}) GROUP BY ALL"""

STREAM_WEEKLY_SENTIMENT = weekly_sentiment(_DATED_POSTS)
