"""DuckDB SQL for trends that do not require a fitted model."""

from chatterloom.plans.inputs_sql import NON_BLANK_POSTS, truncate_to_week
from chatterloom.plans.sentiment_sql import POST_SENTIMENT

_TREND_PERIOD_POSTS = f"""
SELECT *, {truncate_to_week("published_date")} AS week FROM ({NON_BLANK_POSTS})
QUALIFY max(published_date) OVER () - published_date <= 84"""


def weekly_sentiment(posts_with_week_sql: str) -> str:
    return f"""
    SELECT week, platform, sentiment_label, count(*) AS posts,
        100 * count(*) / sum(count(*)) OVER (PARTITION BY week, platform) AS share_pct
    FROM ({posts_with_week_sql}) JOIN ({POST_SENTIMENT}) USING (row_id, platform)
    WHERE sentiment_label <> 'undetermined' GROUP BY week, platform, sentiment_label"""


VOLUME_OVER_TIME = f"SELECT week, platform, count(*) AS posts FROM ({_TREND_PERIOD_POSTS}) GROUP BY ALL"

VOLUME_MATRIX = f"""
SELECT week, count(*) FILTER (platform = 'video') AS video_posts,
    count(*) FILTER (platform = 'image') AS image_posts, count(*) AS total_posts
FROM ({_TREND_PERIOD_POSTS}) GROUP BY week"""

SENTIMENT_OVER_TIME = weekly_sentiment(_TREND_PERIOD_POSTS)

SENTIMENT_SHARE_SERIES = f"""
SELECT week, platform,
    coalesce(max(share_pct) FILTER (sentiment_label = 'positive'), 0) AS positive_pct,
    coalesce(max(share_pct) FILTER (sentiment_label = 'negative'), 0) AS negative_pct
FROM ({SENTIMENT_OVER_TIME}) GROUP BY ALL"""

KEYWORD_OVER_TIME = f"""
SELECT week, keyword, count(*) AS posts FROM ({_TREND_PERIOD_POSTS}) WHERE keyword IS NOT NULL GROUP BY ALL"""

CATEGORY_TRENDS = f"""
WITH weekly AS (
    SELECT *, dense_rank() OVER (ORDER BY week) <= count(DISTINCT week) OVER () // 2 AS is_early
    FROM ({KEYWORD_OVER_TIME})),
halves AS (
    SELECT keyword, coalesce(sum(posts) FILTER (is_early), 0) AS early,
        coalesce(sum(posts) FILTER (NOT is_early), 0) AS late
    FROM weekly GROUP BY keyword),
shares AS (
    SELECT keyword, 100 * early / greatest(sum(early) OVER (), 1) AS early_pct,
        100 * late / greatest(sum(late) OVER (), 1) AS late_pct
    FROM halves)
SELECT *, late_pct - early_pct AS change_pct_points,
    CAST(row_number() OVER (ORDER BY round(late_pct - early_pct, 10) DESC, keyword) AS INTEGER)
        AS place
FROM shares"""

CATEGORY_MOVERS = f"""
WITH trends AS ({CATEGORY_TRENDS}),
listed AS (
    SELECT 1 AS part, * FROM trends WHERE place <= 3
    UNION ALL SELECT 2, * FROM trends WHERE place > (SELECT count(*) FROM trends) - 3)
SELECT CAST(row_number() OVER (ORDER BY part, place) AS INTEGER) AS slot,
    keyword, change_pct_points,
    CASE WHEN round(change_pct_points, 2) >= 0 THEN 'up' ELSE 'down' END AS direction, posts
FROM listed
JOIN (SELECT keyword, count(*) AS posts FROM ({NON_BLANK_POSTS}) GROUP BY ALL) USING (keyword)"""
