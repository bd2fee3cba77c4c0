"""DuckDB SQL for the exploration tables."""

from chatterloom.plans.cleaning_sql import DERIVE_KEYWORD, EDA_POOL
from chatterloom.plans.inputs_sql import NON_BLANK_POSTS

_COMBINED_POOLS = f"""
SELECT platform, keyword, coalesce(engagement_score, 0) AS score FROM posts
UNION ALL SELECT platform, keyword, engagement_score FROM ({EDA_POOL})"""

EDA_REPORT = f"""
SELECT platform, count(*) AS records, count(DISTINCT keyword) AS keywords,
    avg(score) AS avg_engagement, median(score) AS median_engagement, max(score) AS max_engagement
FROM ({_COMBINED_POOLS}) GROUP BY platform"""

ENGAGEMENT_BY_KEYWORD = f"""
SELECT platform, keyword, count(*) AS records, avg(score) AS avg_engagement,
    max(score) AS max_engagement,
    CAST(row_number() OVER (PARTITION BY platform ORDER BY count(*) DESC, keyword) AS INTEGER)
        AS volume_place
FROM ({_COMBINED_POOLS}) WHERE keyword IS NOT NULL GROUP BY platform, keyword"""

KEYWORD_PLATFORM_PIVOT = """
SELECT keyword, count(*) FILTER (platform = 'video') AS video_records,
    count(*) FILTER (platform = 'image') AS image_records, count(*) AS records,
    avg(coalesce(engagement_score, 0)) AS avg_engagement
FROM posts WHERE keyword IS NOT NULL GROUP BY keyword"""

SOURCE_BIAS = f"""
WITH counts AS (
    SELECT platform, keyword, count(*) AS n
    FROM (SELECT platform, keyword FROM posts
          UNION ALL SELECT 'short', keyword FROM ({DERIVE_KEYWORD}))
    GROUP BY ALL)
SELECT platform, CAST(sum(n) AS BIGINT) AS records,
    CAST(coalesce(sum(n) FILTER (keyword IS NOT NULL), 0) AS BIGINT) AS matched,
    first(keyword ORDER BY n DESC, keyword) FILTER (keyword IS NOT NULL) AS top_keyword,
    max(n) FILTER (keyword IS NOT NULL) / sum(n) FILTER (keyword IS NOT NULL) AS top_share,
    (SELECT count(*) FROM tracked_keywords) - count(priority) AS keywords_absent
FROM counts LEFT JOIN tracked_keywords USING (keyword) GROUP BY platform"""

TOP_AUTHORS = f"""
SELECT CAST(row_number() OVER (ORDER BY total_engagement DESC, platform, author) AS INTEGER)
    AS place, *
FROM (
    SELECT platform, author, count(*) AS posts,
        CAST(sum(greatest(engagement_score, 0)) AS BIGINT) AS total_engagement
    FROM ({NON_BLANK_POSTS}) WHERE author IS NOT NULL GROUP BY ALL)
QUALIFY place <= 12"""
