"""DuckDB SQL for the summaries, insights and dashboard metrics that need no fitted model."""

from chatterloom.plans.features_sql import ENGAGEMENT_PERCENTILE, with_engagement
from chatterloom.plans.inputs_sql import NON_BLANK_POSTS
from chatterloom.plans.ingest_sql import COLLECTED_POOL
from chatterloom.plans.sentiment_sql import LABELLED_POSTS, SCORED_POSTS
from chatterloom.plans.trends_sql import CATEGORY_TRENDS

_LABELS = ("positive", "neutral", "negative")

SENTIMENT_BY_KEYWORD = f"""
SELECT platform, keyword, sentiment_label, count(*) AS posts,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY platform, keyword) AS pct_within_group
FROM ({LABELLED_POSTS}) WHERE keyword IS NOT NULL GROUP BY platform, keyword, sentiment_label"""

SENTIMENT_ROLLUP = f"""
WITH labelled AS ({LABELLED_POSTS}),
grains AS (
    SELECT 'keyword' AS grain, platform, keyword, sentiment_label FROM labelled
    WHERE keyword IS NOT NULL
    UNION ALL SELECT 'platform', platform, NULL, sentiment_label FROM labelled
    UNION ALL SELECT 'total', NULL, NULL, sentiment_label FROM labelled)
SELECT *, count(*) AS posts,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY grain, platform, keyword) AS share_pct
FROM grains GROUP BY grain, platform, keyword, sentiment_label"""

PLATFORM_SENTIMENT_MATRIX = f"""
SELECT platform,
    {", ".join(f"count(*) FILTER (sentiment_label = '{label}') AS {label}_posts" for label in _LABELS)},
    {", ".join(f"100 * {label}_posts / count(*) AS {label}_pct" for label in _LABELS)}
FROM ({LABELLED_POSTS}) GROUP BY platform"""

ENGAGEMENT_BY_SENTIMENT = f"""
SELECT *, max(round(1000 * avg_engagement_pct)) OVER ()
    - min(round(1000 * avg_engagement_pct)) OVER () < 50 AS is_flat
FROM (
    SELECT sentiment_label, count(*) AS posts, avg(engagement_pct) AS avg_engagement_pct,
        avg(engagement_high) AS high_share
    FROM ({LABELLED_POSTS}) JOIN ({ENGAGEMENT_PERCENTILE}) USING (row_id) GROUP BY ALL)"""

PUBLISH_FEATURE_REPORTS = f"""
SELECT platform, sentiment_label, count(*) AS posts FROM ({LABELLED_POSTS}) GROUP BY ALL"""


def _select_top_values(facet: str, limit: int) -> str:
    return f"""
    SELECT {facet}, count(*) AS posts FROM ({NON_BLANK_POSTS}) WHERE {facet} IS NOT NULL
    GROUP BY {facet} ORDER BY count(*) DESC, {facet} LIMIT {limit}"""


INSIGHTS_SUMMARY = f"""
WITH kept AS ({NON_BLANK_POSTS}),
means AS (
    SELECT sentiment_label, round(avg_engagement_pct, 3) AS mean FROM ({ENGAGEMENT_BY_SENTIMENT})),
spread AS (SELECT round(max(mean) - min(mean), 3) AS spread FROM means HAVING count(*) > 0)
SELECT 'overview' AS section, unnest(['posts', 'platforms', 'first_date', 'last_date']) AS name,
    unnest([count(*), count(DISTINCT platform),
        CAST(strftime(min(published_date), '%Y%m%d') AS DOUBLE),
        CAST(strftime(max(published_date), '%Y%m%d') AS DOUBLE)]) AS fact
FROM kept
UNION ALL SELECT 'platform', platform, count(*) FROM kept GROUP BY platform
UNION ALL SELECT unnest({list(_LABELS)}), platform,
        unnest([positive_pct, neutral_pct, negative_pct])
    FROM ({PLATFORM_SENTIMENT_MATRIX})
UNION ALL SELECT 'engagement', * FROM means
UNION ALL SELECT 'engagement', 'spread', spread FROM spread
UNION ALL SELECT 'engagement', 'flat', CAST(spread < 0.05 AS INTEGER) FROM spread
UNION ALL SELECT 'keyword', * FROM ({_select_top_values("keyword", 5)})"""

DASHBOARD_REFRESH = f"""
WITH riser AS (FROM ({CATEGORY_TRENDS}) WHERE place = 1),
happiest AS (FROM ({PLATFORM_SENTIMENT_MATRIX}) ORDER BY positive_pct DESC, platform LIMIT 1),
largest AS ({_select_top_values("platform", 1)})
SELECT count(*) AS total_posts, count(DISTINCT keyword) AS categories,
    100 * count(*) FILTER (sentiment_label = 'positive')
        / nullif(count(*) FILTER (sentiment_label <> 'undetermined'), 0) AS positive_pct,
    (SELECT keyword FROM riser) AS fastest_riser,
    (SELECT change_pct_points FROM riser) AS riser_change,
    (SELECT platform FROM happiest) AS most_positive_platform,
    (SELECT happiest.positive_pct FROM happiest) AS most_positive_pct,
    (SELECT platform FROM largest) AS largest_platform,
    (SELECT largest.posts FROM largest) AS largest_platform_posts,
    (SELECT coalesce(list(keyword ORDER BY posts DESC, keyword), [])
     FROM ({_select_top_values("keyword", 8)})) AS top_keywords
FROM ({SCORED_POSTS})"""

WEEKLY_FEATURE_REFRESH = f"""
SELECT platform, count(*) AS mart_posts,
    count(*) FILTER (sentiment_label <> 'undetermined') AS labelled_posts,
    count(*) FILTER (sentiment_label = 'positive') AS positive_posts,
    count(*) FILTER (age <= 84) AS trend_posts, count(*) AS insight_posts
FROM (SELECT *, max(published_date) OVER () - published_date AS age FROM ({SCORED_POSTS}))
GROUP BY platform"""

SOURCES_TO_REPORTS = f"""
WITH posts AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM ({COLLECTED_POOL})),
featured AS (
    SELECT row_id, engagement_tier, engagement_pct, sentiment_label,
        max(published_date) OVER () - published_date AS age
    FROM ({with_engagement(SCORED_POSTS)}))
SELECT platform, keyword, count(*) AS pool_rows, count(engagement_tier) AS mart_posts,
    count(*) FILTER (engagement_tier = 'high') AS high_tier_posts,
    count(*) FILTER (age <= 84) AS period_posts, avg(engagement_pct) AS avg_engagement_pct,
    count(*) FILTER (sentiment_label <> 'undetermined') AS labelled_posts,
    count(*) FILTER (sentiment_label = 'positive') AS positive_posts
FROM posts LEFT JOIN featured USING (row_id) GROUP BY platform, keyword"""
