"""DuckDB SQL for the feature mart after an upsert."""

from chatterloom.plans.features_sql import with_engagement
from chatterloom.plans.sentiment_sql import SCORED_POSTS

UPSERT_FEATURE_MART = f"""
WITH scored AS ({SCORED_POSTS}),
earlier AS (
    FROM scored
    WHERE coalesce((SELECT max(published_date) FROM scored) - published_date >= 7, true))
SELECT row_id, merged.platform, merged.sentiment_label, merged.engagement_pct,
    merged.engagement_tier, stored.platform IS NULL AS inserted,
    stored.engagement_pct AS previous_pct, stored.engagement_tier AS previous_tier
FROM ({with_engagement("FROM scored")}) merged
LEFT JOIN ({with_engagement("FROM earlier")}) stored USING (row_id)"""
