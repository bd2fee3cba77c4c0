"""The common schema for posts from all platforms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterloom.operators.keywords import with_keyword
from chatterloom.sources.schemas import SOURCES, TABLES, Source

POOL_COLUMNS = {**TABLES["posts"], "source_key": "string"}


def to_pool(
    cleaned: DataFrame,
    source: Source,
    tracked_keywords: DataFrame | None = None,
    keep: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Map a cleaned source to the common schema, passing through the columns in `keep`.

    For a source without search terms, posts are tagged from `tracked_keywords` and unmatched posts
    are dropped. Engagement counts are summed as is, so a withheld count of -1 lowers the score.
    """
    if "keyword" not in source.columns:
        tagged = with_keyword(cleaned, source.content, tracked_keywords)
        cleaned = tagged.filter(F.isnotnull("keyword"))
    published_date = (
        F.col("published_date") if "published_date" in source.columns else F.lit(None)
    )
    engagement = sum(map(F.col, source.other_engagement), F.col(source.likes))
    return cleaned.select(
        *keep,
        F.lit(source.platform).alias("platform"),
        "keyword",
        F.col(source.content).alias("content"),
        F.col(source.author).alias("author"),
        published_date.cast("date").alias("published_date"),
        engagement.cast("bigint").alias("engagement_score"),
        F.col(source.identifier).alias("source_key"),
    )


def pool_to_posts(pool: DataFrame) -> DataFrame:
    """Convert a pool to the feature jobs' input schema, making row ids unique across platforms."""
    platforms = [source.platform for source in SOURCES]
    platform_index = F.array_position(F.lit(platforms), F.col("platform")) - 1
    rekeyed = pool.withColumn(
        "row_id", F.col("row_id") * len(platforms) + platform_index
    )
    return rekeyed.select(*TABLES["posts"])
