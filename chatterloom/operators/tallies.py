"""Post counts pre-aggregated by a few facets, used as the input to every report.

Pre-aggregation lets a job scan the posts once, however many tables it writes. Skewed facet values
are partially aggregated before the only shuffle that scales with the input.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatterloom.functions.labels import NO_TOPIC_ID, UNDETERMINED
from chatterloom.functions.numbers import percent, total
from chatterloom.operators.joins import union_all
from chatterloom.sources.scratch import checkpoint_eagerly

TOPIC_COLUMNS = ("dominant_topic_id", "dominant_topic_label")
POST_FACETS = ("platform", "keyword", "published_date", "sentiment_label")
ALL_FACETS = (*POST_FACETS, *TOPIC_COLUMNS)


def aggregate_posts(posts: DataFrame, *facets: str) -> DataFrame:
    """Count posts by `facets`, including null groups, and sum engagement columns if present."""
    engagement_sums = [
        F.sum(name).alias(f"{name}_sum")
        for name in ("engagement_pct", "engagement_high")
        if name in posts.columns
    ]
    return posts.groupBy(*facets).agg(F.count("*").alias("posts"), *engagement_sums)


def materialize_post_counts(posts: DataFrame, *facets: str) -> DataFrame:
    """Aggregate posts by `facets` and eagerly checkpoint the result for reuse."""
    return checkpoint_eagerly(aggregate_posts(posts, *facets))


def sum_posts_by(counts: DataFrame, *facets: str) -> DataFrame:
    """Sum pre-aggregated post counts by `facets`, dropping rows where any of them is null."""
    return (
        counts.dropna(subset=list(facets))
        .groupBy(*facets)
        .agg(F.sum("posts").alias("posts"))
    )


def get_top_values(counts: DataFrame, facet: str, limit: int) -> DataFrame:
    """Return the top `limit` facet values by post count, breaking ties in code point order."""
    return sum_posts_by(counts, facet).orderBy(F.desc("posts"), facet).limit(limit)


def pivot_post_counts(key: str, **tables: DataFrame) -> DataFrame:
    """Sum `posts` by `key` into one column per input table, using 0 for missing keys."""
    post_count = F.col("posts").cast("bigint")
    combined = union_all(
        table.select(key, post_count.alias(name)) for name, table in tables.items()
    )
    return combined.groupBy(key).agg(*(total(name).alias(name) for name in tables))


def share_within(*facets: str) -> Column:
    """Return each row's post count as a percentage of the total for its `facets` group."""
    return percent("posts", F.sum("posts").over(Window.partitionBy(*facets)))


def filter_labelled(counts: DataFrame) -> DataFrame:
    """Keep rows whose sentiment could be determined."""
    return counts.filter(F.col("sentiment_label") != UNDETERMINED)


def filter_has_topic(counts: DataFrame) -> DataFrame:
    """Keep rows with an assigned topic."""
    return counts.filter(F.col("dominant_topic_id") != NO_TOPIC_ID)
