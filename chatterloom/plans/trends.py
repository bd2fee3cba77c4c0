"""Trends over the last twelve weeks of content."""

from pyspark.sql import DataFrame, SparkSession

from chatterloom.jobs import reports
from chatterloom.operators import summaries, trends
from chatterloom.operators.tallies import (
    ALL_FACETS,
    TOPIC_COLUMNS,
    materialize_post_counts,
    pivot_post_counts,
    aggregate_posts,
)
from chatterloom.plans.inputs import MODELLED_PLATFORMS, Inputs, with_topics


def volume_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per week and platform."""
    inputs = Inputs(spark, data_dir)
    return trends.volume_over_time(
        _aggregate_trend_period(inputs, inputs.posts(), "platform")
    )


def volume_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot weekly post counts by platform for the activity chart."""
    inputs = Inputs(spark, data_dir)
    return trends.volume_matrix(
        _aggregate_trend_period(inputs, inputs.posts(), "platform"), MODELLED_PLATFORMS
    )


def sentiment_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each sentiment label per week and platform."""
    return trends.sentiment_over_time(
        _aggregate_sentiment_period(Inputs(spark, data_dir))
    )


def sentiment_share_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positive and negative shares per week and platform, zero-filled for charts."""
    counts = _aggregate_sentiment_period(Inputs(spark, data_dir))
    shares = summaries.sentiment_matrix(counts, "week", "platform")
    return shares.select("week", "platform", "positive_pct", "negative_pct")


def keyword_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per week and keyword."""
    inputs = Inputs(spark, data_dir)
    return trends.keyword_over_time(
        _aggregate_trend_period(inputs, inputs.posts(), "keyword")
    )


def topic_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per week and learned topic."""
    return trends.topic_over_time(_aggregate_topic_period(Inputs(spark, data_dir)))


def emerging_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each topic's share between the two halves of the period."""
    return trends.emerging_topics(_aggregate_topic_period(Inputs(spark, data_dir)))


def category_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each keyword's share of posts from the earlier to the later weeks."""
    inputs = Inputs(spark, data_dir)
    return trends.category_trends(
        _aggregate_trend_period(inputs, inputs.posts(), "keyword")
    )


def category_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three rising and top three falling keywords, with their total post counts."""
    counts = materialize_post_counts(
        Inputs(spark, data_dir).posts(), "published_date", "keyword"
    )
    return trends.category_movers(counts)


def publish_trend_tables(
    spark: SparkSession, data_dir: str, weeks: int = trends.TREND_WEEKS
) -> DataFrame:
    """Run the trend job and return weekly post counts, one column for each of the four tables."""
    inputs = Inputs(spark, data_dir)
    posts = trends.filter_recent(
        with_topics(inputs.scored_topic_texts()), inputs.latest_day(), weeks
    )
    counts = materialize_post_counts(posts, *ALL_FACETS)
    with inputs.release() as release:
        reports.publish_trends(release, counts, weeks)
    return pivot_post_counts(
        "week",
        volume_posts=release.read(reports.VOLUME_OVER_TIME),
        sentiment_posts=release.read(reports.SENTIMENT_OVER_TIME),
        keyword_posts=release.read(reports.KEYWORD_OVER_TIME),
        topic_posts=release.read(reports.TOPIC_OVER_TIME),
    )


def _aggregate_trend_period(
    inputs: Inputs, posts: DataFrame, *facets: str
) -> DataFrame:
    return trends.filter_trend_period(
        aggregate_posts(posts, "published_date", *facets), end=inputs.latest_day()
    )


def _aggregate_sentiment_period(inputs: Inputs) -> DataFrame:
    return _aggregate_trend_period(
        inputs, inputs.scored_posts(), "platform", "sentiment_label"
    )


def _aggregate_topic_period(inputs: Inputs) -> DataFrame:
    return _aggregate_trend_period(
        inputs, with_topics(inputs.topic_texts("published_date")), *TOPIC_COLUMNS
    )
