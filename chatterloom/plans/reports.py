"""Plans for summary reports, insights, dashboard metrics and their weekly refresh."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterloom.functions.labels import POSITIVE
from chatterloom.functions.numbers import total
from chatterloom.jobs import daily, features, full_run, reports, serving, topics, weekly
from chatterloom.models.topics import TopicModel, evaluate_models
from chatterloom.operators import insights, summaries, trends
from chatterloom.operators.engagement import with_engagement
from chatterloom.operators.joins import union_all
from chatterloom.operators.tallies import (
    ALL_FACETS,
    POST_FACETS,
    TOPIC_COLUMNS,
    materialize_post_counts,
    pivot_post_counts,
    aggregate_posts,
)
from chatterloom.plans.inputs import Inputs, with_topics
from chatterloom.sources.warehouse import Warehouse


def sentiment_by_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentiment distribution per platform and keyword."""
    return summaries.sentiment_by_keyword(
        _aggregate_sentiment(Inputs(spark, data_dir), "keyword")
    )


def sentiment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the sentiment distribution at keyword, platform and total grain for drill-down."""
    return summaries.sentiment_rollup(
        _aggregate_sentiment(Inputs(spark, data_dir), "keyword")
    )


def platform_sentiment_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each platform's post counts into positive, neutral and negative columns."""
    return summaries.sentiment_matrix(
        _aggregate_sentiment(Inputs(spark, data_dir)), "platform"
    )


def topic_by_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of learned topics for each keyword."""
    topic_posts = with_topics(Inputs(spark, data_dir).topic_texts("keyword"))
    return summaries.topic_by_keyword(
        aggregate_posts(topic_posts, "keyword", *TOPIC_COLUMNS)
    )


def engagement_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank learned topics by post engagement, normalised within each platform."""
    texts = Inputs(spark, data_dir).topic_texts("platform", "engagement_score")
    ranked = with_engagement(with_topics(texts), population=texts)
    return summaries.engagement_by_topic(aggregate_posts(ranked, *TOPIC_COLUMNS))


def engagement_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean engagement percentile and top-quartile share per sentiment label."""
    inputs = Inputs(spark, data_dir)
    ranked = inputs.with_engagement(inputs.scored_posts())
    return summaries.engagement_by_sentiment(aggregate_posts(ranked, "sentiment_label"))


def publish_feature_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five marketing summaries and return the sentiment-by-platform table."""
    inputs = Inputs(spark, data_dir)
    texts = inputs.scored_topic_texts()
    with inputs.release() as release:
        reports.publish_summaries(
            release, _aggregate_all_facets(texts, topics.fit_topics(texts))
        )
    return release.read(reports.SENTIMENT_BY_PLATFORM)


def insights_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all insights, including topics and trends, and return the model-independent ones."""
    inputs = Inputs(spark, data_dir)
    texts = inputs.scored_topic_texts()
    with topics.build_english_matrix(texts) as matrix:
        (evaluation,) = evaluate_models(matrix, [TopicModel.fit(matrix)])
    counts = _aggregate_all_facets(texts, evaluation.model)
    with inputs.release() as release:
        topics.publish_evaluation(release, texts, nmf=evaluation)
        reports.publish_trends(release, counts)
        all_insights = reports.publish_insights(release, counts)
    return all_insights.filter(F.col("section").isin(*insights.POST_SECTIONS))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the posts, publish the dashboard tables and return the headline metrics row."""
    inputs = Inputs(spark, data_dir)
    with inputs.release() as release:
        reports.publish_dashboard(
            release, materialize_post_counts(inputs.scored_posts(), *POST_FACETS)
        )
    return release.read(reports.HEADLINE)


def weekly_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly job and reconcile per-platform post counts across its output tables."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    weekly.refresh(warehouse, "first", inputs.read("posts"), inputs.lists)
    snapshot = warehouse.snapshot()
    sentiment_counts = snapshot.read(reports.SENTIMENT_BY_PLATFORM)
    platform_insights = snapshot.read(reports.INSIGHTS).filter(
        F.col("section") == "platform"
    )
    return pivot_post_counts(
        "platform",
        mart_posts=snapshot.read(features.MART).withColumn("posts", F.lit(1)),
        labelled_posts=sentiment_counts,
        positive_posts=sentiment_counts.filter(F.col("sentiment_label") == POSITIVE),
        trend_posts=snapshot.read(reports.VOLUME_OVER_TIME),
        insight_posts=platform_insights.withColumnsRenamed(
            {"name": "platform", "fact": "posts"}
        ),
    )


def sources_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end and reconcile the pool, feature store and reports per keyword."""
    warehouse = Warehouse.temporary(spark)
    full_run.run_full_pipeline(warehouse, Inputs(spark, data_dir))
    snapshot = warehouse.snapshot()
    group_keys = ("platform", "keyword")
    posts = snapshot.read(serving.POST_FEATURES)
    outputs = [
        daily.read_pool(snapshot).select(*group_keys, F.lit(True).alias("pooled")),
        posts.select(*group_keys, "post_id", "engagement_tier", "engagement_pct"),
        trends.filter_recent(posts, trends.latest_day(posts)).select(
            *group_keys, "published_date"
        ),
        snapshot.read(reports.SENTIMENT_BY_KEYWORD),
    ]
    return (
        union_all(outputs)
        .groupBy(*group_keys)
        .agg(
            F.count("pooled").alias("pool_rows"),
            F.count("post_id").alias("mart_posts"),
            F.count_if(F.col("engagement_tier") == "high").alias("high_tier_posts"),
            F.count("published_date").alias("period_posts"),
            F.avg("engagement_pct").alias("avg_engagement_pct"),
            total("posts").alias("labelled_posts"),
            total("posts", F.col("sentiment_label") == POSITIVE).alias(
                "positive_posts"
            ),
        )
    )


def _aggregate_sentiment(inputs: Inputs, *facets: str) -> DataFrame:
    return aggregate_posts(
        inputs.scored_posts(), "platform", "sentiment_label", *facets
    )


def _aggregate_all_facets(texts: DataFrame, model: TopicModel) -> DataFrame:
    return materialize_post_counts(
        with_engagement(model.assign(texts), population=texts), *ALL_FACETS
    )
