"""Exploratory analysis of the pools as collected, including raw scores and blank posts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterloom.functions.numbers import total
from chatterloom.operators.quantiles import quantiles
from chatterloom.operators.ranking import rank_by
from chatterloom.operators.tallies import aggregate_posts


def aggregate_scores(posts: DataFrame) -> DataFrame:
    """Pre-aggregate posts for this module's summaries. Null scores become 0; negatives are kept."""
    return aggregate_posts(
        posts.fillna({"engagement_score": 0}), "platform", "keyword", "engagement_score"
    )


def platform_summary(scores: DataFrame) -> DataFrame:
    """Return record and keyword counts and the mean, exact median and max score per platform."""
    summary = scores.groupBy("platform").agg(
        F.count_distinct("keyword").alias("keywords"), *_engagement_aggregates()
    )
    medians = quantiles(
        scores, "engagement_score", "platform", {"median_engagement": 0.5}, "posts"
    )
    return summary.join(medians, "platform").select(
        "platform",
        "records",
        "keywords",
        "avg_engagement",
        "median_engagement",
        "max_engagement",
    )


def engagement_by_keyword(scores: DataFrame) -> DataFrame:
    """Return each keyword's record count, mean and max score, and volume rank per platform."""
    summary = (
        scores.dropna(subset="keyword")
        .groupBy("platform", "keyword")
        .agg(*_engagement_aggregates())
    )
    volume_rank = rank_by(F.desc("records"), "keyword", within=["platform"])
    return summary.withColumn("volume_place", volume_rank)


def keyword_platform_pivot(scores: DataFrame, platforms: Sequence[str]) -> DataFrame:
    """Pivot to one row per keyword, with a record count column for each listed platform."""
    columns = [
        total("posts", F.col("platform") == platform).alias(f"{platform}_records")
        for platform in platforms
    ]
    pivot = (
        scores.dropna(subset="keyword")
        .groupBy("keyword")
        .agg(*columns, *_engagement_aggregates())
    )
    return pivot.drop("max_engagement")


def keyword_bias(counts: DataFrame, tracked_keywords: DataFrame) -> DataFrame:
    """Return the top keyword's share and the number of missing tracked keywords per platform."""
    has_keyword = F.isnotnull("keyword")
    tracked_df = tracked_keywords.select("keyword", F.lit(True).alias("is_tracked"))
    sort_key = F.struct((-F.col("posts")).alias("deficit"), "keyword")
    top_entry = F.min(F.when(has_keyword, sort_key))
    matched_count = total("posts", has_keyword)
    platform_stats = (
        counts.groupBy("platform", "keyword")
        .agg(F.sum("posts").alias("posts"))
        .join(tracked_df, "keyword", "left")
        .groupBy("platform")
        .agg(
            F.sum("posts").alias("records"),
            matched_count.alias("matched"),
            top_entry["keyword"].alias("top_keyword"),
            F.try_divide(-top_entry["deficit"], matched_count).alias("top_share"),
            F.count("is_tracked").alias("present"),
        )
    )
    missing_count = tracked_keywords.agg(F.count("*")).scalar() - F.col("present")
    return platform_stats.withColumn("keywords_absent", missing_count).drop("present")


def top_authors(posts: DataFrame, score: Column, limit: int) -> DataFrame:
    """Return the accounts with the highest total score, keyed by (platform, author)."""
    order = [F.desc("total_engagement"), "platform", "author"]
    accounts = (
        posts.dropna(subset="author")
        .groupBy("platform", "author")
        .agg(F.count("*").alias("posts"), total(score).alias("total_engagement"))
    )
    return (
        accounts.orderBy(*order)
        .limit(limit)
        .select(rank_by(*order).alias("place"), "*")
    )


def _engagement_aggregates() -> list[Column]:
    score = F.col("engagement_score")
    record_count = F.sum("posts")
    return [
        record_count.alias("records"),
        (F.sum(score.cast("double") * F.col("posts")) / record_count).alias(
            "avg_engagement"
        ),
        F.max(score).alias("max_engagement"),
    ]
