"""Weekly trends over the most recent weeks, where the data is dense enough to compare."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatterloom.functions.dates import truncate_to_week
from chatterloom.functions.numbers import ratio, total
from chatterloom.operators.ranking import rank_by
from chatterloom.operators.tallies import (
    TOPIC_COLUMNS,
    filter_labelled,
    sum_posts_by,
    share_within,
    filter_has_topic,
)
from chatterloom.operators.text import filter_non_blank
from chatterloom.sources.scratch import checkpoint_eagerly

TREND_WEEKS = 12
RISING_TOPICS, DECLINING_TOPICS = 3, 2
NUM_TOP_MOVERS = 3


def latest_day(posts: DataFrame) -> date | None:
    """Return the latest `published_date` among non-blank posts.

    This is nearly always the overall maximum date, which can be verified by reading little content.
    """
    max_date_expr = F.max("published_date")
    max_date = posts.agg(max_date_expr).first()[0]
    if filter_non_blank(posts.filter(F.col("published_date") == max_date)).isEmpty():
        return filter_non_blank(posts).agg(max_date_expr).first()[0]
    return max_date


def days_before(reference_date: date | None, days: int) -> Column:
    """Subtract `days` from a date, as a constant expression that lets scans skip older files."""
    return F.date_sub(F.lit(reference_date).cast("date"), days)


def filter_recent(
    df: DataFrame, end: date | None, weeks: int = TREND_WEEKS
) -> DataFrame:
    """Filter posts or aggregated counts to those dated at most `weeks` weeks before `end`."""
    return df.filter(F.col("published_date") >= days_before(end, 7 * weeks))


def filter_trend_period(
    counts: DataFrame, weeks: int = TREND_WEEKS, end: date | None = None
) -> DataFrame:
    """Filter counts to at most `weeks` weeks before their latest date and add a `week` column.

    Passing that date as `end` avoids scanning older posts when the counts are computed.
    """
    end = end or counts.agg(F.max("published_date")).first()[0]
    return filter_recent(counts, end, weeks).withColumn(
        "week", truncate_to_week("published_date")
    )


def volume_over_time(period: DataFrame) -> DataFrame:
    return sum_posts_by(period, "week", "platform")


def volume_matrix(period: DataFrame, platforms: Sequence[str]) -> DataFrame:
    """Pivot weekly post counts into a column per listed platform, plus an all-platform total."""
    columns = [
        total("posts", F.col("platform") == platform).alias(f"{platform}_posts")
        for platform in platforms
    ]
    return period.groupBy("week").agg(*columns, F.sum("posts").alias("total_posts"))


def sentiment_over_time(period: DataFrame) -> DataFrame:
    """Return each sentiment label's count and share of labelled posts by week and platform."""
    counts = sum_posts_by(
        filter_labelled(period), "week", "platform", "sentiment_label"
    )
    return counts.withColumn("share_pct", share_within("week", "platform"))


def keyword_over_time(period: DataFrame) -> DataFrame:
    return sum_posts_by(period, "week", "keyword")


def topic_over_time(period: DataFrame) -> DataFrame:
    return sum_posts_by(filter_has_topic(period), "week", *TOPIC_COLUMNS)


def emerging_topics(period: DataFrame) -> DataFrame:
    """Compare topic shares before and from the midpoint date of the posts that have a topic."""
    daily_counts = checkpoint_eagerly(
        sum_posts_by(filter_has_topic(period), "published_date", *TOPIC_COLUMNS)
    )
    epoch_day = F.unix_date("published_date")
    twice_midpoint = daily_counts.agg(F.min(epoch_day) + F.max(epoch_day)).scalar()
    changes = _share_shifts(
        daily_counts, TOPIC_COLUMNS, is_early=epoch_day * 2 < twice_midpoint
    )
    num_topics = F.count("*").over(Window.partitionBy())
    return changes.withColumns(
        {
            "rising": F.col("place") <= RISING_TOPICS,
            "declining": F.col("place") > num_topics - DECLINING_TOPICS,
        }
    )


def category_trends(period: DataFrame) -> DataFrame:
    """Compare each keyword's percentage of posts in the first and second half of the weeks."""
    weekly_counts = checkpoint_eagerly(keyword_over_time(period))
    weeks = F.sort_array(F.collect_set("week"))
    first_late_week = weekly_counts.agg(
        F.get(weeks, (F.size(weeks) / 2).cast("int"))
    ).scalar()
    return _share_shifts(
        weekly_counts, ["keyword"], is_early=F.col("week") < first_late_week
    ).select(
        "keyword",
        (F.col("early_share") * 100).alias("early_pct"),
        (F.col("late_share") * 100).alias("late_pct"),
        "change_pct_points",
        "place",
    )


def category_movers(counts: DataFrame, weeks: int = TREND_WEEKS) -> DataFrame:
    """Return the top rising, then the top falling keywords, with their all-time post counts."""
    num_keywords = F.count("*").over(Window.partitionBy())
    rank = F.col("place")
    list_ids = F.array(
        F.when(rank <= NUM_TOP_MOVERS, 1),
        F.when(rank > F.col("keywords") - NUM_TOP_MOVERS, 2),
    )
    movers = (
        category_trends(filter_trend_period(counts, weeks))
        .withColumn("keywords", num_keywords)
        .withColumn("list", F.explode(F.array_compact(list_ids)))
        .withColumn("slot", rank_by("list", "place"))
    )
    direction = F.when(F.round("change_pct_points", 2) >= 0, "up").otherwise("down")
    return movers.join(sum_posts_by(counts, "keyword"), "keyword").select(
        "slot", "keyword", "change_pct_points", direction.alias("direction"), "posts"
    )


def _share_shifts(
    counts: DataFrame, group_cols: Sequence[str], is_early: Column
) -> DataFrame:
    """Compute each group's early and late post counts and shares, ranked by change in share."""
    period_counts = (
        counts.withColumn("is_early", is_early)
        .groupBy(*group_cols)
        .agg(
            total("posts", F.col("is_early")).alias("early_posts"),
            total("posts", ~F.col("is_early")).alias("late_posts"),
        )
    )
    early = F.col("early_posts")
    late = F.col("late_posts")
    early_total, late_total = (
        F.greatest(F.sum(count_col).over(Window.partitionBy()), F.lit(1)).cast("double")
        for count_col in (early, late)
    )
    # Use a common denominator so floating-point error doesn't break ties between equal changes.
    change = ratio(
        (late * early_total - early * late_total) * 100, early_total * late_total
    )
    shares = period_counts.withColumns(
        {
            "early_share": early / early_total,
            "late_share": late / late_total,
            "change_pct_points": change,
        }
    )
    return shares.withColumn(
        "place", rank_by(F.desc("change_pct_points"), group_cols[0])
    )
