"""Marketing summaries of sentiment, topics and engagement, built from pre-aggregated counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatterloom.functions.labels import NEGATIVE, NEUTRAL, POSITIVE
from chatterloom.functions.numbers import percent, total
from chatterloom.operators.ranking import rank_by
from chatterloom.operators.tallies import (
    TOPIC_COLUMNS,
    filter_labelled,
    sum_posts_by,
    share_within,
    filter_has_topic,
)

# Engagement is considered flat if the sentiment labels' mean percentiles differ by less than this.
FLAT_SPREAD = 0.05
DISPLAY_ORDER = (POSITIVE, NEUTRAL, NEGATIVE)


def sentiment_by_platform(counts: DataFrame) -> DataFrame:
    return sum_posts_by(filter_labelled(counts), "platform", "sentiment_label")


def sentiment_by_keyword(counts: DataFrame) -> DataFrame:
    """Return the sentiment distribution for each platform and keyword."""
    label_counts = sum_posts_by(
        filter_labelled(counts), "platform", "keyword", "sentiment_label"
    )
    return label_counts.withColumn(
        "pct_within_group", share_within("platform", "keyword")
    )


def sentiment_rollup(counts: DataFrame) -> DataFrame:
    """Roll up the sentiment distribution at three grains: platform-keyword, platform and total."""
    facets = ["platform", "keyword", "sentiment_label"]
    grain = (
        F.when(F.grouping("platform") == 1, "total")
        .when(F.grouping("keyword") == 1, "platform")
        .otherwise("keyword")
    )
    return (
        filter_labelled(counts)
        .groupingSets(
            [facets, ["platform", "sentiment_label"], ["sentiment_label"]], *facets
        )
        .agg(grain.alias("grain"), F.sum("posts").alias("posts"))
        .filter((F.col("grain") != "keyword") | F.isnotnull("keyword"))
        .select("grain", *facets, "posts")
        .withColumn("share_pct", share_within("grain", "platform", "keyword"))
    )


def sentiment_matrix(counts: DataFrame, *facets: str) -> DataFrame:
    """Pivot sentiment labels into post count and percentage columns, grouped by `facets`."""
    label_counts = {
        label: total("posts", F.col("sentiment_label") == label)
        for label in DISPLAY_ORDER
    }
    return (
        filter_labelled(counts)
        .groupBy(*facets)
        .agg(
            *(count.alias(f"{label}_posts") for label, count in label_counts.items()),
            *(
                percent(count, F.sum("posts")).alias(f"{label}_pct")
                for label, count in label_counts.items()
            ),
        )
    )


def topic_by_keyword(counts: DataFrame) -> DataFrame:
    """Rank the topics within each keyword by descending post count."""
    topic_counts = sum_posts_by(filter_has_topic(counts), "keyword", *TOPIC_COLUMNS)
    return topic_counts.withColumn(
        "place", rank_by(F.desc("posts"), TOPIC_COLUMNS[0], within=["keyword"])
    )


def engagement_by_topic(counts: DataFrame) -> DataFrame:
    """Rank topics by the mean engagement percentile of their posts."""
    means = _mean_engagement(filter_has_topic(counts), *TOPIC_COLUMNS)
    return means.withColumn(
        "place", rank_by(F.desc("avg_engagement_pct"), TOPIC_COLUMNS[0])
    )


def engagement_by_sentiment(counts: DataFrame) -> DataFrame:
    """Return mean engagement per label, with `is_flat` set if the spread is below `FLAT_SPREAD`."""
    means = _mean_engagement(filter_labelled(counts), "sentiment_label")
    mean = F.col("avg_engagement_pct")
    global_window = Window.partitionBy()
    spread = percentile_spread(
        F.min(mean).over(global_window), F.max(mean).over(global_window)
    )
    return means.withColumn("is_flat", spread < FLAT_SPREAD)


def percentile_spread(lowest: Column, highest: Column) -> Column:
    """Return the difference between two mean percentiles at display precision (three decimals)."""
    return F.round(F.round(highest, 3) - F.round(lowest, 3), 3)


def _mean_engagement(counts: DataFrame, *facets: str) -> DataFrame:
    post_count = F.sum("posts")
    return counts.groupBy(*facets).agg(
        post_count.alias("posts"),
        (F.sum("engagement_pct_sum") / post_count).alias("avg_engagement_pct"),
        (F.sum("engagement_high_sum") / post_count).alias("high_share"),
    )
