"""Streaming weekly aggregations of posts. Each job returns a writer, ready to start.

Posts are often collected long after publication, so there is no watermark and late data can update
any week. State is one counter per week and dimension combination, regardless of post volume.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from chatterloom.functions.dates import truncate_to_week
from chatterloom.operators.features import with_sentiment
from chatterloom.operators.tallies import filter_labelled, share_within
from chatterloom.operators.text import filter_non_blank
from chatterloom.sources.tables import WordLists
from chatterloom.sources.warehouse import Release, Warehouse
from chatterloom.streaming.sinks import ReleaseSink

WEEKLY_VOLUME = "weekly_volume"
WEEKLY_SENTIMENT = "weekly_sentiment"

AggregateFunction = Callable[[str], Column]


def weekly_volume(posts: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain post counts per week and platform."""

    def upsert(release: Release, updates_df: DataFrame) -> None:
        release.replace(
            WEEKLY_VOLUME, _merge_counts(release, WEEKLY_VOLUME, updates_df)
        )

    counts_df = _count_by_week(_filter_dated_posts(posts), "platform")
    return (
        ReleaseSink(warehouse, WEEKLY_VOLUME, upsert)
        .writer(counts_df)
        .outputMode("update")
    )


def weekly_sentiment(
    posts: DataFrame, warehouse: Warehouse, lists: WordLists
) -> DataStreamWriter:
    """Label posts by sentiment and maintain each label's count and share per week and platform.

    Each micro-batch is labelled, counted and added to the stored counts. These are the only state,
    so the word lists can change freely between restarts.
    """

    def merge_batch(release: Release, batch_df: DataFrame) -> None:
        labelled_df = filter_labelled(
            with_sentiment(_filter_dated_posts(batch_df), lists)
        )
        counts_df = _count_by_week(labelled_df, "platform", "sentiment_label")
        totals_df = _merge_counts(release, WEEKLY_SENTIMENT, counts_df, F.sum)
        shares_df = totals_df.withColumn("share_pct", share_within("week", "platform"))
        release.replace(WEEKLY_SENTIMENT, shares_df)

    return ReleaseSink(warehouse, WEEKLY_SENTIMENT, merge_batch).writer(posts)


def _filter_dated_posts(posts: DataFrame) -> DataFrame:
    return filter_non_blank(posts).dropna(subset="published_date")


def _count_by_week(posts: DataFrame, *dimensions: str) -> DataFrame:
    week = truncate_to_week("published_date").alias("week")
    return posts.groupBy(week, *dimensions).agg(F.count("*").alias("posts"))


def _merge_counts(
    release: Release,
    table_name: str,
    counts_df: DataFrame,
    agg_func: AggregateFunction = F.max,
) -> DataFrame:
    """Merge new counts with stored counts. The default, `max`, picks the latest running total."""
    key_columns = [name for name in counts_df.columns if name != "posts"]
    if release.has(table_name):
        counts_df = counts_df.unionByName(
            release.read(table_name).select(*counts_df.columns)
        )
    return (
        counts_df.repartition(1)
        .groupBy(*key_columns)
        .agg(agg_func("posts").alias("posts"))
    )
