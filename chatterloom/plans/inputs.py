"""Shared input DataFrames for the named queries."""

from collections.abc import Callable
from contextlib import AbstractContextManager
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterloom.jobs import topics
from chatterloom.operators import trends
from chatterloom.operators.cleaning import Cleaner
from chatterloom.operators.engagement import with_engagement
from chatterloom.operators.evaluation import training_examples
from chatterloom.operators.features import with_sentiment, with_text_and_language
from chatterloom.operators.joins import union_all
from chatterloom.operators.text import (
    filter_non_blank,
    with_modelling_text,
    with_topic_tokens,
)
from chatterloom.session import run_concurrently
from chatterloom.sources.schemas import MODELLING_POOL, SHORT, SOURCES, Source
from chatterloom.sources.scratch import stage_to_parquet
from chatterloom.sources.tables import Tables
from chatterloom.sources.warehouse import Release, Warehouse

MODELLED_PLATFORMS = tuple(
    source.platform for source in SOURCES if source.pool == MODELLING_POOL
)


class Inputs(Tables):
    """Provides the input tables, and posts with only the features that a query needs."""

    def release(self) -> AbstractContextManager[Release]:
        """Open a release in a new temporary warehouse. It stays readable after the block exits."""
        return Warehouse.temporary(self.spark).release()

    def per_source(self, query_fn: Callable[[Source], DataFrame]) -> DataFrame:
        """Run `query_fn` for each source and union the results, tagged with their table name."""
        results = run_concurrently(
            self.spark, [partial(query_fn, source) for source in SOURCES]
        )
        return union_all(
            df.select(F.lit(source.table).alias("source"), "*")
            for source, df in zip(SOURCES, results)
        )

    def cleaned(self, source: Source) -> DataFrame:
        return Cleaner.of(source).clean(self.read(source.table))

    def examples(self) -> DataFrame:
        """Return the labelled short posts used to train sentiment models."""
        return training_examples(self.cleaned(SHORT))

    def posts(self) -> DataFrame:
        """Return non-blank posts, for queries that don't process text."""
        return filter_non_blank(self.read("posts"))

    def spread_posts(self) -> DataFrame:
        """Return non-blank posts, distributed across partitions for text processing."""
        return filter_non_blank(self.read_spread("posts"))

    def latest_day(self) -> date | None:
        return trends.latest_day(self.read("posts"))

    def texts(self) -> DataFrame:
        return with_modelling_text(self.spread_posts())

    def texts_with_language(self) -> DataFrame:
        return with_text_and_language(self.spread_posts(), self.lists)

    def scored_posts(self) -> DataFrame:
        return with_sentiment(self.spread_posts(), self.lists)

    def with_engagement(self, posts: DataFrame) -> DataFrame:
        """Add engagement features ranked against all posts, without recomputing other features."""
        return with_engagement(posts, population=self.posts())

    def topic_texts(self, *extra_cols: str) -> DataFrame:
        """Stage and return the topic model input."""
        return topics.stage_texts(self.read_spread("posts"), self.lists, *extra_cols)

    def scored_topic_texts(self) -> DataFrame:
        """Stage the topic model input along with the columns that reports group or rank by."""
        tokenised = with_topic_tokens(self.scored_posts(), self.lists.stop_words)
        report_cols = [
            "platform",
            "keyword",
            "published_date",
            "engagement_score",
            "sentiment_label",
        ]
        return stage_to_parquet(
            tokenised.select("row_id", "lang", "tokens", *report_cols)
        )


def with_topics(texts: DataFrame) -> DataFrame:
    """Fit a topic model of the default size on the staged texts and assign their topics."""
    return topics.fit_topics(texts).assign(texts)
