"""Load the feature store: the mart, full-text index and model results, optimised for reads."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterloom.jobs import features, sentiment, topics
from chatterloom.operators import search
from chatterloom.operators.joins import union_all
from chatterloom.session import run_concurrently
from chatterloom.sources.warehouse import Release, Snapshot

log = logging.getLogger(__name__)

POST_FEATURES = "store/post_features"
FULLTEXT_INDEX = "store/fulltext_index"
MODEL_EVAL = "store/model_eval"
TOPIC_TERMS = "store/topic_terms"

_RESULTS_BY_TASK = {"sentiment": sentiment.LEADERBOARD, "topic": topics.EVALUATION}


def store_features(release: Release, featured: DataFrame) -> DataFrame:
    """Overwrite the feature lookup table. `featured` is read twice, so it should be materialised."""
    partitioned_df = search.partition_features(featured)
    options = search.page_options(featured.count())
    return release.replace(
        POST_FEATURES, partitioned_df, search.FEATURE_PARTITION_COLUMNS, **options
    )


def store_index(release: Release, texts: DataFrame) -> DataFrame:
    """Rebuild the full-text index."""
    index_df = search.build_index(texts)
    return release.replace(
        FULLTEXT_INDEX,
        index_df,
        search.INDEX_PARTITION_COLUMNS,
        **search.INDEX_WRITE_OPTIONS
    )


def store_model_results(release: Release, published: Snapshot | None = None) -> None:
    """Copy the available model reports to the store, unioning the evaluations into one table.

    Falls back to `published`, if given, for reports missing from the release.
    """
    reports = {}
    for name in (*_RESULTS_BY_TASK.values(), topics.TERMS):
        snapshot = published if published and not release.has(name) else release
        if snapshot.has(name):
            reports[name] = snapshot.read(name)
        else:
            log.info("Skipping %s: it doesn't exist yet", name)
    evaluation_dfs = [
        reports[name].select(F.lit(task).alias("task"), "*")
        for task, name in _RESULTS_BY_TASK.items()
        if name in reports
    ]
    if evaluation_dfs:
        release.replace(MODEL_EVAL, union_all(evaluation_dfs))
    if topics.TERMS in reports:
        release.replace(TOPIC_TERMS, reports[topics.TERMS])


def load_store(release: Release, published: Snapshot | None = None) -> None:
    """Run a full refresh of the store from the mart and the model reports."""
    mart_df = release.read(features.MART)
    load_tasks = [
        partial(store_features, release, mart_df),
        partial(store_index, release, mart_df),
        partial(store_model_results, release, published),
    ]
    run_concurrently(release.spark, load_tasks)
