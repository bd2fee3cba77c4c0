"""Topic modelling job. Models are trained on English posts and applied to all posts.

The `texts` input has `row_id`, `lang` and topic `tokens` columns, and is read several times.
"""

import logging
from collections.abc import Iterable
from contextlib import AbstractContextManager
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterloom.functions.labels import NO_TOPIC_ID
from chatterloom.models import lsa, topics
from chatterloom.models.matrix import TermMatrix
from chatterloom.models.topics import TOPIC_COUNTS, ModelEvaluation, TopicModel
from chatterloom.models.vocabulary import TOPIC_TERMS, Vocabulary
from chatterloom.operators.features import with_text_and_language
from chatterloom.operators.language import english
from chatterloom.operators.tallies import TOPIC_COLUMNS
from chatterloom.operators.text import (
    filter_non_blank,
    with_modelling_text,
    with_topic_tokens,
)
from chatterloom.session import run_concurrently
from chatterloom.sources.csv_files import format_report
from chatterloom.sources.scratch import stage_to_parquet
from chatterloom.sources.tables import WordLists, create_small_table
from chatterloom.sources.warehouse import Release, Snapshot

log = logging.getLogger(__name__)

SWEEP = "topic_k_selection"
TERMS = "topic_terms"
EVALUATION = "topic_model_eval"
EMBEDDINGS = "embeddings"
ASSIGNMENTS = "post_topics"

_SWEEP_SCHEMA = """
    k int, reconstruction_err double, top_terms array<array<string>>, coherence double,
    chosen boolean
"""
_EVALUATION_SCHEMA = """
    model string, family string, k int, fitted_posts bigint, vocabulary_terms bigint,
    top_terms array<array<string>>, umass_coherence double, perplexity double
"""


def tokenise_posts(posts: DataFrame, lists: WordLists) -> DataFrame:
    """Return the non-blank posts with their language and topic tokens."""
    return with_topic_tokens(
        with_text_and_language(filter_non_blank(posts), lists), lists.stop_words
    )


def stage_texts(posts: DataFrame, lists: WordLists, *extra_cols: str) -> DataFrame:
    """Tokenise the posts and stage them to Parquet for reuse as `texts`, retaining `extra_cols`."""
    return stage_to_parquet(
        tokenise_posts(posts, lists).select("row_id", "lang", "tokens", *extra_cols)
    )


def build_english_matrix(texts: DataFrame) -> AbstractContextManager[TermMatrix]:
    """Fit a vocabulary on the English texts and return a context manager for their TF-IDF matrix."""
    return TermMatrix.of(english(texts), Vocabulary.fit(english(texts), TOPIC_TERMS))


def fit_topics(texts: DataFrame, k: int = topics.DEFAULT_TOPICS) -> TopicModel:
    """Fit the primary model with `k` topics."""
    with build_english_matrix(texts) as matrix:
        return TopicModel.fit(matrix, k)


def publish_model(release: Release, model: TopicModel) -> None:
    """Save a model with its vocabulary for later scoring, and write each topic's top terms."""
    model.save(release)
    release.export(
        TERMS, format_report(model.top_term_table(release.spark), ["topic_id", "rank"])
    )


def publish_sweep(release: Release, ratings: list[ModelEvaluation]) -> DataFrame:
    """Write the evaluation metrics for each topic count and return them unrounded."""
    best = topics.select_most_coherent(ratings)
    rows = [
        (
            result.model.k,
            result.reconstruction_error,
            result.model.top_terms(),
            result.coherence,
            result is best,
        )
        for result in ratings
        if len(result.model.vocabulary)
    ]
    sweep_df = create_small_table(release.spark, rows, _SWEEP_SCHEMA)
    release.export(SWEEP, format_report(sweep_df, ["k"], decimals=4))
    return sweep_df


def publish_embeddings(
    release: Release, texts: DataFrame, vocabulary: Vocabulary, directions: np.ndarray
) -> DataFrame:
    """Overwrite and return the post embeddings table."""
    return release.replace(EMBEDDINGS, lsa.embed_texts(texts, vocabulary, directions))


def publish_evaluation(
    release: Release, texts: DataFrame, **ratings: ModelEvaluation
) -> None:
    """Write one evaluation row per named model, skipping models with an empty vocabulary."""
    fitted_post_count = english(texts).count()
    rows = []
    for name, result in ratings.items():
        model = result.model
        if len(model.vocabulary):
            size_metrics = (model.k, fitted_post_count, len(model.vocabulary))
            quality_metrics = (model.top_terms(), result.coherence, result.perplexity)
            rows.append((name, "topic", *size_metrics, *quality_metrics))
    evaluation_df = create_small_table(release.spark, rows, _EVALUATION_SCHEMA)
    release.export(EVALUATION, format_report(evaluation_df, ["model"]))


def select_and_publish(
    release: Release, texts: DataFrame, topic_counts: Iterable[int] = TOPIC_COUNTS
) -> TopicModel:
    """Select the topic count with the highest coherence and compare that model with LDA.

    Writes the sweep, the model, its terms, the embeddings and the evaluation. A single SVD both
    defines the embedding space and initialises every model in the sweep.
    """
    with build_english_matrix(texts) as matrix:
        singular_vectors = lsa.compute_singular_vectors(matrix, lsa.DIMENSIONS)
        sweep_results = topics.sweep_topic_counts(
            matrix, singular_vectors, topic_counts
        )
        best = topics.select_most_coherent(sweep_results)
        log.info("Chose %d topics with coherence %s", best.model.k, best.coherence)

        def compare_with_lda() -> None:
            publish_evaluation(
                release, texts, nmf=best, lda=topics.evaluate_lda(matrix, best.model.k)
            )

        publish_tasks = [
            compare_with_lda,
            partial(publish_sweep, release, sweep_results),
            partial(publish_model, release, best.model),
            partial(
                publish_embeddings, release, texts, matrix.vocabulary, singular_vectors
            ),
        ]
        run_concurrently(release.spark, publish_tasks)
    return best.model


def run_topic_job(release: Release, posts: DataFrame, lists: WordLists) -> TopicModel:
    """Run `select_and_publish` as a standalone job and write each post's dominant topic."""
    texts_df = stage_texts(posts, lists)
    model = select_and_publish(release, texts_df)
    release.replace(
        ASSIGNMENTS,
        model.assign(texts_df).select("row_id", *TOPIC_COLUMNS, "topic_weight"),
    )
    return model


def assign_topics_with_saved_model(
    model_store: Snapshot, posts: DataFrame, lists: WordLists
) -> DataFrame:
    """Assign topics to the non-blank posts using the saved model, without refitting.

    A rising share of `unknown_terms`, or of posts without a topic, means the model needs refitting.
    """
    model = TopicModel.load(model_store)
    texts_df = with_topic_tokens(
        with_modelling_text(filter_non_blank(posts)), lists.stop_words
    )
    coverage_df = texts_df.withColumn("_coverage", model.vocabulary.coverage())
    output_cols = ["_coverage.*", "topic_mix", *TOPIC_COLUMNS, "topic_weight"]
    assigned_df = stage_to_parquet(
        model.assign(coverage_df).select(*posts.columns, *output_cols)
    )
    no_topic_count = assigned_df.filter(
        F.col("dominant_topic_id") == NO_TOPIC_ID
    ).count()
    log.info("%d posts have no topic under the saved model", no_topic_count)
    return assigned_df
