"""A fitted topic model: top terms, labels and topic assignment for posts."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterloom.functions.columns import nested_literal, with_columns_evaluated_once
from chatterloom.functions.labels import NO_TOPIC, NO_TOPIC_ID
from chatterloom.functions.numbers import array_sum, ratio
from chatterloom.models import lda, lsa
from chatterloom.models.coherence import TOP_TERMS, CoOccurrence
from chatterloom.models.matrix import TermMatrix
from chatterloom.models.nmf import fit_nmf, infer_topic_weights
from chatterloom.models.vocabulary import Vocabulary, dense_to_list_array
from chatterloom.sources.warehouse import Release, Snapshot

DEFAULT_TOPICS = 9
TOPIC_COUNTS = range(5, 16)
FIT_PASSES, SWEEP_PASSES = 600, 400

_LABEL_TERMS = 4
_TOPIC_MODEL_NAME = "topic_model"


@dataclass(frozen=True)
class TopicModel:
    """A vocabulary and its topics, stored as the columns of a terms x k array."""

    vocabulary: Vocabulary
    topics: np.ndarray

    @classmethod
    def fit(cls, matrix: TermMatrix, k: int = DEFAULT_TOPICS) -> TopicModel:
        fits = fit_nmf(matrix, lsa.compute_singular_vectors(matrix, k), [k], FIT_PASSES)
        return cls(matrix.vocabulary, fits[k].topics)

    @classmethod
    def load(cls, snapshot: Snapshot) -> TopicModel:
        return cls(
            *Vocabulary.load(
                snapshot.read(_TOPIC_MODEL_NAME), snapshot.notes[_TOPIC_MODEL_NAME]["k"]
            )
        )

    def save(self, release: Release) -> None:
        release.replace(
            _TOPIC_MODEL_NAME, self.vocabulary.model_table(release.spark, self.topics)
        )
        release.notes[_TOPIC_MODEL_NAME] = {"k": self.k}

    @property
    def k(self) -> int:
        return self.topics.shape[1]

    def top_terms(self, count: int = TOP_TERMS) -> list[list[str]]:
        """Return each topic's top terms in descending order of weight."""
        return [
            self.vocabulary.terms.take(indices[:count]).to_pylist()
            for indices in self._ranking()
        ]

    def labels(self) -> list[str]:
        """Return a readable label per topic, such as 'T3: ranking, backlink, traffic, crawler'."""
        top_terms = self.top_terms(_LABEL_TERMS)
        return [
            f"T{topic_id}: {', '.join(terms)}"
            for topic_id, terms in enumerate(top_terms)
        ]

    def ranked_terms(self, spark: SparkSession) -> DataFrame:
        """Return one row per topic and term, with its `weight` and `term_rank` within the topic."""
        ranking = self._ranking()
        topic_id, rank = np.indices(ranking.shape, np.int32).reshape(2, -1)
        columns = {
            "topic_id": topic_id,
            "term": self.vocabulary.terms.take(ranking.ravel()),
            "weight": self.topics[ranking.ravel(), topic_id],
            "term_rank": rank + 1,
        }
        return spark.createDataFrame(pa.table(columns))

    def top_term_table(self, spark: SparkSession) -> DataFrame:
        """Return each topic's top terms with their rank and a display weight for word clouds."""
        rank = F.col("term_rank")
        display_weight = (TOP_TERMS + 1 - rank).alias("display_weight")
        top_terms = self.ranked_terms(spark).filter(rank <= TOP_TERMS)
        return top_terms.select("topic_id", rank.alias("rank"), "term", display_weight)

    def assign(self, documents: DataFrame) -> DataFrame:
        """Add `topic_mix` and the dominant topic's id, label and share (`topic_weight`)."""
        topics = self.topics
        topic_mix = self.vocabulary.apply(
            lambda rows: dense_to_list_array(infer_topic_weights(rows, topics)),
            "array<double>",
        )
        max_weight = F.array_max("topic_mix")
        topic_id = F.when(
            max_weight > 0, F.array_position("topic_mix", max_weight) - 1
        ).cast("int")
        label = F.get(nested_literal(self.labels(), "array<string>"), topic_id)
        return with_columns_evaluated_once(documents, topic_mix=topic_mix).withColumns(
            {
                "dominant_topic_id": F.coalesce(topic_id, F.lit(NO_TOPIC_ID)),
                "dominant_topic_label": F.coalesce(label, F.lit(NO_TOPIC)),
                "topic_weight": ratio(max_weight, array_sum(F.col("topic_mix"))),
            }
        )

    def _ranking(self) -> np.ndarray:
        """Return each topic's term indices by descending weight, with ties in vocabulary order."""
        return np.argsort(-self.topics.T, axis=1, kind="stable")


@dataclass(frozen=True)
class ModelEvaluation:
    """A model with its coherence score and its algorithm-specific fit metric."""

    model: TopicModel
    coherence: float | None
    reconstruction_error: float | None = None
    perplexity: float | None = None


def evaluate_models(
    matrix: TermMatrix, models: list[TopicModel]
) -> list[ModelEvaluation]:
    """Score all models by mean topic coherence in a single pass."""
    top_terms = [model.top_terms() for model in models]
    all_terms = (term for topics in top_terms for topic in topics for term in topic)
    cooccurrence = CoOccurrence.count(matrix, all_terms)
    return [
        ModelEvaluation(model, cooccurrence.mean_coherence(topics))
        for model, topics in zip(models, top_terms)
    ]


def sweep_topic_counts(
    matrix: TermMatrix,
    singular_vectors: np.ndarray,
    topic_counts: Iterable[int] = TOPIC_COUNTS,
) -> list[ModelEvaluation]:
    """Fit and evaluate one model per topic count, sharing passes over the full matrix."""
    fits = fit_nmf(
        matrix, singular_vectors, sorted(topic_counts), SWEEP_PASSES
    ).values()
    evaluations = evaluate_models(
        matrix, [TopicModel(matrix.vocabulary, fit.topics) for fit in fits]
    )
    return [
        replace(evaluation, reconstruction_error=fit.reconstruction_error)
        for evaluation, fit in zip(evaluations, fits)
    ]


def evaluate_lda(matrix: TermMatrix, k: int) -> ModelEvaluation:
    """Fit and evaluate an LDA model as a baseline for NMF."""
    lda_result = lda.fit_lda(matrix, k)
    (evaluation,) = evaluate_models(
        matrix, [TopicModel(matrix.vocabulary, lda_result.topics)]
    )
    return replace(evaluation, perplexity=lda_result.perplexity)


def select_most_coherent(evaluations: list[ModelEvaluation]) -> ModelEvaluation:
    """Return the evaluation with the highest coherence, taking the first on ties."""
    return max(
        evaluations, key=lambda e: -np.inf if e.coherence is None else e.coherence
    )
