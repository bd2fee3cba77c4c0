"""Sentiment classifiers on TF-IDF features, trained with `pyspark.ml`.

All three models are linear, so each is converted to per-label weights and intercepts. This common
representation is stored as a plain table and used for all inference, before and after saving.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    LinearSVC,
    LogisticRegression,
    NaiveBayes,
    OneVsRest,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterloom.functions.columns import dictionary
from chatterloom.functions.labels import NEUTRAL
from chatterloom.models.sparse import SparseRows
from chatterloom.models.vocabulary import SENTIMENT_TERMS, Vocabulary
from chatterloom.sources.scratch import checkpoint_eagerly
from chatterloom.sources.warehouse import Release, Snapshot

SENTIMENT_MODEL_NAME = "sentiment_model"

_MAX_ITERATIONS = 1_000
_MIN_ROWS_PER_TASK = 20_000

Parameters = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Classifier:
    """A linear model with a `weights` column and intercept per label. Ties pick the first label."""

    name: str
    vocabulary: Vocabulary
    weights: np.ndarray
    labels: list[str]
    intercepts: list[float]

    @classmethod
    def load(cls, snapshot: Snapshot) -> Classifier:
        model_df = snapshot.read(SENTIMENT_MODEL_NAME)
        metadata = snapshot.notes[SENTIMENT_MODEL_NAME]
        vocabulary, weights = Vocabulary.load(model_df, len(metadata["labels"]))
        return cls(vocabulary=vocabulary, weights=weights, **metadata)

    def save(self, release: Release) -> None:
        release.replace(
            SENTIMENT_MODEL_NAME,
            self.vocabulary.model_table(release.spark, self.weights),
        )
        release.notes[SENTIMENT_MODEL_NAME] = {
            "name": self.name,
            "labels": self.labels,
            "intercepts": self.intercepts,
        }

    def prediction(self) -> Column:
        """Predict a label from each row's `tokens`, ignoring out-of-vocabulary terms."""
        weights = self.weights
        intercepts = self.intercepts
        labels = pa.array(self.labels)

        def predict(rows: SparseRows) -> pa.Array:
            return labels.take((rows @ weights + intercepts).argmax(axis=1))

        return self.vocabulary.apply(predict, "string")


@dataclass(frozen=True)
class TrainingSet:
    """Training examples as feature vectors, with indexed labels and balanced class weights."""

    vocabulary: Vocabulary
    class_sizes: dict[str, int]
    vectors: DataFrame

    @classmethod
    def of(cls, examples_df: DataFrame) -> TrainingSet:
        """Fit the vocabulary on rows with `tokens` and `label`, and vectorize them once."""
        vocabulary = Vocabulary.fit(examples_df, SENTIMENT_TERMS)
        class_sizes = dict(sorted(examples_df.groupBy("label").count().collect()))
        num_rows = sum(class_sizes.values())
        label_to_index = {label: index for index, label in enumerate(class_sizes)}
        class_weights = {
            label: num_rows / (len(class_sizes) * size)
            for label, size in class_sizes.items()
        }
        vectors_df = examples_df.select(
            dictionary(label_to_index, "double")(F.col("label")).alias("label"),
            dictionary(class_weights, "double")(F.col("label")).alias("weight"),
            vocabulary.features().alias("features"),
        )
        # Each iteration is a Spark job, so coalesce small datasets to limit scheduling overhead.
        num_partitions = max(1, math.ceil(num_rows / _MIN_ROWS_PER_TASK))
        return cls(
            vocabulary,
            class_sizes,
            checkpoint_eagerly(vectors_df).coalesce(num_partitions),
        )

    @property
    def rows(self) -> int:
        return sum(self.class_sizes.values())

    def train(self, name: str) -> Classifier:
        """Train the named model, or a majority-class baseline given < 2 classes or no features."""
        labels = list(self.class_sizes) or [NEUTRAL]
        if len(labels) > 1 and len(self.vocabulary):
            weights, intercepts = TRAINERS[name](self)
        else:
            weights = np.zeros((len(labels), len(self.vocabulary)))
            intercepts = np.array(
                [self.class_sizes.get(label, 0) for label in labels], float
            )
        return Classifier(name, self.vocabulary, weights.T, labels, intercepts.tolist())


def _train_naive_bayes(training: TrainingSet) -> Parameters:
    """Train naive Bayes. Priors come from the class sizes because Spark smooths its priors too."""
    model = NaiveBayes(smoothing=1.0).fit(training.vectors)
    priors = np.array(list(training.class_sizes.values())) / training.rows
    return model.theta.toArray(), np.log(priors)


def _regularization_params(training: TrainingSet) -> dict:
    """Scale the penalty by 1 / rows, as Spark averages the weighted loss instead of summing it."""
    return {
        "regParam": 1 / training.rows,
        "standardization": False,
        "maxIter": _MAX_ITERATIONS,
    }


def _train_logistic_regression(training: TrainingSet) -> Parameters:
    estimator = LogisticRegression(
        family="multinomial",
        weightCol="weight",
        tol=1e-4,
        **_regularization_params(training),
    )
    model = estimator.fit(training.vectors)
    return model.coefficientMatrix.toArray(), model.interceptVector.toArray()


def _train_linear_svm(training: TrainingSet) -> Parameters:
    estimator = OneVsRest(
        classifier=LinearSVC(tol=1e-3, **_regularization_params(training)),
        weightCol="weight",
        parallelism=len(training.class_sizes),
    )
    binary_models = estimator.fit(training.vectors).models
    weights = np.array([model.coefficients.toArray() for model in binary_models])
    return weights, np.array([model.intercept for model in binary_models])


NAIVE_BAYES = "tfidf_nb"
LOGISTIC_REGRESSION = "tfidf_logreg"
LINEAR_SVM = "tfidf_linsvc"
TRAINERS: dict[str, Callable[[TrainingSet], Parameters]] = {
    NAIVE_BAYES: _train_naive_bayes,
    LOGISTIC_REGRESSION: _train_logistic_regression,
    LINEAR_SVM: _train_linear_svm,
}
