"""Tests for numerical primitives and model fitting on degenerate corpora."""

import math

import numpy as np
import pyarrow as pa
import pytest

from chatterloom.jobs.topics import build_english_matrix
from chatterloom.models import lda, lsa, matrix, nmf, topics
from chatterloom.models.classifiers import (
    NAIVE_BAYES,
    TRAINERS,
    Classifier,
    TrainingSet,
)
from chatterloom.models.matrix import TermMatrix
from chatterloom.models.sparse import SparseRows
from chatterloom.models.topics import TopicModel
from chatterloom.models.vocabulary import Vocabulary
from chatterloom.plans.inputs import Inputs
from tests.support import collect_as_dict, collect_sorted_tuples

VOCABULARY = Vocabulary(
    pa.array(["cat", "cat dog", "dog", "tax", "unused"]), np.ones(5)
)


@pytest.fixture(scope="module")
def two_themes(frame):
    texts = [["cat", "dog"]] * 6 + [["tax"]] * 3 + [["other"], []]
    return frame("row_id bigint, tokens array<string>", *enumerate(texts)).coalesce(5)


@pytest.fixture(scope="module")
def weights(two_themes):
    with TermMatrix.of(two_themes, VOCABULARY) as term_matrix:
        yield term_matrix


def test_sparse_matmul_matches_dense():
    rng = np.random.default_rng(0)
    dense = rng.random((3_000, 7)) * (
        rng.random((3_000, 7)) < [0, 1, 0.2, 0.2, 0.2, 0.2, 0]
    )
    dense[5] = 0
    sparse = SparseRows(
        (dense > 0).sum(axis=1), dense.nonzero()[1], dense[dense > 0], 7
    )
    right = rng.random((7, 3))
    left = rng.random((3_000, 2))
    assert sparse @ right == pytest.approx(dense @ right)
    assert sparse.transposed() @ left == pytest.approx(dense.T @ left)


def test_nnls_solutions_are_optimal_and_independent_per_row():
    rng = np.random.default_rng(0)
    factors = rng.random((30, 4)) ** 4
    gram = factors.T @ factors
    targets = rng.standard_normal((200, 30)) @ factors
    solution = nmf.non_negative_least_squares(gram, targets, 1e-12)
    gradient = solution @ gram - targets
    assert (solution >= 0).all() and (gradient > -1e-9).all()
    assert solution * gradient == pytest.approx(0, abs=1e-9)
    assert (
        nmf.non_negative_least_squares(gram, targets[7:8], 1e-12) == solution[7]
    ).all()


def test_exp_digamma_matches_finite_difference_estimate():
    points = np.array([0.05, 0.11, 1.0, 7.5, 300.0])
    digamma = [
        (math.lgamma(x * 1.00001) - math.lgamma(x * 0.99999)) / (2e-5 * x)
        for x in points
    ]
    assert lda.exp_digamma(points) == pytest.approx(np.exp(digamma), rel=1e-4)


def test_lda_inference_converges_or_warns_at_max_steps(
    spark, data_root, monkeypatch, caplog
):
    texts = Inputs(spark, str(data_root / "sf0.001")).topic_texts()
    with build_english_matrix(texts) as term_matrix:
        baseline = lda.fit_lda(term_matrix, 9)
        monkeypatch.setattr(lda, "MAX_INFERENCE_STEPS", 10 * lda.MAX_INFERENCE_STEPS)
        assert not baseline.unsettled and lda.fit_lda(
            term_matrix, 9
        ).topics == pytest.approx(baseline.topics)
        monkeypatch.setattr(lda, "MAX_INFERENCE_STEPS", 2)
        assert (
            lda.fit_lda(term_matrix, 9).unsettled and "had not settled" in caplog.text
        )


def test_column_sums_are_unchanged_by_tree_aggregation_after_unpersist(
    weights, monkeypatch
):
    def sum_columns() -> np.ndarray:
        return weights.total(
            lambda block: np.bincount(block.columns, block.values, block.width)
        )

    expected = pytest.approx([6 / math.sqrt(3)] * 3 + [3, 0])
    assert sum_columns() == expected
    weights.blocks.unpersist(blocking=True)
    monkeypatch.setattr(matrix, "SUMS_PER_TASK", 2)
    assert sum_columns() == expected


def test_embedding_dimensions_beyond_matrix_rank_are_zero(two_themes, weights):
    singular_vectors = lsa.compute_singular_vectors(weights, 7)
    embeddings = collect_as_dict(
        lsa.embed_texts(two_themes, VOCABULARY, singular_vectors), "row_id", "embedding"
    )
    assert np.abs([embeddings[0], embeddings[6]]) == pytest.approx(
        np.eye(2, 7), abs=1e-6
    )
    assert embeddings[0][2:] + embeddings[9] + embeddings[10] == [0] * 19


def test_topic_model_with_excess_topics_fits_and_round_trips(
    two_themes, weights, warehouse
):
    model = TopicModel.fit(weights, 9)
    with warehouse.release() as release:
        model.save(release)
    loaded = TopicModel.load(warehouse.snapshot())
    assert (loaded.topics == model.topics).all()
    assignments = loaded.assign(two_themes)
    labels = collect_as_dict(assignments, "row_id", "dominant_topic_label")
    assert labels[0].startswith("T0:") and labels[6].startswith("T1: tax")
    assert labels[9] == labels[10] == "no_topic"


def test_empty_vocabulary_yields_no_topics(spark, two_themes):
    with TermMatrix.of(
        two_themes, Vocabulary.fit(two_themes.limit(3), 10)
    ) as empty_matrix:
        best = topics.select_most_coherent(
            topics.sweep_topic_counts(
                empty_matrix, lsa.compute_singular_vectors(empty_matrix, 15)
            )
        )
        assert lda.fit_lda(empty_matrix, 5).topics.shape == (0, 5)
    assert (best.model.k, best.coherence) == (5, None)
    assert best.model.ranked_terms(spark).isEmpty()
    assignments = (
        best.model.assign(two_themes)
        .select("dominant_topic_id", "topic_mix")
        .distinct()
    )
    assert collect_sorted_tuples(assignments) == [(-1, [0] * 5)]


def test_classifier_predictions_are_unchanged_after_save_and_load(frame, warehouse):
    rows = (
        [(["yay"], "positive")] * 6 + [(["boo"], "negative")] * 5 + [([], "positive")]
    )
    examples = frame("tokens array<string>, label string", *rows)
    trained = TrainingSet.of(examples).train(NAIVE_BAYES)
    with warehouse.release() as release:
        trained.save(release)
    loaded = Classifier.load(warehouse.snapshot())
    predictions = examples.select("label", trained.prediction(), loaded.prediction())
    assert set(collect_sorted_tuples(predictions)) == {
        ("positive",) * 3,
        ("negative",) * 3,
    }


def test_classifiers_predict_majority_class_without_features(frame):
    examples = frame(
        "tokens array<string>, label string",
        ([], "negative"),
        *[(["a"], "positive")] * 2,
    )
    training_set = TrainingSet.of(examples)
    predictions = examples.select(
        *(training_set.train(name).prediction() for name in TRAINERS)
    )
    assert set(collect_sorted_tuples(predictions)) == {("positive",) * 3}
