"""Compare the classifiers with exact NumPy reference solutions on the same train/test split."""

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pytest
import regex

from chatterloom.functions.labels import SENTIMENT_LABELS
from chatterloom.plans import sentiment, sentiment_sql
from chatterloom.plans.cleaning_sql import CLEAN_SHORT_POSTS
from chatterloom.plans.features_sql import POST_LANGUAGE
from chatterloom.plans.inputs_sql import NON_BLANK_POSTS

LABELS = np.array(SENTIMENT_LABELS)


def count_terms(text: str) -> Counter:
    tokens = regex.findall(r"[\p{L}\p{N}_]{2,}", text.lower())
    return Counter(tokens + [" ".join(pair) for pair in pairwise(tokens)])


@dataclass
class ReferenceTrainer:
    """Build dense TF-IDF features from labelled texts and fit exact reference models on them."""

    texts: list[str]
    labels: list[str]

    def __post_init__(self):
        n = len(self.texts)
        doc_freq = Counter(term for text in self.texts for term in count_terms(text))
        self.idf = {
            t: np.log((1 + n) / (1 + df)) + 1
            for t, df in doc_freq.items()
            if 5 <= df <= n / 2
        }
        self.features = self.weigh(self.texts)
        self.targets = np.array(self.labels)[:, None] == LABELS
        self.balance = (self.targets @ (n / 3 / self.targets.sum(axis=0)))[:, None]

    def weigh(self, texts: list[str]) -> np.ndarray:
        vocabulary = {term: index for index, term in enumerate(self.idf)}
        weights = np.zeros((len(texts), len(vocabulary)))
        for row, text in zip(weights, texts):
            for term, count in count_terms(text).items():
                if term in vocabulary:
                    row[vocabulary[term]] = (1 + np.log(count)) * self.idf[term]
        return weights / np.maximum(
            np.linalg.norm(weights, axis=1, keepdims=True), 1e-12
        )

    def naive_bayes(self, texts: list[str]) -> np.ndarray:
        counts = self.features.T @ self.targets + 1
        scores = self.weigh(texts) @ np.log(counts / counts.sum(axis=0))
        return LABELS[(scores + np.log(self.targets.mean(axis=0))).argmax(axis=1)]

    def logistic_regression(self, texts: list[str]) -> np.ndarray:
        def loss_gradient(scores: np.ndarray) -> np.ndarray:
            return (
                np.exp(scores) / np.exp(scores).sum(axis=1, keepdims=True)
                - self.targets
            )

        return self._minimise(loss_gradient, 0.5, texts)

    def squared_hinge(self, texts: list[str]) -> np.ndarray:
        signs = 2 * self.targets - 1
        return self._minimise(
            lambda s: -2 * signs * np.maximum(1 - signs * s, 0), 2, texts
        )

    def _minimise(
        self, loss_gradient: Callable, curvature: float, texts: list[str]
    ) -> np.ndarray:
        design = np.column_stack([self.features, np.ones(len(self.texts))])
        l2_mask = np.append(np.ones(len(self.idf)), 0)[:, None]
        smoothness = (
            curvature * np.linalg.norm(design * np.sqrt(self.balance), 2) ** 2 + 1
        )
        momentum = 1 - 2 / (np.sqrt(smoothness) + 1)
        weights = lookahead = np.zeros((design.shape[1], 3))
        for _ in range(10_000):
            gradient = (
                design.T @ (self.balance * loss_gradient(design @ lookahead))
                + l2_mask * lookahead
            )
            if np.linalg.norm(gradient) < 1e-2:
                return LABELS[
                    (self.weigh(texts) @ lookahead[:-1] + lookahead[-1]).argmax(axis=1)
                ]
            weights, prev_weights = lookahead - gradient / smoothness, weights
            lookahead = weights + momentum * (weights - prev_weights)
        raise AssertionError("gradient descent did not converge")


def macro_f1(labels: np.ndarray, predicted: np.ndarray) -> float:
    y_true = labels[:, None] == LABELS
    y_pred = predicted[:, None] == LABELS
    return np.mean(
        2 * (y_true & y_pred).sum(axis=0) / (y_true.sum(axis=0) + y_pred.sum(axis=0))
    )


def column_to_array(rows: list[dict], name: str) -> np.ndarray:
    return np.array(
        [row[name] for row in sorted(rows, key=lambda row: row["row_id"])], object
    )


@pytest.fixture(scope="module")
def examples(dataset) -> list[dict]:
    dataset.start([sentiment.stratified_split, sentiment.gold_evaluation])
    dataset.start([sentiment.sentiment_benchmark, sentiment.nb_classifier])
    dataset.start([sentiment.logreg_classifier, sentiment.svm_classifier])
    dataset.start([sentiment.score_with_saved_model, sentiment.gold_sample])
    texts = {row["row_id"]: row["post_text"] for row in dataset.sql(CLEAN_SHORT_POSTS)}
    return [
        {**row, "text": texts[row["row_id"]]}
        for row in dataset.rows(sentiment.stratified_split)
    ]


@pytest.fixture(scope="module")
def training(examples) -> ReferenceTrainer:
    train_rows = [row for row in examples if row["split"] == "train"]
    return ReferenceTrainer(
        column_to_array(train_rows, "text"), column_to_array(train_rows, "label")
    )


def held_out_f1(examples: list[dict], predicted: np.ndarray) -> float:
    test_mask = column_to_array(examples, "split") == "test"
    return macro_f1(column_to_array(examples, "label")[test_mask], predicted[test_mask])


def test_split_holds_out_20_percent_of_each_label(dataset, examples):
    class_sizes = {
        row["label"]: row["examples"]
        for row in dataset.sql(sentiment_sql.CLASS_BALANCE)
    }
    test_counts = Counter(row["label"] for row in examples if row["split"] == "test")
    assert Counter(row["label"] for row in examples) == class_sizes
    assert test_counts == {
        label: round(size / 5) for label, size in class_sizes.items()
    }


def test_naive_bayes_matches_reference_exactly(dataset, examples, training):
    predicted = column_to_array(dataset.rows(sentiment.nb_classifier), "predicted")
    assert (predicted == training.naive_bayes(column_to_array(examples, "text"))).all()


def test_logistic_regression_agrees_with_reference(dataset, examples, training):
    predicted = column_to_array(dataset.rows(sentiment.logreg_classifier), "predicted")
    assert (
        predicted == training.logistic_regression(column_to_array(examples, "text"))
    ).mean() >= 0.98


def test_svm_f1_is_within_tolerance_of_reference(dataset, examples, training):
    predicted = column_to_array(dataset.rows(sentiment.svm_classifier), "predicted")
    expected = training.squared_hinge(column_to_array(examples, "text"))
    assert held_out_f1(examples, predicted) >= held_out_f1(examples, expected) - 0.05


def test_saved_model_predictions_agree_with_reference(dataset, examples):
    full_trainer = ReferenceTrainer(
        column_to_array(examples, "text"), column_to_array(examples, "label")
    )
    expected = full_trainer.logistic_regression(
        column_to_array(dataset.sql(NON_BLANK_POSTS), "content")
    )
    predicted = column_to_array(
        dataset.rows(sentiment.score_with_saved_model), "predicted"
    )
    assert (predicted == expected).mean() >= 0.98


def test_benchmark_ranks_all_models_on_test_split(dataset, examples):
    leaderboard = sorted(
        dataset.rows(sentiment.sentiment_benchmark), key=lambda row: row["place"]
    )
    scores = {row["model"]: row["macro_f1"] for row in leaderboard}
    supervised = [row for row in leaderboard if row["family"] == "supervised"]
    assert len(scores) == 6
    assert list(scores.values()) == sorted(scores.values(), reverse=True)
    assert [row["saved"] for row in supervised] == [True, False, False]
    assert all(row["macro_f1"] > scores["majority_baseline"] for row in supervised)
    assert {row["test_rows"] for row in leaderboard} == {
        (column_to_array(examples, "split") == "test").sum()
    }
    predicted = column_to_array(dataset.rows(sentiment.nb_classifier), "predicted")
    assert scores["tfidf_nb"] == pytest.approx(held_out_f1(examples, predicted))


def test_gold_ranking_is_consistent_with_confusion_matrix(dataset, examples):
    ranking = {row["model"]: row for row in dataset.rows(sentiment.gold_evaluation)}
    assert set(ranking) == {"lexicon_compound", "lexicon_polarity", "tfidf_supervised"}
    for model in ("lexicon_compound", "lexicon_polarity"):
        label_pairs = [
            (row["gold_label"], predicted)
            for row in dataset.sql(sentiment_sql.GOLD_CONFUSION_MATRIX)
            for predicted in SENTIMENT_LABELS
            for _ in range(row[f"predicted_{predicted}"] * (row["model"] == model))
        ]
        assert ranking[model]["gold_rows"] == len(label_pairs)
        assert ranking[model]["macro_f1"] == pytest.approx(
            macro_f1(*np.array(label_pairs).T)
        )
    best = max(ranking.values(), key=lambda row: row["macro_f1"])
    assert [row for row in ranking.values() if row["is_production"]] == [best]


def test_gold_sample_shuffles_90_unmodified_english_posts_per_platform(
    dataset, examples
):
    sheet = sorted(
        dataset.rows(sentiment.gold_sample), key=lambda row: row["sheet_order"]
    )
    fields = ("row_id", "platform", "keyword", "content")
    english_posts = dataset.sql(
        f"FROM posts JOIN ({POST_LANGUAGE}) USING (row_id) WHERE lang = 'en'"
    )
    sampled, candidates = (
        {tuple(map(row.get, fields)) for row in rows} for rows in (sheet, english_posts)
    )
    assert len(sampled) == 180
    assert sampled <= candidates
    assert [row["sheet_order"] for row in sheet] == list(range(1, 181))
    assert Counter(row["draw_no"] for row in sheet) == dict.fromkeys(range(1, 91), 2)
    assert 60 < sum(a["platform"] != b["platform"] for a, b in pairwise(sheet)) < 120
