"""Validate the topic models against dense NumPy references built from the same TF-IDF weights."""

import math
from collections import Counter
from dataclasses import dataclass
from datetime import timedelta
from itertools import combinations
from statistics import fmean

import numpy as np
import pytest

from chatterloom.jobs.features import MART_COLUMNS
from chatterloom.plans import (
    features_sql,
    mart,
    reports,
    sentiment_sql,
    topics,
    topics_sql,
    trends,
)
from chatterloom.plans.inputs_sql import NON_BLANK_POSTS
from chatterloom.plans.trends_sql import (
    KEYWORD_OVER_TIME,
    SENTIMENT_OVER_TIME,
    VOLUME_OVER_TIME,
)
from tests.support import assert_same_rows


@dataclass(frozen=True)
class Corpus:
    """All non-blank posts with their dense TF-IDF matrix and an English-language mask."""

    posts: list[dict]
    columns: dict[str, int]
    weights: np.ndarray
    is_english: np.ndarray
    energies: np.ndarray

    @property
    def fitted(self) -> np.ndarray:
        return self.weights[self.is_english]

    def coherence(self, topic_terms: list[list[str]]) -> float:
        has_term = self.fitted > 0

        def score_pair(a: str, b: str) -> float:
            has_a = has_term[:, self.columns[a]]
            has_b = has_term[:, self.columns[b]]
            return math.log(((has_a & has_b).sum() + 1) / has_a.sum())

        return fmean(
            fmean(score_pair(*pair) for pair in combinations(terms, 2))
            for terms in topic_terms
        )

    def topic_matrix(self, rows: list[dict], value_col: str) -> np.ndarray:
        matrix = np.full((9, len(self.columns)), np.nan)
        for row in rows:
            matrix[row["topic_id"], self.columns[row["term"]]] = row[value_col]
        return matrix


@pytest.fixture(scope="module")
def corpus(dataset) -> Corpus:
    dataset.start(
        [mart.build_feature_mart, topics.topic_model_run, topics.topic_k_selection]
    )
    dataset.start([topics.nmf_topics, topics.dominant_topic, topics.lda_topics])
    dataset.start(
        [topics.lsa_embeddings, trends.topic_over_time, trends.emerging_topics]
    )
    dataset.start([reports.topic_by_keyword, reports.engagement_by_topic])
    dataset.start([trends.publish_trend_tables, topics.topic_terms])
    posts_sql = (
        f"FROM ({NON_BLANK_POSTS}) JOIN ({features_sql.POST_LANGUAGE}) USING (row_id)"
    )
    posts = sort_by_row_id(dataset.sql(posts_sql))
    term_index = {
        row["term"]: i for i, row in enumerate(dataset.sql(topics_sql.TOPIC_VOCABULARY))
    }
    post_index = {post["row_id"]: i for i, post in enumerate(posts)}
    weights = np.zeros((len(posts), len(term_index)))
    for row in dataset.sql(topics_sql.TFIDF_WEIGHTS):
        weights[post_index[row["row_id"]], term_index[row["term"]]] = row["weight"]
    is_english = np.array([post["lang"] == "en" for post in posts])
    eigenvalues = np.linalg.eigvalsh(weights[is_english].T @ weights[is_english])[::-1]
    return Corpus(posts, term_index, weights, is_english, eigenvalues)


@pytest.fixture(scope="module")
def topical_posts(dataset, corpus) -> list[dict]:
    """Return posts with an assigned topic. Fits are deterministic, so all queries must agree."""
    assignments = sort_by_row_id(dataset.rows(topics.dominant_topic))
    return [
        {**post, **row}
        for post, row in zip(corpus.posts, assignments)
        if row["topic_weight"]
    ]


@pytest.fixture(scope="module")
def recent_posts(corpus, topical_posts) -> list[dict]:
    cutoff = max(
        p["published_date"] for p in corpus.posts if p["published_date"]
    ) - timedelta(84)
    return [
        {**post, "week": day - timedelta(day.weekday())}
        for post in topical_posts
        if (day := post["published_date"]) and day >= cutoff
    ]


def sort_by_row_id(rows: list[dict]) -> list[dict]:
    return sorted(rows, key=lambda row: row["row_id"])


def count_posts_by_key(rows: list[dict], *keys: str) -> Counter:
    """Count posts per key from either individual posts or pre-aggregated rows."""
    counts = Counter()
    for row in rows:
        counts[tuple(row[key] for key in keys)] += row.get("posts", 1)
    return counts


def assert_terms_are_ranked(rows: list[dict], value_col: str) -> None:
    sorted_rows = sorted(
        rows, key=lambda row: (row["topic_id"], -row[value_col], row["term"])
    )
    assert [row["term_rank"] for row in sorted_rows] == list(
        range(1, len(rows) // 9 + 1)
    ) * 9


def solve_topic_mixtures(weights: np.ndarray, components: np.ndarray) -> np.ndarray:
    gram = components @ components.T
    targets = weights @ components.T
    mixtures = np.zeros(targets.shape)
    step_size = 1 / np.linalg.norm(gram, 2)
    for _ in range(500):
        mixtures = np.maximum(mixtures - step_size * (mixtures @ gram - targets), 0)
    return mixtures


def test_nmf_is_close_to_optimal_low_rank_approximation(dataset, corpus):
    rows = dataset.rows(topics.nmf_topics)
    components = corpus.topic_matrix(rows, "weight")
    residual = (
        corpus.fitted - solve_topic_mixtures(corpus.fitted, components) @ components
    )
    assert (components >= 0).all()
    assert (
        corpus.energies.sum() - np.square(residual).sum()
        >= 0.9 * corpus.energies[:9].sum()
    )
    assert_terms_are_ranked(rows, "weight")


def test_topic_terms_match_top_ten_nmf_terms(dataset, corpus):
    expected = {
        (row["topic_id"], row["term_rank"], row["term"], 11 - row["term_rank"])
        for row in dataset.rows(topics.nmf_topics)
        if row["term_rank"] <= 10
    }
    assert {tuple(row.values()) for row in dataset.rows(topics.topic_terms)} == expected


def test_assigns_optimal_mixture_and_dominant_topic_to_each_post(dataset, corpus):
    terms = sorted(dataset.rows(topics.nmf_topics), key=lambda row: row["term_rank"])
    labels = [
        f"T{topic}: "
        + ", ".join([row["term"] for row in terms if row["topic_id"] == topic][:4])
        for topic in range(9)
    ]
    rows = sort_by_row_id(dataset.rows(topics.dominant_topic))
    mixtures = np.array([row["topic_mix"] for row in rows])
    expected = solve_topic_mixtures(
        corpus.weights, corpus.topic_matrix(terms, "weight")
    )
    assert mixtures == pytest.approx(expected, abs=1e-6)
    for row, mixture, has_terms in zip(rows, mixtures, corpus.weights.any(axis=1)):
        actual = (
            row["dominant_topic_id"],
            row["dominant_topic_label"],
            row["topic_weight"],
        )
        if has_terms:
            topic_id = mixture.argmax()
            assert actual == (
                topic_id,
                labels[topic_id],
                pytest.approx(mixture[topic_id] / mixture.sum()),
            )
        else:
            assert actual == (-1, "no_topic", 0)


def test_duplicate_content_gets_identical_mixtures(topical_posts):
    distinct = {(post["content"], tuple(post["topic_mix"])) for post in topical_posts}
    assert (
        len(distinct)
        == len({post["content"] for post in topical_posts})
        < len(topical_posts)
    )


def test_k_selection_reports_reconstruction_error_and_maximises_coherence(
    dataset, corpus
):
    rows = sorted(dataset.rows(topics.topic_k_selection), key=lambda row: row["k"])
    assert (
        [len(row["top_terms"]) for row in rows]
        == [row["k"] for row in rows]
        == [*range(5, 16)]
    )
    for row in rows:
        explained = corpus.energies.sum() - row["reconstruction_err"] ** 2
        assert 0.9 <= explained / corpus.energies[: row["k"]].sum() <= 1
        assert row["coherence"] == pytest.approx(corpus.coherence(row["top_terms"]))
    assert [row for row in rows if row["chosen"]] == [
        max(rows, key=lambda row: row["coherence"])
    ]


def test_lda_log_likelihood_gain_is_at_least_half_of_keyword_baseline_gain(
    dataset, corpus
):
    rows = dataset.rows(topics.lda_topics)
    components = corpus.topic_matrix(rows, "probability")
    train_weights = corpus.fitted
    assert (components > 0).all()
    assert components.sum(axis=1) == pytest.approx(np.ones(9))
    assert_terms_are_ranked(rows, "probability")

    def compute_unigram_log_likelihood(weights: np.ndarray) -> float:
        term_totals = weights.sum(axis=0)[weights.any(axis=0)]
        return term_totals @ np.log(term_totals / term_totals.sum())

    post_idx, term_idx = train_weights.nonzero()
    mixtures = np.ones((len(train_weights), 9))
    for _ in range(100):
        expected_counts = mixtures[post_idx] * components.T[term_idx]
        expected_counts *= (
            train_weights[post_idx, term_idx] / expected_counts.sum(axis=1)
        )[:, None]
        mixtures = np.column_stack(
            [
                np.bincount(post_idx, counts, len(train_weights))
                for counts in expected_counts.T
            ]
        )
    likelihoods = (mixtures[post_idx] * components.T[term_idx]).sum(axis=1) / mixtures[
        post_idx
    ].sum(axis=1)
    keywords = np.array([str(post["keyword"]) for post in corpus.posts])[
        corpus.is_english
    ]
    keyword_loglik = sum(
        compute_unigram_log_likelihood(train_weights[keywords == keyword])
        for keyword in set(keywords)
    )
    corpus_loglik = compute_unigram_log_likelihood(train_weights)
    assert (
        train_weights[post_idx, term_idx] @ np.log(likelihoods) - corpus_loglik
        >= (keyword_loglik - corpus_loglik) / 2
    )


def test_lsa_embeddings_capture_top_components_in_descending_order(dataset, corpus):
    rows = sort_by_row_id(dataset.rows(topics.lsa_embeddings))
    embeddings = np.array([row["embedding"] for row in rows])
    component_energies = np.square(embeddings[corpus.is_english]).sum(axis=0)
    assert embeddings.shape == (len(corpus.posts), 100)
    assert 0.95 <= component_energies.sum() / corpus.energies[:100].sum() <= 1.0001
    assert (np.diff(component_energies) <= 1e-4).all()
    assert np.linalg.norm(embeddings, axis=1).max() <= 1.0001
    assert not embeddings[~corpus.weights.any(axis=1)].any()


def test_topic_job_compares_lda_and_nmf_at_selected_k(dataset, corpus):
    lda, nmf = sorted(
        dataset.rows(topics.topic_model_run), key=lambda row: row["model"]
    )
    (chosen,) = (row for row in dataset.rows(topics.topic_k_selection) if row["chosen"])
    assert lda["k"] == nmf["k"] == chosen["k"]
    assert nmf["top_terms"] == chosen["top_terms"]
    assert nmf["perplexity"] is None
    assert 1 <= lda["perplexity"] < len(corpus.columns)
    for row in (lda, nmf):
        assert (row["fitted_posts"], row["vocabulary_terms"]) == corpus.fitted.shape
        assert [len(set(terms)) for terms in row["top_terms"]] == [10] * row["k"]
        assert row["umass_coherence"] == pytest.approx(
            corpus.coherence(row["top_terms"])
        )


@pytest.mark.parametrize(
    "statement",
    [
        NON_BLANK_POSTS,
        features_sql.DENSE_POST_ID,
        features_sql.MODELLING_TEXT,
        features_sql.TEXT_STRUCTURE,
        features_sql.POST_LANGUAGE,
        features_sql.DATE_PARTS,
        features_sql.RANKED_POSTS,
        sentiment_sql.LEXICON_POLARITY,
        sentiment_sql.POST_SENTIMENT,
    ],
    ids=[
        "post",
        "id",
        "text",
        "structure",
        "language",
        "date",
        "engagement",
        "polarity",
        "label",
    ],
)
def test_mart_features_match_reference_sql(dataset, corpus, statement):
    actual = dataset.rows(mart.build_feature_mart)
    expected = dataset.sql(statement)
    common_cols = [name for name in MART_COLUMNS if name in expected[0]]
    assert_same_rows(
        *(
            [{c: row[c] for c in common_cols} for row in rows]
            for rows in (actual, expected)
        )
    )


def test_mart_assigns_topic_if_and_only_if_post_has_known_terms(dataset, corpus):
    rows = sort_by_row_id(dataset.rows(mart.build_feature_mart))
    assert tuple(rows[0]) == MART_COLUMNS
    assert [row["dominant_topic_id"] >= 0 for row in rows] == corpus.weights.any(
        axis=1
    ).tolist()


def test_topics_are_counted_per_week(dataset, recent_posts):
    keys = ("week", "dominant_topic_id", "dominant_topic_label")
    assert count_posts_by_key(
        dataset.rows(trends.topic_over_time), *keys
    ) == count_posts_by_key(recent_posts, *keys)


def test_topics_are_counted_per_keyword(dataset, topical_posts):
    keys = ("keyword", "dominant_topic_id", "dominant_topic_label")
    expected = count_posts_by_key(
        [post for post in topical_posts if post["keyword"]], *keys
    )
    assert count_posts_by_key(dataset.rows(reports.topic_by_keyword), *keys) == expected


def test_emerging_topics_compare_shares_between_period_halves(dataset, recent_posts):
    days = [post["published_date"].toordinal() for post in recent_posts]
    midpoint = (min(days) + max(days)) / 2
    early_counts, late_counts = Counter(), Counter()
    for post, day in zip(recent_posts, days):
        (early_counts if day < midpoint else late_counts)[
            post["dominant_topic_id"]
        ] += 1
    rows = sorted(dataset.rows(trends.emerging_topics), key=lambda row: row["place"])
    changes = [
        100
        * (
            late_counts[topic] / late_counts.total()
            - early_counts[topic] / early_counts.total()
        )
        for topic in (row["dominant_topic_id"] for row in rows)
    ]
    assert [row["change_pct_points"] for row in rows] == pytest.approx(changes)
    assert changes == sorted(changes, reverse=True)
    assert [row["rising"] - row["declining"] for row in rows] == [
        1,
        1,
        1,
        0,
        0,
        0,
        0,
        -1,
        -1,
    ]


def test_topics_are_ranked_by_engagement(dataset, topical_posts):
    percentiles = {
        r["row_id"]: r["engagement_pct"] for r in dataset.sql(features_sql.RANKED_POSTS)
    }
    rows = sorted(
        dataset.rows(reports.engagement_by_topic), key=lambda row: row["place"]
    )
    means = [
        fmean(
            percentiles[p["row_id"]]
            for p in topical_posts
            if p["dominant_topic_id"] == topic
        )
        for topic in (row["dominant_topic_id"] for row in rows)
    ]
    assert [row["avg_engagement_pct"] for row in rows] == pytest.approx(means)
    assert means == sorted(means, reverse=True)


def test_published_trend_tables_match_expected_weekly_totals(dataset, recent_posts):
    totals = {
        "volume_posts": count_posts_by_key(dataset.sql(VOLUME_OVER_TIME), "week"),
        "sentiment_posts": count_posts_by_key(dataset.sql(SENTIMENT_OVER_TIME), "week"),
        "keyword_posts": count_posts_by_key(dataset.sql(KEYWORD_OVER_TIME), "week"),
        "topic_posts": count_posts_by_key(recent_posts, "week"),
    }
    expected = [
        {"week": week[0], **{name: counts[week] for name, counts in totals.items()}}
        for week in totals["volume_posts"]
    ]
    assert_same_rows(dataset.rows(trends.publish_trend_tables), expected)


def test_new_posts_are_scored_with_historical_vocabulary(dataset):
    (latest,) = dataset.sql(
        f"SELECT max(published_date) AS day FROM ({NON_BLANK_POSTS})"
    )
    cutoff = latest["day"] - timedelta(7)
    is_new = f"coalesce(published_date > '{cutoff}', false)"
    vocabulary_sql = f"""WITH posts AS (FROM main.posts WHERE NOT {is_new})
        SELECT term, idf FROM ({topics_sql.TOPIC_VOCABULARY})"""
    expected = dataset.sql(f"""
        SELECT row_id, {is_new} AS is_new, count(idf) AS known_terms,
            count(term) - count(idf) AS unknown_terms
        FROM ({NON_BLANK_POSTS}) LEFT JOIN ({topics_sql.TOPIC_TERM_COUNTS}) USING (row_id)
        LEFT JOIN ({vocabulary_sql}) USING (term) GROUP BY ALL""")
    rows = dataset.rows(topics.assign_topics_to_new_posts)
    assert_same_rows((dict(list(row.items())[:4]) for row in rows), expected)
    assert any(row["is_new"] and row["known_terms"] for row in rows)
    for row in rows:
        expected_topic_id = np.argmax(row["topic_mix"]) if row["known_terms"] else -1
        assert (
            len(row["topic_mix"]) == 9 and row["dominant_topic_id"] == expected_topic_id
        )
