"""Compare batched LDA inference with per-post inference."""

import numpy as np
import pytest

from chatterloom.models import lda
from chatterloom.models.sparse import SparseRows


def test_batched_inference_shares_iterations_and_matches_per_post_results(monkeypatch):
    rng = np.random.default_rng(0)
    topic_weights = rng.gamma(1.0, 10.0, (60, 6)) + 1
    lengths = rng.integers(1, 40, 400)
    posts = [
        (rng.choice(60, length, replace=False), rng.random(length))
        for length in lengths
    ]
    calls, exp_digamma = [], lda.exp_digamma
    monkeypatch.setattr(lda, "exp_digamma", lambda x: calls.append(1) or exp_digamma(x))

    def run_inference(batch: list) -> tuple[np.ndarray, int]:
        calls.clear()
        sizes = np.array([len(terms) for terms, _ in batch])
        rows = SparseRows(sizes, *map(np.concatenate, zip(*batch)), 60)
        return lda._compute_sufficient_stats(topic_weights, rows), len(calls)

    per_post_stats, per_post_steps = zip(*(run_inference([post]) for post in posts))
    batch_stats, batch_steps = run_inference(posts)
    assert batch_stats == pytest.approx(sum(per_post_stats), rel=1e-9)
    assert batch_steps < 2 * max(per_post_steps)


def test_always_cooccurring_terms_have_identical_sufficient_stats():
    rng = np.random.default_rng(0)
    topic_weights = rng.gamma(1.0, 10.0, (7, 9)) + 1
    term_weights = rng.random((5, 7))
    topic_weights[6], term_weights[:, 6] = topic_weights[0], term_weights[:, 0]
    rows = SparseRows(np.full(5, 7), np.tile(np.arange(7), 5), term_weights.ravel(), 7)
    stats = lda._compute_sufficient_stats(topic_weights, rows)[:-3].reshape(7, 9)
    assert (stats[6] == stats[0]).all()
