"""Non-negative matrix factorisation X ~ WH by alternating least squares.

Each pass solves every block's topic weights W for the current topics H and returns only X'W and
W'W, which are used to update H. W is never stored, and models of several sizes share the passes.
"""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np

from chatterloom.models.matrix import TermMatrix
from chatterloom.models.sparse import SparseRows

log = logging.getLogger(__name__)

# Minimum term weight, so no topic collapses to zero and every known term maps to a topic.
_EPSILON = 1e-12
_MIN_IMPROVEMENT = 1e-3
_FIT_TOLERANCE = 1e-4
_FINAL_TOLERANCE = 1e-10
_MAX_SWEEPS = 200


@dataclass
class NmfResult:
    """Fitted topics, as the L2-normalised columns of a terms x k array, and their fit metrics."""

    topics: np.ndarray
    explained: float = 0.0
    reconstruction_error: float = 0.0
    converged: bool = False


def fit_nmf(
    matrix: TermMatrix,
    singular_vectors: np.ndarray,
    topic_counts: Iterable[int],
    max_passes: int,
) -> dict[int, NmfResult]:
    """Fit one model per topic count, each initialised from the matrix's singular vectors.

    A model converges when a pass improves its explained sum of squares by at most 0.1%.
    """
    fits = {k: NmfResult(_init_topics(singular_vectors[:, :k])) for k in topic_counts}
    active = list(fits.values()) if matrix.width else []
    for passes_left in reversed(range(max_passes)):
        if not active:
            break
        sums = matrix.total(
            partial(_compute_sufficient_stats, [fit.topics for fit in active])
        )
        lengths = [fit.topics.size + fit.topics.shape[1] ** 2 for fit in active]
        *model_stats, (sum_of_squares,) = np.split(sums, np.cumsum(lengths))
        for fit, stats in zip(active, model_stats):
            _update_fit(
                fit,
                stats.reshape(-1, fit.topics.shape[1]),
                sum_of_squares,
                passes_left == 0,
            )
        active = [fit for fit in active if not fit.converged]
    return fits


def infer_topic_weights(rows: SparseRows, topics: np.ndarray) -> np.ndarray:
    """Return the non-negative topic weights that minimise each row's reconstruction error."""
    return non_negative_least_squares(
        topics.T @ topics, rows @ topics, _FINAL_TOLERANCE
    )


def non_negative_least_squares(
    gram: np.ndarray, targets: np.ndarray, tolerance: float
) -> np.ndarray:
    """Minimise w'Gw - 2 t'w subject to w >= 0 for each row t of `targets`, by coordinate descent.

    Convergence is checked per row, so a solution doesn't depend on the other rows in the batch.
    """
    solution = np.zeros(targets.shape)
    diagonal = np.diag(gram)
    divisors = np.where(diagonal == 0, 1, diagonal)[:, None]
    scaled_off_diagonal = np.divide(gram.T - np.diag(diagonal), divisors, order="C")
    scaled_targets = np.divide(targets.T, divisors, order="C")
    rows = np.arange(len(targets))
    is_active = np.ones(len(targets), bool)
    weights = np.zeros(scaled_targets.shape)
    for _ in range(_MAX_SWEEPS):
        active_idx = np.flatnonzero(is_active)
        if len(active_idx) == 1 or 2 * len(active_idx) < len(rows):
            # Duplicate a single row, or numpy would sum it in another order and round differently.
            active_idx = active_idx.repeat(2) if len(active_idx) == 1 else active_idx
            state = rows, weights, scaled_targets, is_active
            rows, weights, scaled_targets, is_active = [
                arr.take(active_idx, -1) for arr in state
            ]
        delta = np.zeros(len(rows))
        for j in np.flatnonzero(diagonal):
            updated = np.einsum("t,tp->p", scaled_off_diagonal[j], weights)
            np.maximum(
                np.subtract(scaled_targets[j], updated, out=updated), 0, out=updated
            )
            delta += np.abs(updated - weights[j])
            weights[j] = updated
        converged = np.flatnonzero(
            is_active & ~(delta > tolerance * weights.max(axis=0))
        )
        solution[rows[converged]], is_active[converged] = (
            weights.take(converged, axis=1).T,
            False,
        )
        if not is_active.any():
            break
    else:
        solution[rows[is_active]] = weights[:, is_active].T
        log.warning(
            "%d rows were still moving after %d sweeps",
            len(set(rows[is_active])),
            _MAX_SWEEPS,
        )
    return solution


def _init_topics(singular_vectors: np.ndarray) -> np.ndarray:
    """Initialise topics from each vector's dominant sign (Boutsidis and Gallopoulos, 2008)."""
    signs = np.sign((singular_vectors * np.abs(singular_vectors)).sum(axis=0))
    return _normalize_topics(singular_vectors * signs)


def _normalize_topics(topics: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(np.maximum(topics, 0), axis=0)
    clipped = np.maximum(topics / np.where(norms > 0, norms, 1), _EPSILON)
    return clipped / np.linalg.norm(clipped, axis=0) if len(clipped) else clipped


def _compute_sufficient_stats(
    models: Sequence[np.ndarray], rows: SparseRows
) -> np.ndarray:
    """Return one flat array of each model's X'W and W'W, followed by the sum of squares of X."""
    split_points = np.cumsum([topics.shape[1] for topics in models])[:-1]
    targets = np.hsplit(rows @ np.hstack(models), split_points)
    weights = [
        non_negative_least_squares(topics.T @ topics, model_targets, _FIT_TOLERANCE)
        for topics, model_targets in zip(models, targets)
    ]
    cross_products = np.hsplit(rows.transposed() @ np.hstack(weights), split_points)
    model_stats = [
        np.vstack([xtw, w.T @ w]).ravel() for xtw, w in zip(cross_products, weights)
    ]
    return np.concatenate([*model_stats, [rows.values @ rows.values]])


def _update_fit(
    fit: NmfResult, stats: np.ndarray, sum_of_squares: float, is_last_pass: bool
) -> None:
    """Record the fit metrics, then update the topics unless converged or on the last pass."""
    xtw, gram = np.vsplit(stats, [len(fit.topics)])
    explained = 2 * np.vdot(xtw, fit.topics) - np.vdot(gram, fit.topics.T @ fit.topics)
    fit.converged = explained - fit.explained <= _MIN_IMPROVEMENT * explained
    fit.explained = float(explained)
    fit.reconstruction_error = float(np.sqrt(max(sum_of_squares - explained, 0)))
    if not (fit.converged or is_last_pass):
        fit.topics = _normalize_topics(
            non_negative_least_squares(gram, xtw, _FIT_TOLERANCE)
        )
