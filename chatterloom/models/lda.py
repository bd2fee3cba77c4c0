"""Latent Dirichlet allocation by batch variational Bayes (Blei, Ng and Jordan, 2003).

Reuses the cached term matrix of the other topic models and vectorizes inference over blocks of
posts, which is several times faster than the per-document inference in `pyspark.ml`.
"""

import logging
from dataclasses import dataclass
from functools import partial

import numpy as np

from chatterloom.models.matrix import TermMatrix
from chatterloom.models.sparse import SparseRows
from chatterloom.operators.sampling import SEED

log = logging.getLogger(__name__)

MAX_PASSES = 20
INFERENCE_TOLERANCE = 1e-3
MAX_INFERENCE_STEPS = 2_000

_WARM_UP_PASSES = 5
_MIN_IMPROVEMENT = 1e-3
_MIN_ACTIVE_POSTS = 200
# Carried-over posts are padded to the next batch's width, so this limits that batch's growth.
_MAX_CARRYOVER_RATIO = 4


@dataclass(frozen=True)
class LdaResult:
    """Fitted topics, stored as a terms x k array whose columns each sum to 1.

    `perplexity` is computed on the training posts using their inferred topic mixtures. `unsettled`
    counts the posts that reached the step limit without converging, summed over all passes.
    """

    topics: np.ndarray
    perplexity: float
    unsettled: int = 0


def fit_lda(matrix: TermMatrix, k: int, seed: int = SEED) -> LdaResult:
    """Fit k topics, treating term weights as counts and setting both Dirichlet priors to 1 / k."""
    strengths = np.random.default_rng(seed).gamma(100.0, 0.01, (matrix.width, k))
    result = LdaResult(strengths, np.inf)
    for pass_idx in range(MAX_PASSES if matrix.width else 0):
        stats = matrix.total(partial(_compute_sufficient_stats, strengths))
        log_likelihood, total_weight, n_unconverged = stats[-3:]
        previous = result.perplexity
        perplexity = float(np.exp(-log_likelihood / total_weight))
        topics = strengths / strengths.sum(axis=0)
        result = LdaResult(topics, perplexity, result.unsettled + int(n_unconverged))
        if (
            pass_idx >= _WARM_UP_PASSES
            and abs(previous - perplexity) <= _MIN_IMPROVEMENT * perplexity
        ):
            break
        strengths = 1 / k + stats[:-3].reshape(strengths.shape)
    if result.unsettled:
        log.warning(
            "%d mixtures had not settled after %d steps",
            result.unsettled,
            MAX_INFERENCE_STEPS,
        )
    return result


def _compute_sufficient_stats(strengths: np.ndarray, rows: SparseRows) -> np.ndarray:
    """Return flat term-topic counts, then log-likelihood, total weight and unconverged post count.

    Batch arrays are indexed by post, then term within the post, then topic.
    """
    exp_elog_beta = exp_digamma(strengths) / exp_digamma(strengths.sum(axis=0))
    topics = strengths / strengths.sum(axis=0)
    k = strengths.shape[1]
    batches = list(rows.rectangles(k))
    gamma, n_unconverged = _infer_topic_weights(
        exp_elog_beta, batches, len(rows.lengths)
    )
    stats = np.zeros((k, rows.width))
    log_likelihood = 0.0
    for posts, terms, weights in batches:
        batch_gamma = gamma.take(posts, axis=0)
        exp_elog_theta = exp_digamma(batch_gamma)
        mixtures = batch_gamma / (batch_gamma @ np.ones(k))[:, None]
        # Unlike matmul, einsum rounds all terms the same way, so indistinguishable terms stay tied.
        scaled = weights / np.einsum(
            "pwt,pt->pw", exp_elog_beta.take(terms, axis=0), exp_elog_theta
        )
        term_indices = terms.T.astype(np.intp, order="C").ravel()
        scaled_t = scaled.T.copy()
        for topic_stats, topic_factors in zip(stats, exp_elog_theta.T.copy()):
            topic_stats += np.bincount(
                term_indices, (scaled_t * topic_factors).ravel(), rows.width
            )
        term_probs = _weighted_sum_per_term(topics.take(terms, axis=0), mixtures)
        log_likelihood += np.vdot(weights, np.log(np.minimum(term_probs, 1)))
    totals = [log_likelihood, rows.values.sum(), n_unconverged]
    return np.concatenate([(stats.T * exp_elog_beta).ravel(), totals])


def _infer_topic_weights(
    exp_elog_beta: np.ndarray, batches: list[tuple[np.ndarray, ...]], count: int
) -> tuple[np.ndarray, int]:
    """Return each post's variational topic weights (gamma) and the number of unconverged posts.

    Each post converges independently, once its mean absolute change falls below the tolerance.
    Slow-converging posts carry over to the next batch to avoid iterating on nearly empty batches.
    """
    k = exp_elog_beta.shape[1]
    result = np.ones((count, k))
    n_unconverged = 0
    carryover = ()
    remaining_steps = np.full(count, MAX_INFERENCE_STEPS)
    batch_sizes = [len(posts) for posts, _, _ in batches]
    for batch, next_size in zip(batches, [*batch_sizes[1:], 0]):
        posts, terms, weights = (
            map(_pad_and_stack, carryover, batch) if carryover else batch
        )
        batch_beta = exp_elog_beta.take(terms, axis=0)
        gamma = result.take(posts, axis=0)
        max_carryover = min(_MIN_ACTIVE_POSTS, _MAX_CARRYOVER_RATIO * next_size)
        active = np.ones(len(posts), bool)
        steps = 0
        min_step_limit = remaining_steps[posts].min()
        while (n_active := np.count_nonzero(active)) > max_carryover:
            if 5 * n_active < 4 * len(posts):
                state = _filter_rows(
                    active, posts, terms, weights, batch_beta, gamma, active
                )
                posts, terms, weights, batch_beta, gamma, active = state
            gamma, delta = _update_topic_weights(batch_beta, weights, gamma)
            done = active & (delta < k * INFERENCE_TOLERANCE)
            steps = steps + 1
            if steps >= min_step_limit:
                exhausted = active & ~done & (remaining_steps[posts] <= steps)
                done = done | exhausted
                n_unconverged = n_unconverged + np.count_nonzero(exhausted)
            done_posts, final_gamma = _filter_rows(done, posts, gamma)
            result[done_posts], active = final_gamma, active ^ done
        *carryover, carryover_gamma = _filter_rows(active, posts, terms, weights, gamma)
        result[carryover[0]] = carryover_gamma
        remaining_steps[carryover[0]] -= steps
    return result, n_unconverged


def _update_topic_weights(
    exp_elog_beta: np.ndarray, weights: np.ndarray, gamma: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run one variational update and return the new topic weights and each post's L1 change."""
    exp_elog_theta = exp_digamma(gamma)
    k = gamma.shape[1]
    normalizer = _weighted_sum_per_term(exp_elog_beta, exp_elog_theta)
    new_gamma = (
        np.divide(weights, normalizer, out=normalizer)[:, None, :] @ exp_elog_beta
    )[:, 0]
    new_gamma *= exp_elog_theta
    new_gamma += 1 / k
    delta = np.subtract(new_gamma, gamma, out=exp_elog_theta)
    return new_gamma, np.abs(delta, out=delta) @ np.ones(k)


def _weighted_sum_per_term(values: np.ndarray, topic_weights: np.ndarray) -> np.ndarray:
    """For each post and term, sum `values` over topics, weighted by the post's topic weights."""
    return (values @ topic_weights[:, :, None])[:, :, 0]


def _filter_rows(mask: np.ndarray, *arrays: np.ndarray) -> list[np.ndarray]:
    (indices,) = mask.nonzero()
    return [array.take(indices, axis=0) for array in arrays]


def _pad_and_stack(narrow: np.ndarray, wide: np.ndarray) -> np.ndarray:
    """Concatenate the rows of both arrays, zero-padding `narrow` to the width of `wide`."""
    if narrow.shape[1:] != wide.shape[1:]:
        narrow = np.pad(narrow, [(0, 0), (0, wide.shape[1] - narrow.shape[1])])
    return np.concatenate([narrow, wide])


def exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate exp(digamma(x)) for x > 0 to five digits, using a truncated series at x + 3.

    The shift back to x, -1/x - 1/(x + 1) - 1/(x + 2), uses a common denominator because division
    is slow.
    """
    y, product = x + 2.5, x + 2
    product *= x
    shift = product * -3
    shift -= 2
    product *= x + 1
    shift /= product
    inverse = np.divide(1, y, out=product)
    series = np.square(inverse)
    series *= -37 / 5760
    series += 1 / 24
    series *= inverse
    series += y
    series *= np.exp(shift, out=shift)
    return series
