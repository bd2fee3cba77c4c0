"""Latent semantic analysis: truncated SVD of the TF-IDF matrix and the resulting embeddings."""

import logging

import numpy as np
from pyspark.sql import DataFrame

from chatterloom.models.matrix import TermMatrix
from chatterloom.models.vocabulary import Vocabulary, dense_to_list_array
from chatterloom.operators.sampling import SEED

log = logging.getLogger(__name__)

DIMENSIONS = 100

_OVERSAMPLES = 20
_MAX_PASSES = 10
_MIN_IMPROVEMENT = 0.05
_EIGENVALUE_TOLERANCE = 1e-12


def compute_singular_vectors(
    matrix: TermMatrix, num_components: int, seed: int = SEED
) -> np.ndarray:
    """Return the top right singular vectors as columns, ordered by descending singular value.

    Columns beyond the matrix rank are zero. Uses randomized block Krylov iteration (Musco and
    Musco, 2015): each pass multiplies one block by X'X and searches the span of all blocks so
    far, which takes far fewer passes than power iteration.
    """
    components = np.zeros((matrix.width, num_components))
    basis = gram_products = np.empty((matrix.width, 0))
    next_block = np.random.default_rng(seed).standard_normal(
        (matrix.width, num_components + _OVERSAMPLES)
    )
    captured_energy = 0.0
    for _ in range(_MAX_PASSES):
        block = _orthonormalize_block(next_block, basis)
        if not block.size:
            break
        next_block = matrix.total(
            lambda rows: rows.transposed() @ (rows @ block)
        ).reshape(block.shape)
        basis = np.hstack([basis, block])
        gram_products = np.hstack([gram_products, next_block])
        eigenvalues, eigenvectors = _sorted_eigenpairs(basis.T @ gram_products)
        components[:, : min(num_components, len(eigenvalues))] = (
            basis @ eigenvectors[:, :num_components]
        )
        prev_energy = captured_energy
        captured_energy = eigenvalues[:num_components].sum()
        if captured_energy - prev_energy <= _MIN_IMPROVEMENT * captured_energy:
            break
    else:
        log.warning("The directions were still improving after %d passes", _MAX_PASSES)
    return components


def embed_texts(
    texts_df: DataFrame, vocabulary: Vocabulary, components: np.ndarray
) -> DataFrame:
    """Return each `row_id` with its `embedding`: the TF-IDF vector projected onto `components`."""
    embedding = vocabulary.apply(
        lambda rows: dense_to_list_array((rows @ components).astype(np.float32)),
        "array<float>",
    )
    return texts_df.select("row_id", embedding.alias("embedding"))


def _sorted_eigenpairs(
    gram: np.ndarray, scale: float | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues above the numerical tolerance, descending, and their eigenvectors."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    indices = np.flatnonzero(
        eigenvalues
        > _EIGENVALUE_TOLERANCE * (eigenvalues[-1] if scale is None else scale)
    )[::-1]
    return eigenvalues[indices], eigenvectors[:, indices]


def _orthonormalize_block(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormalize `block` against `basis`, with a second pass to correct rounding error."""
    for _ in range(2):
        scale = np.square(block).sum()
        block = block - basis @ (basis.T @ block)
        eigenvalues, eigenvectors = _sorted_eigenpairs(block.T @ block, scale)
        block = block @ (eigenvectors / np.sqrt(eigenvalues))
    return block
