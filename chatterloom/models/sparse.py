"""A per-task block of a sparse document-term matrix, backed by numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from chatterloom.functions.batches import count_terms

_CACHE_BLOCK_ELEMENTS = 1 << 17


@dataclass(frozen=True)
class SparseRows:
    """A CSR-style sparse matrix: row i has `lengths[i]` consecutive column indices and values."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @property
    def offsets(self) -> np.ndarray:
        """The start offset of each row, followed by the end offset of the last row."""
        return np.concatenate([[0], np.cumsum(self.lengths)])

    @property
    def rows(self) -> np.ndarray:
        """The row index of each stored value."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def transposed(self) -> SparseRows:
        order = np.argsort(
            self.columns.astype(np.min_scalar_type(self.width)), kind="stable"
        )
        lengths = np.bincount(self.columns, minlength=self.width)
        return SparseRows(
            lengths, self.rows[order], self.values[order], len(self.lengths)
        )

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        dense = np.ascontiguousarray(dense)
        product = np.zeros((len(self.lengths), dense.shape[1]))
        for rows, columns, values in self.rectangles(dense.shape[1]):
            product[rows] = (values[:, None, :] @ dense.take(columns, axis=0))[:, 0]
        return product

    def rectangles(self, elements_per_entry: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield blocks of non-empty rows of similar length, with zero-padded columns and values.

        Blocks are sized to fit the CPU cache when each entry needs `elements_per_entry` elements.
        """
        offsets = self.offsets
        non_empty = np.flatnonzero(self.lengths)
        alignment = 2 ** np.maximum(np.log2(self.lengths[non_empty]).astype(int) - 2, 0)
        padded_lengths = -(-self.lengths[non_empty] // alignment) * alignment
        columns = np.append(self.columns, 0)
        values = np.append(self.values, 0)
        for length in np.unique(padded_lengths):
            bucket_rows = non_empty[padded_lengths == length]
            positions = np.arange(length)
            block_size = max(1, _CACHE_BLOCK_ELEMENTS // (length * elements_per_entry))
            for start in range(0, len(bucket_rows), block_size):
                rows = bucket_rows[start : start + block_size]
                indices = np.where(
                    positions < self.lengths[rows, None],
                    offsets[rows, None] + positions,
                    -1,
                )
                yield rows, columns[indices], values[indices]


def tfidf_rows(token_lists: pa.Array, terms: pa.Array, idf: np.ndarray) -> SparseRows:
    """Build an L2-normalised TF-IDF row per token list from its unigrams and bigrams in `terms`.

    A term with frequency tf has weight (1 + ln tf) * idf.
    """
    _, rows, columns, term_freqs = count_terms(token_lists, terms)
    weights = (1 + np.log(term_freqs)) * idf[columns]
    norms = np.sqrt(np.bincount(rows, weights**2))
    lengths = np.bincount(rows, minlength=len(token_lists))
    return SparseRows(lengths, columns, weights / norms[rows], len(terms))
