"""Vectorized term counting and inverted indexing over Arrow batches of token lists.

Spark could do this by shuffling every token, or with higher-order functions, which it interprets
element by element. Both take several times as long as sorting integer codes inside the task.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

POSTINGS_PER_LIST = 256


class TermCounts(NamedTuple):
    """A sparse document-term matrix, sorted by document index and term code.

    Document `texts[i]` contains the term `terms[codes[i]]` with frequency `uses[i]`.
    """

    terms: pa.Array
    texts: np.ndarray
    codes: np.ndarray
    uses: np.ndarray


def count_terms(token_lists: pa.Array, terms: pa.Array | None = None) -> TermCounts:
    """Count the unigrams and bigrams in each document, restricted to `terms` if given."""
    tokens, doc_indices = _flatten_tokens(token_lists)
    is_same_doc = doc_indices[:-1] == doc_indices[1:]
    bigrams = pc.binary_join_element_wise(
        tokens[:-1], tokens[1:], pa.scalar(" ", tokens.type)
    )
    ngrams = pa.concat_arrays([tokens, bigrams.filter(is_same_doc)])
    doc_indices = np.concatenate([doc_indices, doc_indices[1:][is_same_doc]])
    if terms is None:
        encoded = ngrams.dictionary_encode()
        terms = encoded.dictionary
        codes = encoded.indices.to_numpy()
    else:
        codes = pc.index_in(ngrams, terms).fill_null(-1).to_numpy()
    num_terms = max(1, len(terms))
    flat_indices, counts = np.unique(
        (doc_indices * num_terms + codes)[codes >= 0], return_counts=True
    )
    return TermCounts(terms, *np.divmod(flat_indices, num_terms), counts)


def build_inverted_index(
    token_lists: pa.Array, docs: pa.RecordBatch
) -> tuple[pa.Array, pa.Array]:
    """Return tokens and their posting lists. A posting is a `docs` row plus token `positions`.

    A token with more than `POSTINGS_PER_LIST` postings is repeated, once per chunk of postings.
    """
    tokens, doc_indices = _flatten_tokens(token_lists)
    positions = np.arange(len(doc_indices)) - np.searchsorted(doc_indices, doc_indices)
    encoded = tokens.dictionary_encode()
    order = np.argsort(encoded.indices.to_numpy(), kind="stable")
    codes = encoded.indices.to_numpy()[order]
    doc_indices = doc_indices[order]
    posting_starts, position_lists = _group_consecutive(
        codes * np.int64(len(docs)) + doc_indices, positions[order].astype(np.int32)
    )
    postings = docs.take(doc_indices[posting_starts]).append_column(
        "positions", position_lists
    )
    codes = codes[posting_starts]
    indices = np.arange(len(posting_starts))
    index_in_list = (indices - np.searchsorted(codes, codes)) % POSTINGS_PER_LIST
    list_starts, posting_lists = _group_consecutive(
        indices - index_in_list, postings.to_struct_array()
    )
    return encoded.dictionary.take(codes[list_starts]), posting_lists


def _group_consecutive(
    keys: np.ndarray, values: np.ndarray | pa.Array
) -> tuple[np.ndarray, pa.Array]:
    """Return the start index and the list of values for each run of equal keys."""
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return starts, pa.ListArray.from_arrays(np.append(starts, len(keys)), values)


def _flatten_tokens(token_lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all tokens in order, along with the document index of each."""
    lengths = pc.list_value_length(token_lists).fill_null(0)
    return pc.list_flatten(token_lists), np.repeat(np.arange(len(token_lists)), lengths)
