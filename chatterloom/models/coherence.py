"""UMass coherence (Mimno et al., 2011): how often a topic's top terms co-occur in posts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from statistics import fmean

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterloom.models.matrix import TermMatrix
from chatterloom.models.sparse import SparseRows
from chatterloom.operators.ranking import rank_by
from chatterloom.sources.scratch import checkpoint_eagerly

TOP_TERMS = 10


@dataclass(frozen=True)
class CoOccurrence:
    """Post co-occurrence counts for selected terms, with document frequencies on the diagonal."""

    places: dict[str, int]
    posts: np.ndarray

    @classmethod
    def count(cls, matrix: TermMatrix, terms: Iterable[str]) -> CoOccurrence:
        """Count all topics' term pairs in one pass, using a matrix product to avoid an explode."""
        selected_terms = sorted(set(terms))
        if not selected_terms:
            return cls({}, np.empty((0, 0)))
        vocab_to_selected = (
            pc.index_in(matrix.vocabulary.terms, pa.array(selected_terms))
            .fill_null(-1)
            .to_numpy()
        )

        def count_cooccurrences(rows: SparseRows) -> np.ndarray:
            indicators = np.zeros(
                (len(rows.lengths), len(selected_terms) + 1), np.float32
            )
            indicators[rows.rows, vocab_to_selected[rows.columns]] = 1
            return (indicators.T @ indicators)[:-1, :-1].astype(np.float64)

        counts = matrix.total(count_cooccurrences).reshape(
            len(selected_terms), len(selected_terms)
        )
        return cls({term: index for index, term in enumerate(selected_terms)}, counts)

    def coherence(self, top_terms: Sequence[str]) -> float | None:
        """Average ln((D(a, b) + 1) / D(a)) over pairs with a before b; return None if no pairs."""
        indices = np.array([self.places[term] for term in top_terms], int)
        a, b = (indices[ranks] for ranks in np.triu_indices(len(indices), 1))
        return (
            float(np.log((self.posts[a, b] + 1) / self.posts[a, a]).mean())
            if len(a)
            else None
        )

    def mean_coherence(self, topics: Iterable[Sequence[str]]) -> float | None:
        scores = [score for score in map(self.coherence, topics) if score is not None]
        return fmean(scores) if scores else None


def keyword_coherence(texts_df: DataFrame, matrix: TermMatrix) -> DataFrame:
    """Compute coherence per keyword, treating its top terms by document frequency as a topic."""
    keyword_terms_df = texts_df.dropna(subset="keyword").select(
        "keyword", F.inline(matrix.vocabulary.weighted_terms())
    )
    topics_df = checkpoint_eagerly(
        keyword_terms_df.groupBy("keyword", "term")
        .count()
        .withColumn("place", rank_by(F.desc("count"), "term", within=["keyword"]))
        .filter(F.col("place") <= TOP_TERMS)
        .groupBy("keyword")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "term")))["term"].alias(
                "top_terms"
            )
        )
    )
    # Safe to collect: the result is bounded by the vocabulary size, regardless of keyword count.
    distinct_terms = topics_df.select(F.explode("top_terms")).distinct().collect()
    cooccurrence = CoOccurrence.count(matrix, (term for (term,) in distinct_terms))

    @F.arrow_udf("double")
    def compute_coherence(term_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(cooccurrence.coherence, term_lists.to_pylist()), pa.float64()
        )

    scored_df = checkpoint_eagerly(
        topics_df.withColumn("coherence", compute_coherence("top_terms"))
    )
    return scored_df.withColumn(
        "mean_coherence", scored_df.agg(F.avg("coherence")).scalar()
    )
