"""TF-IDF over a vocabulary of bounded size, applied per batch without a shuffle."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from chatterloom.functions.batches import count_terms
from chatterloom.models.sparse import SparseRows, tfidf_rows
from chatterloom.operators.terms import select_vocabulary

TOPIC_TERMS = 5_000
SENTIMENT_TERMS = 20_000


@dataclass(frozen=True)
class Vocabulary:
    """Terms in code point order with their IDF. Input is read from the `tokens` column."""

    terms: pa.Array
    idf: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame, max_terms: int) -> Vocabulary:
        return cls._of(
            select_vocabulary(documents, max_terms).toArrow().sort_by("term")
        )

    @classmethod
    def load(
        cls, model_df: DataFrame, num_outputs: int
    ) -> tuple[Vocabulary, np.ndarray]:
        """Load the vocabulary and model weights from a table built by `model_table`."""
        table = model_df.toArrow().sort_by("term")
        weights = pc.list_flatten(table["weights"]).to_numpy()
        return cls._of(table), weights.reshape(len(table), num_outputs)

    @classmethod
    def _of(cls, table: pa.Table) -> Vocabulary:
        return cls(table["term"].combine_chunks(), table["idf"].to_numpy())

    def __len__(self) -> int:
        return len(self.terms)

    def model_table(self, spark: SparkSession, weights: np.ndarray) -> DataFrame:
        """Return one row per term with its IDF and model weights."""
        columns = {
            "term": self.terms,
            "idf": self.idf,
            "weights": dense_to_list_array(weights),
        }
        return spark.createDataFrame(pa.table(columns))

    def weigher(self) -> Callable[[pa.Array], SparseRows]:
        """Return a function that tasks use to convert token lists to TF-IDF rows."""
        return partial(tfidf_rows, terms=self.terms, idf=self.idf)

    def apply(
        self, func: Callable[[SparseRows], pa.Array], return_type: DataType | str
    ) -> Column:
        """Return a column that applies `func` to each batch of TF-IDF rows in an Arrow UDF."""
        to_tfidf = self.weigher()

        def evaluate(token_lists: pa.Array) -> pa.Array:
            return func(to_tfidf(token_lists))

        return F.arrow_udf(evaluate, return_type)("tokens")

    def weighted_terms(self) -> Column:
        """Return each document's TF-IDF weights as an array of (term, weight) structs."""
        terms = self.terms

        def to_entries(rows: SparseRows) -> pa.Array:
            fields = [terms.take(rows.columns), pa.array(rows.values)]
            return _sparse_to_list_array(
                rows, pa.StructArray.from_arrays(fields, ["term", "weight"])
            )

        return self.apply(to_entries, "array<struct<term: string, weight: double>>")

    def coverage(self) -> Column:
        """Count each document's distinct `known_terms` and out-of-vocabulary `unknown_terms`."""
        terms = self.terms

        def count(token_lists: pa.Array) -> pa.Array:
            counts = count_terms(token_lists)
            is_known = pc.is_in(counts.terms, terms).to_numpy(zero_copy_only=False)[
                counts.codes
            ]
            known, unknown = (
                np.bincount(counts.texts[mask], minlength=len(token_lists)).astype(
                    np.int32
                )
                for mask in (is_known, ~is_known)
            )
            return pa.StructArray.from_arrays(
                [known, unknown], ["known_terms", "unknown_terms"]
            )

        return F.arrow_udf(count, "known_terms int, unknown_terms int")("tokens")

    def features(self) -> Column:
        """Return each document's TF-IDF weights as a sparse vector for `pyspark.ml`."""
        vector_type = to_arrow_type(VectorUDT.sqlType())

        def to_vectors(rows: SparseRows) -> pa.Array:
            sparse_tag = np.zeros(len(rows.lengths), np.int8)
            size = np.full(len(rows.lengths), rows.width, np.int32)
            indices = _sparse_to_list_array(rows, rows.columns.astype(np.int32))
            values = _sparse_to_list_array(rows, rows.values)
            fields = [sparse_tag, size, indices, values]
            return pa.StructArray.from_arrays(fields, vector_type.names).cast(
                vector_type
            )

        return self.apply(to_vectors, VectorUDT())


def dense_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a dense matrix to an Arrow list array with one list per row."""
    height, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(height + 1, dtype=np.int32) * width, matrix.ravel()
    )


def _sparse_to_list_array(rows: SparseRows, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(rows.offsets.astype(np.int32), values)
