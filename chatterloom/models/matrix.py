"""A distributed TF-IDF matrix, cached on the cluster for iterative model fitting.

Every fit follows the same pattern: send vocabulary-sized parameters to the blocks, then aggregate
vocabulary-sized statistics. Data that scales with the number of posts stays within its task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterloom.functions.columns import nested_literal
from chatterloom.functions.numbers import total
from chatterloom.models.sparse import SparseRows
from chatterloom.models.vocabulary import Vocabulary
from chatterloom.sources.scratch import checkpoint_eagerly

SUMS_PER_TASK = 32
BYTES_PER_PARTITION = 256 << 20

_IDS_PER_PARTITION = 1 << 33
_BLOCK_FIELDS = {"lengths": np.int32, "columns": np.int32, "values": np.float64}


@dataclass(frozen=True)
class TermMatrix:
    """A sparse TF-IDF matrix with one `blocks` row per batch. Posts with no terms are omitted."""

    vocabulary: Vocabulary
    blocks: DataFrame
    partitions: int

    @classmethod
    @contextmanager
    def of(cls, texts: DataFrame, vocabulary: Vocabulary) -> Iterator[TermMatrix]:
        """Vectorize the texts once and cache the blocks, recovering lost ones from a checkpoint."""
        vectorize = vocabulary.weigher()

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = vectorize(batch["tokens"])
                arrays = (rows.lengths[rows.lengths > 0], rows.columns, rows.values)
                if len(rows.values):
                    serialized = map(_serialize_array, arrays, _BLOCK_FIELDS.values())
                    yield pa.record_batch(dict(zip(_BLOCK_FIELDS, serialized)))

        schema = ", ".join(f"{name} binary" for name in _BLOCK_FIELDS)
        blocks_df, num_partitions = _rebalance_blocks(
            checkpoint_eagerly(texts.select("tokens").mapInArrow(build_blocks, schema))
        )
        try:
            yield cls(vocabulary, blocks_df.persist(), num_partitions)
        finally:
            blocks_df.unpersist()

    @property
    def width(self) -> int:
        return len(self.vocabulary)

    def total(self, statistic_fn: Callable[[SparseRows], np.ndarray]) -> np.ndarray:
        """Sum `statistic_fn` over all blocks in one pass and return the flattened result.

        Uses tree aggregation, so no process receives more than `SUMS_PER_TASK` partial sums.
        """
        width = self.width

        def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            blocks = (
                SparseRows(
                    *map(_deserialize_array, fields, _BLOCK_FIELDS.values()), width
                )
                for batch in batches
                for fields in zip(*batch.columns)
            )
            return _sum_arrays(map(statistic_fn, blocks))

        partial_sums_df = self.blocks.mapInArrow(sum_blocks, "sum binary")
        num_partitions = self.partitions
        while num_partitions > SUMS_PER_TASK:
            num_partitions = math.ceil(num_partitions / SUMS_PER_TASK)
            keyed_df = partial_sums_df.withColumn(
                "target", F.spark_partition_id() % num_partitions
            )
            partial_sums_df = keyed_df.repartitionById(
                num_partitions, "target"
            ).mapInArrow(_merge_partial_sums, "sum binary")
        return sum(map(_deserialize_array, partial_sums_df.toArrow()["sum"]))


def _rebalance_blocks(blocks_df: DataFrame) -> tuple[DataFrame, int]:
    """Repartition blocks round-robin into a few even partitions, with the same number per core.

    Each partition emits a vocabulary-sized sum per pass, and each pass waits on the largest one.
    """
    num_cores = blocks_df.sparkSession.sparkContext.defaultParallelism
    partition_stats_df = blocks_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), total(sum(map(F.octet_length, _BLOCK_FIELDS)))
    )
    block_counts = [0] * blocks_df.rdd.getNumPartitions()
    total_bytes = 0
    for partition_id, num_blocks, num_bytes in partition_stats_df.collect():
        block_counts[partition_id], total_bytes = num_blocks, total_bytes + num_bytes
    partitions_per_core = math.ceil(total_bytes / (num_cores * BYTES_PER_PARTITION))
    num_partitions = max(1, min(sum(block_counts), num_cores * partitions_per_core))
    partition_offset = nested_literal([0, *accumulate(block_counts)], "array<bigint>")[
        F.spark_partition_id()
    ]
    block_index = (
        partition_offset + F.monotonically_increasing_id() % _IDS_PER_PARTITION
    )
    keyed_df = blocks_df.withColumn(
        "target", (block_index % num_partitions).cast("int")
    )
    return (
        keyed_df.repartitionById(num_partitions, "target").drop("target"),
        num_partitions,
    )


def _serialize_array(array: np.ndarray, dtype: type = np.float64) -> list[bytes]:
    return [array.astype(dtype, copy=False).tobytes()]


def _deserialize_array(cell: pa.Scalar, dtype: type = np.float64) -> np.ndarray:
    return np.frombuffer(cell.as_py(), dtype)


def _sum_arrays(arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    result = sum(arrays)
    if isinstance(result, np.ndarray):
        yield pa.record_batch({"sum": _serialize_array(result)})


def _merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _sum_arrays(
        _deserialize_array(cell) for batch in batches for cell in batch["sum"]
    )
