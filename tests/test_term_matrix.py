"""Tests for the partitioning of term matrix blocks."""

import numpy as np
import pyarrow as pa

from chatterloom.models.matrix import TermMatrix
from chatterloom.models.vocabulary import Vocabulary


def test_blocks_are_evenly_partitioned_for_skewed_input(spark):
    skewed_df = spark.range(0, 70_000, numPartitions=1).union(
        spark.range(0, 2, numPartitions=2)
    )
    tokens_df = skewed_df.selectExpr("array('cat') AS tokens")
    with TermMatrix.of(tokens_df, Vocabulary(pa.array(["cat"]), np.ones(1))) as matrix:
        assert matrix.blocks.rdd.glom().map(len).collect() == [3, 3, 3]
        assert matrix.total(lambda block: block.values.sum(keepdims=True)) == [70_002]
