"""Helpers for distributing work to Spark tasks in slices and blocks of bounded size."""

import math
import pickle
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from chatterloom.functions.numbers import total
from chatterloom.llm.arrays import find_run_starts
from chatterloom.session import get_target_parallelism
from chatterloom.sources.scratch import stage_to_parquet

Built = TypeVar("Built")

SLICE_BYTES = 1 << 20
ROW_BYTES = 128

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_conf_lock = threading.Lock()


def text_or_empty(column_name: str = "text") -> Column:
    return F.coalesce(F.col(column_name).cast("string"), F.lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, dropping rows with a null id and treating null text as empty."""
    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    return texts.where(F.col("doc_id").isNotNull())


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of about `slice_bytes` to keep intermediate arrays small."""
    row_sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    )
    starts = find_run_starts((np.cumsum(row_sizes) - row_sizes) // slice_bytes).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function mapping a slice of texts (and other columns) to an array.

    Results are streamed slice by slice, so neither Python nor the JVM holds a whole batch's output.
    """
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in slices(columns[0]):
                yield func(*(column[row_slice] for column in columns)).cast(arrow_type)
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(apply, data_type)


def to_struct_array(**fields: np.ndarray | pa.Array | list) -> pa.Array:
    return pa.record_batch(fields).to_struct_array()


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Built]
) -> Callable[[], Built]:
    """Broadcast `factory` and return a getter that builds its value once per Python worker."""
    broadcast_cache = spark.sparkContext.broadcast(
        {"recipe": cloudpickle.dumps(factory)}
    )

    def get_or_create() -> Built:
        cache = broadcast_cache.value
        if "built" not in cache:
            cache["built"] = pickle.loads(cache["recipe"])()
        return cache["built"]

    return get_or_create


def get_num_blocks(df: DataFrame, row_size: Column, block_size: int) -> int:
    """Return the block count for blocks of about `block_size`, with at least one block per task."""
    required_blocks = math.ceil(df.agg(total(row_size)).first()[0] / block_size)
    return max(required_blocks, get_target_parallelism(df.sparkSession))


def checkpoint_to_storage(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage and have Spark delete its upstream shuffle files immediately.

    The job's next step then reads from a table that survives executor loss, and the job needs
    only as much scratch disk as its largest step.
    """
    with _shuffle_cleanup_enabled(df.sparkSession):
        return stage_to_parquet(df)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup.

    Only the thread that enabled the setting disables it, so the user's original value is restored.
    """
    with _conf_lock:
        was_enabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true"
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if not was_enabled:
            with _conf_lock:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
