"""Backfill a streaming job by replaying a stored table in its original arrival order."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from chatterloom.functions.columns import nested_literal
from chatterloom.operators.ranking import sample_range_bounds
from chatterloom.sources.files import HadoopPath
from chatterloom.sources.scratch import new_scratch_dir

DELIVERIES = 3
ROWS_PER_DELIVERY = 200_000_000


def replay(
    df: DataFrame,
    sort_key: Column,
    job: Callable[[DataFrame], DataStreamWriter],
    num_batches: int = DELIVERIES,
) -> None:
    """Replay `df` unchanged through `job`, range-partitioned by a non-null integer `sort_key`.

    Uses at least `num_batches` batches, and more if they would exceed `ROWS_PER_DELIVERY` rows.
    All batches are staged in one pass, then moved to the landing directory one at a time. After
    each move, the job resumes from its checkpoint, processes the available data and stops, like a
    scheduled stream. This preserves order regardless of how many files a batch contains.
    """
    spark, row_count = df.sparkSession, df.count()
    scratch_dir = new_scratch_dir(spark, "replay")
    num_batches = max(num_batches, math.ceil(row_count / ROWS_PER_DELIVERY))
    bounds = sample_range_bounds(df, sort_key, num_batches, count=row_count)
    batch_id_expr = F.size(
        F.filter(
            nested_literal(bounds, "array<bigint>"), lambda bound: bound < sort_key
        )
    )
    batched_df = df.withColumn("_delivery", batch_id_expr)
    batched_df.write.partitionBy("_delivery").parquet(f"{scratch_dir}/waiting")
    # Guarantee one micro-batch even for empty input, so the job creates its outputs.
    df.limit(0).write.parquet(f"{scratch_dir}/landed/start")
    writer = job(spark.readStream.schema(df.schema).parquet(f"{scratch_dir}/landed/*"))
    for batch_id in range(len(bounds) + 1):
        staged_path = HadoopPath(spark, f"{scratch_dir}/waiting/_delivery={batch_id}")
        if staged_path.exists() and not staged_path.rename_if_free(
            f"{scratch_dir}/landed/{batch_id}"
        ):
            raise OSError(f"Delivery {batch_id} could not be landed in {scratch_dir}")
        writer.trigger(availableNow=True).start().awaitTermination()
