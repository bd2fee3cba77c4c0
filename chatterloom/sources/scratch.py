"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import threading
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from chatterloom.sources.files import HadoopPath

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_setup_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, setting it on the SparkContext if needed.

    Only local sessions may leave it unset, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = (
            spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="chatterloom-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_dir(spark: SparkSession, name: str) -> str:
    """Return a unique path on shared storage that is deleted on application exit."""
    scratch_dir = f"{get_checkpoint_dir(spark).rstrip('/')}/chatterloom-{uuid4().hex}"
    HadoopPath(spark, scratch_dir).make_temporary_folder()
    return f"{scratch_dir}/{name}"


def checkpoint_eagerly(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to truncate its lineage. Best for results that are reread in full."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stage_to_parquet(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back. Best for wide data that benefits from pruning."""
    spark = df.sparkSession
    staging_dir = new_scratch_dir(spark, "stage")
    df.write.parquet(staging_dir)
    return spark.read.schema(df.schema).parquet(staging_dir)
