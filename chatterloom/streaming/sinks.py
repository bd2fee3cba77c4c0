"""Exactly-once streaming sink that commits one warehouse release per micro-batch."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from chatterloom.sources.warehouse import Release, Warehouse


@dataclass(frozen=True)
class ReleaseSink:
    """Idempotent sink that commits each micro-batch and its batch ID in the same release.

    Spark replays a batch if it stops before logging the commit; the stored ID prevents a rewrite.
    """

    warehouse: Warehouse
    name: str
    apply: Callable[[Release, DataFrame], object]

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer for this sink, ready for a trigger and `start()`."""
        checkpoint_dir = f"{self.warehouse.root}/_streams/{self.name}"
        return stream_df.writeStream.foreachBatch(self.write).option(
            "checkpointLocation", checkpoint_dir
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        progress_key = f"streams/{self.name}"
        with self.warehouse.release() as release:
            if batch_id > release.notes.get(progress_key, -1):
                self.apply(release, batch_df)
                release.notes[progress_key] = batch_id
            else:
                # Stateful operators commit their state only if the batch is consumed.
                batch_df.write.format("noop").mode("append").save()
