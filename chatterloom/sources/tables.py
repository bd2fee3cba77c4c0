"""Input tables stored as Parquet in one directory, each as `<name>.parquet`."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chatterloom.sources.files import HadoopPath
from chatterloom.sources.schemas import TABLES, UNIQUE_KEYS, to_ddl

BYTES_PER_TRIGGER = 16 << 30

_BYTES_PER_TASK = 128 << 20


@dataclass(frozen=True)
class WordLists:
    """Lazily loaded lookup tables for the language, sentiment and topic features."""

    read: Callable[[str], DataFrame]

    @property
    def language_cues(self) -> DataFrame:
        return self.read("language_cues")

    @property
    def lexicon(self) -> DataFrame:
        return self.read("sentiment_lexicon")

    @property
    def stop_words(self) -> DataFrame:
        return self.read("stop_words")


@dataclass(frozen=True)
class Tables:
    """Reader for the input tables in one directory."""

    spark: SparkSession
    folder: str

    def location(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        return HadoopPath(self.spark, self.location(name)).exists()

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, falling back to the Parquet schema."""
        if not self.has(name):
            raise FileNotFoundError(f"No input table at {self.location(name)}")
        reader = self.spark.read
        if name in TABLES:
            reader = reader.schema(to_ddl(TABLES[name]))
        return reader.parquet(self.location(name))

    def read_spread(self, name: str) -> DataFrame:
        """Read a table with enough partitions to use every core for expensive per-row work.

        Only tables with a few small files are repartitioned. Hash partitioning on the unique key
        is used when there is one, as it is cheaper than round-robin partitioning.
        """
        df = self.read(name)
        num_cores = self.spark.sparkContext.defaultParallelism
        num_files, total_bytes = HadoopPath(
            self.spark, self.location(name)
        ).files_and_bytes()
        if num_files < num_cores and total_bytes < num_cores * _BYTES_PER_TASK:
            return df.repartition(num_cores, *UNIQUE_KEYS.get(name, ()))
        return df

    def stream(
        self, name: str, bytes_per_trigger: int = BYTES_PER_TRIGGER
    ) -> DataFrame:
        """Stream files from a table's directory, oldest first, in size-limited micro-batches."""
        reader = self.spark.readStream.option("maxBytesPerTrigger", bytes_per_trigger)
        return reader.schema(to_ddl(TABLES[name])).parquet(self.location(name))

    @property
    def lists(self) -> WordLists:
        return WordLists(self.read)


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame with exact size statistics, for model parameters or run metrics."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
