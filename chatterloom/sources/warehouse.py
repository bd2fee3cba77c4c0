"""Warehouse tables stored as Parquet or CSV directories and committed atomically by a manifest.

Every write goes to a new directory, and a release commits by adding a manifest that lists each
table's current directories. Readers see all of a release or none of it, a failed job leaves the
last release readable, and nothing is overwritten or deleted. Assumes a single writer at a time.
"""

from __future__ import annotations

import json
import logging
from bisect import bisect_left
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from chatterloom.session import run_concurrently
from chatterloom.sources import csv_files
from chatterloom.sources.files import HadoopPath
from chatterloom.sources.scratch import new_scratch_dir
from chatterloom.sources.tables import create_small_table

log = logging.getLogger(__name__)

FOLDERS_PER_MERGE = 8


class MissingTableError(LookupError):
    """Raised when the requested table has not been published yet."""


class ConcurrentReleaseError(RuntimeError):
    """Raised when another job committed while this release was being written."""


@dataclass(frozen=True)
class StoredTable:
    """A table's file format, schema and directories, relative to the warehouse root."""

    file_format: str
    schema: dict
    folders: list[str]


@dataclass
class Snapshot:
    """The tables as of one release, with job progress metadata in `notes`."""

    spark: SparkSession
    root: str
    number: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def has(self, name: str) -> bool:
        return name in self.tables

    def locations(self, name: str) -> list[str]:
        if not self.has(name):
            raise MissingTableError(
                f"No table '{name}' has been published in {self.root}"
            )
        return [f"{self.root}/{folder}" for folder in self.tables[name].folders]

    def read(self, name: str) -> DataFrame:
        return self._read(name, self.locations(name))

    def read_parts(self, name: str, partition_ids: Collection[int]) -> DataFrame:
        """Read the given partitions of a table written by `replace_parts`."""
        return self._read(
            name,
            [
                path
                for path in self.locations(name)
                if _parse_partition_value(path) in partition_ids
            ],
        )

    def read_if_present(self, name: str) -> DataFrame | None:
        return self.read(name) if self.has(name) else None

    def read_or_empty(self, name: str, schema: str) -> DataFrame:
        return (
            self.read(name)
            if self.has(name)
            else create_small_table(self.spark, [], schema)
        )

    def _read(self, name: str, locations: list[str]) -> DataFrame:
        schema = StructType.fromJson(self.tables[name].schema)
        if self.tables[name].file_format == "csv":
            return csv_files.read_export(self.spark, locations, schema)
        return self.spark.read.schema(schema).parquet(*locations)


class Release(Snapshot):
    """An uncommitted snapshot. It reads its own writes, which others see only after the commit."""

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        **options: object,
    ) -> DataFrame:
        """Replace the table with `rows` and read it back. `options` are passed to the writer."""
        folder = self._new_folder(name)
        rows.write.options(**options).partitionBy(*partition_by).parquet(
            f"{self.root}/{folder}"
        )
        self.tables[name] = StoredTable("parquet", rows.schema.jsonValue(), [folder])
        return self.read(name)

    def replace_parts(
        self,
        name: str,
        rows: DataFrame,
        partition_expr: Column,
        partition_ids: Collection[int],
    ) -> None:
        """Replace the given partitions with `rows`, leaving all other partitions untouched."""
        folder = self._new_folder(name)
        partitioned_df = rows.withColumn("_part", partition_expr).hint(
            "rebalance", "_part"
        )
        partitioned_df.write.partitionBy("_part").parquet(f"{self.root}/{folder}")
        candidates = (
            f"{folder}/_part={partition_id}" for partition_id in sorted(partition_ids)
        )
        written = [
            path
            for path in candidates
            if HadoopPath(self.spark, f"{self.root}/{path}").exists()
        ]
        existing = self.tables[name].folders if self.has(name) else []
        retained = [
            path
            for path in existing
            if _parse_partition_value(path) not in partition_ids
        ]
        self.tables[name] = StoredTable(
            "parquet", rows.schema.jsonValue(), retained + written
        )

    def append(self, name: str, rows: DataFrame) -> tuple[DataFrame, int]:
        """Append `rows`, creating the table if needed. Return the written rows and their count."""
        folder = self._new_folder(name)
        rows.write.parquet(f"{self.root}/{folder}")
        appended_df = self.spark.read.schema(rows.schema).parquet(
            f"{self.root}/{folder}"
        )
        row_count = appended_df.count()
        if row_count or not self.has(name):
            existing = self.tables[name].folders if self.has(name) else []
            self.tables[name] = StoredTable(
                "parquet", rows.schema.jsonValue(), [*existing, folder]
            )
            self._merge_latest(name)
        return appended_df, row_count

    def compact(self, name: str) -> None:
        """Rewrite a table to compact the small files left by repeated appends."""
        if len(self.locations(name)) > 1:
            self.replace(name, self.read(name).hint("rebalance"))

    def export(self, name: str, rows: DataFrame) -> None:
        """Replace the table with `rows`, written as one CSV file per partition."""
        folder = self._new_folder(name)
        csv_files.write_export(rows, f"{self.root}/{folder}")
        self.tables[name] = StoredTable("csv", rows.schema.jsonValue(), [folder])

    def export_all(self, tables: Mapping[str, DataFrame]) -> None:
        run_concurrently(
            self.spark, [partial(self.export, *table) for table in tables.items()]
        )

    def _merge_latest(self, name: str) -> None:
        """Apply size-tiered compaction to the most recently appended directories.

        Merges a trailing run of at least `FOLDERS_PER_MERGE` directories if the first is no larger
        than the rest combined. This keeps both the directory count and write amplification
        logarithmic in the number of appends.
        """
        table = self.tables[name]
        if len(table.folders) < FOLDERS_PER_MERGE:
            return
        sizes = [
            HadoopPath(self.spark, path).files_and_bytes()[1]
            for path in self.locations(name)
        ]
        for start in range(len(sizes) - FOLDERS_PER_MERGE + 1):
            if sizes[start] <= sum(sizes[start + 1 :]):
                folder = self._new_folder(name)
                rows = self._read(name, self.locations(name)[start:])
                rows.hint("rebalance").write.parquet(f"{self.root}/{folder}")
                folders = [*table.folders[:start], folder]
                self.tables[name] = StoredTable("parquet", table.schema, folders)
                return

    def _new_folder(self, name: str) -> str:
        return f"{name}/{self.number:08d}-{uuid4().hex[:12]}"


@dataclass(frozen=True)
class Warehouse:
    """A directory of published tables."""

    spark: SparkSession
    root: str
    manifests: str = "_releases"

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse on shared storage that lasts until the application ends."""
        return cls(spark, new_scratch_dir(spark, "warehouse"))

    def draft(self, run_id: str) -> Warehouse:
        """Return an isolated release history under the same root, for a long run's stage outputs."""
        return Warehouse(self.spark, self.root, f"_drafts/{run_id}")

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Load a snapshot of a release, by default the latest. Later commits do not affect it."""
        version = self._latest_number() if version is None else version
        if not version:
            return Snapshot(self.spark, self.root)
        manifest = json.loads(
            HadoopPath(self.spark, self._manifest(version)).read_text()
        )
        tables = {
            name: StoredTable(**table) for name, table in manifest["tables"].items()
        }
        return Snapshot(self.spark, self.root, version, tables, manifest["notes"])

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    def superseded(self, keep: int = 1) -> list[str]:
        """List directories that can expire because the last `keep` releases no longer use them."""
        latest, last_used = self._latest_number(), {}
        for snapshot in map(self.snapshot, range(1, latest + 1)):
            for name in snapshot.tables:
                last_used.update(
                    dict.fromkeys(snapshot.locations(name), snapshot.number)
                )
        return sorted(
            path
            for path, version in last_used.items()
            if version <= latest - max(keep, 1)
        )

    @contextmanager
    def release(self) -> Iterator[Release]:
        """Commit all writes in the block atomically, or none of them if the block raises."""
        latest = self.snapshot()
        release = Release(
            self.spark, self.root, latest.number + 1, latest.tables, latest.notes
        )
        initial_manifest = _serialise_snapshot(release)
        yield release
        if _serialise_snapshot(release) != initial_manifest:
            self._publish(release)

    def _publish(self, release: Release) -> None:
        pending = HadoopPath(
            self.spark, f"{self.root}/{self.manifests}/pending-{uuid4().hex}"
        )
        pending.write_text(_serialise_snapshot(release))
        if not pending.rename_if_free(self._manifest(release.number)):
            raise ConcurrentReleaseError(
                f"Release {release.number} of {self.root} already exists"
            )
        log.info("Published %s", self._manifest(release.number))

    def _manifest(self, version: int) -> str:
        return f"{self.root}/{self.manifests}/{version:08d}.json"

    def _latest_number(self) -> int:
        """Find the latest release number by exponential search.

        Release numbers are contiguous, so a few existence checks replace a full directory listing.
        """

        def is_unused(version: int) -> bool:
            return not HadoopPath(self.spark, self._manifest(version)).exists()

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
            )
            - 1
        )


def _parse_partition_value(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _serialise_snapshot(snapshot: Snapshot) -> str:
    tables = {name: asdict(table) for name, table in snapshot.tables.items()}
    return json.dumps({"tables": tables, "notes": snapshot.notes}, sort_keys=True)
