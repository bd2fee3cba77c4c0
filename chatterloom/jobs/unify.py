"""Unify cleaned sources into a common schema, excluding biased ones from the modelling pool."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from chatterloom.jobs.clean import cleaned_table_name
from chatterloom.operators.joins import union_all
from chatterloom.operators.pools import POOL_COLUMNS, to_pool
from chatterloom.session import run_concurrently
from chatterloom.sources.schemas import SOURCES, Source, to_ddl
from chatterloom.sources.warehouse import MissingTableError, Release, Snapshot

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PoolReport:
    """Counts of pooled rows per platform and of rows dropped for matching no tracked keyword."""

    rows: dict[str, int]
    off_topic: int


def pool_table_name(pool: str) -> str:
    return f"{pool}_pool"


def read_pool(snapshot: Snapshot, pool: str) -> DataFrame:
    """Read a pool table, or return an empty DataFrame if none of its sources is loaded yet."""
    return snapshot.read_or_empty(pool_table_name(pool), to_ddl(POOL_COLUMNS))


def build_pools(
    release: Release, tracked_keywords: DataFrame, sources: Iterable[Source] = SOURCES
) -> PoolReport:
    """Overwrite and export each pool that has at least one cleaned source.

    Posts ingested from CSV files keep their `file_id`.
    """
    cleaned_tables = {}
    for source in sources:
        if release.has(cleaned_table_name(source.platform)):
            cleaned_tables[source] = release.read(cleaned_table_name(source.platform))
        else:
            log.warning("Skipping %s: it has no cleaned table", source.platform)
    if not cleaned_tables:
        raise MissingTableError("None of the sources has a cleaned table")

    def map_to_pool_schema(source: Source) -> DataFrame:
        lineage_columns = [
            name
            for name in ("row_id", "file_id")
            if name in cleaned_tables[source].columns
        ]
        return to_pool(
            cleaned_tables[source], source, tracked_keywords, lineage_columns
        )

    def write_pool(pool: str) -> dict[str, int]:
        posts = union_all(
            map_to_pool_schema(source)
            for source in cleaned_tables
            if source.pool == pool
        )
        pool_df = release.replace(pool_table_name(pool), posts)
        release.export(f"{pool_table_name(pool)}_csv", pool_df)
        return dict(pool_df.groupBy("platform").count().collect())

    row_counts = {source.platform: 0 for source in cleaned_tables}
    pools = {source.pool for source in cleaned_tables}
    for pool_counts in run_concurrently(
        release.spark, [partial(write_pool, pool) for pool in pools]
    ):
        row_counts.update(pool_counts)
    off_topic_count = sum(
        table.count() - row_counts[source.platform]
        for source, table in cleaned_tables.items()
        if "keyword" not in source.columns
    )
    log.info("Pooled %s; dropped %d as off-topic", row_counts, off_topic_count)
    return PoolReport(row_counts, off_topic_count)
