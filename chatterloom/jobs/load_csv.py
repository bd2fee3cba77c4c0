"""Load CSV drops into one raw table per source and a shared table of rejected records."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterloom.jobs import clean, unify
from chatterloom.session import run_concurrently
from chatterloom.sources import csv_drops
from chatterloom.sources.schemas import SOURCES, Source
from chatterloom.sources.scratch import stage_to_parquet
from chatterloom.sources.warehouse import Release

log = logging.getLogger(__name__)

REJECTED_RECORDS = "rejected_records"


def raw_table_name(source: Source) -> str:
    return f"{source.platform}_exports"


def load_csv_files(release: Release, files_df: DataFrame) -> int:
    """Overwrite the raw tables with the files' records and return the rejected record count."""
    records_df = stage_to_parquet(csv_drops.split_records(files_df))
    tables = {
        raw_table_name(source): csv_drops.select_accepted_records(records_df, source)
        for source in SOURCES
    }
    tables[REJECTED_RECORDS] = csv_drops.rejected_records(records_df)
    run_concurrently(
        release.spark, [partial(release.replace, *table) for table in tables.items()]
    )
    by_reason = release.read(REJECTED_RECORDS).groupBy("rejection")
    rejection_counts = by_reason.agg(
        F.count("*"), F.count_distinct("file_id")
    ).collect()
    for reason, record_count, file_count in rejection_counts:
        log.warning(
            "Rejected %d records of %d files: %s; see %s",
            record_count,
            file_count,
            reason,
            REJECTED_RECORDS,
        )
    return sum(record_count for _, record_count, _ in rejection_counts)


def build_pools_from_csv(
    release: Release, files_df: DataFrame, tracked_keywords: DataFrame
) -> dict[str, dict[str, int]]:
    """Load, clean and unify the CSV drops; return loaded, dropped and kept counts per platform.

    Sources with no records are skipped. Raises an error if all sources are empty.
    """
    load_csv_files(release, files_df)
    cleaning_tasks = {}
    for source in SOURCES:
        raw_df = release.read(raw_table_name(source))
        if raw_df.isEmpty():
            log.warning("Skipping %s: no drop holds a record of it", source.platform)
        else:
            cleaning_tasks[source] = partial(
                clean.clean_loaded_records, release, source, raw_df
            )
    cleaning_stats = run_concurrently(release.spark, cleaning_tasks.values())
    pool_counts = unify.build_pools(release, tracked_keywords, cleaning_tasks).rows
    report = {
        source.platform: {
            "loaded": stats["rows_in"],
            "repeats": stats["repeats_dropped"],
            "without_id": stats["missing_id_dropped"],
            "off_topic": stats["rows_out"] - pool_counts[source.platform],
            "kept": pool_counts[source.platform],
        }
        for source, stats in zip(cleaning_tasks, cleaning_stats)
    }
    log.info("Records of the drops: %s", report)
    return report
