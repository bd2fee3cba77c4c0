"""Daily pipeline: ingest, clean and unify landed responses into the modelling pool.

Master rows have unique keys, so there are no duplicates and each row can be cleaned independently.
Runs are therefore incremental: only new rows are cleaned, mapped and appended to the stored tables.
"""

import logging
from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterloom.jobs.collect import (
    ARRIVAL_COLUMNS,
    IngestResult,
    collect_fetch_log,
    collect_responses,
)
from chatterloom.operators.cleaning import Cleaner
from chatterloom.operators.joins import union_all
from chatterloom.operators.pools import POOL_COLUMNS, to_pool
from chatterloom.operators.ranking import with_row_number
from chatterloom.session import run_concurrently
from chatterloom.sources.responses import fetch_day, filter_by_fetch_day
from chatterloom.sources.schemas import COLLECTED_SOURCES, Source, to_ddl
from chatterloom.sources.tables import create_small_table
from chatterloom.sources.warehouse import Release, Snapshot, Warehouse

log = logging.getLogger(__name__)

POOL = "daily/modelling_pool"
RUN_LOG = "daily/runs"
FAILED_RESPONSES = "daily/failed_responses"

_LAST_RESPONSES = "daily/last_responses"
_POOL_TOTALS = ("pool_rows", "pool_non_empty", "pool_engagement")
_RUN_LOG_SCHEMA = """
    run_date date, platform string, fetched bigint, added bigint, master_rows bigint,
    pool_rows bigint, pool_non_empty bigint, pool_engagement bigint
"""

Collector = Callable[[Release, Source, DataFrame], IngestResult]


def cleaned_name(source: Source) -> str:
    return f"daily/{source.platform}_cleaned"


def load_history(warehouse: Warehouse, fetch_logs: Mapping[Source, DataFrame]) -> None:
    """Backfill the master tables and the pool from historical fetch logs."""
    with warehouse.release() as release:
        _ingest_batches(release, collect_fetch_log, fetch_logs)


def run_day(warehouse: Warehouse, responses: DataFrame, run_date: date) -> None:
    """Process the responses fetched on one day, as a single release.

    Rerunning a day ingests only the responses that have landed since its last run, if any.
    """
    with warehouse.release() as release:
        watermarks = release.notes.get(_LAST_RESPONSES, {})
        day = run_date.isoformat()
        batch_df = filter_by_fetch_day(responses, run_date)
        if watermarks.get(day) is not None:
            batch_df = batch_df.filter(F.col("response_id") > watermarks[day])
        response_count, max_id = batch_df.agg(
            F.count("*"), F.max("response_id")
        ).first()
        if day in watermarks:
            if not response_count:
                log.info("The run of %s is already finished", day)
                return
            log.warning(
                "%d responses of %s landed after its run; collecting them now",
                response_count,
                day,
            )
        _log_run(release, run_date, admit_responses(release, batch_df))
        release.notes[_LAST_RESPONSES] = {**watermarks, day: max_id}


def run_all_days(warehouse: Warehouse, responses: DataFrame) -> None:
    """Run the daily pipeline for every day that has responses, oldest first."""
    for (run_date,) in sorted(responses.select(fetch_day()).distinct().collect()):
        run_day(warehouse, responses, run_date)


def admit_responses(
    release: Release, responses: DataFrame
) -> dict[Source, IngestResult]:
    """Ingest a batch of responses into the pool and append failures to `FAILED_RESPONSES`."""
    results = _ingest_batches(
        release, collect_responses, dict.fromkeys(COLLECTED_SOURCES, responses)
    )
    failed_dfs = [
        r.failed_responses for r in results.values() if r.failed_responses is not None
    ]
    if failed_dfs:
        release.append(FAILED_RESPONSES, union_all(failed_dfs))
    return results


def read_run_log(snapshot: Snapshot) -> DataFrame:
    """Read fetched and added row counts and resulting master and pool sizes per run and platform."""
    return snapshot.read_or_empty(RUN_LOG, _RUN_LOG_SCHEMA)


def read_pool(snapshot: Snapshot) -> DataFrame:
    """Read the modelling pool, or return an empty DataFrame if it doesn't exist yet."""
    return snapshot.read_or_empty(POOL, to_ddl(POOL_COLUMNS))


def _ingest_batches(
    release: Release, collector: Collector, batches: Mapping[Source, DataFrame]
) -> dict[Source, IngestResult]:
    """Ingest each source's batch, then clean the new rows and append them to the pool."""
    ingest_tasks = [
        partial(collector, release, source, df) for source, df in batches.items()
    ]
    results = dict(zip(batches, run_concurrently(release.spark, ingest_tasks)))
    cleaning_tasks = [
        partial(_clean_and_map, release, source, result.new_rows)
        for source, result in results.items()
        if result.added
    ]
    if cleaning_tasks:
        _append_to_pool(
            release, union_all(run_concurrently(release.spark, cleaning_tasks))
        )
    return results


def _clean_and_map(release: Release, source: Source, new_rows: DataFrame) -> DataFrame:
    cleaned_df = Cleaner(source.roles, drop_repeats=False).clean(new_rows)
    stored_df, _ = release.append(cleaned_name(source), cleaned_df)
    return to_pool(stored_df, source, keep=list(ARRIVAL_COLUMNS))


def _append_to_pool(release: Release, posts: DataFrame) -> None:
    """Append posts with sequential row IDs in arrival order and update the pool's running totals."""
    next_id = sum(
        _get_pool_totals(release, source.platform)["pool_rows"]
        for source in COLLECTED_SOURCES
    )
    numbered_df = with_row_number(
        posts, "row_id", "arrival_id", then_by=["platform", "item_no"]
    )
    offset_df = numbered_df.withColumn("row_id", F.col("row_id") + next_id)
    appended_df, _ = release.append(POOL, offset_df.select(*POOL_COLUMNS))
    increments_df = appended_df.groupBy("platform").agg(
        F.count("*").alias("pool_rows"),
        F.count_if(F.col("content") != "").alias("pool_non_empty"),
        F.sum("engagement_score").alias("pool_engagement"),
    )
    for row in increments_df.collect():
        previous_totals = _get_pool_totals(release, row.platform)
        updated_totals = {
            metric: previous_totals[metric] + row[metric] for metric in _POOL_TOTALS
        }
        release.notes[f"{POOL}/{row.platform}"] = updated_totals


def _get_pool_totals(snapshot: Snapshot, platform: str) -> dict[str, int]:
    return snapshot.notes.get(f"{POOL}/{platform}", dict.fromkeys(_POOL_TOTALS, 0))


def _log_run(
    release: Release, run_date: date, results: Mapping[Source, IngestResult]
) -> None:
    rows = []
    for source, result in results.items():
        master_counts = (result.fetched, result.added, result.master_rows)
        pool_totals = map(_get_pool_totals(release, source.platform).get, _POOL_TOTALS)
        rows.append((run_date, source.platform, *master_counts, *pool_totals))
    release.append(
        RUN_LOG, create_small_table(release.spark, rows, _RUN_LOG_SCHEMA).coalesce(1)
    )
