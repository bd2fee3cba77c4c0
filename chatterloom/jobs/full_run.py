"""Resumable end-to-end pipeline from raw sources to the serving layer."""

import logging

from chatterloom.jobs import collect, daily, features, weekly
from chatterloom.sources.schemas import COLLECTED_SOURCES, TABLES
from chatterloom.sources.tables import Tables
from chatterloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def run_full_pipeline(warehouse: Warehouse, tables: Tables) -> dict[str, int]:
    """Ingest, clean and unify landed data, then publish all outputs derived from the pool.

    The pool is append-only, so its row count identifies its version. A rerun resumes that version's
    refresh, or is a no-op if it is already published. Returns the row count of each step's table.
    """
    daily.load_history(
        warehouse, {source: tables.read(source.table) for source in COLLECTED_SOURCES}
    )
    daily.run_all_days(warehouse, tables.read("api_responses"))
    posts_df = daily.read_pool(warehouse.snapshot()).select(*TABLES["posts"])
    weekly.refresh(
        warehouse, f"pool-{posts_df.count()}", posts_df, tables.lists, serve=True
    )

    snapshot = warehouse.snapshot()
    table_names = (
        daily.FAILED_RESPONSES,
        *map(collect.master_name, COLLECTED_SOURCES),
        *map(daily.cleaned_name, COLLECTED_SOURCES),
        daily.POOL,
        features.MART,
    )
    row_counts = {
        name: snapshot.read(name).count() if snapshot.has(name) else 0
        for name in table_names
    }
    log.info("Rows after the run: %s", row_counts)
    return row_counts
