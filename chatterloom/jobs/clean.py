"""Cleaning jobs: write the cleaned version of a table and report metrics on what changed.

`switches` are options forwarded to `Cleaner`. Each job returns the counts per cleaning step.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from chatterloom.operators.cleaning import ARRIVAL_ORDER_COLUMN, Cleaner
from chatterloom.operators.roles import infer_roles
from chatterloom.sources.csv_drops import select_comparable_records
from chatterloom.sources.schemas import Source
from chatterloom.sources.scratch import checkpoint_eagerly
from chatterloom.sources.warehouse import Release

log = logging.getLogger(__name__)


def cleaned_table_name(platform: str) -> str:
    return f"{platform}_cleaned"


def clean_source(
    release: Release, source: Source, table: DataFrame, **switches: object
) -> dict[str, int]:
    """Clean a known source using its declared column roles and write its platform's cleaned table.

    If there is no arrival order column, as in a CSV file, the input row order is used.
    """
    if ARRIVAL_ORDER_COLUMN not in table.columns:
        table = checkpoint_eagerly(
            table.select(
                F.monotonically_increasing_id().alias(ARRIVAL_ORDER_COLUMN), "*"
            )
        )
    return _clean(release, source.platform, table, Cleaner.of(source, **switches))


def clean_loaded_records(
    release: Release, source: Source, raw: DataFrame
) -> dict[str, int]:
    """Clean a source's records from CSV drops, deduplicating across files.

    Each record keeps the smallest `file_id` it appears in and is assigned a `row_id`.
    """

    def add_row_id(cleaned_df: DataFrame) -> DataFrame:
        row_id = F.monotonically_increasing_id().alias(ARRIVAL_ORDER_COLUMN)
        return cleaned_df.select(row_id, "file_id", *source.columns)

    cleaner = Cleaner(source.roles, arrival="file_id")
    return _clean(
        release,
        source.platform,
        select_comparable_records(raw, source),
        cleaner,
        add_row_id,
    )


def clean_unknown_table(
    release: Release, platform: str, table: DataFrame, **switches: object
) -> dict[str, int]:
    """Clean a table using column roles inferred once from the uncleaned data."""
    roles = infer_roles(table)
    log.info(
        "Roles of %s: %s", platform, {name: str(role) for name, role in roles.items()}
    )
    return _clean(release, platform, table, Cleaner(roles, **switches))


def _clean(
    release: Release,
    platform: str,
    table: DataFrame,
    cleaner: Cleaner,
    postprocess: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> dict[str, int]:
    """Clean and write the table, and return the counts per cleaning step.

    The counts are observed in the write stage, where a retried task is counted only once.
    """
    observation = Observation()
    traced_df = cleaner.trace(table).observe(observation, *cleaner.step_counts())
    release.replace(
        cleaned_table_name(platform), postprocess(cleaner.finish(traced_df))
    )
    log.info("Cleaned %s: %s", platform, observation.get)
    return observation.get
