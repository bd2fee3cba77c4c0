"""Ingestion job: append fetched rows with new keys to each source's raw master table."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterloom.functions.numbers import total
from chatterloom.operators import masters
from chatterloom.sources import responses as payloads
from chatterloom.sources.schemas import Source, to_ddl
from chatterloom.sources.scratch import checkpoint_eagerly
from chatterloom.sources.warehouse import Release, Snapshot

log = logging.getLogger(__name__)

# Lineage columns: the response or fetch log entry a master row came from, and its position in it.
ARRIVAL_COLUMNS = {"arrival_id": "bigint", "item_no": "int"}


@dataclass(frozen=True)
class IngestResult:
    """Row counts for one ingested batch, plus its new rows and failed responses, if any."""

    fetched: int
    added: int
    master_rows: int
    new_rows: DataFrame | None = None
    failed_responses: DataFrame | None = None


def master_name(source: Source) -> str:
    return f"{source.platform}_master"


def read_master(snapshot: Snapshot, source: Source) -> DataFrame:
    """Read a source's master table, or return an empty DataFrame if nothing has been ingested."""
    return snapshot.read_or_empty(
        master_name(source), to_ddl({**source.columns, **ARRIVAL_COLUMNS})
    )


def collect_responses(
    release: Release, source: Source, responses: DataFrame
) -> IngestResult:
    """Ingest the source's landed responses. Failed responses are reported and skipped."""
    parsed_df = checkpoint_eagerly(payloads.parse_responses(responses, source))
    records_df = payloads.explode_records(parsed_df, source)
    failed_df = payloads.failures(parsed_df)
    result = _append_new_rows(
        release, source, records_df, ["collected_at", *ARRIVAL_COLUMNS]
    )
    if failure_counts := dict(failed_df.groupBy("failure").count().collect()):
        log.warning("%s: failed responses %s", source.platform, failure_counts)
        return replace(result, failed_responses=failed_df)
    return result


def collect_fetch_log(
    release: Release, source: Source, fetches: DataFrame
) -> IngestResult:
    """Ingest rows that already match the source's schema, in `row_id` order."""
    arrival_cols = [F.col("row_id").alias("arrival_id"), F.lit(0).alias("item_no")]
    records_df = fetches.select(*source.columns, *arrival_cols)
    return _append_new_rows(release, source, records_df, ["arrival_id"])


def _append_new_rows(
    release: Release, source: Source, records_df: DataFrame, order_by: Sequence[str]
) -> IngestResult:
    table_name = master_name(source)
    key = source.natural_key
    previous_count = release.notes.get(table_name, {"rows": 0})["rows"]
    deduped_df = checkpoint_eagerly(
        masters.deduplicate_by_key(records_df, key, order_by)
    )
    fetched = deduped_df.agg(total("fetches")).first()[0]
    if not fetched:
        log.info("%s: nothing fetched, total %d", table_name, previous_count)
        return IngestResult(0, 0, previous_count)
    deduped_df = masters.with_key_digest(deduped_df, key)
    if release.has(table_name):
        master_df = release.read(table_name)
        if masters.KEY_DIGEST not in master_df.columns:
            master_df = release.replace(
                table_name, masters.with_key_digest(master_df, key)
            )
        deduped_df = masters.filter_new_records(
            deduped_df, master_df, [masters.KEY_DIGEST]
        )
    new_rows, added = release.append(table_name, deduped_df.drop("fetches"))
    release.notes[table_name] = {"rows": previous_count + added}
    log.info(
        "%s: fetched %d, added %d, total %d",
        table_name,
        fetched,
        added,
        previous_count + added,
    )
    return IngestResult(
        fetched, added, previous_count + added, new_rows.drop(masters.KEY_DIGEST)
    )
