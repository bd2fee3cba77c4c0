"""Streaming ingestion. Each job returns a writer; the caller sets the trigger and starts it."""

import logging
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from chatterloom.functions.dates import parse_iso_date
from chatterloom.jobs import collect, daily
from chatterloom.operators.trends import TREND_WEEKS
from chatterloom.sources.schemas import Source
from chatterloom.sources.scratch import checkpoint_eagerly
from chatterloom.sources.warehouse import Release, Warehouse
from chatterloom.streaming.sinks import ReleaseSink

log = logging.getLogger(__name__)

RECENT_POSTS = "recent_image_posts"
LATE_POSTS = "late_image_posts"
ON_TIME_COMMENTS = "on_time_comments"
QUARANTINED_COMMENTS = "set_aside_comments"

_SECONDS_PER_DAY = 86_400


def keep_master_current(
    fetches: DataFrame, warehouse: Warehouse, source: Source
) -> DataStreamWriter:
    """Append rows with new keys from each micro-batch to the master table.

    Rows are deduplicated against the master table itself, so keys never expire.
    """

    def append_batch(release: Release, batch_df: DataFrame) -> None:
        collect.collect_fetch_log(release, source, batch_df)

    return ReleaseSink(warehouse, collect.master_name(source), append_batch).writer(
        fetches
    )


def keep_pool_current(responses: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Ingest, clean and unify each micro-batch of landed responses, as the daily job does."""
    return ReleaseSink(warehouse, "responses_to_pool", daily.admit_responses).writer(
        responses
    )


def suppress_refetches(
    posts: DataFrame, warehouse: Warehouse, days: int = 7
) -> DataStreamWriter:
    """Deduplicate posts by `post_id` within a watermark of `days` days on `collected_at`.

    IDs behind the watermark are evicted to keep state bounded, and can then be emitted again. Rows
    that arrive behind the watermark cannot be deduplicated; they go to `LATE_POSTS` with a warning.
    """
    valid_df = posts.dropna(subset=["post_id", "collected_at"])
    event_time = F.timestamp_seconds(
        F.unix_date("collected_at").cast("bigint") * _SECONDS_PER_DAY
    )
    deduplicated_df = (
        valid_df.mapInArrow(_deduplicate_batches, valid_df.schema)
        .withColumn("collected_time", event_time)
        .withWatermark("collected_time", f"{days} days")
        .dropDuplicatesWithinWatermark(["post_id"])
        .drop("collected_time")
    )

    def append_batch(release: Release, batch_df: DataFrame) -> None:
        batch_df = checkpoint_eagerly(batch_df)
        epoch_day = F.unix_date("collected_at")
        emitted_df, _ = release.append(
            RECENT_POSTS, batch_df.filter("passed").drop("passed")
        )
        prev_max_day = F.lit(release.notes.get(RECENT_POSTS)).cast("int")
        is_late = epoch_day <= prev_max_day - days
        max_day, has_late_rows = batch_df.agg(
            F.greatest(F.max(epoch_day), prev_max_day), F.bool_or(is_late)
        ).first()
        release.notes[RECENT_POSTS] = max_day
        if has_late_rows:
            late_df = (
                batch_df.filter(is_late)
                .drop("passed")
                .join(emitted_df, "post_id", "left_anti")
            )
            _, late_count = release.append(LATE_POSTS, late_df.select(*posts.columns))
            log.warning(
                "%d fetches came too late to be judged; see table %s",
                late_count,
                LATE_POSTS,
            )

    input_df = valid_df.withColumn("passed", F.lit(False))
    combined_df = deduplicated_df.withColumn("passed", F.lit(True)).unionByName(
        input_df
    )
    return ReleaseSink(warehouse, RECENT_POSTS, append_batch).writer(combined_df)


def route_by_lateness(
    comments: DataFrame, warehouse: Warehouse, days: int = 7 * TREND_WEEKS
) -> DataStreamWriter:
    """Store comments collected within `days` of publication; quarantine late and undated ones."""
    delay = F.col("delay_days")
    route = (
        F.when(delay.isNull(), "undated")
        .when(delay > days, "late")
        .otherwise("on_time")
    )
    routed_df = comments.withColumn(
        "delay_days",
        F.datediff("collected_at", parse_iso_date(F.col("published_date"))),
    ).withColumn("route", route)

    def append_batch(release: Release, batch_df: DataFrame) -> None:
        batch_df = checkpoint_eagerly(batch_df)
        is_on_time = F.col("route") == "on_time"
        release.append(ON_TIME_COMMENTS, batch_df.filter(is_on_time))
        release.append(QUARANTINED_COMMENTS, batch_df.filter(~is_on_time))

    return ReleaseSink(warehouse, "comment_routes", append_batch).writer(routed_df)


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle so hot keys don't skew state partitions."""
    for batch in batches:
        sorted_batch = batch.sort_by("collected_at")
        post_ids = sorted_batch["post_id"]
        yield sorted_batch.take(pc.index_in(pc.unique(post_ids), post_ids))
