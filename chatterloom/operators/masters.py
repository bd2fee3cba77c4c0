"""Master tables keep the first fetched row for each natural key. Key comparison is null-safe."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatterloom.operators.joins import prefilter_by_batch_keys, union_all
from chatterloom.sources.schemas import Source

KEY_DIGEST = "key_digest"


def with_key_digest(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add a 128-bit hash of the key, so that key lookups can skip reading long text columns."""
    digest = F.unhex(F.sha2(F.to_json(F.struct(*key)), 256))
    return rows.withColumn(KEY_DIGEST, F.substring(digest, 1, 16))


def deduplicate_by_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the earliest row per key by `order_by` and add `fetches`, the key's row count.

    Uses an aggregate rather than a window, so a hot key is reduced before the shuffle.
    """
    other_cols = [name for name in rows.columns if name not in (*key, *order_by)]
    first_rows = rows.groupBy(*key).agg(
        F.min(F.struct(*order_by, *other_cols)).alias("_first"),
        F.count("*").alias("fetches"),
    )
    return first_rows.select(*key, "_first.*", "fetches").select(
        *rows.columns, "fetches"
    )


def filter_new_records(
    batch: DataFrame, master: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in the master table."""
    existing_keys = prefilter_by_batch_keys(master.select(*key), batch, key).select(
        F.struct(*key).alias("_known")
    )
    return batch.join(existing_keys, F.struct(*key) == F.col("_known"), "left_anti")


def growth_by_day(fetch_logs: Mapping[Source, DataFrame]) -> DataFrame:
    """Count fetched rows, new keys and cumulative keys per platform and collection date.

    Rows with a null collection date form their own group, which sorts first.
    """

    def build_events(source: Source, fetch_log: DataFrame) -> DataFrame:
        first_seen_date = F.when(
            F.every(F.isnotnull("collected_at")), F.min("collected_at")
        )
        first_seen = fetch_log.groupBy(*source.natural_key).agg(
            first_seen_date.alias("collected_at")
        )
        fetched = fetch_log.select("collected_at", F.lit(False).alias("is_key"))
        added = first_seen.select("collected_at", F.lit(True).alias("is_key"))
        return fetched.union(added).withColumn("platform", F.lit(source.platform))

    daily_counts = (
        union_all(
            build_events(source, fetch_log) for source, fetch_log in fetch_logs.items()
        )
        .groupBy("platform", "collected_at")
        .agg(
            F.count_if(~F.col("is_key")).alias("fetched"),
            F.count_if("is_key").alias("added"),
        )
    )
    running_window = Window.partitionBy("platform").orderBy(
        F.asc_nulls_first("collected_at")
    )
    return daily_counts.withColumn("master_rows", F.sum("added").over(running_window))
