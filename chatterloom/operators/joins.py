"""Joins against lookup tables that are usually small, with fallbacks for large ones."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterloom.functions.columns import (
    LookUp,
    dictionary,
    with_columns_evaluated_once,
)
from chatterloom.functions.numbers import total
from chatterloom.sources.scratch import checkpoint_eagerly

BROADCAST_BYTES = 128 << 20
INLINE_WORDS = 50_000
NUM_SALT_BUCKETS = 32

_BYTES_PER_ROW = 32


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether `rows` fits in a broadcast. This scans it, so it should be cheap to reread."""
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + _BYTES_PER_ROW
    return rows.agg(total(row_bytes)).first()[0] <= BROADCAST_BYTES


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a lookup table with few rows per join key.

    The lookup is checkpointed and, if small enough, broadcast to avoid a shuffle. Otherwise the
    join is salted, replicating the lookup `NUM_SALT_BUCKETS` times. The salt comes from the
    partition id so that even identical rows are spread across buckets, and Spark's skew handling
    splits any partitions that are still too large.
    """
    lookup = checkpoint_eagerly(lookup)
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(on), how)
    salted_rows = rows.withColumn("_salt", F.spark_partition_id() % NUM_SALT_BUCKETS)
    salted_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1)))
    )
    return salted_rows.join(salted_lookup.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def prefilter_by_batch_keys(
    existing: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Prefilter `existing` by the batch's keys before a join. Non-matching rows may remain.

    If the batch's key hashes fit in a broadcast, a semi join filters the existing table during its
    scan, so that a small daily batch never causes a shuffle of the full history.
    """
    key_hashes = batch.select(F.xxhash64(*key).alias("_digest"))
    if not fits_broadcast(key_hashes):
        return existing
    return existing.join(
        F.broadcast(key_hashes), F.xxhash64(*key) == F.col("_digest"), "left_semi"
    )


def with_word_list(
    rows: DataFrame,
    word_list: DataFrame,
    words: Column,
    derive_columns: Callable[[LookUp], Mapping[str, Column]],
) -> DataFrame:
    """Add the columns from `derive_columns(lookup)`; `lookup` maps any of `words` to its entry.

    `word_list` has a unique `word` column and an `entry` column. Lists of up to `INLINE_WORDS`
    words are inlined as a literal, which needs no shuffle and works on streams. Larger lists are
    joined, so each row receives only the entries for its own words.
    """
    json_rows = word_list.select(F.to_json(F.struct("word", "entry"))).head(
        INLINE_WORDS + 1
    )
    if len(json_rows) > INLINE_WORDS:
        joined = _join_word_entries(rows, word_list, words)
        return with_columns_evaluated_once(
            joined, **derive_columns(partial(F.try_element_at, "_own"))
        ).drop("_own")
    parsed = (json.loads(text) for (text,) in json_rows)
    entries = {item["word"]: item.get("entry") for item in parsed}
    entry_type = word_list.schema["entry"].dataType.simpleString()
    return with_columns_evaluated_once(
        rows, **derive_columns(dictionary(entries, entry_type))
    )


def _join_word_entries(
    rows: DataFrame, word_list: DataFrame, words: Column
) -> DataFrame:
    if rows.isStreaming:
        raise ValueError(f"Apply a list of over {INLINE_WORDS} words in foreachBatch.")
    rows_with_id = checkpoint_eagerly(
        rows.withColumn("_row", F.monotonically_increasing_id())
    )
    exploded_words = rows_with_id.select(
        "_row", F.explode(F.array_distinct(words)).alias("word")
    )
    entries_by_row = (
        join_lookup(exploded_words, word_list, ["word"])
        .groupBy("_row")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("word", "entry"))).alias("_own")
        )
    )
    return rows_with_id.join(entries_by_row, "_row", "left").drop("_row")
