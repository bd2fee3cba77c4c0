"""Helpers for building column expressions."""

import json
import math
import zlib
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LookUp = Callable[[Column], Column]


def named(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return F.get(F.transform(F.array(value), body), 0)


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so that each is evaluated once per row.

    Predicate pushdown inlines a regular column's expression into every filter on that column,
    which would repeat all the text processing. Spark never inlines a generator's output.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    existing_names = {name.lower() for name in rows.columns}
    replaced = [rows[name] for name in columns if name.lower() in existing_names]
    return rows.select("*", F.inline(F.array(values))).drop(*replaced)


def nested_literal(value: object, data_type: str) -> Column:
    """Convert a nested Python value to a single literal instead of one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def dictionary(entries: Mapping[str, object], value_type: str) -> LookUp:
    """Build a function that looks up a string column in `entries`, with null for missing keys.

    Spark map lookups are linear scans, so the entries are bucketed into small maps by CRC32.
    """
    mask = (1 << (4 * math.isqrt(len(entries))).bit_length()) - 1
    buckets = [{} for _ in range(mask + 1)]
    for key, value in entries.items():
        buckets[zlib.crc32(key.encode()) & mask][key] = value
    literal = nested_literal(buckets, f"array<map<string, {value_type}>>")

    def lookup(key: Column) -> Column:
        return literal[F.crc32(key).bitwiseAND(mask)][key]

    return lookup


def hash_bucket(value: Column, num_buckets: int) -> Column:
    """Return a stable bucket ID below `num_buckets`, for partitioning files by arbitrary values."""
    return F.pmod(F.hash(value), F.lit(num_buckets))
