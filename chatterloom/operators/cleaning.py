"""Cleaning by column role: one shuffle to deduplicate, followed by row-level transformations."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from chatterloom.functions.columns import named
from chatterloom.functions.dates import parse_by_formats, parse_iso_date
from chatterloom.functions.numbers import nan_as_null, total
from chatterloom.functions.text import scrub_social, strip_tags, trim
from chatterloom.sources.schemas import ColumnRole, Source

ARRIVAL_ORDER_COLUMN = "row_id"

# Text columns matching this pattern are meant to hold URLs, so they skip social scrubbing.
_LINK_COLUMN_PATTERN = re.compile("url|link", re.IGNORECASE)
_CELL_COUNTS = ("texts_filled", "texts_emptied", "numbers_filled", "dates_unparsed")


@dataclass(frozen=True)
class Cleaner:
    """Cleans DataFrames according to their column roles.

    Drops rows without an id, trims strings, scrubs text and fills its nulls, truncates dates to
    days, and fills missing numbers with 0. Only id, text and date columns need an explicit role.
    Deduplication ignores the `arrival` column and keeps its minimum value. Dates are parsed as
    YYYY-MM-DD, or with the first matching format if `date_formats` is set.
    """

    roles: Mapping[str, ColumnRole]
    drop_repeats: bool = True
    strip_tags: bool = True
    scrub_social: bool = True
    drop_repeats_after: bool = False
    date_formats: Sequence[str] = ()
    arrival: str | None = None

    @classmethod
    def of(cls, source: Source, **options: object) -> "Cleaner":
        """Create a cleaner for a known source, whose rows include an arrival order column."""
        return cls(source.roles, arrival=ARRIVAL_ORDER_COLUMN, **options)

    def clean(self, df: DataFrame) -> DataFrame:
        """Return the cleaned DataFrame with the same columns as the input."""
        return self.finish(self.trace(df))

    def audit(self, df: DataFrame, text_cols: Sequence[str] | None = None) -> DataFrame:
        """Return one row of per-step counts and `repeats_left`, the duplicates after cleaning."""
        dedup_keys = [named(name) for name in df.columns if name != self.arrival]
        groups = self.trace(df, text_cols).groupBy(*dedup_keys).agg(*self.step_counts())
        count_cols = groups.columns[len(dedup_keys) :]
        duplicates = total(F.col("rows_out") - 1, where=F.col("rows_out") > 0)
        return groups.agg(
            *(total(name).alias(name) for name in count_cols),
            duplicates.alias("repeats_left"),
        )

    def trace(self, df: DataFrame, text_cols: Sequence[str] | None = None) -> DataFrame:
        """Clean rows and add a `_trace` struct of audit counts, keeping rows without an id.

        Text counts cover the columns in `text_cols`, which defaults to all text columns.
        """
        fields = df.schema.fields
        if self.drop_repeats:
            counted_df = _deduplicate_with_counts(df, self.arrival)
        else:
            counted_df = df.withColumn("_copies", F.lit(1))
        cleaned_df = counted_df.select(
            *(self._cleaned(field).alias(field.name) for field in fields),
            F.struct(*(_is_missing(field).alias(field.name) for field in fields)).alias(
                "_missing"
            ),
            "_copies",
        )
        missing = F.col("_missing")
        text_cols = self._having(ColumnRole.TEXT) if text_cols is None else text_cols
        numeric_cols = [
            field.name for field in fields if isinstance(field.dataType, NumericType)
        ]
        events = {
            "ids_missing": [missing[name] for name in self._having(ColumnRole.ID)],
            "texts_filled": [missing[name] for name in text_cols],
            "texts_emptied": [
                ~missing[name] & (named(name) == "") for name in text_cols
            ],
            "numbers_filled": [missing[name] for name in numeric_cols],
            "dates_unparsed": [
                ~missing[n] & named(n).isNull() for n in self._having(ColumnRole.DATE)
            ],
        }
        counts = [
            _count_true(conditions).alias(event) for event, conditions in events.items()
        ]
        trace = F.struct(F.col("_copies").alias("copies"), *counts)
        return cleaned_df.withColumn("_trace", trace).drop("_missing", "_copies")

    def finish(self, traced_df: DataFrame) -> DataFrame:
        """Drop rows without an id and the `_trace` column, then optionally deduplicate."""
        cleaned_df = traced_df.filter(F.col("_trace.ids_missing") == 0).drop("_trace")
        if self.drop_repeats_after:
            return _deduplicate_with_counts(cleaned_df, self.arrival).drop("_copies")
        return cleaned_df

    @staticmethod
    def step_counts() -> list[Column]:
        """Return audit aggregates over traced rows. Cell counts cover retained rows only."""
        copies = F.col("_trace.copies")
        has_ids = F.col("_trace.ids_missing") == 0
        return [
            total(copies).alias("rows_in"),
            total(copies - 1).alias("repeats_dropped"),
            F.count_if(~has_ids).alias("missing_id_dropped"),
            F.count_if(has_ids).alias("rows_out"),
            *(
                total(f"_trace.{name}", where=has_ids).alias(name)
                for name in _CELL_COUNTS
            ),
        ]

    def _having(self, role: ColumnRole) -> list[str]:
        return [name for name, column_role in self.roles.items() if column_role == role]

    def _cleaned(self, field: StructField) -> Column:
        value = named(field.name)
        role = self.roles.get(field.name)
        is_string = isinstance(field.dataType, StringType)
        if isinstance(field.dataType, NumericType):
            return F.coalesce(nan_as_null(value), F.lit(0).cast(field.dataType))
        if role == ColumnRole.DATE and is_string and self.date_formats:
            return parse_by_formats(value, self.date_formats)["day"]
        if role == ColumnRole.DATE:
            return parse_iso_date(value) if is_string else value.cast("date")
        if role == ColumnRole.TEXT:
            text = strip_tags(value) if self.strip_tags else trim(value)
            if self.scrub_social and not _LINK_COLUMN_PATTERN.search(field.name):
                text = scrub_social(text)
            return F.coalesce(text, F.lit(""))
        return trim(value) if is_string else value


def _deduplicate_with_counts(df: DataFrame, arrival_col: str | None) -> DataFrame:
    """Deduplicate rows and count them in `_copies`. Partial aggregation runs before the shuffle."""
    dedup_keys = [named(name) for name in df.columns if name != arrival_col]
    first_arrival = [F.min(arrival_col).alias(arrival_col)] if arrival_col else []
    deduplicated_df = df.groupBy(*dedup_keys).agg(
        F.count("*").alias("_copies"), *first_arrival
    )
    return deduplicated_df.select(*map(named, df.columns), "_copies")


def _is_missing(field: StructField) -> Column:
    value = named(field.name)
    return F.isnull(
        nan_as_null(value) if isinstance(field.dataType, NumericType) else value
    )


def _count_true(conditions: Sequence[Column]) -> Column:
    return sum((condition.cast("int") for condition in conditions), F.lit(0))
