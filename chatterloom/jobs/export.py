"""Export stored tables as CSV, with control totals for downstream reconciliation."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from chatterloom.functions.columns import named
from chatterloom.functions.numbers import total
from chatterloom.jobs.features import MART
from chatterloom.sources.warehouse import Release, Snapshot

log = logging.getLogger(__name__)

_EXPORT_NAMES = {MART: "features_dataset"}


def export_table(stored: Snapshot, name: str, destination: Release) -> str:
    """Export a table, overwriting its previous export, and return the export name.

    Spreadsheets can't distinguish nulls from empty strings, so both are written as empty fields.
    """
    df = stored.read(name)
    export_name = _EXPORT_NAMES.get(name, name)
    string_cols = [c for c, data_type in df.dtypes if data_type == "string"]
    normalised_df = df.withColumns(
        {c: F.nullif(named(c), F.lit("")) for c in string_cols}
    )
    destination.export(export_name, normalised_df)
    (location,) = destination.locations(export_name)
    log.info(
        "Exported %d rows and %d columns to %s", df.count(), len(df.columns), location
    )
    return export_name


def build_manifest(snapshot: Snapshot, export_name: str) -> DataFrame:
    """Read an export back and compute control totals for each column.

    These are the row count, the non-null count, and the sum of string lengths or absolute values.
    """
    df = snapshot.read(export_name)

    def build_column_stats(field: StructField) -> Column:
        column = named(field.name)
        is_string = isinstance(field.dataType, StringType)
        code_points = total(F.length(column)) if is_string else F.lit(None)
        is_numeric = isinstance(field.dataType, NumericType)
        abs_sum = total(F.abs(column.cast("double"))) if is_numeric else F.lit(None)
        return F.struct(
            F.lit(export_name).alias("export_name"),
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("records"),
            F.count(column).alias("filled"),
            code_points.cast("bigint").alias("code_points"),
            abs_sum.cast("double").alias("magnitude"),
        )

    return df.agg(F.array(*map(build_column_stats, df.schema)).alias("rows")).select(
        F.inline("rows")
    )
