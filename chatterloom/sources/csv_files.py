"""Read and write spreadsheet-style CSV: doubled quotes, multiline fields, no backslash escapes."""

import codecs
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BooleanType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from chatterloom.functions.columns import named
from chatterloom.functions.dates import parse_iso_date
from chatterloom.functions.numbers import parse_number
from chatterloom.functions.text import WHITE_SPACE
from chatterloom.sources.files import HadoopPath
from chatterloom.sources.schemas import SOURCES, Columns

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

Decimals = int | Mapping[str, int] | None

_CSV_OPTIONS = {"header": True, "escape": '"', "multiLine": True}
_INFERRED_TYPES = (NumericType, BooleanType)

# Spark needs a legacy flag to read Windows-1252, which differs from ISO-8859-1 only in these bytes.
_WINDOWS_BYTES = bytes(range(0x80, 0xA0))
_LATIN1_CHARS = _WINDOWS_BYTES.decode("iso-8859-1")
_WINDOWS_1252_CHARS = _WINDOWS_BYTES.decode("windows-1252", errors="replace")


def format_report(
    df: DataFrame, order_by: Sequence[Column | str], decimals: Decimals = None
) -> DataFrame:
    """Coalesce aggregates to one sorted partition, optionally rounding doubles or named columns."""
    if isinstance(decimals, int):
        decimals = {
            name: decimals for name, data_type in df.dtypes if data_type == "double"
        }
    rounded_columns = {
        name: F.round(name, scale) for name, scale in (decimals or {}).items()
    }
    return df.coalesce(1).sortWithinPartitions(*order_by).withColumns(rounded_columns)


def write_export(df: DataFrame, output_dir: str) -> None:
    """Write UTF-8 CSV files that each start with a byte order mark (BOM) and a header.

    The BOM is prepended to the first column name. Nested values are serialised as JSON.
    """
    serialised_df = df.select([_serialise_nested(field) for field in df.schema])
    first_column, *other_columns = df.columns
    serialised_df.toDF(BYTE_ORDER_MARK + first_column, *other_columns).write.options(
        **_CSV_OPTIONS, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(output_dir)


def _serialise_nested(field: StructField) -> Column:
    value = named(field.name)
    return value if isinstance(field.dataType, AtomicType) else F.to_json(value)


def read_export(
    spark: SparkSession, export_dirs: list[str], schema: StructType
) -> DataFrame:
    """Read files written by `write_export`, restoring the original `schema`."""
    nested_types = {
        f.name: f.dataType for f in schema if not isinstance(f.dataType, AtomicType)
    }
    csv_schema = StructType(
        [
            StructField(f.name, StringType() if f.name in nested_types else f.dataType)
            for f in schema
        ]
    )
    # Use a null sentinel absent from exports so only unquoted empty fields are null and "" is kept.
    df = spark.read.options(**_CSV_OPTIONS, nullValue="\uffff").csv(
        export_dirs, schema=csv_schema
    )
    return df.withColumns(
        {
            name: F.from_json(named(name), data_type)
            for name, data_type in nested_types.items()
        }
    )


def parse_as(text: Column, data_type: str) -> Column:
    """Parse a string column as `data_type`, returning null for invalid values."""
    if data_type in ("bigint", "double"):
        return parse_number(text, data_type)
    return parse_iso_date(text) if data_type == "date" else text.try_cast(data_type)


def read_sheets(
    spark: SparkSession, locations: Sequence[str], columns: Columns
) -> DataFrame:
    """Read manually completed exports from files or directories. Only empty fields read as null.

    Columns are resolved by name, but all sheets must use the same column order.
    """
    for location in locations:
        if not HadoopPath(spark, location).exists():
            raise FileNotFoundError(f"No sheet at {location}")
    raw_df = spark.read.options(**_CSV_OPTIONS, enforceSchema=False).csv(
        list(locations)
    )
    fields = {
        name.strip(WHITE_SPACE + BYTE_ORDER_MARK): named(name)
        for name in raw_df.columns
    }
    if missing := columns.keys() - fields.keys():
        raise ValueError(f"The sheets lack the columns {sorted(missing)}")
    nullable_fields = {name: F.nullif(fields[name], F.lit("")) for name in columns}
    return raw_df.select(
        [
            parse_as(text, columns[name]).alias(name)
            for name, text in nullable_fields.items()
        ]
    )


def read_csv_or_parquet(
    spark: SparkSession, location: str, charset: str = "utf-8"
) -> DataFrame:
    """Read a table of unknown schema as CSV if its path ends in '.csv', otherwise as Parquet."""
    if not HadoopPath(spark, location).exists():
        raise FileNotFoundError(f"No table or CSV file at {location}")
    if location.lower().endswith(".csv"):
        return read_csv(spark, location, charset)
    return spark.read.parquet(location)


def read_csv(spark: SparkSession, location: str, charset: str = "utf-8") -> DataFrame:
    """Read CSV files with a header, trimming the column names.

    If the normalised header (e.g. 'Video ID' as 'video_id') matches a known source, its schema is
    applied. Otherwise numeric and boolean types are inferred, and timestamps remain strings.
    """
    is_cp1252 = codecs.lookup(charset).name == "cp1252"
    options = {**_CSV_OPTIONS, "encoding": "iso-8859-1" if is_cp1252 else charset}
    raw_df = spark.read.options(**options).csv(location)
    fields = {}
    for name in raw_df.columns:
        text = (
            F.translate(named(name), _LATIN1_CHARS, _WINDOWS_1252_CHARS)
            if is_cp1252
            else named(name)
        )
        decoded_name = (
            name.translate(str.maketrans(_LATIN1_CHARS, _WINDOWS_1252_CHARS))
            if is_cp1252
            else name
        )
        fields[decoded_name.strip(WHITE_SPACE + BYTE_ORDER_MARK)] = text

    normalised_fields = {
        name.lower().replace(" ", "_"): text for name, text in fields.items()
    }
    if source := next(
        (
            candidate
            for candidate in SOURCES
            if candidate.columns.keys() == normalised_fields.keys()
        ),
        None,
    ):
        fields, types = normalised_fields, source.columns
    else:
        inferred_schema = (
            spark.read.options(**options, inferSchema=True).csv(location).schema
        )
        types = {
            name: (
                field.dataType.simpleString()
                if isinstance(field.dataType, _INFERRED_TYPES)
                else "string"
            )
            for name, field in zip(fields, inferred_schema, strict=True)
        }
    return raw_df.select(
        [parse_as(text, types[name]).alias(name) for name, text in fields.items()]
    )
