"""Parse CSV files delivered as binary rows, each with its own charset and header.

Spark's CSV reader requires a single charset and schema across files. Here Python only decodes each
file; built-in expressions split it into records and fields, match the header and cast the values.
"""

import codecs
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterloom.functions.columns import with_columns_evaluated_once
from chatterloom.functions.file_names import parse_file_tags
from chatterloom.functions.text import trim
from chatterloom.sources.csv_files import BYTE_ORDER_MARK, parse_as
from chatterloom.sources.schemas import SOURCES, Source

DECODE_BATCH_BYTES = 1 << 20

# Quoting applies only if a field starts with a quote, and only LF or CRLF terminates a record.
_QUOTED = r'"((?:[^"]++|"")*+)"?+'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"


def split_records(files: DataFrame) -> DataFrame:
    """Return one row per record, with the `raw_table` matching its header or a `rejection` reason.

    The `fields` of an accepted record follow its table's column order. A file with an unknown
    charset produces one rejected row with record number 0.
    """
    text = F.arrow_udf(_decode_batches, "string")("file_bytes", "charset")
    lines = F.array_remove(F.regexp_extract_all(text, F.lit(_RECORD), 1), "")
    with_lines = with_columns_evaluated_once(files, lines=lines)
    with_header = with_columns_evaluated_once(
        with_lines, header=F.transform(_parse_fields(F.get("lines", 0)), trim)
    )
    with_layout = with_columns_evaluated_once(
        with_header, layout=F.coalesce(*map(_match_header, SOURCES))
    )

    data_lines = F.coalesce(
        F.slice("lines", 2, F.size("lines")), F.array(F.lit(None).cast("string"))
    )
    records = with_layout.select(
        "file_id", "file_path", "layout.*", F.posexplode(data_lines).alias("at", "line")
    )
    rejection_reason = (
        F.when(F.isnull("fields"), "unknown_charset")
        .when(F.isnull("raw_table"), "unknown_header")
        .when(F.size("fields") > F.size("places"), "surplus_fields")
    )
    ordered_fields = F.transform(
        "places", lambda position: F.try_element_at("fields", position)
    )
    return with_columns_evaluated_once(
        records, fields=_parse_fields(F.col("line"))
    ).select(
        "file_id",
        "file_path",
        F.when(F.isnull("fields"), 0)
        .otherwise(F.col("at") + 1)
        .cast("bigint")
        .alias("record_no"),
        "raw_table",
        rejection_reason.alias("rejection"),
        F.when(rejection_reason.isNull(), ordered_fields)
        .otherwise(F.col("fields"))
        .alias("fields"),
    )


def select_accepted_records(records: DataFrame, source: Source) -> DataFrame:
    """Return a source's accepted records in its declared columns, with tags from the file name.

    Unparseable values become null. Likes may be fractional in exports. The original strings for
    likes, dates and booleans are preserved in `as_written`.
    """
    types = {**source.columns, source.likes: "double"}
    raw_fields = {
        name: F.get("fields", index) for index, name in enumerate(source.columns)
    }
    original_values = [
        raw_fields[name].alias(name)
        for name in (source.likes, *_get_date_and_boolean_columns(source))
    ]
    accepted_records = records.filter(
        (F.col("raw_table") == source.table) & F.isnull("rejection")
    )
    return accepted_records.withColumns(parse_file_tags(F.col("file_path"))).select(
        "file_id",
        "record_no",
        "platform",
        "stage",
        *(
            parse_as(raw_fields[name], data_type).alias(name)
            for name, data_type in types.items()
        ),
        F.struct(*original_values).alias("as_written"),
    )


def select_comparable_records(accepted_records: DataFrame, source: Source) -> DataFrame:
    """Cast accepted records to the source's exact types and add columns for duplicate detection.

    Numbers are compared by value, and all other fields by their original text.
    """
    original_values = F.col("as_written")
    typed_records = accepted_records.withColumn(
        source.likes,
        parse_as(original_values[source.likes], source.columns[source.likes]),
    )
    text_columns = [
        original_values[name].alias(f"{name}_text")
        for name in _get_date_and_boolean_columns(source)
    ]
    return typed_records.select("file_id", *source.columns, *text_columns)


def rejected_records(records: DataFrame) -> DataFrame:
    """Return rejected records with their source file and rejection reason."""
    return records.filter(F.isnotnull("rejection")).select(
        "file_id", "file_path", "record_no", "rejection", "fields"
    )


def _get_date_and_boolean_columns(source: Source) -> list[str]:
    return [
        name
        for name, data_type in source.columns.items()
        if data_type in ("date", "boolean")
    ]


def _match_header(source: Source) -> Column:
    """Return the source's table name and column positions if `header` matches it, else null."""
    positions = [
        F.array_position("header", name).cast("int") for name in source.columns
    ]
    layout = F.struct(
        F.lit(source.table).alias("raw_table"), F.array(positions).alias("places")
    )
    return F.when(F.sort_array("header") == F.lit(sorted(source.columns)), layout)


def _parse_fields(record: Column) -> Column:
    """Split a record into unquoted fields. Empty fields become null."""

    def parse_field(field: Column) -> Column:
        unescaped = F.replace(
            F.regexp_extract(field, _QUOTED, 1), F.lit('""'), F.lit('"')
        )
        unquoted = F.concat(unescaped, F.regexp_replace(field, f"^{_QUOTED}", ""))
        value = F.when(field.startswith('"'), unquoted).otherwise(field)
        return F.when(~field.isin("", '"', '""'), value)

    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.transform(raw_fields, parse_field)


def _decode_batches(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Decode files, flushing every `DECODE_BATCH_BYTES` to avoid copying a whole batch at once."""
    for contents, charsets in batches:
        texts, buffered_bytes = [], 0
        for scalar, charset in zip(contents, charsets.to_pylist()):
            content = scalar.as_py()
            texts.append(_decode_content(content, charset))
            buffered_bytes += len(content)
            if buffered_bytes >= DECODE_BATCH_BYTES:
                yield pa.array(texts, pa.string())
                texts, buffered_bytes = [], 0
        if texts:
            yield pa.array(texts, pa.string())


def _decode_content(content: bytes, charset: str) -> str | None:
    try:
        text = content.removeprefix(codecs.BOM_UTF8).decode(charset, errors="replace")
    except LookupError:
        return None
    return text.removeprefix(BYTE_ORDER_MARK)
