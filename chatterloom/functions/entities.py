"""Decoding of named and numeric HTML5 character entities, without leaving the JVM."""

import html
from functools import cache
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatterloom.functions.columns import nested_literal, dictionary, let
from chatterloom.functions.tokens import from_fixed_width

_ENTITY = "&(#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[A-Za-z][A-Za-z0-9]{1,31};?)"
_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"

# Legacy names such as 'amp' and 'copy' also decode without a semicolon; the longest match wins.
LEGACY_ENTITY_NAMES = sorted(
    (name for name in html5 if not name.endswith(";")), key=len, reverse=True
)

# Code points below 160 include control codes, which are dropped or decoded as Windows-1252.
LOW_CODE_POINT_CHARS = [html.unescape(f"&#{code};") for code in range(160)]


@cache
def decode_entities(column: str) -> Column:
    """Decode HTML entities in the named column in a single pass. Unknown names are unchanged."""
    text = F.col(column)
    segments = F.zip_with(
        F.split(text, _ENTITY),
        F.transform(F.regexp_extract_all(text, F.lit(_ENTITY), 1), _decode_entity),
        lambda plain, decoded: F.concat_ws("", plain, decoded),
    )
    return F.when(F.contains(text, F.lit("&")), F.array_join(segments, "")).otherwise(
        text
    )


def _decode_entity(entity: Column) -> Column:
    numeric = let(_parse_code_point(entity), _decode_code_point)
    return F.when(F.startswith(entity, F.lit("#")), numeric).otherwise(
        _decode_named_entity(entity)
    )


def _decode_named_entity(name: Column) -> Column:
    lookup_entity = dictionary(html5, "string")
    decoded_by_prefix = let(
        F.regexp_extract(name, f"^(?:{'|'.join(LEGACY_ENTITY_NAMES)})", 0),
        lambda prefix: F.concat(
            dictionary({key: html5[key] for key in LEGACY_ENTITY_NAMES}, "string")(
                prefix
            ),
            F.substr(name, F.length(prefix) + 1),
        ),
    )
    return F.coalesce(
        lookup_entity(name), decoded_by_prefix, F.concat(F.lit("&"), name)
    )


def _parse_code_point(entity: Column) -> Column:
    """Parse the value of a numeric entity, or return null if it is too long to be a code point."""
    decimal = F.regexp_extract(entity, "^#([0-9]+)", 1)
    hexadecimal = F.regexp_extract(entity, "^#[xX]0*([0-9a-fA-F]{1,6});?$", 1)
    return F.coalesce(
        decimal.try_cast("int"), F.conv(hexadecimal, 16, 10).try_cast("int")
    )


def _decode_code_point(code: Column) -> Column:
    is_invalid = code.isNull() | (code > 0x10FFFF) | code.between(0xD800, 0xDFFF)
    is_noncharacter = code.between(0xFDD0, 0xFDEF) | (code % 0x10000 >= 0xFFFE)
    return (
        F.when(is_invalid, _REPLACEMENT_CHARACTER)
        .when(is_noncharacter, "")
        .when(
            code < len(LOW_CODE_POINT_CHARS),
            F.get(nested_literal(LOW_CODE_POINT_CHARS, "array<string>"), code),
        )
        .otherwise(from_fixed_width(F.unhex(F.lpad(F.hex(code), 8, "0"))))
    )
