"""Date parsing and calendar features, all independent of the session time zone."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatterloom.functions.text import trim

ISO_FORMAT = "YYYY-MM-DD"

_SATURDAY = 5
_MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()
# Date format tokens, longest first, mapped to their regex patterns.
_FORMAT_PARTS = {
    "YYYY": "[0-9]{4}",
    "MMM": "[A-Za-z]{3}",
    "MM": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "DD": "[0-9]{2}",
    "D": "[0-9]{1,2}",
}


def parse_iso_date(text: Column) -> Column:
    """Parse a leading YYYY-MM-DD date from the trimmed text, or return null if there is none."""
    return F.regexp_extract(
        trim(text), "^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", 0
    ).try_cast("date")


def parse_by_formats(text: Column, formats: Sequence[str]) -> Column:
    """Return the `day` and `format_no` from the first format that yields a valid date.

    A format needs YYYY, one of M, MM or MMM (an English month), and D or D padded as DD; all else
    is literal. It must match the whole trimmed text, except that a time may follow YYYY-MM-DD.
    """
    candidates = [
        F.struct(
            _parse_with_format(text, fmt).alias("day"), F.lit(index).alias("format_no")
        )
        for index, fmt in enumerate(formats)
    ]
    return F.get(
        F.filter(F.array(candidates), lambda candidate: candidate["day"].isNotNull()), 0
    )


def _parse_with_format(text: Column, date_format: str) -> Column:
    if date_format == ISO_FORMAT:
        return parse_iso_date(text)
    parts = re.split(f"({'|'.join(_FORMAT_PARTS)})", date_format)
    field_order = [part[0] for part in parts[1::2]]
    if sorted(field_order) != ["D", "M", "Y"]:
        raise ValueError(
            f"The format '{date_format}' needs one year, one month and one day."
        )
    groups = (
        f"({_FORMAT_PARTS[part]})" if part in _FORMAT_PARTS else re.escape(part)
        for part in parts
    )
    pattern = rf"^{''.join(groups)}\z"
    year, month, day = (
        F.regexp_extract(trim(text), pattern, field_order.index(field) + 1)
        for field in "YMD"
    )
    if "MMM" in parts:
        month = F.array_position(F.lit(_MONTHS), F.lower(month)).cast("string")
    return parse_iso_date(
        F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    )


def truncate_to_week(day: Column | str) -> Column:
    """Return the Monday on or before the given date."""
    return F.trunc(day, "week")


def calendar_features(day: Column | str) -> dict[str, Column]:
    """Return the year, month, weekday (Monday is 0) and weekend flag (0 for a null date)."""
    return {
        "pub_year": F.year(day),
        "pub_month": F.month(day),
        "pub_dayofweek": F.weekday(day),
        "pub_is_weekend": F.when(F.weekday(day) >= _SATURDAY, 1).otherwise(0),
    }
