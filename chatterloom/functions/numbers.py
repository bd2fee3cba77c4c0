"""Numeric helpers that tolerate nulls, division by zero and malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatterloom.functions.text import trim

_DECIMAL_NUMBER = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or 0 if the result is undefined."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if the result is undefined."""
    return F.try_divide(F.try_multiply(F.lit(100.0), numerator), denominator)


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum `value` over the rows that match `where`, returning 0 if there are none."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0))


def nan_as_null(number: Column) -> Column:
    """Replace NaN with null, preserving the data type."""
    return F.when(~F.isnan(number), number)


def parse_number(text: Column, data_type: str = "double") -> Column:
    """Parse a decimal number from text, returning null for anything else, such as 'n/a' or '1.2K'.

    Integer types keep full precision and accept an all-zero fractional part, as in '3.0'.
    """
    digits = F.regexp_extract(trim(text), _DECIMAL_NUMBER, 0)
    return F.regexp_replace(digits, r"(?<=[0-9])\.0*$", "").try_cast(data_type)


def array_sum(values: Column) -> Column:
    """Sum an array of non-null doubles, returning 0 if it is empty."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
