"""Infer column roles from data type, name and cardinality, for tables with any schema."""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from chatterloom.functions.columns import named
from chatterloom.sources.schemas import ColumnRole
from chatterloom.sources.tables import create_small_table

# Name patterns for string columns; the first match determines the role.
_NAME_PATTERNS = {
    ColumnRole.ID: r"id\Z|(^|_)id_",
    ColumnRole.AUTHOR: "author|user|creator",
    ColumnRole.DATE: "date|time|published|created",
}

# A categorical column's distinct count must be below both this limit and this percentage of rows.
CATEGORY_CARDINALITY_LIMIT = 100
CATEGORY_DISTINCT_PERCENT_LIMIT = 30


def infer_role_from_schema(field: StructField) -> ColumnRole | None:
    """Infer a role from the field's type and name, or return None if it depends on cardinality."""
    match field.dataType:
        case NumericType():
            return ColumnRole.NUMERIC
        case BooleanType():
            return ColumnRole.CATEGORY
        case DateType() | TimestampType() | TimestampNTZType():
            return ColumnRole.DATE
        case StringType():
            name = re.sub("[ -]", "_", field.name.lower())
            matching_roles = (
                role
                for role, pattern in _NAME_PATTERNS.items()
                if re.search(pattern, name)
            )
            return next(matching_roles, None)
    return ColumnRole.OTHER


def infer_roles(df: DataFrame) -> dict[str, ColumnRole]:
    """Infer the role of every column without shuffling free-text values."""
    sketches = cardinality_sketches(df)
    if not sketches:
        return resolve_roles(df, {}, 0)
    row_count, *estimates = df.agg(F.count("*"), *sketches.values()).first()
    candidates = get_category_candidates(dict(zip(sketches, estimates)))
    return resolve_roles(df, _distinct_counts(df, candidates), row_count)


def cardinality_sketches(df: DataFrame) -> dict[str, Column]:
    """Build an approximate distinct count for each column whose role depends on cardinality."""
    unresolved_columns = [
        field.name for field in df.schema if infer_role_from_schema(field) is None
    ]
    return {name: F.approx_count_distinct(named(name)) for name in unresolved_columns}


def get_category_candidates(estimates: Mapping[str, int]) -> list[str]:
    """Return the columns that may be categorical and need an exact distinct count.

    Below 100 distinct values, the estimate never reaches twice the true count, so the remaining
    columns can be treated as text.
    """
    return [
        name
        for name, estimate in estimates.items()
        if estimate < 2 * CATEGORY_CARDINALITY_LIMIT
    ]


def resolve_roles(
    df: DataFrame, distinct_counts: Mapping[str, int], row_count: int
) -> dict[str, ColumnRole]:
    """Resolve every column's role, given the distinct counts of the category candidates."""
    cardinality_roles = {
        name: _role_by_cardinality(count, row_count)
        for name, count in distinct_counts.items()
    }
    return {
        f.name: infer_role_from_schema(f)
        or cardinality_roles.get(f.name, ColumnRole.TEXT)
        for f in df.schema
    }


def describe_roles(df: DataFrame) -> DataFrame:
    """Return each column's role, with exact distinct counts for categorical and text columns."""
    roles = {field.name: infer_role_from_schema(field) for field in df.schema}
    columns_to_count = [
        name for name, role in roles.items() if role in (None, ColumnRole.CATEGORY)
    ]
    counts = _distinct_counts(df, columns_to_count)
    row_count = df.count()
    summary_rows = [
        (
            name,
            str(role or _role_by_cardinality(counts[name], row_count)),
            counts.get(name),
        )
        for name, role in roles.items()
    ]
    return create_small_table(
        df.sparkSession,
        summary_rows,
        "column_name string, role string, distinct_values bigint",
    )


def unpivot_columns(df: DataFrame, columns: list[str], data_type: str) -> DataFrame:
    """Unpivot `columns` into (column_name, value) rows, casting all values to `data_type`."""
    stack_args = [
        arg for name in columns for arg in (F.lit(name), named(name).cast(data_type))
    ]
    return df.select(
        F.stack(F.lit(len(columns)), *stack_args).alias("column_name", "value")
    )


def _role_by_cardinality(distinct_count: int, row_count: int) -> ColumnRole:
    is_category = (
        distinct_count < CATEGORY_CARDINALITY_LIMIT
        and 100 * distinct_count < CATEGORY_DISTINCT_PERCENT_LIMIT * row_count
    )
    return ColumnRole.CATEGORY if is_category else ColumnRole.TEXT


def _distinct_counts(df: DataFrame, columns: list[str]) -> dict[str, int]:
    if not columns:
        return {}
    counts = (
        unpivot_columns(df, columns, "string")
        .groupBy("column_name")
        .agg(F.count_distinct("value"))
    )
    return {**dict.fromkeys(columns, 0), **dict(counts.collect())}
