"""Data quality profiling for any table: exact for audits, approximate for routine use."""

from collections.abc import Mapping
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from chatterloom.functions.columns import named
from chatterloom.functions.numbers import nan_as_null, total
from chatterloom.operators.quantiles import quantiles
from chatterloom.operators.roles import (
    cardinality_sketches,
    unpivot_columns,
    infer_role_from_schema,
    get_category_candidates,
    resolve_roles,
)
from chatterloom.session import run_concurrently, sketch_merge_key
from chatterloom.sources.schemas import ColumnRole
from chatterloom.sources.tables import create_small_table

TOP_VALUES = 20
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
METRIC_KEY = ["column_name", "metric", "item"]

_WHOLE_TABLE = "*"
_SKETCH_BITS = 14
_QUANTILE_SKETCH_SIZE = 2_000

# Statistics keyed by column name, then by metric name.
ColumnStats = dict[str, dict[str, Any]]


class Profile(NamedTuple):
    """Column roles and a long-format report of (column_name, metric, item, metric_value)."""

    roles: dict[str, ColumnRole]
    metrics: DataFrame


def profile(table: DataFrame) -> Profile:
    """Infer each column's role and compute the metrics for that role.

    A single scan computes all simple aggregates, which identify candidate categorical columns and
    bound the quartiles. Value counts, quartiles and the duplicate row count are then computed
    concurrently.
    """
    sketches = cardinality_sketches(table)
    agg_exprs = {field.name: _single_pass_aggregates(field) for field in table.schema}
    for name, sketch in sketches.items():
        agg_exprs[name]["estimate"] = sketch
    row_count, column_stats = _aggregate(table, agg_exprs)

    candidate_cols = get_category_candidates(
        {name: column_stats[name].pop("estimate") for name in sketches}
    )
    candidate_cols += [
        field.name
        for field in table.schema
        if infer_role_from_schema(field) == ColumnRole.CATEGORY
    ]
    numeric_stats = {
        name: stats for name, stats in column_stats.items() if "mean" in stats
    }
    value_counts, quartiles, duplicate_count = run_concurrently(
        table.sparkSession,
        [
            partial(_value_counts, table, candidate_cols),
            partial(_compute_quartiles, table, numeric_stats),
            partial(_count_duplicates, table),
        ],
    )
    roles = resolve_roles(
        table, {name: len(counts) for name, counts in value_counts.items()}, row_count
    )

    table_stats = {
        "records": row_count,
        "columns": len(table.columns),
        "duplicate_rows": duplicate_count,
    }
    rows = [(_WHOLE_TABLE, metric, "", value) for metric, value in table_stats.items()]
    for name, stats in column_stats.items():
        if missing := stats.pop("missing"):
            rows.append((name, "missing", "", missing))
        if roles[name] == ColumnRole.CATEGORY:
            stats = {"distinct": len(value_counts[name])}
            most_common = sorted(
                value_counts[name].items(), key=lambda item: (-item[1], item[0])
            )
            rows += [(name, "top", *item) for item in most_common[:TOP_VALUES]]
        rows += [
            (name, metric, "", value)
            for metric, value in (stats | quartiles.get(name, {})).items()
        ]
    metric_rows = [
        (*key, None if value is None else float(value)) for *key, value in rows
    ]
    schema = "column_name string, metric string, item string, metric_value double"
    return Profile(roles, create_small_table(table.sparkSession, metric_rows, schema))


def compare_profiles(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Full outer join the raw and clean profiles. An absent `missing` metric defaults to 0."""

    def fill_missing_count(name: str) -> Column:
        return F.coalesce(name, F.when(F.col("metric") == "missing", 0.0)).alias(name)

    join_keys = [name for name in raw.columns if name != "metric_value"]
    joined = raw.withColumnRenamed("metric_value", "raw_value").join(
        clean.withColumnRenamed("metric_value", "clean_value"), join_keys, "full"
    )
    return joined.select(
        *join_keys, fill_missing_count("raw_value"), fill_missing_count("clean_value")
    )


def numeric_profile(table: DataFrame) -> DataFrame:
    """Return one row per numeric column with counts, mean, stddev, min, max and exact quartiles."""
    numeric_fields = [
        field for field in table.schema if isinstance(field.dataType, NumericType)
    ]
    _, column_stats = _aggregate(
        table, {field.name: _single_pass_aggregates(field) for field in numeric_fields}
    )
    quartiles = _compute_quartiles(table, column_stats)
    metric_names = ("count", "missing", "mean", "std", "min", *QUARTILES, "max")
    return create_small_table(
        table.sparkSession,
        [
            (name, *map((stats | quartiles[name]).get, metric_names))
            for name, stats in column_stats.items()
        ],
        """column_name string, value_count bigint, missing bigint, mean_value double,
        std_value double, min_value double, p25 double, p50 double, p75 double, max_value double""",
    )


def estimated_profile(table: DataFrame) -> DataFrame:
    """Profile each column in a single scan: exact counts, approximate cardinality and quartiles."""

    def build_sketches(field: StructField) -> Column:
        value = _value(field)
        numeric_value = (
            value if isinstance(field.dataType, NumericType) else F.lit(None)
        )
        hashed = F.when(F.isnotnull(value), F.xxhash64(value))
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count(value).alias("value_count"),
            F.count_if(F.isnull(value)).alias("missing"),
            F.hll_sketch_agg(hashed, _SKETCH_BITS).alias("distinct"),
            F.kll_sketch_agg_double(
                numeric_value.cast("double"), _QUANTILE_SKETCH_SIZE
            ).alias("numbers"),
        )

    all_columns = create_small_table(
        table.sparkSession, zip(table.columns), "column_name string"
    )
    summary = (
        table.withColumn("_merger", sketch_merge_key())
        .groupBy("_merger")
        .agg(F.array(*map(build_sketches, table.schema)).alias("columns"))
        .select(F.inline("columns"))
        .unionByName(all_columns, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            *(total(name).alias(name) for name in ("value_count", "missing")),
            F.hll_sketch_estimate(F.hll_union_agg("distinct")).alias(
                "distinct_estimate"
            ),
            F.kll_merge_agg_double("numbers", _QUANTILE_SKETCH_SIZE).alias("numbers"),
        )
    )
    has_numbers = F.kll_sketch_get_n_double("numbers") > 0
    quartiles = {
        name: F.when(
            has_numbers, F.kll_sketch_get_quantile_double("numbers", F.lit(probability))
        )
        for name, probability in QUARTILES.items()
    }
    return summary.withColumns(quartiles).drop("numbers")


def _value(field: StructField) -> Column:
    value = named(field.name)
    return nan_as_null(value) if isinstance(field.dataType, NumericType) else value


def _single_pass_aggregates(field: StructField) -> dict[str, Column]:
    """Build a column's single-scan aggregates, including length statistics if it may be text."""
    value = _value(field)
    role = infer_role_from_schema(field)
    agg_exprs = {"missing": F.count_if(F.isnull(value))}
    if role == ColumnRole.NUMERIC:
        numeric_aggs = {
            "count": F.count,
            "mean": F.avg,
            "std": F.stddev_samp,
            "min": F.min,
            "max": F.max,
        }
        agg_exprs |= {
            metric: agg_fn(value.cast("double"))
            for metric, agg_fn in numeric_aggs.items()
        }
    elif role is None:
        length_aggs = {"avg_length": F.avg, "min_length": F.min, "max_length": F.max}
        agg_exprs |= {
            metric: agg_fn(F.length(value)) for metric, agg_fn in length_aggs.items()
        }
    return agg_exprs


def _aggregate(
    table: DataFrame, agg_exprs: Mapping[str, Mapping[str, Column]]
) -> tuple[int, ColumnStats]:
    """Compute the row count and all aggregates in a single scan."""
    column_structs = [F.struct(*exprs.values()) for exprs in agg_exprs.values()]
    row_count, *results = table.agg(F.count("*"), *column_structs).first()
    return row_count, {
        name: dict(zip(agg_exprs[name], values))
        for name, values in zip(agg_exprs, results)
    }


def _count_duplicates(table: DataFrame) -> int:
    row_counts = table.groupBy(*map(named, table.columns)).agg(
        F.count("*").alias("_copies")
    )
    return row_counts.agg(total(F.col("_copies") - 1)).first()[0]


def _compute_quartiles(table: DataFrame, numbers: ColumnStats) -> ColumnStats:
    """Compute exact quartiles for columns whose min, max and count are given in `numbers`.

    Values are grouped by column position, which is the cheapest grouping key.
    """
    names = list(numbers)
    quartiles = {name: dict.fromkeys(QUARTILES) for name in numbers}
    if names:
        extent_rows = [
            (position, stats["min"], stats["max"], stats["count"])
            for position, stats in enumerate(numbers.values())
        ]
        schema = "position int, low double, high double, count bigint"
        extents = create_small_table(table.sparkSession, extent_rows, schema)
        value_array = F.array(*(named(name).cast("double") for name in names))
        values = table.select(F.posexplode(value_array).alias("position", "value"))
        quartiles_by_position = quantiles(
            values, "value", "position", QUARTILES, extents=extents
        )
        for position, *quartile_values in quartiles_by_position.collect():
            quartiles[names[position]] = dict(zip(QUARTILES, quartile_values))
    return quartiles


def _value_counts(table: DataFrame, names: list[str]) -> dict[str, dict[str, int]]:
    """Collect value counts for columns known to have at most a few hundred distinct values."""
    counts = {name: {} for name in names}
    if names:
        values = unpivot_columns(table, names, "string").dropna()
        for name, value, count in (
            values.groupBy("column_name", "value").count().collect()
        ):
            counts[name][value] = count
    return counts
