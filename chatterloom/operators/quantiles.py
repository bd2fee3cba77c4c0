"""Exact quantiles for groups of any size, without a full sort or shuffle of the values.

Each scan builds a histogram per group and keeps only the bins that contain a target rank. Two
scans narrow a hundred billion values down to thousands, and only those are sorted.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatterloom.operators.joins import join_lookup
from chatterloom.sources.scratch import checkpoint_eagerly

SORTABLE_ROWS = 50_000
BINS = 4_096

_FINITE_BOUND = 1e300

RanksFn = Callable[[Column], Mapping[str, Column]]


def get_values_at_ranks(
    rows: DataFrame,
    value: str,
    group_col: str,
    ranks_fn: RanksFn,
    weight: str | None = None,
    extents: DataFrame | None = None,
) -> DataFrame:
    """Return each group's `group_total` and its values at the requested ranks.

    `ranks_fn(group_total)` maps output column names to 0-based ranks. Each row counts as `weight`
    occurrences of its value. Null and NaN values are ignored. For unweighted groups, pass known
    `extents` (`group_col`, low, high, count) to skip the scan that computes them.
    """
    # Wrap a nullable key in a struct for null-safe joins. A non-nullable key is faster unwrapped.
    is_nullable = rows.schema[group_col].nullable
    group_key = (F.struct(group_col) if is_nullable else F.col(group_col)).alias(
        "_group"
    )
    values = rows.dropna(subset=value).select(
        group_key,
        F.col(value).alias("_value"),
        (F.col(weight) if weight else F.lit(1)).alias("_weight"),
    )
    target_ranks = ranks_fn(F.col("group_total"))
    if extents is None:
        initial_ranges = checkpoint_eagerly(_split_into_ranges(values, F.lit(True)))
    else:
        initial_ranges = extents.select(
            group_key, "low", "high", "count", F.lit(0), "count"
        ).toDF("_group", "_low", "_high", "_rows", "_first_rank", "group_total")
    values = _narrow_to_ranks(values, initial_ranges, list(target_ranks.values()))
    agg_exprs = [
        F.max(F.when(_range_contains_rank(rank), F.col("_low"))).alias(name)
        for name, rank in target_ranks.items()
    ]
    rank_values = (
        _split_into_ranges(values, F.col("_value"))
        .groupBy("_group", "group_total")
        .agg(*agg_exprs)
    )
    return rank_values.withColumn(
        group_col, F.col(f"_group.{group_col}" if is_nullable else "_group")
    ).drop("_group")


def quantiles(
    rows: DataFrame,
    value: str,
    group_col: str,
    probabilities: Mapping[str, float],
    weight: str | None = None,
    extents: DataFrame | None = None,
) -> DataFrame:
    """Compute the named quantiles exactly, with linear interpolation, for each group with values."""

    def get_fractional_rank(count: Column, probability: float) -> Column:
        return (count - 1) * probability

    def get_bounding_ranks(count: Column) -> dict[str, Column]:
        return {
            f"{side}_{name}": round_fn(get_fractional_rank(count, probability))
            for name, probability in probabilities.items()
            for side, round_fn in (("below", F.floor), ("above", F.ceil))
        }

    def interpolate(name: str) -> Column:
        lower, upper = (
            F.col(f"{side}_{name}").cast("double") for side in ("below", "above")
        )
        fraction = get_fractional_rank(F.col("group_total"), probabilities[name]) % 1
        return F.when(lower == upper, lower).otherwise(
            lower + (upper - lower) * fraction
        )

    rank_values = get_values_at_ranks(
        rows, value, group_col, get_bounding_ranks, weight, extents
    )
    return rank_values.select(
        group_col, *(interpolate(name).alias(name) for name in probabilities)
    )


def _narrow_to_ranks(
    values: DataFrame, ranges: DataFrame, ranks: list[Column]
) -> DataFrame:
    """Narrow the values to ranges containing the ranks, each with few rows or distinct values."""
    value, low, high = (
        F.greatest(F.least(F.col(name), F.lit(_FINITE_BOUND)), F.lit(-_FINITE_BOUND))
        for name in ("_value", "_low", "_high")
    )
    needs_split = (F.col("_rows") > SORTABLE_ROWS) & (low < high)
    bin_index = F.floor(F.try_divide(value - low, high - low) * BINS)
    if ranges.filter(needs_split).isEmpty():
        return values
    while not ranges.filter(needs_split).isEmpty():
        bins = _split_into_ranges(_filter_to_ranges(values, ranges), bin_index)
        ranges = checkpoint_eagerly(
            bins.filter(F.exists(F.array(*ranks), _range_contains_rank))
        )
    return _filter_to_ranges(values, ranges)


def _filter_to_ranges(values: DataFrame, ranges: DataFrame) -> DataFrame:
    """Keep the values that fall in one of their group's ranges, adding that range's columns."""
    in_range = F.col("_value").between(F.col("_low"), F.col("_high"))
    return join_lookup(values, ranges, ["_group"]).filter(in_range)


def _split_into_ranges(values: DataFrame, bin_key: Column) -> DataFrame:
    """Split each group, or each existing range, by a `bin_key` that ascends with the value.

    A range spans `_low` to `_high` and covers `_size` ranks starting at `_first_rank`.
    """
    parent_cols = [
        name for name in ("_first_rank", "group_total") if name in values.columns
    ]
    bins = values.groupBy("_group", *parent_cols, bin_key.alias("_part")).agg(
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
        F.count("*").alias("_rows"),
        F.sum("_weight").alias("_size"),
    )
    parent_window = Window.partitionBy("_group", *parent_cols)
    rank_offset = F.sum("_size").over(parent_window.orderBy("_low")) - F.col("_size")
    if parent_cols:
        return bins.withColumn("_first_rank", F.col("_first_rank") + rank_offset).drop(
            "_part"
        )
    rank_cols = {
        "_first_rank": rank_offset,
        "group_total": F.sum("_size").over(parent_window),
    }
    return bins.withColumns(rank_cols).drop("_part")


def _range_contains_rank(rank: Column) -> Column:
    return (F.col("_first_rank") <= rank) & (
        rank < F.col("_first_rank") + F.col("_size")
    )
