"""Exact row numbers and running totals within groups of any size.

A window partitioned by group would sort each group in a single task. Instead, rows are range
partitioned into slices of similar size and sorted within each slice, and only the slice totals are
accumulated per group. The range bounds are approximate, which affects partition balance but never
the result.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chatterloom.operators.joins import join_lookup
from chatterloom.session import get_target_parallelism

MIN_SLICE_ROWS = 2_000
_SLICES_PER_PARTITION = 16
_SAMPLES_PER_SLICE = 30


def sample_range_bounds(
    rows: DataFrame,
    value: Column,
    max_slices: int,
    min_rows: int = 1,
    count: int | None = None,
) -> list:
    """Return sorted, distinct bounds that split the rows into up to `max_slices` balanced slices.

    As in Spark's range partitioning, the bounds come from a fixed number of samples per slice.
    The rows are counted first unless `count` is given.
    """
    count = rows.count() if count is None else count
    num_slices = min(max_slices, math.ceil(count / min_rows))
    if num_slices <= 1:
        return []
    sample = rows.select(value).sample(
        min(1.0, _SAMPLES_PER_SLICE * num_slices / count), seed=0
    )
    sorted_values = sample.toArrow()[0].sort().to_pylist()
    return sorted(
        {
            sorted_values[i * len(sorted_values) // num_slices - 1]
            for i in range(1, num_slices)
        }
    )


def with_running_total(
    rows: DataFrame,
    value: str,
    group_cols: Sequence[str] = (),
    weight: str | None = None,
    then_by: Sequence[str] = (),
    superset: DataFrame | None = None,
) -> DataFrame:
    """Add `preceding`, the total weight of the group's earlier rows by `value`, and `group_total`.

    The weight defaults to 1. Equal values share a slice, so pre-aggregate hot values to avoid skew.
    If `rows` is expensive to compute, pass a similar `superset` to sample the range bounds from.
    """
    row_weight = F.col(weight) if weight else F.lit(1)

    def sum_preceding(within: WindowSpec) -> Column:
        running_window = within.orderBy(value, *then_by).rowsBetween(
            Window.unboundedPreceding, 0
        )
        return F.sum(row_weight).over(running_window) - row_weight

    max_slices = _SLICES_PER_PARTITION * get_target_parallelism(rows.sparkSession)
    sample_source = rows if superset is None else superset
    bounds = sample_range_bounds(
        sample_source, F.col(value).cast("double"), max_slices, MIN_SLICE_ROWS
    )
    if not bounds:
        group_window = Window.partitionBy(*group_cols)
        totals = {
            "preceding": sum_preceding(group_window),
            "group_total": F.sum(row_weight).over(group_window),
        }
        return rows.withColumns(totals)

    sliced = _with_slice(rows, value, group_cols, bounds)
    rows_with_offsets = join_lookup(
        sliced, _slice_offsets(sliced, group_cols, row_weight), ["_slice"]
    )
    # Repartition explicitly: AQE would coalesce partitions by size, ignoring later per-row work.
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    rows_with_offsets = rows_with_offsets.repartition(
        num_cores + len(bounds) // _SLICES_PER_PARTITION, "_slice"
    )
    preceding = F.col("_offset") + sum_preceding(Window.partitionBy("_slice"))
    return rows_with_offsets.select(
        *rows.columns, preceding.alias("preceding"), "group_total"
    )


def with_row_number(
    rows: DataFrame,
    name: str,
    order: str,
    then_by: Sequence[str] = (),
    superset: DataFrame | None = None,
) -> DataFrame:
    """Add a consecutive 0-based row number, ordered by a numeric column."""
    numbered = with_running_total(rows, order, then_by=then_by, superset=superset)
    return numbered.withColumnRenamed("preceding", name).drop("group_total")


def rank_by(*order: Column | str, within: Sequence[str] = ()) -> Column:
    """Return a 1-based row number. Intended for small, already aggregated report data."""
    return F.row_number().over(Window.partitionBy(*within).orderBy(*order))


def _with_slice(
    rows: DataFrame, value: str, group_cols: Sequence[str], bounds: list[float]
) -> DataFrame:
    """Add `_slice`, a null-safe struct key of the group columns and the value's range bucket."""
    splits = sorted({-math.inf, 0.0, *bounds, math.inf})
    bucketed = Bucketizer(splits=splits, inputCol=value, outputCol="_range").transform(
        rows
    )
    return bucketed.withColumn(
        "_slice", F.struct(*group_cols, F.col("_range").cast("int"))
    ).drop("_range")


def _slice_offsets(
    sliced: DataFrame, group_cols: Sequence[str], row_weight: Column
) -> DataFrame:
    """Return each slice's offset (the weight of earlier slices in its group) and group total."""
    group_window = Window.partitionBy(*(f"_slice.{key}" for key in group_cols))
    slice_sizes = sliced.groupBy("_slice").agg(F.sum(row_weight).alias("size"))
    return slice_sizes.select(
        "_slice",
        (F.sum("size").over(group_window.orderBy("_slice")) - F.col("size")).alias(
            "_offset"
        ),
        F.sum("size").over(group_window).alias("group_total"),
    )
