"""Data profiling plans for the raw and cleaned sources."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chatterloom.jobs.profile import profile_table
from chatterloom.operators import profiling, roles
from chatterloom.operators.cleaning import ARRIVAL_ORDER_COLUMN
from chatterloom.plans.inputs import Inputs
from chatterloom.session import run_concurrently
from chatterloom.sources.schemas import Source
from chatterloom.sources.scratch import stage_to_parquet


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the role of each column in the raw sources."""
    inputs = Inputs(spark, data_dir)
    return inputs.per_source(
        lambda source: roles.describe_roles(_read_raw(inputs, source))
    )


def profile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw source and return the combined metrics."""
    inputs = Inputs(spark, data_dir)
    with inputs.release() as release:
        return inputs.per_source(
            lambda source: profile_table(
                release, source.platform, "raw", _read_raw(inputs, source)
            )
        )


def profile_raw_vs_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each source's profile metrics before and after cleaning."""
    inputs = Inputs(spark, data_dir)

    def compute_metrics(df: DataFrame) -> DataFrame:
        return profiling.profile(df).metrics

    def compare_source(source: Source) -> DataFrame:
        tasks = [
            partial(compute_metrics, _read_raw(inputs, source)),
            lambda: compute_metrics(
                stage_to_parquet(inputs.cleaned(source).drop(ARRIVAL_ORDER_COLUMN))
            ),
        ]
        return profiling.compare_profiles(*run_concurrently(spark, tasks))

    return inputs.per_source(compare_source)


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics and quartiles per numeric column of the large, wide `lineitem`."""
    return profiling.numeric_profile(Inputs(spark, data_dir).read("lineitem"))


def approx_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw source in one scan, with approximate distinct counts and quartiles."""
    inputs = Inputs(spark, data_dir)
    return inputs.per_source(
        lambda source: profiling.estimated_profile(_read_raw(inputs, source))
    )


def _read_raw(inputs: Inputs, source: Source) -> DataFrame:
    return inputs.read(source.table).drop(ARRIVAL_ORDER_COLUMN)
