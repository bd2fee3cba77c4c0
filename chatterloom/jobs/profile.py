"""Data profiling job: write one CSV report per platform and stage."""

from pyspark.sql import DataFrame

from chatterloom.operators import profiling
from chatterloom.operators.joins import union_all
from chatterloom.sources.csv_files import format_report
from chatterloom.sources.tables import create_small_table
from chatterloom.sources.warehouse import Release


def report_name(platform: str, stage: str) -> str:
    return f"{platform}_{stage}_profile"


def profile_table(
    release: Release, platform: str, stage: str, df: DataFrame
) -> DataFrame:
    """Profile every column of a DataFrame, export the report and return the metrics.

    The exported report also lists each column's role under the 'role' metric.
    """
    roles, metrics_df = profiling.profile(df)
    roles_df = create_small_table(
        release.spark,
        [(col_name, "role", str(role)) for col_name, role in roles.items()],
        "column_name string, metric string, item string",
    )
    report_df = format_report(union_all([metrics_df, roles_df]), profiling.METRIC_KEY)
    release.export(report_name(platform, stage), report_df)
    return metrics_df
