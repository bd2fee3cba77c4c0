"""Queries that build, upsert and export the feature mart."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterloom.jobs import clean, export, features
from chatterloom.operators.joins import union_all
from chatterloom.operators.tallies import TOPIC_COLUMNS
from chatterloom.operators.trends import days_before
from chatterloom.plans.inputs import Inputs
from chatterloom.session import run_concurrently
from chatterloom.sources.schemas import SOURCES
from chatterloom.sources.warehouse import Warehouse


def build_feature_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job and return the mart: one row per non-blank post, with every feature."""
    inputs = Inputs(spark, data_dir)
    with inputs.release() as release:
        features.build_mart(release, inputs.read("posts"), inputs.lists)
    return release.read(features.MART)


def upsert_feature_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load posts up to a week before the latest date, then upsert the last two weeks of posts."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    published_date = F.col("published_date")
    latest_date = inputs.latest_day()
    is_historical = published_date.isNull() | (
        published_date <= days_before(latest_date, 7)
    )
    is_recent = published_date > days_before(latest_date, 14)
    scored = inputs.scored_posts().drop("cased_text", "hits")
    for batch_filter in (is_historical, is_recent):
        with warehouse.release() as release:
            features.merge_posts(release, scored.filter(batch_filter))
    return features.read_rolling_mart(warehouse.snapshot()).select(
        *("row_id", "platform", "sentiment_label", "engagement_pct", "engagement_tier"),
        *("inserted", "previous_pct", "previous_tier"),
    )


def export_csv_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned sources and the mart as CSV, and return a column manifest of the files.

    Topic columns are exported but omitted from the manifest, as they depend on the fitted model.
    """
    inputs = Inputs(spark, data_dir)
    with inputs.release() as build_release:
        jobs = [
            partial(
                clean.clean_source, build_release, source, inputs.read(source.table)
            )
            for source in SOURCES
        ]
        jobs.append(
            partial(
                features.build_mart, build_release, inputs.read("posts"), inputs.lists
            )
        )
        run_concurrently(spark, jobs)
    tables = [
        *(clean.cleaned_table_name(source.platform) for source in SOURCES),
        features.MART,
    ]
    with inputs.release() as export_release:
        export_names = run_concurrently(
            spark,
            [
                partial(export.export_table, build_release, t, export_release)
                for t in tables
            ],
        )
    manifest = union_all(
        export.build_manifest(export_release, name) for name in export_names
    )
    return manifest.filter(~F.col("column_name").isin(*TOPIC_COLUMNS, "topic_weight"))
