"""Queries that ingest landed API responses and CSV files into raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterloom.jobs import collect, daily, load_csv
from chatterloom.operators import masters
from chatterloom.operators.joins import union_all
from chatterloom.plans.inputs import Inputs
from chatterloom.sources import csv_drops, responses
from chatterloom.sources.schemas import COLLECTED_SOURCES, IMAGE, SOURCES, VIDEO, Source
from chatterloom.sources.warehouse import Warehouse


def collect_video_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append API responses to the fetch history and return the video comment master table."""
    return _collect_master(Inputs(spark, data_dir), VIDEO)


def collect_image_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append API responses to the fetch history and return the image post master table."""
    return _collect_master(Inputs(spark, data_dir), IMAGE)


def failed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fully or partly skipped responses with the failure reason, so they can be retried."""
    raw_responses = Inputs(spark, data_dir).read("api_responses")
    parsed = (
        responses.parse_responses(raw_responses, source) for source in COLLECTED_SOURCES
    )
    return union_all(map(responses.failures, parsed))


def append_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetched, new and cumulative master table rows by platform and collection date."""
    return masters.growth_by_day(_read_fetch_logs(Inputs(spark, data_dir)))


def daily_collection_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fetch history, run the daily job for each response date and return the run log."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    daily.load_history(warehouse, _read_fetch_logs(inputs))
    daily.run_all_days(warehouse, inputs.read("api_responses"))
    return daily.read_run_log(warehouse.snapshot())


def load_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files into raw tables and return all loaded records in a common schema."""
    inputs = Inputs(spark, data_dir)
    with inputs.release() as release:
        load_csv.load_csv_files(release, inputs.read_spread("csv_exports"))
    return union_all(
        release.read(load_csv.raw_table_name(source)).select(
            "file_id",
            "platform",
            "stage",
            F.col(source.identifier).alias("source_key"),
            F.col(source.author).alias("author"),
            F.col(source.content).alias("content"),
            F.coalesce(source.likes, F.lit(0.0)).alias("likes"),
        )
        for source in SOURCES
    )


def rejected_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected CSV records with their source file and rejection reason."""
    files = Inputs(spark, data_dir).read_spread("csv_exports")
    return csv_drops.rejected_records(csv_drops.split_records(files))


def _read_fetch_logs(inputs: Inputs) -> dict[Source, DataFrame]:
    return {source: inputs.read(source.table) for source in COLLECTED_SOURCES}


def _collect_master(inputs: Inputs, source: Source) -> DataFrame:
    with inputs.release() as release:
        collect.collect_fetch_log(release, source, inputs.read(source.table))
        collect.collect_responses(release, source, inputs.read("api_responses"))
    non_key_cols = [name for name in source.columns if name not in source.natural_key]
    return collect.read_master(release, source).select(
        *source.natural_key, *non_key_cols
    )
