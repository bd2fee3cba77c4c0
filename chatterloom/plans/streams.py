"""Plans that backfill each streaming job from a stored table and read its warehouse output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterloom.jobs import collect, daily
from chatterloom.operators.joins import union_all
from chatterloom.plans.inputs import Inputs
from chatterloom.sources.responses import fetch_day
from chatterloom.sources.schemas import IMAGE, VIDEO
from chatterloom.sources.warehouse import Warehouse
from chatterloom.streaming import ingest, trends
from chatterloom.streaming.replay import replay

_VOLUME_COLUMNS = ("row_id", "platform", "content", "published_date")


def stream_append_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream comments into a deduplicated master table, keeping the first fetch of each."""
    warehouse = Warehouse.temporary(spark)
    job = partial(ingest.keep_master_current, warehouse=warehouse, source=VIDEO)
    replay(Inputs(spark, data_dir).read(VIDEO.table), F.col("row_id"), job)
    master = collect.read_master(warehouse.snapshot(), VIDEO)
    return master.select(F.col("arrival_id").alias("row_id"), *VIDEO.columns)


def stream_dedup_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate image posts by ID within a week and return the dates each was emitted."""
    warehouse = Warehouse.temporary(spark)
    dated_posts = (
        Inputs(spark, data_dir).read(IMAGE.table).dropna(subset="collected_at")
    )
    job = partial(ingest.suppress_refetches, warehouse=warehouse)
    replay(dated_posts, F.unix_date("collected_at"), job)
    dates = F.sort_array(F.collect_list("collected_at"))
    return (
        warehouse.read(ingest.RECENT_POSTS)
        .groupBy("post_id")
        .agg(dates.alias("passed_days"))
    )


def stream_responses_to_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the modelling pool from scratch by streaming the landed API responses."""
    warehouse = Warehouse.temporary(spark)
    job = partial(ingest.keep_pool_current, warehouse=warehouse)
    replay(Inputs(spark, data_dir).read("api_responses"), F.unix_date(fetch_day()), job)
    post_columns = [
        "keyword",
        "content",
        "author",
        "published_date",
        "engagement_score",
    ]
    return daily.read_pool(warehouse.snapshot()).select(
        "platform", "source_key", *post_columns
    )


def stream_late_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments per collection date that are on time, too late for trends, or undated."""
    warehouse = Warehouse.temporary(spark)
    job = partial(ingest.route_by_lateness, warehouse=warehouse)
    replay(Inputs(spark, data_dir).read(VIDEO.table), F.col("row_id"), job)
    routed = union_all(
        map(warehouse.read, (ingest.ON_TIME_COMMENTS, ingest.QUARANTINED_COMMENTS))
    )
    return routed.groupBy("collected_at", "route").agg(
        F.count("*").alias("comments"), F.max("delay_days").alias("max_delay_days")
    )


def stream_weekly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed posts per week and platform, updating past weeks for late-arriving posts."""
    warehouse = Warehouse.temporary(spark)
    job = partial(trends.weekly_volume, warehouse=warehouse)
    replay(
        Inputs(spark, data_dir).read("posts").select(*_VOLUME_COLUMNS),
        F.col("row_id"),
        job,
    )
    return warehouse.read(trends.WEEKLY_VOLUME)


def stream_weekly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score posts as they arrive and return sentiment counts and shares per week and platform."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    job = partial(trends.weekly_sentiment, warehouse=warehouse, lists=inputs.lists)
    replay(inputs.read_spread("posts").select(*_VOLUME_COLUMNS), F.col("row_id"), job)
    return warehouse.read(trends.WEEKLY_SENTIMENT)
