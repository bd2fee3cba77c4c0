"""Queries that clean the sources and combine them into unified pools."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterloom.jobs import clean, load_csv, unify
from chatterloom.operators.cleaning import Cleaner
from chatterloom.operators.joins import union_all
from chatterloom.operators.keywords import with_keyword
from chatterloom.plans.inputs import Inputs
from chatterloom.session import run_concurrently
from chatterloom.sources.schemas import (
    EDA_POOL,
    IMAGE,
    MODELLING_POOL,
    SHORT,
    SOURCES,
    VIDEO,
    Source,
)
from chatterloom.sources.warehouse import Snapshot


def clean_video_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate video comments, strip HTML, URLs and mentions, fill nulls and parse dates."""
    return _clean_source(Inputs(spark, data_dir), VIDEO)


def clean_image_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean image posts and their captions, preserving post URLs, IDs and hidden like counts."""
    return _clean_source(Inputs(spark, data_dir), IMAGE)


def clean_short_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate labelled short posts, drop rows missing an ID, clean text and fill nulls."""
    return _clean_source(Inputs(spark, data_dir), SHORT)


def clean_any_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the `pages` table by inferring column roles, as the cleaner has no schema for it."""
    inputs = Inputs(spark, data_dir)
    with inputs.release() as release:
        # Page IDs are unique, so skip deduplication to avoid an unnecessary shuffle.
        clean.clean_unknown_table(
            release, "pages", inputs.read_spread("pages"), drop_repeats=False
        )
    return release.read(clean.cleaned_table_name("pages"))


def clean_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and values that cleaning drops, empties or fills in each source."""
    inputs = Inputs(spark, data_dir)
    return inputs.per_source(
        lambda source: Cleaner.of(source).audit(
            inputs.read(source.table), [source.content]
        )
    )


def derive_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each cleaned short post with the highest-priority tracked keyword in its text, if any."""
    inputs = Inputs(spark, data_dir)
    tagged = with_keyword(
        inputs.cleaned(SHORT), SHORT.content, inputs.read("tracked_keywords")
    )
    return tagged.select("row_id", "keyword")


def build_unified_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the available sources, build the modelling and EDA pools, and return their union."""
    inputs = Inputs(spark, data_dir)
    raw_dfs = {
        source: inputs.read(source.table)
        for source in SOURCES
        if inputs.has(source.table)
    }
    with inputs.release() as release:
        run_concurrently(
            spark,
            [partial(clean.clean_source, release, *item) for item in raw_dfs.items()],
        )
        unify.build_pools(release, inputs.read("tracked_keywords"))
    return _union_pools(release, "row_id")


def csv_drops_to_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both pools from the CSV files, deduplicated, with each record's first source file."""
    inputs = Inputs(spark, data_dir)
    files = inputs.read_spread("csv_exports")
    keywords = inputs.read("tracked_keywords")
    with inputs.release() as release:
        load_csv.build_pools_from_csv(release, files, keywords)
    return _union_pools(release, "file_id")


def _union_pools(snapshot: Snapshot, lineage_col: str) -> DataFrame:
    pools = union_all(
        unify.read_pool(snapshot, pool).withColumn("pool", F.lit(pool))
        for pool in (MODELLING_POOL, EDA_POOL)
    )
    post_cols = ["keyword", "content", "author", "published_date", "engagement_score"]
    return pools.select("pool", "platform", lineage_col, *post_cols)


def _clean_source(inputs: Inputs, source: Source) -> DataFrame:
    with inputs.release() as release:
        clean.clean_source(release, source, inputs.read(source.table))
    return release.read(clean.cleaned_table_name(source.platform))
