"""Engagement normalised within each platform; raw scores are never compared across platforms.

There are few platforms and most posts score 0, so to avoid skew, posts are never sorted or shuffled
by either key. Instead, counts per distinct score are ranked and joined back as a lookup table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterloom.functions.columns import nested_literal
from chatterloom.operators.joins import join_lookup
from chatterloom.operators.quantiles import quantiles
from chatterloom.operators.ranking import with_running_total
from chatterloom.session import sketch_merge_key
from chatterloom.sources.scratch import checkpoint_eagerly

HIGH_PERCENTILE = 0.75
TIERS = ("none", "med", "high")
FEATURES = (
    "engagement_raw",
    "engagement_log",
    "engagement_pct",
    "engagement_high",
    "engagement_tier",
)

_SUMMARY_BITS = 8
_SUMMARY_STEPS = 2**_SUMMARY_BITS - 1
_SKETCH_SIZE = 2_000


def raw_engagement() -> Column:
    """Return the score with nulls and -1 (the sentinel for withheld counts) replaced by 0."""
    return F.greatest(F.col("engagement_score"), F.lit(0))


def with_engagement(
    posts: DataFrame, population: DataFrame | None = None, tiers: bool = True
) -> DataFrame:
    """Add engagement features; `tiers` also adds `platform_median`, the median positive score.

    Ranks are computed over `population`, which must include `posts` and defaults to it.
    """
    lookup_df = _build_feature_lookup(
        posts if population is None else population, tiers
    )
    scored_df = posts.withColumn("engagement_raw", raw_engagement())
    return join_lookup(scored_df, lookup_df, ["platform", "engagement_raw"])


def with_estimated_percentile(posts: DataFrame) -> DataFrame:
    """Add `engagement_raw`, `pct_estimate` and `high_estimate` using a fixed-size KLL sketch.

    Each platform is summarised by evenly spaced quantiles. A post's percentile is its mean rank
    among them, accurate to within half a quantile step plus the sketch's error.
    """
    scored_df = posts.withColumn("engagement_raw", raw_engagement())
    raw = F.col("engagement_raw")
    probabilities = [(step + 0.5) / _SUMMARY_STEPS for step in range(_SUMMARY_STEPS)]
    merged_sketch = F.kll_merge_agg_bigint("sketch", _SKETCH_SIZE)
    boundaries = F.kll_sketch_get_quantile_bigint(
        merged_sketch, nested_literal(probabilities, "array<double>")
    )
    summary = (
        scored_df.withColumn("_merger", sketch_merge_key())
        .groupBy("platform", "_merger")
        .agg(F.kll_sketch_agg_bigint(raw, _SKETCH_SIZE).alias("sketch"))
        .groupBy("platform")
        .agg(boundaries.alias("_steps"))
    )
    bucketed_df = join_lookup(scored_df, summary, ["platform"])
    bucketed_df = _with_quantile_bucket(
        _with_quantile_bucket(bucketed_df, "_below", raw - 1), "_reached", raw
    )
    estimate = (F.col("_below") + F.col("_reached")) / (2 * _SUMMARY_STEPS)
    return bucketed_df.select(
        *scored_df.columns,
        estimate.alias("pct_estimate"),
        (estimate >= HIGH_PERCENTILE).cast("int").alias("high_estimate"),
    )


def _with_quantile_bucket(df: DataFrame, output_col: str, score: Column) -> DataFrame:
    """Add the number of boundaries <= `score`, by binary search of the ascending `_steps` array."""
    count = F.lit(0)
    for bit in reversed(range(_SUMMARY_BITS)):
        candidate = count + 2**bit
        meets_boundary = F.element_at("_steps", candidate) <= score
        df = df.withColumn(
            output_col, F.when(meets_boundary, candidate).otherwise(count)
        )
        count = F.col(output_col)
    return df


def _build_feature_lookup(population: DataFrame, tiers: bool) -> DataFrame:
    """Compute features per distinct (platform, engagement_raw). Ties share their mean rank."""
    counts = checkpoint_eagerly(
        population.groupBy("platform", raw_engagement().alias("engagement_raw")).count()
    )
    raw = F.col("engagement_raw")
    ranked_df = with_running_total(
        counts, "engagement_raw", ["platform"], weight="count"
    )
    percentile = (F.col("preceding") + (F.col("count") + 1) / 2) / F.col("group_total")
    lookup_df = ranked_df.select(
        "platform",
        "engagement_raw",
        F.log1p(raw).alias("engagement_log"),
        percentile.alias("engagement_pct"),
        (F.round(percentile, 4) >= HIGH_PERCENTILE)
        .cast("int")
        .alias("engagement_high"),
    )
    if not tiers:
        return lookup_df
    medians = quantiles(
        counts.filter(raw > 0),
        "engagement_raw",
        "platform",
        {"platform_median": 0.5},
        "count",
    )
    none, medium, high = TIERS
    tier = (
        F.when(raw == 0, none)
        .when(raw < F.col("platform_median"), medium)
        .otherwise(high)
    )
    return lookup_df.join(medians, "platform", "left").select(
        *lookup_df.columns, tier.alias("engagement_tier"), "platform_median"
    )
