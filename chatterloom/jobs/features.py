"""Build the feature mart (one row per post) by full refresh or incremental upsert."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from chatterloom.functions.dates import truncate_to_week
from chatterloom.functions.labels import SENTIMENT_LABELS, UNDETERMINED
from chatterloom.jobs import topics
from chatterloom.models.topics import TOPIC_COUNTS
from chatterloom.operators import engagement
from chatterloom.operators.features import assign_post_ids, with_post_features
from chatterloom.operators.joins import fits_broadcast, union_all
from chatterloom.operators.text import with_topic_tokens
from chatterloom.sources.scratch import stage_to_parquet
from chatterloom.sources.tables import WordLists
from chatterloom.sources.warehouse import Release, Snapshot

log = logging.getLogger(__name__)

MART = "feature_mart"
ROLLING_FEATURES = "rolling_mart/features"
ROLLING_RANKS = "rolling_mart/ranks"

MART_COLUMNS = (
    *(
        "row_id",
        "post_id",
        "platform",
        "keyword",
        "author",
        "published_date",
        "content",
    ),
    *("clean_text", "lang", "sentiment_reliable"),
    *(
        "char_len",
        "word_count",
        "avg_word_len",
        "hashtag_count",
        "mention_count",
        "url_count",
    ),
    *("emoji_count", "uppercase_ratio", "exclaim_count", "question_count"),
    *("compound", "polarity", "subjectivity"),
    *("sentiment_label", "sentiment_score", "sentiment_model"),
    *("dominant_topic_id", "dominant_topic_label", "topic_weight"),
    *engagement.FEATURES,
    *("pub_year", "pub_month", "pub_dayofweek", "pub_is_weekend"),
)

_PREVIOUS_RANK_COLUMNS = {
    "previous_pct": "engagement_pct",
    "previous_tier": "engagement_tier",
}
_RANK_INPUT_COLUMNS = ("row_id", "platform", "engagement_score")


@dataclass(frozen=True)
class MartReport:
    """Mart build statistics: blank posts dropped, and post counts by sentiment label and tier."""

    blank_posts: int
    sentiment_labels: dict[str, int]
    engagement_tiers: dict[str, int]


def build_mart(
    release: Release,
    posts: DataFrame,
    lists: WordLists,
    topic_counts: Iterable[int] = TOPIC_COUNTS,
) -> MartReport:
    """Rebuild the mart and the topic job's outputs.

    Posts are shuffled once, to assign IDs. Their text is processed once and staged, so the models
    and the engagement scaling read only the columns they need.
    """
    features_df = with_post_features(assign_post_ids(posts), lists, batched=True)
    texts_df = stage_to_parquet(with_topic_tokens(features_df, lists.stop_words))
    model = topics.select_and_publish(release, texts_df, topic_counts)
    enriched_df = engagement.with_engagement(
        model.assign(texts_df), population=texts_df
    )

    label_counts = Observation()
    tier_counts = Observation()
    mart_df = (
        enriched_df.select(*MART_COLUMNS)
        .observe(
            label_counts,
            *_value_count_exprs("sentiment_label", (*SENTIMENT_LABELS, UNDETERMINED))
        )
        .observe(tier_counts, *_value_count_exprs("engagement_tier", engagement.TIERS))
    )
    release.replace(MART, mart_df)
    report = MartReport(
        posts.count() - sum(label_counts.get.values()),
        label_counts.get,
        tier_counts.get,
    )
    log.info("Built the mart: %s", report)
    return report


def merge_posts(release: Release, batch_df: DataFrame) -> DataFrame:
    """Upsert posts into the rolling mart by `row_id`, creating it if needed, and return the mart.

    The batch has `platform`, `engagement_score`, `published_date` and any per-post features. These
    are partitioned by week, and only affected partitions are rewritten. A batch can change every
    post's engagement rank, so ranks are stored in a separate narrow table. `inserted`,
    `previous_pct` and `previous_tier` record what this upsert changed.
    """
    # The partition key is the epoch day of the week's Monday. Undated posts use 0, which is a
    # Thursday and so can't collide with a real week.
    week = F.coalesce(F.unix_date(truncate_to_week("published_date")), F.lit(0))
    features_df = batch_df = stage_to_parquet(batch_df)
    scores_df = batch_df.select(*_RANK_INPUT_COLUMNS, week.alias("week"))
    if release.has(ROLLING_RANKS):
        previous_cols = [
            F.col(current).alias(name)
            for name, current in _PREVIOUS_RANK_COLUMNS.items()
        ]
        existing_df = release.read(ROLLING_RANKS).select(
            *scores_df.columns, *previous_cols
        )
        ids_df = batch_df.select("row_id")
        ids_df = F.broadcast(ids_df) if fits_broadcast(ids_df) else ids_df
        matched_df = existing_df.join(ids_df, "row_id", "left_semi")
        affected_weeks = _collect_weeks(union_all([scores_df, matched_df]))
        unchanged_df = release.read_parts(ROLLING_FEATURES, affected_weeks).join(
            ids_df, "row_id", "left_anti"
        )
        features_df = batch_df.unionByName(unchanged_df)
        scores_df = scores_df.join(
            matched_df.select("row_id", *_PREVIOUS_RANK_COLUMNS), "row_id", "left"
        )
        scores_df = scores_df.unionByName(
            existing_df.join(ids_df, "row_id", "left_anti")
        )
    else:
        affected_weeks = _collect_weeks(scores_df)
        scores_df = scores_df.withColumn("previous_pct", F.lit(None).cast("double"))
        scores_df = scores_df.withColumn("previous_tier", F.lit(None).cast("string"))
    release.replace_parts(ROLLING_FEATURES, features_df, week, affected_weeks)
    ranked_df = engagement.with_engagement(scores_df).select(
        *scores_df.columns, *engagement.FEATURES
    )
    release.replace(ROLLING_RANKS, ranked_df)
    return read_rolling_mart(release)


def read_rolling_mart(snapshot: Snapshot) -> DataFrame:
    """Read the rolling mart, joining each post's features to its current ranks."""
    is_inserted = F.isnull("previous_tier").alias("inserted")
    ranks_df = snapshot.read(ROLLING_RANKS).select(
        "row_id", *engagement.FEATURES, is_inserted, *_PREVIOUS_RANK_COLUMNS
    )
    return snapshot.read(ROLLING_FEATURES).join(ranks_df, "row_id")


def _collect_weeks(rows: DataFrame) -> set[int]:
    return {week for (week,) in rows.select("week").distinct().collect()}


def _value_count_exprs(col_name: str, values: Iterable[str]) -> list[Column]:
    return [F.count_if(F.col(col_name) == value).alias(value) for value in values]
