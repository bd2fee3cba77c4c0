"""Sampling by a seeded hash of `row_id`, deterministic regardless of partitioning or retries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterloom.operators.joins import join_lookup
from chatterloom.operators.quantiles import get_values_at_ranks
from chatterloom.operators.ranking import rank_by

SEED = 42
TRAIN, TEST = "train", "test"

_PRESAMPLE_BUCKETS = 64


def with_train_test_split(
    examples: DataFrame, test_fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add a stratified `split`, holding out `test_fraction` of each `label` to the nearest row.

    Finds only the hash threshold for each label, which avoids sorting the examples.
    """
    hashed = examples.withColumn("_lot", _lot(seed))
    thresholds = get_values_at_ranks(
        hashed.select("label", "_lot"),
        "_lot",
        "label",
        lambda count: {"_last_lot": F.round(count * test_fraction) - 1},
    )
    split = F.when(F.col("_lot") <= F.col("_last_lot"), TEST).otherwise(TRAIN)
    return join_lookup(hashed, thresholds, ["label"]).select(
        *examples.columns, split.alias("split")
    )


def sample_for_labelling(
    candidates: DataFrame, per_platform: int = 90, seed: int = SEED
) -> DataFrame:
    """Sample up to `per_platform` posts from each platform for blind labelling.

    Rows get a randomised `sheet_order`, an empty label and no model predictions. Each platform is
    presampled in hash buckets so that no single task has to rank all of its posts.
    """
    hashed = candidates.select(
        "platform", "row_id", "keyword", "content", _lot(seed).alias("lot")
    )
    sampled = hashed.withColumn("part", F.pmod("lot", F.lit(_PRESAMPLE_BUCKETS)))
    for partition_columns in (["platform", "part"], ["platform"]):
        ranked = sampled.withColumn(
            "draw_no", rank_by("lot", "row_id", within=partition_columns)
        )
        sampled = ranked.filter(F.col("draw_no") <= per_platform)
    return sampled.select(
        "platform",
        "draw_no",
        rank_by(F.xxhash64("lot"), "row_id").alias("sheet_order"),
        "row_id",
        "keyword",
        "content",
        F.lit("").alias("gold_label"),
    )


def _lot(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "row_id")
