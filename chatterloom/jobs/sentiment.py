"""Sentiment model selection: benchmark on labelled short posts, then evaluate on manual labels.

Short posts differ from the posts that are scored in production, so a classifier that wins the
benchmark must still outperform the lexicon scorers on a gold sample of production posts.
"""

import logging
from collections.abc import Sequence
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterloom.functions.columns import nested_literal
from chatterloom.functions.labels import SENTIMENT_LABELS
from chatterloom.models import classifiers
from chatterloom.models.classifiers import TRAINERS, Classifier, TrainingSet
from chatterloom.operators import evaluation, sampling
from chatterloom.operators.language import english
from chatterloom.operators.sentiment import (
    COMPOUND_MODEL,
    LEXICON_MODELS,
    POLARITY_MODEL,
    with_lexicon_predictions,
)
from chatterloom.operators.text import with_classifier_tokens
from chatterloom.session import run_concurrently
from chatterloom.sources.csv_files import format_report, read_sheets
from chatterloom.sources.schemas import TABLES
from chatterloom.sources.scratch import checkpoint_eagerly
from chatterloom.sources.warehouse import Release, Snapshot, Warehouse

log = logging.getLogger(__name__)

LEADERBOARD = "sentiment_benchmark"
GOLD_SHEET = "sentiment_gold_sheet"
GOLD_RANKING = "sentiment_gold_eval"

BASELINE_MODEL = "majority_baseline"
SAVED_MODEL = "tfidf_supervised"

_FAMILIES = {
    BASELINE_MODEL: "baseline",
    **dict.fromkeys(LEXICON_MODELS, "lexicon"),
    **dict.fromkeys(TRAINERS, "supervised"),
}


def split_examples(examples_df: DataFrame) -> DataFrame:
    """Add `tokens` and a train/test `split` to labelled examples, checkpointing tokens for reuse."""
    return sampling.with_train_test_split(
        checkpoint_eagerly(with_classifier_tokens(examples_df, "post_text"))
    )


def filter_split(df: DataFrame, split_name: str) -> DataFrame:
    return df.filter(F.col("split") == split_name)


def with_untrained_predictions(
    examples_df: DataFrame, train_df: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Add lexicon predictions and a baseline that predicts the majority class of `train_df`."""
    scored_df = with_lexicon_predictions(examples_df, lexicon, "post_text")
    return scored_df.withColumn(
        BASELINE_MODEL, F.lit(evaluation.majority_label(train_df))
    )


def run_benchmark(
    release: Release,
    short_posts: DataFrame,
    lexicon: DataFrame,
    model_store: Warehouse | None = None,
) -> DataFrame:
    """Rank six models on held-out cleaned short posts; write and return the leaderboard.

    The best supervised model is saved to `model_store`, or to the current release by default.
    """
    split_df = split_examples(evaluation.training_examples(short_posts))
    class_balance_df = evaluation.class_balance(split_df).select("label", "share")
    log.info("Class balance: %s", dict(class_balance_df.collect()))
    train_df = filter_split(split_df, sampling.TRAIN)
    training_set = TrainingSet.of(train_df)
    models = run_concurrently(
        release.spark, [partial(training_set.train, name) for name in TRAINERS]
    )

    predictions_df = with_untrained_predictions(
        filter_split(split_df, sampling.TEST), train_df, lexicon
    )
    predictions_df = predictions_df.withColumns(
        {model.name: model.prediction() for model in models}
    )
    scores_df = checkpoint_eagerly(
        evaluation.leaderboard(predictions_df, list(_FAMILIES))
    )
    ranks = dict(scores_df.select("model", "place").collect())
    best_model = min(models, key=lambda model: ranks[model.name])
    leaderboard_df = scores_df.select(
        "model",
        nested_literal(_FAMILIES, "map<string, string>")[F.col("model")].alias(
            "family"
        ),
        F.lit("short_test").alias("dataset"),
        F.col("examples").alias("test_rows"),
        "macro_f1",
        "accuracy",
        *(f"f1_{label}" for label in SENTIMENT_LABELS),
        "place",
        (F.col("model") == best_model.name).alias("saved"),
    )
    release.export(LEADERBOARD, format_report(leaderboard_df, ["place"], decimals=4))
    is_separate_store = model_store is not None and model_store.root != release.root
    with (
        model_store.release() if is_separate_store else nullcontext(release)
    ) as destination:
        best_model.save(destination)
    log.info("Saved %s, in place %d", best_model.name, ranks[best_model.name])
    return leaderboard_df


def score_posts(
    model_store: Snapshot, posts: DataFrame, output_col: str = "predicted"
) -> DataFrame:
    """Add the saved classifier's predicted label for `content`, without further text cleaning."""
    tokenised_df = with_classifier_tokens(posts, "content")
    return tokenised_df.withColumn(
        output_col, Classifier.load(model_store).prediction()
    ).drop("tokens")


def sample_gold_sheet(release: Release, posts: DataFrame) -> DataFrame:
    """Write and return a blind labelling sheet sampled from posts whose `lang` is English."""
    sheet_df = checkpoint_eagerly(sampling.sample_for_labelling(english(posts)))
    export_cols = ["row_id", "platform", "keyword", "content", "gold_label"]
    release.export(
        GOLD_SHEET, format_report(sheet_df, ["sheet_order"]).select(*export_cols)
    )
    log.info("Drew %s", dict(sheet_df.groupBy("platform").count().collect()))
    return sheet_df


def evaluate_on_gold(
    release: Release,
    sheets_df: DataFrame,
    lexicon: DataFrame,
    model_store: Snapshot | None = None,
) -> DataFrame:
    """Rank the scorers on completed labelling sheets; write and return the ranking.

    The supervised model is loaded from `model_store`, or skipped if none has been saved. If there
    are no valid labels, the ranking is empty and nothing is written.
    """
    return _rank_on_gold(
        release, _gold_predictions(sheets_df, lexicon), model_store or release
    )


def evaluate_sheet_files(
    release: Release,
    paths: Sequence[str],
    lexicon: DataFrame,
    model_store: Snapshot | None = None,
) -> DataFrame:
    """Like `evaluate_on_gold`, but read completed CSV sheets in their exported format.

    Returns the records with valid labels, along with each lexicon scorer's prediction.
    """
    sheets_df = read_sheets(release.spark, paths, TABLES["sentiment_gold"])
    repartitioned_df = checkpoint_eagerly(
        sheets_df.repartition(release.spark.sparkContext.defaultParallelism)
    )
    predictions_df = checkpoint_eagerly(_gold_predictions(repartitioned_df, lexicon))
    _rank_on_gold(release, predictions_df, model_store or release)
    rename_map = {COMPOUND_MODEL: "compound_label", POLARITY_MODEL: "polarity_label"}
    return predictions_df.select("record.*", *rename_map).withColumnsRenamed(rename_map)


def _gold_predictions(sheets_df: DataFrame, lexicon: DataFrame) -> DataFrame:
    log.info("Gold labels: %s", dict(evaluation.gold_label_counts(sheets_df).collect()))
    return with_lexicon_predictions(
        evaluation.gold_examples(sheets_df), lexicon, "scrubbed_text"
    )


def _rank_on_gold(
    release: Release, predictions_df: DataFrame, model_store: Snapshot
) -> DataFrame:
    model_names = list(LEXICON_MODELS)
    if model_store.has(classifiers.SENTIMENT_MODEL_NAME):
        predictions_df = score_posts(model_store, predictions_df, SAVED_MODEL)
        model_names.append(SAVED_MODEL)
    else:
        log.warning("No classifier has been saved; ranking the lexicon scorers only")
    scores_df = evaluation.leaderboard(predictions_df, model_names).filter(
        F.col("examples") > 0
    )
    ranking_df = checkpoint_eagerly(scores_df).select(
        "model",
        F.lit("gold").alias("dataset"),
        F.col("examples").alias("gold_rows"),
        "macro_f1",
        "accuracy",
        "place",
        (F.col("place") == 1).alias("is_production"),
    )
    if ranking_df.isEmpty():
        log.warning("No record has a valid label, so there is no ranking")
    else:
        release.export(GOLD_RANKING, format_report(ranking_df, ["place"], decimals=4))
    return ranking_df
