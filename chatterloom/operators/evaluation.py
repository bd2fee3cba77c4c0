"""Labelled examples and classification metrics.

Macro-F1 is the primary metric: most posts are neutral, so accuracy rewards a majority-class model.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatterloom.functions.columns import with_columns_evaluated_once
from chatterloom.functions.labels import SENTIMENT_LABELS, label_from_sign
from chatterloom.functions.numbers import ratio, total
from chatterloom.functions.text import scrub_social
from chatterloom.operators.language import english
from chatterloom.operators.ranking import rank_by
from chatterloom.sources.tables import create_small_table


def training_examples(short_posts: DataFrame) -> DataFrame:
    """Return (row_id, post_text, label) for cleaned short posts with non-empty English text."""
    english_posts = with_columns_evaluated_once(
        english(short_posts), post_text=F.col("post_text")
    )
    label = label_from_sign(F.col("sentiment")).alias("label")
    return english_posts.filter(F.col("post_text") != "").select(
        "row_id", "post_text", label
    )


def gold_examples(annotations: DataFrame) -> DataFrame:
    """Return (label, content, scrubbed_text, record) for annotations with a valid gold label."""
    content = F.coalesce("content", F.lit(""))
    return annotations.filter(F.col("gold_label").isin(*SENTIMENT_LABELS)).select(
        F.col("gold_label").alias("label"),
        content.alias("content"),
        scrub_social(content).alias("scrubbed_text"),
        F.struct("*").alias("record"),
    )


def gold_label_counts(annotations: DataFrame) -> DataFrame:
    """Count rows per valid label; empty labels count as 'unlabelled' and the rest as 'invalid'."""
    label = F.col("gold_label")
    category = (
        F.when(label.isin(*SENTIMENT_LABELS), label)
        .when(label != "", "invalid")
        .otherwise("unlabelled")
    )
    return annotations.groupBy(category.alias("gold_label")).agg(
        F.count("*").alias("gold_rows")
    )


def class_balance(examples: DataFrame) -> DataFrame:
    """Return the count and share of examples per label, including labels with no examples."""

    def build_label_stats(label: str) -> Column:
        count = F.count_if(F.col("label") == label)
        return F.struct(F.lit(label), count, F.try_divide(count, F.count("*")))

    counts = examples.agg(
        F.array(*map(build_label_stats, SENTIMENT_LABELS)).alias("rows")
    )
    return counts.select(F.inline("rows").alias("label", "examples", "share"))


def majority_label(examples: DataFrame) -> str:
    """Return the most frequent label, breaking ties alphabetically."""
    return class_balance(examples).orderBy(F.desc("examples"), "label").first().label


def confusion_matrix(predictions: DataFrame, models: Sequence[str]) -> DataFrame:
    """Count each predicted label per model and true `label`, with 0 for missing combinations.

    `predictions` has the true label and one column of predicted labels per model.
    """
    outcomes = predictions.groupBy("label", *models).count()
    observed_df = outcomes.unpivot(
        ["label", "count"], list(models), "model", "predicted"
    )
    model_label_pairs = create_small_table(
        predictions.sparkSession,
        product(models, SENTIMENT_LABELS),
        "model string, label string",
    )
    counts = [
        total("count", where=F.col("predicted") == label).alias(f"predicted_{label}")
        for label in SENTIMENT_LABELS
    ]
    padded_df = observed_df.unionByName(model_label_pairs, allowMissingColumns=True)
    return padded_df.groupBy("model", "label").agg(*counts)


def classification_report(predictions: DataFrame, models: Sequence[str]) -> DataFrame:
    """Compute precision, recall and F1 per model and label, and macro-F1 and accuracy per model."""
    window = Window.partitionBy("model")
    predicted_counts = {
        label: F.col(f"predicted_{label}") for label in SENTIMENT_LABELS
    }

    def select_by_label(columns: dict[str, Column]) -> Column:
        return F.coalesce(
            *(F.when(F.col("label") == label, col) for label, col in columns.items())
        )

    counts = confusion_matrix(predictions, models).select(
        "model",
        "label",
        sum(predicted_counts.values()).alias("support"),
        select_by_label(
            {label: F.sum(n).over(window) for label, n in predicted_counts.items()}
        ).alias("predicted"),
        select_by_label(predicted_counts).alias("correct"),
    )
    f1 = ratio(2 * F.col("correct"), F.col("support") + F.col("predicted"))
    # Sum in label order so that models with equal counts get identical floating-point means.
    ordered_window = window.orderBy("label").rowsBetween(
        -len(SENTIMENT_LABELS), len(SENTIMENT_LABELS)
    )
    return counts.withColumns(
        {
            "class_precision": ratio("correct", "predicted"),
            "class_recall": ratio("correct", "support"),
            "class_f1": f1,
            "macro_f1": F.avg(f1).over(ordered_window),
            "accuracy": ratio(
                F.sum("correct").over(window), F.sum("support").over(window)
            ),
        }
    )


def leaderboard(predictions: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return one row per model with its metrics and its rank (`place`) by macro-F1."""
    class_f1 = [
        total("class_f1", where=F.col("label") == label).alias(f"f1_{label}")
        for label in SENTIMENT_LABELS
    ]
    scores = (
        classification_report(predictions, models)
        .groupBy("model", "macro_f1", "accuracy")
        .agg(F.sum("support").alias("examples"), *class_f1)
    )
    return scores.withColumn("place", rank_by(F.desc("macro_f1"), "model"))
