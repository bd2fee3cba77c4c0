"""Plans for sentiment scoring, model training and evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterloom.jobs import sentiment as job
from chatterloom.models import classifiers
from chatterloom.models.classifiers import TrainingSet
from chatterloom.models.vocabulary import SENTIMENT_TERMS
from chatterloom.operators import evaluation, sampling, sentiment, terms
from chatterloom.operators.language import english
from chatterloom.operators.sentiment_rules import with_extended_compound_score
from chatterloom.operators.text import (
    filter_non_blank,
    with_classifier_tokens,
    with_modelling_text,
)
from chatterloom.plans.inputs import Inputs
from chatterloom.sources.schemas import SHORT
from chatterloom.sources.scratch import checkpoint_eagerly
from chatterloom.sources.warehouse import Warehouse


def lexicon_compound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each post's production score: valences adjusted for caps, boosters, negation, '!'."""
    inputs = Inputs(spark, data_dir)
    scored = sentiment.with_compound_score(inputs.texts(), inputs.lists.lexicon)
    return scored.select("row_id", "hits", "compound")


def full_rule_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score posts with added rules for contrast, idioms, emoticons, emoji and question marks."""
    inputs = Inputs(spark, data_dir)
    return _score_with_full_rules(inputs, inputs.texts())


def reaction_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score non-blank reactions with the full rule set, which matters most for short replies."""
    inputs = Inputs(spark, data_dir)
    return _score_with_full_rules(
        inputs, with_modelling_text(filter_non_blank(inputs.read_spread("reactions")))
    )


def lexicon_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean polarity and subjectivity of the lexicon words in each post."""
    inputs = Inputs(spark, data_dir)
    scored = sentiment.with_polarity(inputs.texts(), inputs.lists.lexicon)
    return scored.select(
        "row_id", F.col("polarity_hits").alias("hits"), "polarity", "subjectivity"
    )


def post_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's sentiment label, or 'undetermined' for non-English posts."""
    sentiment_columns = ["sentiment_label", "sentiment_score", "sentiment_model"]
    scored = Inputs(spark, data_dir).scored_posts()
    return scored.select("row_id", "platform", "lang", "compound", *sentiment_columns)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of training examples across the three labels."""
    return evaluation.class_balance(Inputs(spark, data_dir).examples())


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign examples to a deterministic 80/20 train/test split, stratified by label."""
    labels = Inputs(spark, data_dir).examples().select("row_id", "label")
    return sampling.with_train_test_split(checkpoint_eagerly(labels))


def lexicon_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall and F1 of lexicon scorers and majority baseline on all examples."""
    inputs = Inputs(spark, data_dir)
    examples = checkpoint_eagerly(inputs.examples())
    predictions = job.with_untrained_predictions(
        examples, examples, inputs.lists.lexicon
    )
    models = [job.BASELINE_MODEL, *sentiment.LEXICON_MODELS]
    return evaluation.classification_report(predictions, models)


def sentiment_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the classifiers' unigram and bigram vocabulary, with IDF, from all examples."""
    examples = with_classifier_tokens(Inputs(spark, data_dir).examples(), "post_text")
    return terms.select_vocabulary(examples, SENTIMENT_TERMS)


def vocabulary_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the classifiers' out-of-vocabulary rate on English posts per platform and keyword."""
    posts = english(Inputs(spark, data_dir).texts_with_language())
    tokenised = with_classifier_tokens(posts, "clean_text")
    return terms.vocabulary_coverage(tokenised, sentiment_vocabulary(spark, data_dir))


def nb_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit naive Bayes on the training split and predict on all examples."""
    return _train_and_predict(Inputs(spark, data_dir), classifiers.NAIVE_BAYES)


def logreg_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit class-balanced logistic regression on the training split and predict on all examples."""
    return _train_and_predict(Inputs(spark, data_dir), classifiers.LOGISTIC_REGRESSION)


def svm_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit class-balanced linear SVMs on the training split and predict on all examples."""
    return _train_and_predict(Inputs(spark, data_dir), classifiers.LINEAR_SVM)


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a logistic regression on all examples, then reload it to label the posts."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    examples = checkpoint_eagerly(
        with_classifier_tokens(inputs.examples(), "post_text")
    )
    with warehouse.release() as release:
        TrainingSet.of(examples).train(classifiers.LOGISTIC_REGRESSION).save(release)
    scored = job.score_posts(warehouse.snapshot(), inputs.spread_posts())
    return scored.select("row_id", "platform", "predicted")


def sentiment_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank three classifiers, two lexicon scorers and a baseline on held-out examples."""
    inputs = Inputs(spark, data_dir)
    with inputs.release() as release:
        return job.run_benchmark(release, inputs.cleaned(SHORT), inputs.lists.lexicon)


def gold_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample an equal number of English posts per platform for blind annotation."""
    inputs = Inputs(spark, data_dir)
    with inputs.release() as release:
        return job.sample_gold_sheet(release, inputs.texts_with_language())


def gold_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count annotation rows per valid gold label, plus unlabelled and invalid rows."""
    return evaluation.gold_label_counts(Inputs(spark, data_dir).read("sentiment_gold"))


def gold_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lexicon scorer's confusion matrix against the gold labels."""
    inputs = Inputs(spark, data_dir)
    gold = evaluation.gold_examples(inputs.read_spread("sentiment_gold"))
    predictions = sentiment.with_lexicon_predictions(
        gold, inputs.lists.lexicon, "scrubbed_text"
    )
    matrix = evaluation.confusion_matrix(predictions, sentiment.LEXICON_MODELS)
    return matrix.withColumnRenamed("label", "gold_label")


def gold_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the lexicon scorers and the benchmark's best classifier on the gold labels."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    with warehouse.release() as release:
        job.run_benchmark(release, inputs.cleaned(SHORT), inputs.lists.lexicon)
    annotations = inputs.read_spread("sentiment_gold")
    with warehouse.release() as release:
        return job.evaluate_on_gold(release, annotations, inputs.lists.lexicon)


def _score_with_full_rules(inputs: Inputs, texts: DataFrame) -> DataFrame:
    table_name = "sentiment_expressions"
    expressions = inputs.read(table_name) if inputs.has(table_name) else None
    scored = with_extended_compound_score(
        texts, inputs.lists.lexicon, expressions=expressions
    )
    return scored.select("row_id", "hits", "compound")


def _train_and_predict(inputs: Inputs, model_name: str) -> DataFrame:
    examples = job.split_examples(inputs.examples())
    model = TrainingSet.of(job.filter_split(examples, sampling.TRAIN)).train(model_name)
    return examples.select(
        "row_id", "label", "split", model.prediction().alias("predicted")
    )
