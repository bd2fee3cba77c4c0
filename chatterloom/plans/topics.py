"""Terms, TF-IDF weights, topic models and embeddings. Models are trained on English posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterloom.jobs import topics as job
from chatterloom.models import lda, lsa, topics
from chatterloom.models.coherence import keyword_coherence
from chatterloom.models.vocabulary import TOPIC_TERMS, Vocabulary
from chatterloom.operators import terms
from chatterloom.operators.language import english
from chatterloom.operators.tallies import TOPIC_COLUMNS
from chatterloom.operators.text import with_topic_tokens
from chatterloom.operators.trends import days_before
from chatterloom.plans.inputs import Inputs, with_topics


def topic_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unigrams and bigrams per post after removing stop words."""
    return terms.term_counts(_tokenise_texts(Inputs(spark, data_dir)))


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a sketch to find terms that account for at least 0.1% of all term occurrences."""
    return terms.frequent_terms(_tokenise_texts(Inputs(spark, data_dir)))


def topic_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the topic vocabulary: the most frequent terms within the document frequency bounds."""
    inputs = Inputs(spark, data_dir)
    texts = job.tokenise_posts(inputs.read_spread("posts"), inputs.lists)
    return terms.select_vocabulary(english(texts), TOPIC_TERMS)


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of each vocabulary term in each post, regardless of language."""
    texts = Inputs(spark, data_dir).topic_texts()
    vocabulary = Vocabulary.fit(english(texts), TOPIC_TERMS)
    return texts.select("row_id", F.inline(vocabulary.weighted_terms()))


def nmf_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and publish a nine-topic NMF model, and return each topic's ranked terms."""
    inputs = Inputs(spark, data_dir)
    model = job.fit_topics(inputs.topic_texts())
    with inputs.release() as release:
        job.publish_model(release, model)
    return model.ranked_terms(spark)


def topic_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten terms for each of the nine topics, with their word cloud weights."""
    return job.fit_topics(Inputs(spark, data_dir).topic_texts()).top_term_table(spark)


def dominant_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's mixture of nine topics and its dominant topic, with a readable label."""
    assignments = with_topics(Inputs(spark, data_dir).topic_texts())
    return assignments.select("row_id", "topic_mix", *TOPIC_COLUMNS, "topic_weight")


def assign_topics_to_new_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit nine topics with the last week held out, then apply the saved model to all posts."""
    inputs = Inputs(spark, data_dir)
    is_new = (F.col("published_date") > days_before(inputs.latest_day(), 7)).eqNullSafe(
        True
    )
    posts = inputs.read_spread("posts").select(
        "row_id", is_new.alias("is_new"), "content"
    )
    model = job.fit_topics(
        job.stage_texts(posts.filter(~F.col("is_new")), inputs.lists)
    )
    with inputs.release() as release:
        job.publish_model(release, model)
    return job.assign_topics_with_saved_model(release, posts, inputs.lists).drop(
        "content"
    )


def umass_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the UMass coherence of the ten most common terms in each keyword's posts."""
    texts = Inputs(spark, data_dir).topic_texts("keyword")
    with job.build_english_matrix(texts) as matrix:
        return keyword_coherence(english(texts), matrix)


def topic_k_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report error and coherence for models of 5 to 15 topics, and select the most coherent."""
    inputs = Inputs(spark, data_dir)
    with job.build_english_matrix(inputs.topic_texts()) as matrix:
        singular_vectors = lsa.compute_singular_vectors(matrix, lsa.DIMENSIONS)
        sweep_results = topics.sweep_topic_counts(matrix, singular_vectors)
    with inputs.release() as release:
        return job.publish_sweep(release, sweep_results)


def lda_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a nine-topic latent Dirichlet allocation (LDA) baseline for the primary model."""
    with job.build_english_matrix(Inputs(spark, data_dir).topic_texts()) as matrix:
        lda_model = lda.fit_lda(matrix, topics.DEFAULT_TOPICS)
    model = topics.TopicModel(matrix.vocabulary, lda_model.topics)
    return model.ranked_terms(spark).withColumnRenamed("weight", "probability")


def lsa_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a dense 100-dimensional LSA embedding for each post."""
    inputs = Inputs(spark, data_dir)
    texts = inputs.topic_texts()
    with job.build_english_matrix(texts) as matrix:
        singular_vectors = lsa.compute_singular_vectors(matrix, lsa.DIMENSIONS)
    with inputs.release() as release:
        return job.publish_embeddings(
            release, texts, matrix.vocabulary, singular_vectors
        )


def topic_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full topic job and return its comparison of the selected model with LDA."""
    inputs = Inputs(spark, data_dir)
    with inputs.release() as release:
        job.run_topic_job(release, inputs.read_spread("posts"), inputs.lists)
    return release.read(job.EVALUATION)


def _tokenise_texts(inputs: Inputs) -> DataFrame:
    return with_topic_tokens(inputs.texts(), inputs.lists.stop_words)
