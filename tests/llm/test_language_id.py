import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from chatterloom.llm import queries
from chatterloom.llm.ftrl import Ftrl, fit_temperature, softmax
from chatterloom.llm.language_id import LanguageModel
from chatterloom.sources.tables import Tables


@pytest.fixture(scope="module")
def labelled(spark, dataset):
    return Tables(spark, str(dataset.folder)).read("documents")


@pytest.fixture(scope="module")
def model(labelled) -> LanguageModel:
    return LanguageModel.fit(labelled.filter("doc_id % 2 = 0"), max_examples=300)


def test_query_is_accurate_on_held_out_split(dataset):
    labels = {
        row["doc_id"]: row["lang"]
        for row in dataset.sql("SELECT doc_id, lang FROM documents")
    }
    rows = dataset.rows(queries.document_languages)
    assert sorted(row["doc_id"] for row in rows) == sorted(labels)
    for row in rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert np.mean(is_correct) >= 0.98


def test_scores_of_short_unseen_texts_are_calibrated(labelled, model):
    short_texts_df = labelled.filter("doc_id % 2 = 1").withColumn(
        "text", F.right("text", F.lit(20))
    )
    is_correct = (F.col("lang") == F.col("lang_pred")).cast("int")
    accuracy, confidence = (
        model.predict(short_texts_df).agg(F.avg(is_correct), F.avg("score")).first()
    )
    assert accuracy > 0.85 and abs(accuracy - confidence) < 0.08


def test_fit_is_independent_of_partitioning(labelled, model):
    refitted = LanguageModel.fit(
        labelled.filter("doc_id % 2 = 0").repartition(5), max_examples=300
    )
    assert (
        np.array_equal(refitted.weights, model.weights)
        and refitted.temperature == model.temperature
    )


def test_handles_edge_case_rows(documents, model):
    english = "the thing and that of "
    german = "der die und nicht schön "
    texts = [
        None,
        "",
        "123 !? 🙂",
        "x",
        german,
        german,
        english * 200 + german * 60_000,
    ]
    rows = model.predict(documents(*((None, text) for text in texts))).collect()
    assert [(row.lang_pred, row.score) for row in rows[:3]] == [("und", 0)] * 3
    assert rows[3].lang_pred in model.languages
    assert [(row.lang_pred, row.start) for row in rows[4:]] == [("de", "start")] * 3
    assert model.predict(documents()).collect() == []


def test_fit_handles_one_or_zero_labels(frame):
    docs_df = frame(
        "text string, lang string", ("words", None), (None, "de"), ("one", "en")
    )
    for train_df, expected in ((docs_df, ("en", 1)), (docs_df.limit(2), ("und", 0))):
        assert (
            tuple(LanguageModel.fit(train_df).predict(docs_df).first())[2:] == expected
        )


def test_l1_penalty_zeroes_uninformative_features():
    labels = np.arange(600) % 3
    noise = np.random.default_rng(0).integers(3, 100, 600)
    examples = [
        (np.array(pair), np.array([1, 0.3], np.float32)) for pair in zip(labels, noise)
    ]
    weights = Ftrl(l1=1.0).fit(examples, labels, 100, 3)
    assert weights[:3].argmax(axis=1).tolist() == [0, 1, 2] and not weights[3:].any()
    assert Ftrl(l1=0).fit(examples, labels, 100, 3)[3:].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(4000, 3))
    labels = np.array(
        [rng.choice(3, p=probabilities) for probabilities in softmax(logits)]
    )
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)
