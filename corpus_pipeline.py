"""From raw documents to token ids: language, near copies, benchmark leaks, personal data, BPE.

Each stage takes the session, the previous stage's output and the input directory. All but the last
preserve their input columns, regardless of name, and empty input produces empty output. The first
stage drops null or empty texts; later stages would pass them through unchanged. Rows with a null ID
are never treated as duplicates or contaminated, and rows sharing an ID are kept or dropped together.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterloom.llm.byte_bpe import ByteBpe
from chatterloom.llm.decontamination import remove_contaminated
from chatterloom.llm.jaccard_join import remove_near_duplicates
from chatterloom.llm.language_id import LanguageModel
from chatterloom.llm.queries import BYTE_RANKS
from chatterloom.llm.sanitisation import sanitise
from chatterloom.llm.tasks import checkpoint_to_storage, unique_column_name
from chatterloom.llm.vocabularies import resolve_vocabulary_path
from chatterloom.session import build_session
from chatterloom.sources.tables import Tables

MIN_LANGUAGE_SCORE = 0.5
ARROW_BATCH_BYTES = 6 << 20


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or a low language score, and fill in missing `lang` values.

    The model is trained on the labelled documents. If there are none, no prediction is possible and
    the input is returned unchanged.
    """
    _use_small_batches(spark)
    model = LanguageModel.fit(docs)
    if not model.languages:
        return docs
    prediction_col = unique_column_name(docs, "lang_pred")
    score_col = unique_column_name(docs, "score")
    filtered_df = model.predict(docs, prediction_col, score_col).filter(
        F.col(score_col) >= MIN_LANGUAGE_SCORE
    )
    return filtered_df.withColumn("lang", F.coalesce("lang", prediction_col)).drop(
        prediction_col, score_col
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest ID in each cluster.

    Documents are linked when their five-word shingles have at least 80% Jaccard similarity.
    """
    return remove_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return remove_contaminated(docs, Tables(spark, sf_dir).read("benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that could reveal it, and update `n_chars`."""
    spans_col = unique_column_name(docs, "spans")
    char_count = F.when(F.size(spans_col) > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return (
        sanitise(docs, spans_column=spans_col)
        .withColumn("n_chars", char_count)
        .drop(spans_col)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token `ids`, token count and the SHA-256 of the decoded tokens."""
    bpe = ByteBpe.from_file(resolve_vocabulary_path(BYTE_RANKS))
    return bpe.encode(docs).withColumns(
        {
            "n_tokens": F.size("ids").cast("long"),
            "decoded_sha256": F.sha2(bpe.decode("ids"), 256),
        }
    )


def _use_small_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size for the rest of the session, unless it is already configured.

    Executors reuse Arrow buffers and Python workers across stages, so the largest batch in any
    stage adds to the memory footprint of all later stages.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if config_key not in spark.conf.getAll:
        spark.conf.set(config_key, ARROW_BATCH_BYTES)


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each output as Parquet on shared storage."""
    docs = Tables(spark, sf_dir).read("documents")
    for _, stage in STAGES:
        docs = checkpoint_to_storage(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
