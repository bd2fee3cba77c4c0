"""Queries that run each corpus operator on a full table, replacing long outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterloom.functions.columns import with_columns_evaluated_once
from chatterloom.llm.byte_bpe import ByteBpe
from chatterloom.llm.chat_format import (
    assemble_examples,
    render_segments,
    extract_loss_text,
    parse_turns,
)
from chatterloom.llm.decontamination import find_contamination
from chatterloom.llm.fertility import evaluate_quality
from chatterloom.llm.jaccard_join import JaccardJoin
from chatterloom.llm.language_id import LanguageModel
from chatterloom.llm.personal_data import PII_RECOGNISERS
from chatterloom.llm.sanitisation import TERM_KIND, sanitise
from chatterloom.llm.substring_dedup import remove_duplicate_substrings
from chatterloom.llm.token_store import TokenStore
from chatterloom.llm.vocabularies import resolve_vocabulary_path
from chatterloom.llm.words import split_words
from chatterloom.sources.scratch import new_scratch_dir
from chatterloom.sources.tables import Tables

BYTE_RANKS = "byte_bpe_50k.tiktoken"
STORE_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
FERTILITY_VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 20+ words and return word counts and a digest of what remains."""
    kept_digest = F.sha2(F.array_join(split_words("text"), " "), 256)
    return remove_duplicate_substrings(
        Tables(spark, data_dir).read("documents")
    ).select("doc_id", "n_words", "n_removed", kept_digest.alias("kept_sha256"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then fetch each by key and checksum its token ids."""
    documents = Tables(spark, data_dir).read("documents")
    store_dir = new_scratch_dir(spark, "tokens")
    tokenizer_path = resolve_vocabulary_path(STORE_TOKENIZER)
    TokenStore.write(
        documents, store_dir, tokenizer_path, END_OF_DOCUMENT, wordwise=True
    )
    fetched = TokenStore.open(spark, store_dir).fetch(documents)
    return fetched.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def byte_bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and of the decoded bytes."""
    bpe = ByteBpe.from_file(resolve_vocabulary_path(BYTE_RANKS))
    ids_text = F.array_join(F.col("ids").cast("array<string>"), " ")
    return bpe.encode(_read_documents(spark, data_dir)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids_text, 256).alias("ids_sha256"),
        F.sha2(bpe.decode("ids"), 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, a digest of its PII spans and all masked spans."""

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    def format_spans(spans: Column | str) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    pii_spans = F.filter("spans", lambda span: span["kind"] != TERM_KIND)
    return sanitise(_read_documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        *(count_spans(r.kind).alias(f"n_{r.kind}") for r in PII_RECOGNISERS),
        F.sha2(format_spans(pii_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.9 on 3-word shingles."""
    documents = Tables(spark, data_dir).read("documents")
    return JaccardJoin.of(documents, shingle_words=3, threshold=0.9).groups()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% `held_out` split."""
    is_holdout = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    documents = _read_documents(spark, data_dir).withColumn(
        "held_out", is_holdout.eqNullSafe(True)
    )
    model = LanguageModel.fit(documents.filter(~F.col("held_out")))
    return model.predict(documents).select("doc_id", "held_out", "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts, token fertility under two vocabularies and keep flag."""
    vocabulary_paths = [
        resolve_vocabulary_path(name) for name in FERTILITY_VOCABULARIES
    ]
    return evaluate_quality(_read_documents(spark, data_dir), vocabulary_paths)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse their turns and loss text back out, and return the digests."""
    formatted = with_columns_evaluated_once(
        assemble_examples(render_segments(turns)),
        turns=parse_turns(F.col("text")),
        learned=extract_loss_text(F.col("text"), F.col("loss_spans")),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    return formatted.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
        "fault",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contaminated documents with the matching benchmark item and the amount of overlap."""
    return find_contamination(
        _read_documents(spark, data_dir), Tables(spark, data_dir).read("benchmark")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read_spread("documents")
