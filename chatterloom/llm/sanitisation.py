"""Information-theoretic sanitisation, after Sánchez and Batet's C-sanitized (2016).

Masking an identifier is not enough where another term gives it away, such as a surname that is
seen only beside one address. An entity c carries IC(c) = -log p(c) of information, and a term t
reveals PMI(c; t) = log p(c, t) / (p(c) p(t)) of it. Their ratio is the term's disclosure: 0 if the
two are independent, 1 if the term never appears without the entity. The probabilities are shares
of all documents, and everything is computed with built-in expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterloom.functions.columns import LookUp, with_columns_evaluated_once
from chatterloom.llm.personal_data import (
    PII_RECOGNISERS,
    PiiRecogniser,
    find_pii_spans,
    make_labelled_span,
)
from chatterloom.llm.spans import add_span_context, matches, replace_spans
from chatterloom.llm.tasks import checkpoint_to_storage, text_or_empty
from chatterloom.operators.joins import with_word_list

REMOVED = "[REMOVED]"
TERM_KIND = "term"

_LETTER = r"[\p{L}\p{M}]"
_TERM = f"{_LETTER}++"


@dataclass(frozen=True)
class RedactionPolicy:
    """Which entities are protected, and when a term gives one away.

    A term occurs with an entity if it stands within `context` code points of it. It is masked if
    its disclosure reaches `max_disclosure` on the evidence of `min_sightings` documents and as many
    different surroundings, so that neither one text nor its copies make every rare word a suspect.
    It is generalised to its first `stem` letters if those stay below the limit, else removed.
    """

    identifiers: Sequence[PiiRecogniser] = PII_RECOGNISERS
    context: int = 80
    max_disclosure: float = 0.95
    min_sightings: int = 3
    stem: int = 3


def sanitise(
    documents: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    spans_column: str = "spans",
) -> DataFrame:
    """Mask identifiers and revealing terms in `text`, and add or replace a column that lists them.

    A span has `start` and `end` in the original text, `kind`, and the `label` that took its place.
    A revealing term is masked wherever it stands, also in texts without the entity. A null text
    stays null and has no spans. All rows and other columns stay; repeated rows count each time,
    and no id is needed.
    """
    text = text_or_empty()

    def all_spans(label_of: LookUp) -> dict[str, Column]:
        def span(match: Column) -> Column:
            term = F.lower(match["value"])
            return make_labelled_span(
                match, len(policy.identifiers), TERM_KIND, label_of(term), term
            )

        has_any = F.exists(
            _extract_terms(text), lambda term: label_of(term).isNotNull()
        )
        spans = F.transform(matches(text, _TERM), span)
        terms = F.when(has_any, F.filter(spans, lambda own: own["label"].isNotNull()))
        found = F.concat(
            find_pii_spans(text, policy.identifiers), F.coalesce(terms, F.array())
        )
        ordered = F.transform(
            F.sort_array(found), lambda own: own.dropFields("rank", "value")
        )
        return {spans_column: ordered}

    labels = find_revealing_terms(documents, policy).selectExpr(
        "term AS word", "label AS entry"
    )
    marked = with_word_list(documents, labels, _extract_terms(text), all_spans)
    return marked.withColumn(
        "text", replace_spans(F.col("text").cast("string"), F.col(spans_column))
    )


def find_revealing_terms(
    documents: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Each `term` that gives an entity away, with its highest `disclosure` and its `label`."""
    texts = documents.select(text_or_empty().alias("text"))
    corpus_size = max(texts.count(), 1)

    def information(count: str) -> Column:
        return F.log2(corpus_size / F.col(count))

    distinct_terms = texts.select(
        F.explode(F.array_distinct(_extract_terms(F.col("text")))).alias("term")
    )
    terms = checkpoint_to_storage(
        distinct_terms.groupBy("term").agg(F.count("*").alias("with_term"))
    )
    revealed = information("with_entity") + F.log2(
        F.col("with_both") / F.col("with_term")
    )
    revealing = (
        _count_cooccurrences(texts, policy)
        .join(terms, "term")
        .withColumn("disclosure", F.try_divide(revealed, information("with_entity")))
        .filter(F.col("disclosure") >= policy.max_disclosure)
        .groupBy("term")
        .agg(
            F.max("disclosure").alias("disclosure"),
            F.max("with_entity").alias("with_entity"),
        )
    )

    # A stem is at least as common as any of its terms, and reveals at most its own information.
    stem = F.substring("term", 1, policy.stem)
    stems = terms.groupBy(stem.alias("stem")).agg(F.max("with_term").alias("with_stem"))
    is_safe = information("with_stem") < policy.max_disclosure * information(
        "with_entity"
    )
    general = F.when(
        is_safe & (F.length("term") > policy.stem), F.concat("stem", F.lit("*"))
    )
    return checkpoint_to_storage(
        revealing.withColumn("stem", stem)
        .join(stems, "stem")
        .select(
            "term", "disclosure", F.coalesce(general, F.lit(REMOVED)).alias("label")
        )
    )


def _extract_terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_TERM), 0)


def _count_cooccurrences(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """For each well-attested pair of entity and `term`, the texts `with_both` and `with_entity`."""

    def whole_words(side: str, cut_word: str) -> Column:
        is_cut = F.length(side) > policy.context
        return F.when(is_cut, F.regexp_replace(side, cut_word, "")).otherwise(
            F.col(side)
        )

    found = with_columns_evaluated_once(
        texts, spans=find_pii_spans(F.col("text"), policy.identifiers)
    )
    sides = whole_words("before", f"^{_TERM}"), whole_words("after", rf"{_TERM}\z")
    mentions = checkpoint_to_storage(
        found.withColumn("row", F.monotonically_increasing_id())
        .select(
            "row",
            F.inline(
                add_span_context(F.col("text"), F.col("spans"), policy.context + 1)
            ),
        )
        .select(
            "row",
            F.xxhash64("kind", "value").alias("entity"),
            _extract_terms(F.concat_ws(" ", *sides)).alias("terms"),
        )
    )
    entities = mentions.groupBy("entity").agg(
        F.countDistinct("row").alias("with_entity")
    )
    return (
        mentions.select(
            "row",
            "entity",
            F.xxhash64("terms").alias("context"),
            F.explode("terms").alias("term"),
        )
        .groupBy("entity", "term")
        .agg(
            F.countDistinct("row").alias("with_both"),
            F.countDistinct("context").alias("contexts"),
        )
        .filter(F.least("with_both", "contexts") >= policy.min_sightings)
        .join(entities, "entity")
    )
