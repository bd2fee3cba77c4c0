"""Phrase matching for large lists. Cost scales with the number of matches, not the list size."""

import math
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterloom.functions.columns import hash_bucket, with_columns_evaluated_once
from chatterloom.functions.numbers import total
from chatterloom.sources.scratch import checkpoint_eagerly

CHARACTERS_PER_PASS = 2_000_000


def with_matched_phrases(
    rows: DataFrame, name: str, text: Column, phrases: DataFrame
) -> DataFrame:
    """Add an array column `name` with the phrases found in `text`. `phrases` must have one column.

    An Aho-Corasick automaton finds all matches in a single scan of the text. Lists longer than
    `CHARACTERS_PER_PASS` characters are processed in multiple passes.
    """
    distinct_phrases = checkpoint_eagerly(phrases.toDF("phrase").dropna().distinct())
    phrase = F.col("phrase")
    num_passes = math.ceil(
        distinct_phrases.agg(total(F.length(phrase) + 1)).first()[0]
        / CHARACTERS_PER_PASS
    )
    rows = rows.withColumn(name, F.array().cast("array<string>"))
    for pass_index in range(num_passes):
        matcher_udf = _build_matcher_udf(
            distinct_phrases.filter(hash_bucket(phrase, num_passes) == pass_index)
            .toArrow()[0]
            .to_pylist()
        )
        pass_input = checkpoint_eagerly(rows) if pass_index else rows
        rows = with_columns_evaluated_once(
            pass_input, **{name: F.concat(name, matcher_udf(text))}
        )
    return rows


def _build_matcher_udf(phrases: list[str]) -> Callable[[Column], Column]:
    def match_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        empty_phrases = {""}.intersection(phrases)
        for phrase in phrases:
            automaton.add_word(phrase, phrase)
        automaton.make_automaton()

        def find_matches(text: str | None) -> list[str]:
            matches = automaton.iter(text) if text and len(automaton) else ()
            return (
                []
                if text is None
                else sorted(empty_phrases.union(match for _, match in matches))
            )

        for texts in batches:
            yield pa.array(
                list(map(find_matches, texts.to_pylist())), pa.list_(pa.string())
            )

    return F.arrow_udf(match_batches, "array<string>")
