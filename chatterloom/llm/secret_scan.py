"""Secret scanning: broad regexes find candidates, and a random forest filters out false positives.

The forest is trained on labelled findings. Its features include a candidate's length, character
transitions, dictionary word coverage, document path and surrounding text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterloom.functions.columns import with_columns_evaluated_once
from chatterloom.llm.spans import add_span_context, matches
from chatterloom.llm.tasks import make_text_udf, cache_per_worker, text_or_empty
from chatterloom.llm.vocabularies import read_ranks
from chatterloom.sources.scratch import checkpoint_eagerly, new_scratch_dir

CONTEXT_CHARS = 60
MIN_TOKEN_LENGTH = 16

# Keywords that indicate a credential, or a harmless value that resembles one.
CREDENTIAL_WORDS = (
    "key|token|secret|password|passwd|pwd|credential|bearer|auth|login|private"
)
HARMLESS_WORDS = (
    "commit|revision|checksum|digest|hash|sha|md5|uuid|guid|order|invoice|version"
)
PLACEHOLDER_WORDS = "example|sample|dummy|fake|placeholder|your|changeme|redacted|xxxx"
# Credentials are usually real in configuration paths and usually fake in example paths.
CONFIGURATION_PATHS = (
    r"\.env|config|settings|secret|credential|deploy|\.ya?ml|\.properties"
)
EXAMPLE_PATHS = r"test|fixture|example|docs?/|readme|\.md|\.lock|changelog"

_TOKEN_CHAR = r"[A-Za-z0-9_+/-]"
_CANDIDATE_PATTERN = "|".join(
    (
        # A value assigned to a credential keyword.
        rf"""(?<=[=:\s"'])(?<=[=:] ?["']?)(?<=(?i:{CREDENTIAL_WORDS})["']? ?[=:] ?["']?)"""
        r"""[^\s"']{6,}+""",
        # A PEM-encoded private key.
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]++-----END [A-Z ]*PRIVATE KEY-----",
        # A password in a URL.
        r"(?<=:)(?<=://[^\s/:@]{1,64}:)[^\s/:@]++(?=@)",
        # A long token with a digit or an internal capital, plus any dot-separated segments.
        rf"(?<!{_TOKEN_CHAR})(?={_TOKEN_CHAR}{{{MIN_TOKEN_LENGTH}}})(?={_TOKEN_CHAR}*?(?:[0-9]|[a-z][A-Z]))"
        rf"{_TOKEN_CHAR}++(?:\.{_TOKEN_CHAR}{{8,}}+)*+={{0,2}}",
    )
)
# Every match requires a digit, `=`, `:`, `-` or an internal capital, which is far cheaper to check.
_PREFILTER_PATTERN = r"[0-9=:A-Z-](?<![^a-z][A-Z]|^[A-Z])"
_WORD_LENGTHS = range(4, 13)


def load_dictionary(ranks_file: Path | str) -> frozenset[str]:
    """Load the whole words of a byte-level vocabulary as a lowercase dictionary."""
    word_matches = (
        re.fullmatch(rb" ([A-Za-z]{4,12})", token) for token in read_ranks(ranks_file)
    )
    return frozenset(match[1].decode().lower() for match in word_matches if match)


def find_candidates(documents: DataFrame, path_column: str = "source") -> DataFrame:
    """Return candidate secrets: `doc_id`, `path`, `start`, `end`, `value`, `before` and `after`.

    Add an `is_secret` label to these rows to use them as training data for a scanner.
    """
    path = F.col(path_column) if path_column in documents.columns else F.lit(None)
    texts = documents.select(
        "doc_id", path.cast("string").alias("path"), text_or_empty().alias("text")
    )
    text = F.col("text")
    with_spans = with_columns_evaluated_once(
        texts.filter(text.rlike(_PREFILTER_PATTERN)),
        spans=matches(text, _CANDIDATE_PATTERN),
    )
    return with_spans.select(
        "doc_id",
        "path",
        F.inline(add_span_context(text, F.col("spans"), CONTEXT_CHARS)),
    )


@dataclass(frozen=True)
class SecretScanner:
    forest: RandomForestClassificationModel
    dictionary: frozenset[str]

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: Iterable[str],
        max_findings: int = 10_000,
        num_trees: int = 40,
        max_depth: int = 10,
        model_dir: str | None = None,
    ) -> SecretScanner:
        """Train on at most `max_findings` labelled findings, sampled by hash.

        Findings with a null value or label are dropped; the rest must include both classes.
        The model is saved to a new `model_dir` (in scratch space by default) and reloaded, because
        a freshly fitted model references its session, which cannot always be serialised for tasks.
        """
        dictionary = frozenset(dictionary)
        labelled = findings.select("value", "path", "before", "after", "is_secret")
        labelled = checkpoint_eagerly(labelled).dropna(subset=["value", "is_secret"])
        row_hash = F.xxhash64(*labelled.columns)
        presampled = labelled.filter(
            F.pmod(row_hash, F.lit(labelled.count() + 1)) < 2 * max_findings
        )
        sample = presampled.orderBy(row_hash).limit(max_findings)
        label = F.col("is_secret").cast("double").alias("label")
        training_data = checkpoint_eagerly(
            _with_features(sample, dictionary).select("features", label)
        )
        if tuple(training_data.agg(F.min("label"), F.max("label")).first()) != (0, 1):
            raise ValueError(
                "A scanner needs both real secrets and false alarms to learn from."
            )
        model_dir = model_dir or new_scratch_dir(findings.sparkSession, "forest")
        RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth, seed=0).fit(
            training_data
        ).save(model_dir)
        return cls.load(model_dir, dictionary)

    @classmethod
    def load(cls, model_dir: str, dictionary: Iterable[str]) -> SecretScanner:
        """Load a saved model. `dictionary` must be the one it was trained with."""
        return cls(
            RandomForestClassificationModel.load(model_dir), frozenset(dictionary)
        )

    def judge(self, findings: DataFrame) -> DataFrame:
        """Add the predicted `probability` that each candidate is a real secret."""
        predictions = self.forest.transform(_with_features(findings, self.dictionary))
        probability = vector_to_array(F.col("probability"))[1]
        return predictions.select(*findings.columns, probability.alias("probability"))

    def scan(
        self, documents: DataFrame, path_column: str = "source", threshold: float = 0.5
    ) -> DataFrame:
        """Return one row per secret: `doc_id`, `start`, `end`, `probability` and `value_sha256`.

        Offsets are in code points, and the secret itself is not returned. The threshold is
        inclusive. Null and empty texts yield no findings, and a null or missing path is treated as
        neutral. Duplicate rows and rows with a null id are scanned as usual. Other columns are
        ignored.
        """
        secrets = self.judge(find_candidates(documents, path_column)).filter(
            F.col("probability") >= threshold
        )
        digest = F.sha2("value", 256).alias("value_sha256")
        return secrets.select("doc_id", "start", "end", "probability", digest)


def _with_features(findings: DataFrame, dictionary: frozenset[str]) -> DataFrame:
    get_dictionary = cache_per_worker(findings.sparkSession, lambda: dictionary)
    value_features_udf = make_text_udf(
        lambda values: pa.array(
            [
                _compute_value_features(value, get_dictionary())
                for value in values.to_pylist()
            ]
        ),
        "array<double>",
    )
    before, after, path = (
        F.lower(text_or_empty(name)) for name in ("before", "after", "path")
    )
    preceding_words = F.regexp_extract(before, r"(?:[a-z0-9]++[^a-z0-9]*+){1,2}\z", 0)
    indicators = (
        preceding_words.rlike(CREDENTIAL_WORDS),
        preceding_words.rlike(rf"(?<![a-z])(?:{HARMLESS_WORDS})(?![a-z])"),
        F.concat(before, after).rlike(CREDENTIAL_WORDS),
        F.concat(before, after).rlike(PLACEHOLDER_WORDS),
        F.lower("value").rlike(PLACEHOLDER_WORDS),
        before.rlike(r"""[=:] ?["']?\z"""),
        path.rlike(CONFIGURATION_PATHS),
        path.rlike(EXAMPLE_PATHS),
    )
    features = F.concat(
        value_features_udf("value"),
        F.array([indicator.cast("double") for indicator in indicators]),
    )
    return findings.withColumn("features", array_to_vector(features))


def _compute_value_features(value: str, dictionary: frozenset[str]) -> list[float]:
    """Compute length, entropy, dictionary coverage, hex ratio and character transition rates."""
    num_chars = max(len(value), 1)
    num_transitions = max(len(value) - 1, 1)
    lowered = value.lower()
    covered_positions = {
        position
        for start in range(len(lowered))
        for length in _WORD_LENGTHS
        if start + length <= len(lowered)
        and lowered[start : start + length] in dictionary
        for position in range(start, start + length)
    }
    char_classes = [
        char.islower() + 2 * char.isupper() + 3 * char.isdigit() for char in value
    ]
    transitions = Counter(pairwise(char_classes))
    code_point_deltas = Counter(
        ord(second) - ord(first) for first, second in pairwise(value)
    )
    return [
        len(value),
        -sum(
            count / num_chars * math.log2(count / num_chars)
            for count in Counter(value).values()
        ),
        len(covered_positions) / num_chars,
        sum(char in "0123456789abcdef" for char in lowered) / num_chars,
        code_point_deltas[0] / num_transitions,
        code_point_deltas[1] / num_transitions,
        *(
            transitions[first, second] / num_transitions
            for first in range(4)
            for second in range(4)
        ),
    ]
