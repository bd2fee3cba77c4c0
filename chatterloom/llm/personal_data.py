"""PII detection for email and IP addresses, card and phone numbers, and deny-listed names."""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatterloom.functions.columns import let
from chatterloom.llm.spans import matches


class PiiRecogniser(NamedTuple):
    """The regex pattern, validator and normaliser for one kind of PII.

    Texts that do not contain the `hint` character are skipped.
    """

    kind: str
    pattern: str
    hint: str = ""
    is_valid: Callable[[Column], Column] = F.isnotnull
    normalised: Callable[[Column], Column] = F.lower


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(address: Column) -> Column:
    return F.forall(F.split(address, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _passes_luhn(number: Column) -> Column:
    def validate(reversed_digits: Column) -> Column:
        def weight_digit(digit: Column, index: Column) -> Column:
            product = digit.cast("int") * (1 + index % 2)
            return F.when(product > 9, product - 9).otherwise(product)

        checksum = F.aggregate(
            F.transform(reversed_digits, weight_digit), F.lit(0), lambda acc, x: acc + x
        )
        return F.when(F.size(reversed_digits).between(12, 19), checksum % 10 == 0)

    return let(F.split(F.reverse(_extract_digits(number)), ""), validate)


def _has_phone_length(number: Column) -> Column:
    return F.length(_extract_digits(number)).between(9, 15)


# The possessive quantifiers and lookbehinds do not change what matches. They keep matching linear
# and avoid stack overflows on long runs of letters or digits.
PII_RECOGNISERS = (
    PiiRecogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    PiiRecogniser(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", ".", _has_valid_octets
    ),
    PiiRecogniser("card", r"[0-9](?:[ -]?[0-9])++", "", _passes_luhn, _extract_digits),
    PiiRecogniser(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", _has_phone_length, _extract_digits
    ),
)


def make_deny_list_recogniser(
    terms: Sequence[str], kind: str = "name"
) -> PiiRecogniser:
    """Build a case-insensitive, whole-word recogniser for the given words or phrases."""
    alternation = "|".join(
        map(re.escape, sorted(filter(None, terms), key=len, reverse=True))
    )
    return PiiRecogniser(kind, rf"(?iuU)(?<!\w)(?:{alternation or '(?!)'})(?!\w)")


def find_pii_spans(
    text: Column, recognisers: Sequence[PiiRecogniser] = PII_RECOGNISERS
) -> Column:
    """Return the valid PII spans, sorted by start offset and then by recogniser order.

    Each span has `start`, `rank`, `end`, `kind`, a replacement `label` and the normalised `value`.
    Matches that fail validation are dropped and their substrings are not retried. Spans of
    different kinds may overlap.
    """

    def find_spans(rank: int, recogniser: PiiRecogniser) -> Column:
        def to_span(match: Column) -> Column:
            label = f"[{recogniser.kind.upper()}]"
            value = recogniser.normalised(match["value"])
            return make_labelled_span(match, rank, recogniser.kind, F.lit(label), value)

        candidates = matches(text, recogniser.pattern)
        valid_spans = F.transform(
            F.filter(candidates, lambda match: recogniser.is_valid(match["value"])),
            to_span,
        )
        return F.when(text.contains(recogniser.hint), valid_spans).otherwise(F.array())

    return F.sort_array(
        F.concat(*(find_spans(*ranked) for ranked in enumerate(recognisers)))
    )


def make_labelled_span(
    match: Column, rank: int, kind: str, label: Column, value: Column
) -> Column:
    """Convert a match to a span struct that sorts by `start` and then by `rank`."""
    fields = {
        "start": match["start"],
        "rank": F.lit(rank),
        "end": match["end"],
        "kind": F.lit(kind),
        "label": label,
        "value": value,
    }
    return F.struct(*(field.alias(name) for name, field in fields.items()))
