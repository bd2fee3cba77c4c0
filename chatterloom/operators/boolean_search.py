"""Boolean search over the full-text index, such as `platform:image AND (pric* OR "cash flow")`.

A word or quoted phrase matches a post if its tokens appear consecutively within one field, and a
trailing `*` makes its last token a prefix. `field:` scopes the next word, phrase or group.
Operators are left-associative. `NOT` (left but not right) binds tightest, then `AND`, then `OR`.
"""

import math
import operator
import re
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterloom.functions.numbers import total
from chatterloom.functions.tokens import search_tokens
from chatterloom.operators.search import INDEXED_FIELDS, token_bucket
from chatterloom.sources.tables import create_small_table

POSITIONS_PER_TASK = 250_000

_QUERY_TOKEN_PATTERN = re.compile(r'"[^"]*"\*?|[^\s()":*]+[:*]?|\S')
# Ordered from lowest to highest precedence.
_OPERATORS = {
    "OR": operator.or_,
    "AND": operator.and_,
    "NOT": lambda left, right: left & ~right,
}
_POST_COLUMNS = ("row_id", "platform", "keyword")


class SearchSyntaxError(ValueError):
    """Raised when a search expression cannot be parsed."""


class _Term(NamedTuple):
    text: str
    fields: frozenset[str]


def find_posts(index: DataFrame, expression: str) -> DataFrame:
    """Return one (`row_id`, `platform`, `keyword`) row per post that matches the expression.

    Only the query tokens' posting lists are read, and only their postings are shuffled, once.
    The lists are scanned first to choose the partition count, so the index should be materialised.
    """
    parser = _QueryParser(expression)
    condition = parser.whole()
    terms_df = create_small_table(
        index.sparkSession, [[term.text] for term in parser.terms], "text string"
    )
    tokenised = terms_df.select(search_tokens(F.col("text"))).collect()

    predicates, term_refs = [], []
    for term_id, (term, (tokens,)) in enumerate(zip(parser.terms, tokenised)):
        if not tokens:
            raise parser.error(f"{term.text} has no letter or digit")
        for offset, token in enumerate(tokens):
            is_prefix = term.text.endswith("*") and offset == len(tokens) - 1
            predicates.append(
                F.col("field").isin(*term.fields) & _matches_token(token, is_prefix)
            )
            term_ref = {"term": term_id, "length": len(tokens), "step": offset}
            term_refs.append(
                F.when(
                    predicates[-1],
                    F.struct(*(F.lit(v).alias(k) for k, v in term_ref.items())),
                )
            )
    posting_lists = index.filter(reduce(operator.or_, predicates)).select(
        "field", "postings", F.array_compact(F.array(term_refs)).alias("uses")
    )
    return (
        posting_lists.select("field", "postings", F.inline("uses"))
        .select("field", "term", "length", "step", F.inline("postings"))
        .repartition(_estimate_num_tasks(posting_lists), "row_id")
        .withColumn("position", F.explode("positions"))
        .groupBy(
            *_POST_COLUMNS, "field", "term", "length", F.col("position") - F.col("step")
        )
        .count()
        .filter(F.col("count") == F.col("length"))
        .groupBy(*_POST_COLUMNS)
        .agg(F.collect_set("term").alias("terms"))
        .filter(condition)
        .select(*_POST_COLUMNS)
    )


def _estimate_num_tasks(lists: DataFrame) -> int:
    """Estimate the task count that limits each task to about `POSITIONS_PER_TASK` positions.

    A task holds one aggregation group per position and query token occurrence. By default Spark
    sizes tasks by compressed bytes, but these groups take at least twenty times as much space.
    """
    num_positions = F.size(F.flatten("postings.positions")).cast("long") * F.size(
        "uses"
    )
    return max(
        math.ceil(lists.agg(total(num_positions)).first()[0] / POSITIONS_PER_TASK), 1
    )


def _matches_token(token: str, is_prefix: bool) -> Column:
    if is_prefix:
        return F.col("token").startswith(token)
    return (F.col("token_bucket") == token_bucket(F.lit(token))) & (
        F.col("token") == token
    )


class _QueryParser:
    """Parses an expression into its `terms` and a predicate over the terms a post matches."""

    def __init__(self, expression: str):
        self.terms: list[_Term] = []
        self._expression = expression
        self._symbols = _QUERY_TOKEN_PATTERN.findall(expression)

    def whole(self) -> Column:
        condition = self._chain(list(_OPERATORS), frozenset(INDEXED_FIELDS))
        if self._symbols:
            raise self.error(f"expected AND, OR or NOT before {self._symbols[0]}")
        return condition

    def error(self, reason: str) -> SearchSyntaxError:
        return SearchSyntaxError(f"Malformed search {self._expression!r}: {reason}")

    def _chain(self, operators: list[str], fields: frozenset[str]) -> Column:
        if not operators:
            return self._operand(fields)
        op_name, *higher_precedence = operators
        condition = self._chain(higher_precedence, fields)
        while self._take(op_name):
            condition = _OPERATORS[op_name](
                condition, self._chain(higher_precedence, fields)
            )
        return condition

    def _operand(self, fields: frozenset[str]) -> Column:
        if self._take("("):
            condition = self._chain(list(_OPERATORS), fields)
            if not self._take(")"):
                raise self.error("expected an operator or a closing bracket")
            return condition
        symbol = self._symbols.pop(0) if self._symbols else ""
        if symbol in ("", ")", '"', ":", "*", *_OPERATORS):
            raise self.error(
                f"expected a word, a phrase or a bracket at {symbol or 'the end'}"
            )
        if symbol.endswith(":"):
            if symbol[:-1] not in INDEXED_FIELDS:
                raise self.error(
                    f"the field {symbol[:-1]} is none of {', '.join(INDEXED_FIELDS)}"
                )
            return self._operand(fields & {symbol[:-1]})
        self.terms.append(_Term(symbol, fields))
        return F.array_contains("terms", len(self.terms) - 1)

    def _take(self, symbol: str) -> bool:
        is_next = self._symbols[:1] == [symbol]
        if is_next:
            self._symbols.pop(0)
        return is_next
