"""Finding and replacing spans of a text with built-in expressions, in near-linear time per text.

Positions count code points from 0, and an end is exclusive.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatterloom.functions.columns import let
from chatterloom.functions.tokens import to_fixed_width, from_fixed_width

SliceFn = Callable[[Column, Column], Column]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each value combined with all before it, by steps that double in length."""

    def step(so_far: Column, power: Column) -> Column:
        reach = F.pow(F.lit(2), power).cast("int")
        return F.transform(
            so_far,
            lambda value, place: F.when(place < reach, value).otherwise(
                combine(value, F.get(so_far, place - reach))
            ),
        )

    def steps(own: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(own) + 1).cast("int")), own, step
        )

    return let(values, steps)


def matches(text: Column, pattern: str) -> Column:
    """`start`, `end` and `value` of each leftmost, non-overlapping match; none may be empty."""

    def span(value: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    def placed(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        strides = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = F.zip_with(values, prefix_scan(strides, add), span)
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), placed)


def with_slicer(text: Column, body: Callable[[SliceFn], Column]) -> Column:
    """`body(cut)`, where `cut(start, end)` gives a part of the text without scanning up to it."""

    def with_fixed_width(wide: Column) -> Column:
        def cut(start: Column, end: Column) -> Column:
            start = F.greatest(start, F.lit(0))
            return from_fixed_width(F.substring(wide, 4 * start + 1, 4 * (end - start)))

        return body(cut)

    return let(to_fixed_width(text), with_fixed_width)


def add_span_context(text: Column, spans: Column, width: int) -> Column:
    """The spans, each with up to `width` code points of the text `before` and `after` it."""

    def widened(cut: SliceFn) -> Column:
        def widen(span: Column) -> Column:
            start, end = span["start"], span["end"]
            before = cut(start - width, start)
            after = cut(end, end + width)
            return span.withField("before", before).withField("after", after)

        return F.transform(spans, widen)

    return F.when(F.size(spans) > 0, with_slicer(text, widened)).otherwise(F.array())


def replace_spans(text: Column, spans: Column) -> Column:
    """The text with each span's `label` in its place; of overlapping spans, only the first's."""

    def pieces(cut: SliceFn, reach: Column) -> Column:
        def piece(span: Column, place: Column) -> Column:
            done = F.coalesce(F.get(reach, place - 1), F.lit(0))
            return F.when(
                span["start"] >= done, F.concat(cut(done, span["start"]), span["label"])
            )

        rest = cut(F.element_at(reach, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, piece), ""), rest)

    reach = prefix_scan(spans["end"], F.greatest)
    changed = with_slicer(text, lambda cut: let(reach, lambda own: pieces(cut, own)))
    return F.when(F.size(spans) > 0, changed).otherwise(text)
