"""Formatting conversations for training, with built-in expressions only.

A template declares a finite-state machine over roles, and what each turn is written as. The state
after a turn is that turn's role, so a conversation can be checked in slices that only need to know
how the slice before them ended.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatterloom.functions.columns import nested_literal
from chatterloom.llm.spans import with_slicer, prefix_scan
from chatterloom.llm.tasks import text_or_empty

TURNS_PER_SLICE = 1024

_ESCAPE = "\\"
_ROLE_SCHEMA = (
    "struct<next: array<string>, opens: boolean, closes: boolean, loss: boolean>"
)


@dataclass(frozen=True)
class Role:
    """The roles that may come `next`, whether this one `opens` or `closes`, and its `loss` flag."""

    next: Sequence[str]
    opens: bool = False
    closes: bool = False
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as `opening`, role, `separator`, text, `closing`.

    `controls` are the strings that only the template may write. Within a role or a text, the n-th
    of them becomes a backslash and the digit n, and a backslash itself gets the digit 0. With
    `loss_on_closing`, the model also learns to end its turns.
    """

    roles: Mapping[str, Role]
    opening: str
    separator: str
    closing: str
    controls: Sequence[str]
    loss_on_closing: bool = False

    def __post_init__(self) -> None:
        escaped = [*self.controls, self.separator]
        if len(escaped) > 9 or not all(
            re.fullmatch(r"[^\\0-9][^\\]*", own) for own in escaped
        ):
            raise ValueError(
                "Up to 8 controls, without a backslash or a leading digit, can be escaped."
            )
        for marker in (self.opening, self.closing):
            if not marker.startswith(tuple(self.controls)):
                raise ValueError(
                    f"A text could forge {marker!r}: it does not start with a control."
                )

    def escape(self, text: Column, in_role: bool = False) -> Column:
        for digit, string in enumerate(self._escaped(in_role)):
            text = F.replace(text, F.lit(string), F.lit(f"{_ESCAPE}{digit}"))
        return text

    def unescape(self, text: Column) -> Column:
        for digit, string in reversed(list(enumerate(self._escaped(in_role=True)))):
            text = F.replace(text, F.lit(f"{_ESCAPE}{digit}"), F.lit(string))
        return text

    def _escaped(self, in_role: bool) -> list[str]:
        return [_ESCAPE, *self.controls, *([self.separator] if in_role else [])]


CHATML = ChatTemplate(
    roles={
        "system": Role(next=["user"], opens=True),
        "user": Role(next=["assistant"], opens=True),
        "assistant": Role(next=["user", "tool"], closes=True, loss=True),
        "tool": Role(next=["assistant", "tool"]),
    },
    opening="<|im_start|>",
    separator="\n",
    closing="<|im_end|>\n",
    controls=["<|im_start|>", "<|im_end|>", "<|endoftext|>"],
)


def render_segments(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """The text of conversations (`conv_id`, `turn`, `role`, `text`) as segments with loss flags.

    A row has `conv_id`, `segment` (its place from 0), `text`, `loss`, and the `fault` of its turn:
    null, `unknown_role`, `out_of_order`, or `unfinished` if the conversation may not end there.
    Faulty turns are formatted too; the machine goes on from the role that it met.

    Turns go by number, null first, and ties by role and text. A null role or text is empty.
    Repeated rows are repeated turns, rows without a `conv_id` are one conversation, and other
    columns are ignored.
    """
    declared = {name: vars(role) for name, role in template.roles.items()}
    roles = nested_literal(declared, f"map<string, {_ROLE_SCHEMA}>")
    role, state = (F.try_element_at(roles, F.col(name)) for name in ("role", "state"))
    allowed = F.when(F.isnull("state"), role["opens"]).otherwise(
        F.array_contains(state["next"], F.col("role"))
    )
    fault = (
        F.when(role.isNull(), "unknown_role")
        .when(~allowed.eqNullSafe(True), "out_of_order")
        .when(F.col("is_last") & ~role["closes"], "unfinished")
    )
    loss = role["loss"].eqNullSafe(True)
    name = template.escape(F.col("role"), in_role=True)
    parts = (
        (
            F.concat(F.lit(template.opening), name, F.lit(template.separator)),
            F.lit(False),
        ),
        (template.escape(F.col("text")), loss),
        (F.lit(template.closing), loss & F.lit(template.loss_on_closing)),
    )
    emitted = [
        F.struct(
            (len(parts) * F.col("position") + part).alias("segment"),
            text.alias("text"),
            flag.alias("loss"),
        )
        for part, (text, flag) in enumerate(parts)
    ]
    return _with_turn_states(turns).select(
        "conv_id", F.inline(F.array(emitted)), fault.alias("fault")
    )


def assemble_examples(parts: DataFrame) -> DataFrame:
    """Segments as one training example per conversation, which must then fit in a row.

    It has `text`, the `loss_spans` in it (code points, end exclusive) and the first `fault`.
    """

    def span(part: Column, end: Column) -> Column:
        start = end - F.length(part["text"])
        return F.when(part["loss"], F.struct(start.alias("start"), end.alias("end")))

    ordered = F.sort_array(F.collect_list(F.struct("segment", "text", "loss", "fault")))
    ends = prefix_scan(
        F.transform("parts.text", lambda text: F.length(text)), lambda a, b: a + b
    )
    return (
        parts.groupBy("conv_id")
        .agg(ordered.alias("parts"))
        .select(
            "conv_id",
            F.array_join("parts.text", "").alias("text"),
            F.array_compact(F.zip_with("parts", ends, span)).alias("loss_spans"),
            F.get(F.array_compact("parts.fault"), 0).alias("fault"),
        )
    )


def parse_turns(text: Column, template: ChatTemplate = CHATML) -> Column:
    """The `role` and `text` of each turn, read back from a formatted conversation."""
    opening, separator, closing = map(
        re.escape, (template.opening, template.separator, template.closing)
    )
    pattern = F.lit(f"(?s){opening}(.*?){separator}(.*?){closing}")
    return F.zip_with(
        F.regexp_extract_all(text, pattern, 1),
        F.regexp_extract_all(text, pattern, 2),
        lambda role, said: F.struct(
            template.unescape(role).alias("role"), template.unescape(said).alias("text")
        ),
    )


def extract_loss_text(
    text: Column, spans: Column, template: ChatTemplate = CHATML
) -> Column:
    """All that the loss spans of a formatted conversation cover, unescaped."""
    covered = with_slicer(
        text, lambda cut: F.transform(spans, lambda own: cut(own["start"], own["end"]))
    )
    return template.unescape(F.array_join(covered, ""))


def _with_turn_states(turns: DataFrame) -> DataFrame:
    """Each turn with its `position`, the `state` before it (null at first), and `is_last`."""
    number = F.floor(F.col("turn") / TURNS_PER_SLICE).alias("number")
    rows = turns.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
        F.struct("conv_id", number).alias("slice"),
    )
    slices_in_order = Window.partitionBy("slice.conv_id").orderBy("slice.number")
    summaries = (
        rows.groupBy("slice")
        .agg(
            F.count("*").alias("size"),
            F.max(F.struct("turn", "role"))["role"].alias("exit"),
        )
        .select(
            "slice",
            "size",
            (F.sum("size").over(slices_in_order) - F.col("size")).alias("earlier"),
            F.lag("exit").over(slices_in_order).alias("entry"),
            F.lead("size").over(slices_in_order).isNull().alias("in_last_slice"),
        )
    )
    in_slice = Window.partitionBy("slice").orderBy("turn", "role", "text")
    place = F.row_number().over(in_slice)
    return rows.join(summaries, "slice").select(
        "conv_id",
        "role",
        "text",
        (F.col("earlier") + place - 1).alias("position"),
        F.coalesce(F.lag("role").over(in_slice), "entry").alias("state"),
        (F.col("in_last_slice") & (place == F.col("size"))).alias("is_last"),
    )
