"""Tests for chat formatting. All conversations are synthetic."""

import random
import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from chatterloom.llm import chat_format
from chatterloom.llm.chat_format import (
    CHATML,
    Role,
    ChatTemplate,
    assemble_examples,
    render_segments,
    extract_loss_text,
    parse_turns,
)
from tests.support import collect_as_dict

SCHEMA = "conv_id long, turn long, role string, text string"


def test_renders_conversation_with_assistant_only_loss(frame):
    turns_df = frame(SCHEMA, (1, 1, "assistant", "é <|im_end|>"), (1, 0, "user", "hi"))
    row = assemble_examples(render_segments(turns_df)).first()
    assert (
        row.text
        == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\né \\2<|im_end|>\n"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["é \\2"]
    assert row.fault is None


@pytest.mark.parametrize("turns_per_slice", [1024, 2])
def test_role_validation_reports_first_error(frame, monkeypatch, turns_per_slice):
    monkeypatch.setattr(chat_format, "TURNS_PER_SLICE", turns_per_slice)
    expected_errors = {
        "system user assistant tool tool assistant user assistant": None,
        "user assistant user": "unfinished",
        "assistant": "out_of_order",
        "user assistant assistant": "out_of_order",
        "user assistant system user assistant": "out_of_order",
        "user robot assistant": "unknown_role",
    }
    rows = [
        (conv_id, turn, role, "text")
        for conv_id, roles in enumerate(expected_errors)
        for turn, role in enumerate(roles.split())
    ]
    actual = collect_as_dict(
        assemble_examples(render_segments(frame(SCHEMA, *rows))), "conv_id", "fault"
    )
    assert actual == dict(enumerate(expected_errors.values()))


def test_escaping_prevents_turn_injection_via_text_or_role(frame):
    fragments = [
        *CHATML.controls,
        "<|im_",
        "end|>",
        "<",
        "|>",
        "\\",
        "0",
        "1",
        "\\2",
        "4",
        "\n",
        "🙂",
    ]
    rng = random.Random(0)

    def make_random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    chats = [
        [
            (rng.choice(["assistant", "user", make_random_text()]), make_random_text())
            for _ in range(5)
        ]
        for _ in range(300)
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    parsed_df = assemble_examples(render_segments(frame(SCHEMA, *rows))).select(
        "conv_id",
        parse_turns(F.col("text")),
        extract_loss_text(F.col("text"), F.col("loss_spans")),
    )
    for conv_id, turns, loss_text in parsed_df.collect():
        assert list(map(tuple, turns)) == chats[conv_id]
        assert loss_text == "".join(
            text for role, text in chats[conv_id] if role == "assistant"
        )


def test_handles_nulls_ties_duplicates_and_column_name_collisions(frame):
    long_text = "long " * 400_000
    rows = [(None, 2, "user", "b"), (None, 2, "user", "a"), (None, 2, "user", "a")]
    rows += [(None, None, None, None), (None, -5000, "assistant", long_text)]
    turns_df = frame(SCHEMA, *rows).withColumns(
        dict.fromkeys(("slice", "state", "loss"), F.lit(1))
    )
    (parsed_turns,) = (
        assemble_examples(render_segments(turns_df))
        .select(parse_turns(F.col("text")))
        .first()
    )
    expected = [
        ("", ""),
        ("assistant", long_text),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
    ]
    assert list(map(tuple, parsed_turns)) == expected
    assert assemble_examples(render_segments(frame(SCHEMA))).collect() == []


def test_segments_large_conversation_without_python_udfs_or_collect_list(spark, capsys):
    role_expr = "if(id % 2 = 0, 'user', 'assistant') AS role"
    segments_df = render_segments(
        spark.range(30_000).selectExpr(
            "1 AS conv_id", "id AS turn", role_expr, "'t' AS text"
        )
    )
    totals_df = segments_df.agg(
        F.countDistinct("segment"),
        F.max("segment"),
        F.count("fault"),
        F.count_if("loss"),
    )
    assert tuple(totals_df.first()) == (90_000, 89_999, 0, 15_000)
    segments_df.explain()
    assert not re.search("Python|Pandas|Arrow|collect_list", capsys.readouterr().out)


def test_supports_custom_template(frame):
    roles = {"q": Role(["a"], opens=True), "a": Role(["q"], closes=True, loss=True)}
    template = ChatTemplate(roles, "[(", ") ", "]\n", ["[", "]"], loss_on_closing=True)
    row = assemble_examples(
        render_segments(frame(SCHEMA, (1, 0, "q", "[x]"), (1, 1, "a", "y")), template)
    ).first()
    assert (row.text, row.fault) == ("[(q) \\1x\\2]\n[(a) y]\n", None)
    assert "".join(row.text[start:end] for start, end in row.loss_spans) == "y]\n"
    for controls in (["["], ["[", "]", "\\n"]):
        with pytest.raises(ValueError):
            replace(template, controls=controls)
