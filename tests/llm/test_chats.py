"""Tests for chat log deduplication and formatting. All turns are synthetic."""

import random

import pytest

from phraselight.llm import plans
from phraselight.llm.chats import (
    ChatTemplate,
    format_conversations,
    deduplicate_conversations,
)
from tests.comparing import assert_same_rows
from tests.llm.helpers import table, add_conflicting_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


@pytest.mark.parametrize("segment_turns", [2, 1024])
def test_drops_duplicate_and_prefix_conversations(spark, request, segment_turns):
    if segment_turns == 2:
        request.getfixturevalue("at_scale")
    rng = random.Random(9)
    choices = [("user", "a"), ("assistant", "a"), ("assistant", "😀 b")]
    logs = [rng.choices(choices, (5, 2, 1), k=rng.randint(1, 7)) for _ in range(300)]
    rows = [
        (conv_id, conv_id + 3 * n, *turn)
        for conv_id, log in enumerate(logs)
        for n, turn in enumerate(log)
    ]
    rng.shuffle(rows)
    expected = {
        logs.index(log): log
        for log in logs
        if not any(len(other) > len(log) and other[: len(log)] == log for other in logs)
    }
    turns_df = table(spark, rows, TURNS_SCHEMA)
    assert_same_rows(
        deduplicate_conversations(turns_df, segment_turns),
        [(conv_id, len(log), logs.count(log)) for conv_id, log in expected.items()],
    )

    segments = sorted(
        format_conversations(
            turns_df, ChatTemplate("<", ">", "."), segment_turns
        ).collect()
    )
    assert {row.conv_id for row in segments} == set(expected)
    for conv_id, log in expected.items():
        conv_segments = [row for row in segments if row.conv_id == conv_id]
        assert "".join(row.text for row in conv_segments) == "".join(
            f"<{r}>{text}." for r, text in log
        )
        trained_texts = [
            row.text[start:end]
            for row in conv_segments
            for start, end in row.trained_spans
        ]
        assert trained_texts == [
            f"{text}." for role, text in log if role == "assistant"
        ]


def test_handles_edge_case_rows(spark):
    long_text = "word " * 200_000
    rows = [
        (None, 0, "user", "lost"),
        (1, None, None, None),
        *[(1, 5, "user", "hi")] * 2,
    ]
    rows += [(2, 0, "user", "tie"), (2, 0, "system", ""), (3, 0, "user", "hi")]
    rows += [(4, 0, "user", long_text), (5, 0, "user", long_text + "!")]
    turns_df = add_conflicting_columns(
        table(spark, rows, TURNS_SCHEMA), "segment rank digest n_turns"
    )
    assert_same_rows(
        format_conversations(turns_df, ChatTemplate("<", ">", "")).select(
            "conv_id", "text"
        ),
        [
            (1, "<user>hi<unknown>"),
            (2, "<system><user>tie"),
            (4, f"<user>{long_text}"),
            (5, f"<user>{long_text}!"),
        ],
    )


def test_handles_empty_input(spark):
    assert format_conversations(table(spark, [], TURNS_SCHEMA)).collect() == []


def test_plan_renders_chatml(spark, data_root):
    turns = sorted(
        plans.read_table(spark, f"{data_root}/sf0.001", "conversations").collect()
    )
    chats = plans.formatted_chats(spark, f"{data_root}/sf0.001").collect()
    assert chats
    for chat in chats:
        conv_turns = (turn for turn in turns if turn.conv_id == chat.conv_id)
        assert chat.text == "".join(
            f"<|im_start|>{t.role}\n{t.text}<|im_end|>\n" for t in conv_turns
        )
