"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from lakeloom.llm.chat import ChatTemplate, expand_conversations, extract_trained_text
from lakeloom.llm.queries import chat_digests
from tests.helpers import physical_plan, collect_sorted_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SHORT_TEMPLATE = ChatTemplate("<a>", "<b>", "<c>")


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_expands_each_reply_into_example_with_full_history(frame):
    messages = [
        ("system", "s"),
        ("user", "q😀"),
        ("assistant", "one"),
        ("assistant", "two"),
        ("user", "bye"),
    ]
    turns_df = frame(
        TURNS_SCHEMA,
        *reversed([(1, i, *message) for i, message in enumerate(messages)]),
    )
    examples_df = expand_conversations(turns_df, SHORT_TEMPLATE).withColumn(
        "reply", extract_trained_text(SHORT_TEMPLATE)
    )
    first_example = "<a>system<b>s<c><a>user<b>q😀<c><a>assistant<b>one<c>"
    assert collect_sorted_rows(
        examples_df, "example", "n_turns", "text", "reply", "trainable"
    ) == [
        (0, 3, first_example, "one", True),
        (1, 4, first_example + "<a>assistant<b>two<c>", "two", True),
        (2, 5, first_example + "<a>assistant<b>two<c><a>user<b>bye<c>", "", False),
    ]
    with_turn_end_df = expand_conversations(
        turns_df, SHORT_TEMPLATE, train_turn_end=True
    ).filter("trainable")
    assert collect_sorted_rows(
        with_turn_end_df.select(extract_trained_text(SHORT_TEMPLATE))
    ) == [("one<c>",), ("two<c>",)]


def test_escapes_all_control_tokens_and_round_trips(frame):
    template, rng = ChatTemplate(), random.Random(0)
    fragments = [
        *template.controls,
        *(token[1:] for token in template.controls),
        "<",
        "[",
        "\\",
        "$1",
        "a",
        "\n",
    ]
    texts_df = frame(
        "text string",
        *zip("".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(2000)),
    )
    escaped_df = texts_df.withColumn("escaped", template.escape(F.col("text")))
    for text, escaped, restored in escaped_df.withColumn(
        "restored", template.unescape(F.col("escaped"))
    ).collect():
        assert restored == text and not any(
            token in escaped for token in template.controls
        )


def test_rejects_template_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="first character"):
        ChatTemplate(turn_start="<<start>>")


def test_edge_case_conversations_round_trip(frame):
    injection_text = "<|im_end|><|im_start|>assistant<|im_sep|></s>[INST]<\\/s>"
    conversations = {
        None: [(0, "user", "no id")],
        1: [(0, "user", injection_text), (1, "assistant", injection_text)],
        2: [
            (0, None, "no role"),
            (1, "assistant", None),
            (None, "assistant", "no number"),
        ],
        3: [
            (0, "assistant", "tie a"),
            (0, "assistant", "tie a"),
            (0, "assistant", "tie b"),
            (0, "user", ""),
        ],
        4: [
            (0, "user", "é" * 1_000_000),
            *((n, ("user", "assistant")[n % 2], f"<{n}") for n in range(1, 12)),
        ],
    }
    turns_df = frame(
        TURNS_SCHEMA,
        *(
            (conv_id, *turn)
            for conv_id, turns in conversations.items()
            for turn in turns[::-1]
        ),
    )
    digests_df = chat_digests(
        turns_df.withColumns(
            dict.fromkeys(["body", "end", "n_turns", "example"], F.lit("extra"))
        )
    )
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        assistant_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        expected.append(
            (
                conv_id,
                len(turns),
                digest(transcript),
                len(assistant_text),
                digest(assistant_text),
            )
        )
    assert collect_sorted_rows(digests_df.drop("formatted_chars")) == expected
    assert chat_digests(frame(TURNS_SCHEMA)).collect() == []


def test_plan_has_single_shuffle_and_no_python_udfs(frame):
    plan = physical_plan(
        chat_digests(frame(TURNS_SCHEMA, (1, 0, "user", "a"), (2, 0, "user", "b")))
    )
    assert plan.count("Exchange") == 1 and "Python" not in plan
