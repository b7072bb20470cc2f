"""Prefix-target expansion of conversations, using only built-in DataFrame functions.

Every assistant turn becomes one example. Its text is the conversation up to and including that turn, and its loss
mask covers only that reply.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format that renders each turn as ``turn_start``, role, ``text_start``, text and ``turn_end``.

    These delimiters and the ``reserved`` tokens of other templates are escaped in roles and texts by inserting a
    backslash after their first character. Already escaped tokens get one more backslash. This prevents turn
    injection and keeps the escaping reversible.
    """

    turn_start: str = "<|im_start|>"
    text_start: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        suffix_chars = "".join(token[1:] for token in self.controls)
        if any(
            len(token) < 2 or token[0] in suffix_chars or "\\" in token
            for token in self.controls
        ):
            raise ValueError(
                "a control string needs a first character that occurs inside none, and no backslash"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.text_start, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._control_pattern(""), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._control_pattern(r"\\"), "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of turns with their original ``role`` and ``text``."""

        def parse_turn(turn: Column) -> Column:
            parts = F.split(
                F.substr(turn, F.lit(len(self.turn_start) + 1)),
                re.escape(self.text_start),
                2,
            )
            return F.struct(
                self.unescape(parts[0]).alias("role"),
                self.unescape(parts[1]).alias("text"),
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def _control_pattern(self, escape_pattern: str) -> str:
        first_chars = re.escape("".join(sorted({token[0] for token in self.controls})))
        suffixes = "|".join(re.escape(token[1:]) for token in self.controls)
        return rf"([{first_chars}]){escape_pattern}(?=\\*+(?:{suffixes}))"


def expand_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    target_role: str = "assistant",
    train_turn_end: bool = False,
) -> DataFrame:
    """Build one example per ``target_role`` turn from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``example`` (zero-based), ``n_turns``, the formatted ``text``, and the loss mask range
    [``loss_start``, ``loss_end``) in code points. Turns after the last reply are preserved in one extra example,
    which is not ``trainable`` and has an empty mask.

    A null role or text is treated as an empty string. Null turn numbers sort last, and ties are broken by role and
    text. Duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation. Other
    columns are ignored, and empty input yields empty output. Texts are shuffled once, and the text aggregated per
    conversation is never larger than the single example that contains all of its turns.
    """
    role, text = (
        F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))
        for name in ("role", "text")
    )
    normalized = turns.select(
        "conv_id", "turn", role.alias("role"), template.escape(text).alias("body")
    )
    header = F.concat(
        F.lit(template.turn_start),
        template.escape(F.col("role")),
        F.lit(template.text_start),
    )
    formatted_turn = F.concat(header, "body", F.lit(template.turn_end))
    running_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "body"
    )
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_offsets = normalized.withColumns(
        {
            "n_turns": F.count("*").over(running_window),
            "end": F.sum(F.length(formatted_turn)).over(running_window),
        }
    )

    text_end = F.col("end") - len(template.turn_end)
    loss_end = F.col("end") if train_turn_end else text_end
    reply = _example_struct(
        F.col("n_turns"), F.col("end"), text_end - F.length("body"), loss_end
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("n_turns", formatted_turn.alias("text")))
    )
    conversations = with_offsets.groupBy("conv_id").agg(
        F.array_join(sorted_turns["text"], "").alias("whole"),
        F.sort_array(F.collect_list(F.when(F.col("role") == target_role, reply))).alias(
            "replies"
        ),
        _example_struct(
            F.max("n_turns"), F.max("end"), F.max("end"), F.max("end"), trainable=False
        ).alias("rest"),
    )
    ends_in_reply = F.array_contains("replies.n_turns", F.col("rest.n_turns"))
    examples = F.when(ends_in_reply, F.col("replies")).otherwise(
        F.array_append("replies", F.col("rest"))
    )
    exploded = conversations.select(
        "conv_id", "whole", F.posexplode(examples).alias("example", "own")
    )
    return exploded.selectExpr(
        *("conv_id", "example", "own.n_turns", "left(whole, own.end) AS text"),
        *("own.loss_start", "own.loss_end", "own.trainable"),
    )


def extract_trained_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return template.unescape(
        F.expr("substring(text, loss_start + 1, loss_end - loss_start)")
    )


def _example_struct(
    n_turns: Column,
    end: Column,
    loss_start: Column,
    loss_end: Column,
    trainable: bool = True,
) -> Column:
    schema = "struct<n_turns: long, end: int, loss_start: int, loss_end: int, trainable: boolean>"
    return F.struct(n_turns, end, loss_start, loss_end, F.lit(trainable)).cast(schema)
