"""Rendering conversations as training text that provably parses back, in built-in operations only.

A text that holds a control string could forge a turn. So each turn is rendered, parsed again and
compared with its source, and escaped ever more thoroughly until the two are identical. Content
that conflicts with nothing is left exactly as it was written.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """The grammar ``(opening role separator text closing ending)*``.

    In a role or text, a backslash stands for the character after it. A control string is escaped by
    a backslash after its first character, so it no longer occurs even to a tokenizer.
    """

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>"
    ending: str = "\n"

    def __post_init__(self) -> None:
        controls = (self.opening, self.separator, self.closing)
        if any(len(each) < 2 or "\\" in each for each in controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        # With this, turns that each parse on their own also parse one after another.
        end = self.closing + self.ending
        if end in self.opening or (end + self.opening).index(self.opening) < len(end):
            raise ValueError(
                "the end of a turn must not be mistakable for a part of the opening"
            )

    def header(self, turn: Column) -> Column:
        """What precedes the text of an escaped turn."""
        return F.concat(F.lit(self.opening), turn["role"], F.lit(self.separator))

    def render(self, turn: Column) -> Column:
        """An escaped turn, a struct of ``role`` and ``text``, as text."""
        return F.concat(
            self.header(turn), turn["text"], F.lit(self.closing + self.ending)
        )

    def parse(self, rendered: Column) -> Column:
        """The unescaped ``role`` and ``text`` of each turn; one that breaks the grammar is null."""

        def fields(parts: Column) -> Column:
            return F.when(
                F.size(parts) == 2,
                _make_turn_struct(unescape(parts[0]), unescape(parts[1])),
            )

        def closed(parts: Column) -> Column:
            inside = _let(F.split(parts[0], re.escape(self.separator), 2), fields)
            return F.when(F.get(parts, 1) == self.ending, inside)

        pieces = F.filter(
            F.split(rendered, re.escape(self.opening)), lambda _, place: place > 0
        )
        closing = re.escape(self.closing)
        return F.transform(
            pieces, lambda piece: _let(F.split(piece, closing, 2), closed)
        )

    def escaped(self, turn: Column) -> Column:
        """The turn with the least escaping under which it survives a round trip.

        That is none; else backslashes and control strings; else, for content that forms a control
        string together with the template around it, every character.
        """
        role = turn["role"]
        text = turn["text"]
        markers = [self.opening, self.closing]
        attempts = [
            turn,
            _make_turn_struct(
                _escape(role, [*markers, self.separator]), _escape(text, markers)
            ),
            _make_turn_struct(_escape_all(role), _escape_all(text)),
        ]
        survivors = (
            F.when(self.parse(self.render(each)) == F.array(turn), each)
            for each in attempts
        )
        return F.coalesce(*survivors, F.raise_error(f"{self} is ambiguous"))


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_role: str = "assistant",
    turns_per_part: int | None = 1024,
) -> DataFrame:
    """The ``text`` of each ``conv_id``, and the ``loss_spans`` in it that a model is to learn.

    A span is the ``start`` and ``end``, in UTF-8 bytes from 0, of a text of the ``loss_role``.
    Turns are rendered and checked before they are shuffled, once. A conversation makes one row per
    ``part`` of so many turn numbers, which bounds what one task gathers; parts joined in order are
    the whole text. With ``turns_per_part`` None, a conversation is one row, without ``part``.

    Rows go by ``turn``, nulls last, and then by role and text, so repeated rows all stay. A null
    role or text is empty, null is a conversation like any other, and other columns are ignored.
    Texts are never cut, and no rows give no rows.
    """
    role, text = (
        F.coalesce(F.make_valid_utf8(name), F.lit("")) for name in ("role", "text")
    )
    source = turns.select(
        "conv_id", "turn", _make_turn_struct(role, text).alias("source")
    )
    key = ["conv_id"]
    if turns_per_part:
        source = source.withColumn("part", F.floor(F.col("turn") / turns_per_part))
        key.append("part")
    escaped = source.withColumns(
        {
            "learned": F.col("source.role") == loss_role,
            "safe": template.escaped(F.col("source")),
        }
    )

    safe = F.col("safe")
    size = F.octet_length(template.render(F.col("safe")))
    order = Window.partitionBy(*key).orderBy(
        F.asc_nulls_last("turn"), unescape(safe["role"]), unescape(safe["text"])
    )
    offset = F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, 0)) - size
    gathered = escaped.drop("source").repartition(*key).withColumn("offset", offset)

    start = F.col("offset") + F.octet_length(template.header(safe))
    span = F.struct(
        start.alias("start"), (start + F.octet_length(safe["text"])).alias("end")
    )
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", template.render(safe).alias("text")))
    )
    return gathered.groupBy(*key).agg(
        F.array_join(pieces["text"], "").alias("text"),
        F.sort_array(F.collect_list(F.when(F.col("learned"), span))).alias(
            "loss_spans"
        ),
    )


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """All that lies under the loss mask, unescaped and with nothing between."""

    def under_spans(encoded: Column) -> Column:
        def under(span: Column) -> Column:
            start = span["start"].cast("int")
            size = (span["end"] - span["start"]).cast("int")
            return unescape(F.substring(encoded, start + 1, size).cast("string"))

        return F.array_join(F.transform(loss_spans, under), "")

    return _let(text.cast("binary"), under_spans)


def unescape(content: Column) -> Column:
    """A role or text as it was written. A backslash at the very end stands for nothing."""
    restored = F.regexp_replace(content, r"(?s)\\(.?)", "$1")
    return F.when(content.contains("\\"), restored).otherwise(content)


def _escape(content: Column, controls: list[str]) -> Column:
    firsts = (f"{re.escape(each[0])}(?={re.escape(each[1:])})" for each in controls)
    return F.regexp_replace(content, "|".join([r"\\", *firsts]), r"$0\\")


def _escape_all(content: Column) -> Column:
    return F.concat(F.regexp_replace(content, "(?s).", r"\\$0"), F.lit("\\"))


def _make_turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate the value once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]
