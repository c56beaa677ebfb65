"""Chat formatting with a declarative template and loss flags per segment."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written, which roles are learned from, and which role may follow which.

    ``follows`` is the transition table of a finite-state machine whose states are
    the roles; the key None is the start.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str | None, tuple[str, ...]] = field(default_factory=lambda: {
        None: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    def header(self, role: str) -> str:
        return f"{self.start}{_one_line(escape(role))}\n"

    @property
    def footer(self) -> str:
        return f"{self.end}\n"


CHAT = ChatTemplate()

# Control strings begin with "<|". Inside texts, one more backslash goes between the two.
_PLAIN, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    """``text`` without control strings; ``unescape`` gives it back."""
    return _PLAIN.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def _one_line(role: str) -> str:
    return role.replace("%", "%25").replace("\n", "%0A")


def _role(line: str) -> str:
    return unescape(line.replace("%0A", "\n").replace("%25", "%"))


SEGMENTS = "conv_id long, segment long, text string, loss boolean, valid boolean"


def format_chats(turns: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """``conv_id, segment, text, loss, valid`` for the turns ``conv_id, turn, role, text``.

    The texts of a conversation's segments, joined in order, are the formatted
    conversation; ``loss`` marks those that a model is trained on. ``valid`` is
    false from the first turn on whose role may not follow the one before; such
    conversations are formatted all the same, and the caller decides. Rows stand
    in the order of ``turn``; rows with equal turns, all kept, in that of role and text. A NULL role or
    text counts as empty, and rows without ``conv_id`` are one conversation.
    Segments of a conversation stay together and in order, and no conversation is held in memory.
    """
    def segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation: object = segments
        number, state, valid = 0, None, True
        for batch in batches:
            rows: list[tuple] = []
            for conv, role, text in zip(*[c.to_pylist() for c in batch.columns]):
                role, text = role or "", text or ""
                if conversation is segments or conv != conversation:
                    conversation, number, state, valid = conv, 0, None, True
                valid = valid and role in template.follows.get(state, ())
                state = role
                for part, loss in ((template.header(role), False), (escape(text), role in template.learned),
                                   (template.footer, False)):
                    rows.append((conv, number, part, loss, valid))
                    number += 1
            yield _batch(rows, ["conv_id", "segment", "text", "loss", "valid"],
                         [pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.bool_()])

    return (turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text").mapInArrow(segments, SEGMENTS))


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


SUMMARY = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long, valid boolean")


class _Reader:
    """Reads the turns of one formatted conversation back from its segments."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.loss_chars, self.chars, self.valid = conv_id, 0, 0, 0, True
        self.all, self.learned = hashlib.sha256(), hashlib.sha256()

    def add(self, text: str, loss: bool, valid: bool, template: ChatTemplate) -> None:
        self.chars += len(text)
        self.valid = valid
        if text.startswith(template.start):
            self.turns += 1
            self.all.update(_role(text[len(template.start):-1]).encode() + b"\n")
        elif text == template.footer:
            self.all.update(b"\n")
        else:
            plain = unescape(text)
            self.all.update(plain.encode())
            if loss:
                self.loss_chars += len(plain)
                self.learned.update(plain.encode())

    def row(self) -> tuple:
        return (self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars,
                self.learned.hexdigest(), self.chars, self.valid)


def summarize_chats(formatted: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """Digests of what formatted conversations hold, read back from the segments.

    ``turns_sha256`` covers each turn's role and text, a line feed after each;
    ``loss_sha256`` all text that a model learns from. ``formatted`` comes
    straight from ``format_chats``, whose order of segments it relies on.
    """
    names, types = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "valid"], \
        [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = None
        for batch in batches:
            rows = []
            for conv, segment, text, loss, valid in zip(*[c.to_pylist() for c in batch.columns]):
                if segment == 0:
                    if reader:
                        rows.append(reader.row())
                    reader = _Reader(conv)
                reader.add(text, loss, valid, template)
            yield _batch(rows, names, types)
        if reader:
            yield _batch([reader.row()], names, types)

    return formatted.mapInArrow(read, SUMMARY)
