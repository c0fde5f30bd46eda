"""Format conversations for training, with loss flags, by a declarative template.

A finite-state machine over roles checks the order of turns. Each turn becomes
text segments with a loss flag each; only the texts of roles that the template
marks are learned. Control strings inside texts are escaped, so a text can't
open or close a turn, and reading the output back gives every text unchanged.

A null text or role reads as empty. Rows without turn number come first; rows
with the same number are ordered by role and text, and repeated rows are
separate turns. Turns of a conversation pass through one task in order, one
batch at a time, so its length is not limited by memory. Other columns are not
read.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Turn:
    """How a role's turn begins and ends, and whether its text is learned."""

    opening: str
    closing: str
    loss: bool = False


@dataclass(frozen=True)
class Template:
    """Turns by role, and which role may follow which; None stands for the start and the end."""

    turns: dict[str, Turn]
    follows: dict[str | None, frozenset[str | None]]
    #: Roles that the template doesn't know are written between the first two, their texts end with the third.
    other: tuple[str, str, str] = ("<|role|>", "<|text|>", "<|end|>")
    _controls: re.Pattern = field(init=False)

    def __post_init__(self) -> None:
        marks = {mark for turn in self.turns.values() for mark in (turn.opening, turn.closing)} | {*self.other}
        if any("\\" in a or a != b and a in b for a in marks for b in marks):
            raise ValueError("a control string contains another or a backslash")
        pattern = "|".join(map(re.escape, sorted(marks, key=lambda m: (-len(m), m))))
        object.__setattr__(self, "_controls", re.compile(rf"\\|{pattern}"))

    def escape(self, text: str) -> str:
        """Put a backslash into control strings, after their first character, and double those already there."""
        return self._controls.sub(lambda m: "\\\\" if m[0] == "\\" else f"{m[0][0]}\\{m[0][1:]}", text)

    @staticmethod
    def unescape(text: str) -> str:
        """Undo escape."""
        return re.sub(r"\\(\\?)", r"\1", text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """Format one turn as (text, loss flag) segments."""
        text = self.escape(text)
        if turn := self.turns.get(role):
            return [(turn.opening, False), (text, turn.loss), (turn.closing, False)]
        begin, between, end = self.other
        return [(f"{begin}{self.escape(role)}{between}", False), (text, False), (end, False)]

    def read(self, formatted: str) -> tuple[str, str]:
        """Return the role and text of a formatted turn."""
        for role, turn in self.turns.items():
            if formatted.startswith(turn.opening) and formatted.endswith(turn.closing):
                return role, self.unescape(formatted[len(turn.opening) : len(formatted) - len(turn.closing)])
        begin, between, end = self.other
        role, _, text = formatted.removeprefix(begin).partition(between)
        return self.unescape(role), self.unescape(text.removesuffix(end))


INSTRUCTION_TEMPLATE = Template(
    turns={
        "system": Turn("<<SYS>>", "<</SYS>>"),
        "user": Turn("[INST]", "[/INST]"),
        "assistant": Turn("<s>", "</s>", loss=True),
    },
    follows={
        None: frozenset({"system", "user"}),
        "system": frozenset({"user"}),
        "user": frozenset({"assistant"}),
        "assistant": frozenset({"user", None}),
    },
)


def in_order(table: DataFrame, *columns: str) -> DataFrame:
    """Put each conversation into one partition, in the order of ``columns``."""
    return table.repartition("conv_id").sortWithinPartitions("conv_id", *columns)


def format_conversations(turns: DataFrame, template: Template = INSTRUCTION_TEMPLATE) -> DataFrame:
    """Return (conv_id, position, segments, in_order) for each turn of ``turns`` (conv_id, turn, role, text).

    ``segments`` are structs of text and loss flag. ``in_order`` tells whether
    the role may stand there, and end the conversation if it is the last.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))
        last_id, last_role, position, waiting = None, None, 0, None

        def may_follow(before: str | None, role: str | None) -> bool:
            return role in template.follows.get(before, ())

        def emit(rows: list[tuple]) -> pa.RecordBatch:
            ids, places, parts, good = zip(*rows)
            parts = [[{"text": text, "loss": loss} for text, loss in own] for own in parts]
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(places, pa.int64()), pa.array(parts, segment), pa.array(good, pa.bool_())],
                ["conv_id", "position", "segments", "in_order"],
            )

        for batch in batches:
            rows = []
            for conv_id, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                role = role or ""
                if conv_id != last_id or waiting is None:
                    if waiting:
                        rows.append((*waiting[:3], waiting[3] and may_follow(last_role, None)))
                    last_id, last_role, position = conv_id, None, 0
                else:
                    rows.append(waiting)
                    position += 1
                waiting = conv_id, position, template.segments(role, text or ""), may_follow(last_role, role)
                last_role = role
            if rows:
                yield emit(rows)
        if waiting:
            yield emit([(*waiting[:3], waiting[3] and may_follow(last_role, None))])

    return in_order(turns.select("conv_id", "turn", "role", "text"), "turn", "role", "text").select("conv_id", "role", "text").mapInArrow(
        run, "conv_id long, position long, segments array<struct<text: string, loss: boolean>>, in_order boolean"
    )


def read_conversations(formatted: DataFrame, template: Template = INSTRUCTION_TEMPLATE) -> DataFrame:
    """Read formatted turns back and digest each conversation.

    Returns (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars, well_ordered).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, turns, learned, good = None, hashlib.sha256(), hashlib.sha256(), True
        n_turns = loss_chars = formatted_chars = 0

        def row() -> dict:
            return {
                "conv_id": current, "n_turns": n_turns, "turns_sha256": turns.hexdigest(), "loss_chars": loss_chars,
                "loss_sha256": learned.hexdigest(), "formatted_chars": formatted_chars, "well_ordered": good,
            }

        for batch in batches:
            rows = []
            for conv_id, segments, fits in zip(*(column.to_pylist() for column in batch.columns)):
                if conv_id != current:
                    if current is not None:
                        rows.append(row())
                    current, turns, learned, good = conv_id, hashlib.sha256(), hashlib.sha256(), True
                    n_turns = loss_chars = formatted_chars = 0
                whole = "".join(s["text"] for s in segments)
                role, text = template.read(whole)
                turns.update(f"{role}\n{text}\n".encode())
                under_loss = template.unescape("".join(s["text"] for s in segments if s["loss"]))
                learned.update(under_loss.encode())
                n_turns, loss_chars, formatted_chars = n_turns + 1, loss_chars + len(under_loss), formatted_chars + len(whole)
                good = good and fits
            if rows:
                yield pa.RecordBatch.from_pylist(rows)
        if current is not None:
            yield pa.RecordBatch.from_pylist([row()])

    return in_order(formatted, "position").select("conv_id", "segments", "in_order").mapInArrow(
        run,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long, well_ordered boolean",
    )


def conversation_report(turns: DataFrame) -> DataFrame:
    """Format all conversations and digest what can be read back from the output."""
    return read_conversations(format_conversations(turns))
