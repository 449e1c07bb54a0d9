"""Chat turns as training text, checked by a grammar round trip.

A turn is rendered as ``### role: text``, a line feed, ``</turn>`` and a line feed.
The grammar is deterministic: a turn ends at the first ``</turn>`` at the start
of a line, and ``### `` or ``</turn>`` behind a backslash belongs to the text.  Each
rendered turn is parsed again and compared with its source; a text that does
not come back as it was gets one more backslash before each control string
until it does.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TURN = re.compile(r"### ([^: \n]*): (.*?)\n</turn>\n", re.DOTALL)
_CONTROL = re.compile(r"(\\*)(### |</turn>)")
_ESCAPED = re.compile(r"\\(\\*)(### |</turn>)")


def render_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn as training text, and where its escaped text begins and ends in it."""
    head = f"### {quote(role, safe='')}: "
    body = text
    while parse_turns(f"{head}{body}\n</turn>\n") != [(role, text)]:
        body = _CONTROL.sub(r"\\\1\2", body)
    return f"{head}{body}\n</turn>\n", len(head), len(head) + len(body)


def unescape(body: str) -> str:
    """The source text behind an escaped one."""
    return _ESCAPED.sub(r"\1\2", body)


def parse_turns(formatted: str) -> list[tuple[str, str]] | None:
    """The (role, text) turns of training text; None where it does not follow the grammar."""
    turns, at = [], 0
    while at < len(formatted):
        turn = _TURN.match(formatted, at)
        if not turn or re.search(r"(?<!\\)(### |</turn>)", turn[2]):
            return None
        turns.append((unquote(turn[1]), unescape(turn[2])))
        at = turn.end()
    return turns


def format_turns(rows: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """(conv_id, turn, formatted, loss_start, loss_end) for each row of conv_id, turn, role, text.

    The training text of a conversation is its ``formatted`` texts by turn, one
    after another.  ``loss_start`` and ``loss_end`` mark the part of a turn that
    counts for the loss: the text of ``trained_role``; null in other turns.  Null
    roles and texts are empty.  Repeated rows are repeated turns.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for role, text in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist()):
                formatted, start, end = render_turn(role or "", text or "")
                out.append((formatted, start, end) if role == trained_role else (formatted, None, None))
            columns = [pa.array([row[i] for row in out], kind) for i, kind in enumerate((pa.string(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn"), *columns],
                names=["conv_id", "turn", "formatted", "loss_start", "loss_end"],
            )

    turns = rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    return turns.mapInArrow(render, "conv_id long, turn long, formatted string, loss_start long, loss_end long")


class _Digest:
    """Running sums over the turns of one conversation."""

    def __init__(self) -> None:
        self.turns = self.loss = self.chars = 0
        self.all, self.trained = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, start: int | None, end: int | None) -> None:
        for role, text in parse_turns(formatted):
            self.turns += 1
            self.all.update(f"{role}\n{text}\n".encode())
        self.chars += len(formatted)
        if start is not None:
            text = unescape(formatted[start:end])
            self.loss += len(text)
            self.trained.update(text.encode())

    def row(self, conv_id: int | None) -> dict:
        return {
            "conv_id": conv_id,
            "n_turns": self.turns,
            "turns_sha256": self.all.hexdigest(),
            "loss_chars": self.loss,
            "loss_sha256": self.trained.hexdigest(),
            "formatted_chars": self.chars,
        }


def read_back(formatted: DataFrame) -> DataFrame:
    """What the output of ``format_turns`` says, one row per conversation.

    Turns come in the order of ``turn`` (nulls first), equal ones in that of
    their training text.  ``turns_sha256`` is the digest of role, line feed,
    text, line feed per turn; ``loss_chars`` and ``loss_sha256`` cover the
    unescaped texts under the loss mask.  Turns stream through their task one
    at a time, so a conversation may be of any length.
    """
    schema = pa.schema(
        [
            ("conv_id", pa.int64()),
            ("n_turns", pa.int64()),
            ("turns_sha256", pa.string()),
            ("loss_chars", pa.int64()),
            ("loss_sha256", pa.string()),
            ("formatted_chars", pa.int64()),
        ]
    )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            columns = (batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end"))
            for conv_id, *turn in zip(*columns):
                if digest is None or conv_id != current:
                    if digest is not None:
                        done.append(digest.row(current))
                    current, digest = conv_id, _Digest()
                digest.add(*turn)
            yield pa.RecordBatch.from_pylist(done, schema=schema)
        if digest is not None:
            yield pa.RecordBatch.from_pylist([digest.row(current)], schema=schema)

    kinds = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.mapInArrow(parse, kinds)
