"""Rebuilding chat conversations from their event logs, and rendering them for training.

A log holds what happened to each message: text arriving in deltas, an edit that
replaces it, a regeneration that starts it again.  The log is partitioned by
conversation and sorted by message and sequence, so folding it needs one message in
memory at a time, however long the conversation is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from keyfold.llm.tables import by_batches

DELTA, EDIT, REGENERATE = "delta", "edit", "regenerate"

OPEN, CLOSE = "<|turn|>", "<|end|>"
LOSS_ROLE = "assistant"
OUT_ROWS = 2000

#: Control strings of this template and of other common ones, split after their first
#: character; a text that holds one gets a backslash there, and one more for each
#: backslash that already stands there.
_REST = r"(?=\|[^\s|<>]*\|>|/?s>|/?INST\])"
_CONTROL = re.compile(r"([<\[])(\\*)" + _REST)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _REST)


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def render(role: str | None, text: str) -> str:
    """One turn; the role's line breaks are escaped so that the first one ends it."""
    name = escape((role or "").replace("\\", "\\\\").replace("\n", "\\n"))
    return f"{OPEN}{name}\n{escape(text)}{CLOSE}\n"


def parse(turn: str) -> tuple[str, str]:
    """(role, text) of one rendered turn."""
    role, _, text = turn.removeprefix(OPEN).removesuffix(f"{CLOSE}\n").partition("\n")
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
    return role, unescape(text)


def fold(text: list[str], event: str, piece: str) -> None:
    """Apply one event to a message's text, held as pieces."""
    if event in (EDIT, REGENERATE):
        text.clear()
    elif event != DELTA:
        raise ValueError(f"unknown event {event!r}")
    text.append(piece)


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out: list[tuple] = []
    current, role, text = None, None, []

    def batch() -> pa.RecordBatch:
        cols = list(zip(*out)) or [[]] * 3
        out.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(cols, (pa.int64(), pa.string(), pa.bool_()))],
            names=["conv_id", "formatted", "in_loss"])

    for rows in batches:
        for conv, place, by, event, piece in zip(*(c.to_pylist() for c in rows.columns)):
            if (conv, place) != current:
                if current:
                    out.append((current[0], render(role, "".join(text)), role == LOSS_ROLE))
                current, role, text = (conv, place), by, []
                if len(out) >= OUT_ROWS:
                    yield batch()
            fold(text, event, piece or "")
    if current:
        out.append((current[0], render(role, "".join(text)), role == LOSS_ROLE))
    yield batch()


def format_conversations(events: DataFrame) -> DataFrame:
    """(conv_id, formatted, in_loss): the rendered turns of every conversation, in order
    and each conversation's turns together in one partition.

    `events` has conv_id, message (a struct that orders a conversation's messages and
    tells them apart), seq, role, event and text.  A null text is an empty one, a null
    role an empty name.  A message shows its last edit or regeneration and the deltas
    after it.  The model learns from the text of assistant turns, not from the markers.
    An empty log gives no turns."""
    return (
        events.repartition("conv_id")
        .sortWithinPartitions("conv_id", "message", "seq")
        .select("conv_id", "message", "role", "event", "text")
        .transform(by_batches, _fold, "conv_id long, formatted string, in_loss boolean")
    )


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
             "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    out: list[tuple] = []
    conv, begun = None, False
    turns = loss = None
    n = chars = size = 0

    def batch() -> pa.RecordBatch:
        cols = list(zip(*out)) or [[]] * len(names)
        out.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(cols, types)], names)

    for rows in batches:
        for own, formatted, in_loss in zip(*(c.to_pylist() for c in rows.columns)):
            if not begun or own != conv:
                if begun:
                    out.append((conv, n, turns.hexdigest(), chars, loss.hexdigest(), size))
                conv, begun, n, chars, size = own, True, 0, 0, 0
                turns, loss = hashlib.sha256(), hashlib.sha256()
            role, text = parse(formatted)
            turns.update(f"{role}\n{text}\n".encode("utf-8", "replace"))
            if in_loss:
                loss.update(text.encode("utf-8", "replace"))
                chars += len(text)
            n += 1
            size += len(formatted)
        yield batch()
    if begun:
        out.append((conv, n, turns.hexdigest(), chars, loss.hexdigest(), size))
    yield batch()


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, read back from its rendered turns as they come: number and
    digest of the turns, length and digest of what the model learns, rendered length."""
    return formatted.transform(by_batches, 
        _digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                 "loss_sha256 string, formatted_chars long")
