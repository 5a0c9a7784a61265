"""Chats rebuilt from event logs and rendered as training text with a loss mask.

A log holds one row per event: ``message`` starts a message, ``delta`` appends streamed text
to it, ``edit`` replaces its text, and ``regenerate`` empties it and discards everything that
was said after it so far.  Logs are partitioned by conversation and sorted by message and
sequence; one pass folds the events, holding a single message at a time, so the length of a
conversation does not matter.

Each final message becomes ``<|im_start|>role``, a line break, its text and ``<|im_end|>``.
Control strings inside texts are escaped: in ``<`` followed by any backslashes and ``|``, one
backslash is added, and taken away again on reading.  In roles, backslashes and line breaks are
escaped.  The loss mask covers the texts of assistant messages.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
BATCH_ROWS = 2000

TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + r"\n", re.DOTALL)
CONTROL = re.compile(r"<(\\*)\|")
ESCAPED = re.compile(r"<(\\*)\\\|")


def escape_text(text: str) -> str:
    return CONTROL.sub(r"<\1\\|", text)


def unescape_text(text: str) -> str:
    return ESCAPED.sub(r"<\1|", text)


def escape_role(role: str) -> str:
    return escape_text(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape_text(role))


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Final messages of each conversation, from events sorted by conversation, message and sequence."""
    rows: list[tuple] = []
    conversation, position, discarded = object(), 0, None
    role, text = None, None  # of the message being folded

    def finish() -> None:
        nonlocal position, text
        if text is not None:
            head = f"{START}{escape_role(role or '')}\n"
            body = escape_text("".join(text))
            masked = len(body) if role == TRAINED_ROLE else 0
            rows.append((conversation, position, role, head + body + END + "\n", len(head), masked))
            position += 1
        text = None

    def batch() -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 6
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64()]
        names = ["conv_id", "position", "role", "formatted", "loss_start", "loss_chars"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    current, latest = None, None  # message number; latest regeneration within it
    for events in batches:
        for conv, message, seq, kind, new_role, new_text in zip(*(c.to_pylist() for c in events.columns)):
            if conv != conversation:
                finish()
                conversation, position, discarded, current, latest = conv, 0, None, message, None
            elif message != current:
                finish()
                if latest is not None:
                    discarded = latest if discarded is None else max(discarded, latest)
                current, latest = message, None
            if discarded is not None and seq is not None and seq <= discarded:
                continue  # said before an earlier message was generated anew
            if kind == "message":
                finish()
                role, text = new_role, [new_text or ""]
            elif text is None:
                role, text = new_role, [] if kind == "regenerate" else [new_text or ""]
            elif kind == "delta":
                text.append(new_text or "")
            else:
                text = [new_text or ""] if kind == "edit" else []
            if kind == "regenerate":
                latest = seq
            if len(rows) >= BATCH_ROWS:
                yield batch()
                rows.clear()
    finish()
    if rows:
        yield batch()


def format_chats(events: DataFrame) -> DataFrame:
    """Rendered messages of an event log (conv_id, message, seq, kind, role, text).

    Returns one row per final message: (conv_id, position, role, formatted, loss_start, loss_chars);
    a conversation's training text is ``formatted`` in the order of ``position``, and the mask
    covers ``loss_chars`` characters from ``loss_start`` of each.  Every ``message`` event makes a
    message, also a repeated one; equal numbers follow the order of role and text; null texts and
    roles are empty.  The rows come sorted by conversation and position within their partition.
    """
    log = events.select(
        F.col("conv_id").cast("long"), F.col("message").cast("long"), F.col("seq").cast("long"),
        F.col("kind").cast("string"), F.col("role").cast("string"), F.col("text").cast("string"),
    )
    return log.repartition("conv_id").sortWithinPartitions("conv_id", "message", "seq", "role", "text").mapInArrow(
        _fold, "conv_id long, position long, role string, formatted string, loss_start long, loss_chars long"
    )


def turns_as_events(turns: DataFrame) -> DataFrame:
    """Finished turns (conv_id, turn, role, text) as an event log."""
    return turns.select("conv_id", F.col("turn").alias("message"), F.col("turn").alias("seq"),
                        F.lit("message").alias("kind"), "role", "text")


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversation, state, rows = None, None, []

    def batch() -> pa.RecordBatch:
        done = [(c, n, t.hexdigest(), chars, loss.hexdigest(), size) for c, n, t, chars, loss, size in rows]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)

    for messages in batches:
        for conv, text, start, masked in zip(*(messages[c].to_pylist() for c in
                                               ("conv_id", "formatted", "loss_start", "loss_chars"))):
            if state is None or conv != conversation:
                if len(rows) >= BATCH_ROWS:
                    yield batch()
                    rows = []
                conversation, state = conv, [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                rows.append(state)
            for role, body in TURN.findall(text):
                state[1] += 1
                state[2].update(f"{unescape_role(role)}\n{unescape_text(body)}\n".encode())
            trained = unescape_text(text[start:start + masked])
            state[3] += len(trained)
            state[4].update(trained.encode())
            state[5] += len(text)
    if rows:
        yield batch()


def read_back(formatted: DataFrame) -> DataFrame:
    """What a reader of the rendered chats gets, per conversation: turns, masked text and digests.

    Takes the result of ``format_chats`` as it is: its rows lie together and in order.
    """
    return formatted.mapInArrow(
        _read_back,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
