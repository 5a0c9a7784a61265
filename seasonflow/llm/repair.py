"""Chats brought back into a form that a model can be trained on, with the fewest edits.

A usable chat is empty, or an optional system turn followed by user and assistant turns in
alternation, the last one from the assistant.  Logs break this: turns are lost, empty, stored twice or
cut off, or carry the wrong role.  Each turn is kept, given another role or deleted, and empty
turns are inserted where one is missing.  Edits have costs, and the cheapest repair is chosen; of
equally cheap ones the one whose edit letters come first in ASCII order.

The search is a dynamic program over the turns from the last to the first.  It holds, for each state a
chat can be in, the cost of finishing it from there.  These vectors are kept only at every
sqrt(n)-th turn.  The walk forward computes those in between again, block by block, and takes at every turn the
first letter that loses nothing.  A chat of a million turns thus needs a thousand vectors and one
byte per turn; its texts wait in a file of the task once they exceed some megabytes.
"""

from __future__ import annotations

import hashlib
import math
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}  # delete, insert, keep, change the role; in ASCII order
TRUNCATED_COST = 1
FAULTS = (None, "truncated", "blank", "duplicate")
BATCH_CHARS = 4_000_000
SPOOL_BYTES = 8_000_000

# States of a chat: empty, after the system turn, after a user turn, after an assistant turn.
# In each of them one role other than system may come next.
EMPTY, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
NEXT_ROLE = ("user", "user", "assistant", "user")
NEXT_STATE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
AT_END = (0, 2 * COSTS["I"], COSTS["I"], 0)

REPAIRED = (
    "conv_id long, position long, edit string, role string, text string, fault string, turn long, logged_role string"
)
_REPAIRED = pa.schema([
    ("conv_id", pa.int64()), ("position", pa.int64()), ("edit", pa.string()), ("role", pa.string()),
    ("text", pa.string()), ("fault", pa.string()), ("turn", pa.int64()), ("logged_role", pa.string()),
])


class CheapestEdits:
    """The cheapest edits of a chat, given one code per turn: 4 * initial of its role + its fault.

    Cost vectors are stored relative to their least item.  Only a few different ones exist, so every
    step is worked out once and then looked up.
    """

    INITIALS = ("s", "u", "a")  # other initials have code 3

    def __init__(self) -> None:
        self.vectors: dict[tuple, tuple] = {}
        self.choices: dict[tuple, tuple[str, int]] = {}

    def _moves(self, after: tuple, code: int, state: int) -> dict[str, tuple[int, int]]:
        """Cost to the end and following state for each edit of a turn."""
        initial, fault = (*self.INITIALS, "")[code // 4], FAULTS[code % 4]
        moves = {"D": (COSTS["D"] + after[state], state)}
        if fault not in ("blank", "duplicate"):
            extra = TRUNCATED_COST if fault else 0
            follows = NEXT_STATE[state]
            if initial == "s" and state == EMPTY:
                moves["K"] = (extra + after[AFTER_SYSTEM], AFTER_SYSTEM)
            elif initial == NEXT_ROLE[state][0]:
                moves["K"] = (extra + after[follows], follows)
            moves["R"] = (COSTS["R"] + extra + after[follows], follows)
        return moves

    def _before(self, after: tuple, code: int) -> list[int]:
        costs = [min(cost for cost, _ in self._moves(after, code, state).values()) for state in range(4)]
        for _ in costs:  # a turn may be inserted before this one, and another before that
            costs = [min(cost, COSTS["I"] + costs[NEXT_STATE[state]]) for state, cost in enumerate(costs)]
        return costs

    def back(self, after: tuple, code: int) -> tuple:
        """The vector before a turn from the one after it."""
        found = self.vectors.get((after, code))
        if found is None:
            costs = self._before(after, code)
            found = self.vectors[after, code] = tuple(cost - min(costs) for cost in costs)
        return found

    def choose(self, after: tuple, code: int, state: int) -> tuple[str, int]:
        """Letters up to and including this turn's own, and the state they lead to."""
        found = self.choices.get((after, code, state))
        if found is None:
            costs, letters, at = self._before(after, code), "", state
            while not letters or letters[-1] == "I":
                moves = self._moves(after, code, at) | {"I": (COSTS["I"] + costs[NEXT_STATE[at]], NEXT_STATE[at])}
                letter = min(edit for edit, (cost, _) in moves.items() if cost == costs[at])
                letters, at = letters + letter, moves[letter][1]
            found = self.choices[after, code, state] = letters, at
        return found

    def walk(self, codes: bytes) -> Iterator[str]:
        """The letters for each turn, then those behind the last one."""
        block = math.isqrt(len(codes)) + 1
        vector, kept = AT_END, {}
        for at in range(len(codes) - 1, -1, -1):
            if (at + 1) % block == 0 or at + 1 == len(codes):
                kept[at // block] = vector  # what follows the block's last turn
            vector = self.back(vector, codes[at])
        state = EMPTY
        for number, start in enumerate(range(0, len(codes), block)):
            own = codes[start:start + block]
            vectors = [kept[number]]
            for code in own[:0:-1]:
                vectors.append(self.back(vectors[-1], code))
            for code in own:
                letters, state = self.choose(vectors.pop(), code, state)
                yield letters
        yield "I" * (AT_END[state] // COSTS["I"])


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns of every conversation, from turns sorted by conversation and turn."""
    edits, rows = CheapestEdits(), []
    chars = 0

    def record(conversation: int) -> Iterator[pa.RecordBatch]:
        nonlocal chars, rows
        turns.seek(0)
        position, spoken = 0, 0
        for at, letters in enumerate(edits.walk(bytes(codes))):
            for letter in letters:
                turn, logged, text = pickle.load(turns) if letter != "I" else (None, None, "")
                role = logged
                if letter in "IR":
                    role = NEXT_ROLE[AFTER_USER if spoken % 2 else EMPTY]
                if letter != "D" and not (spoken == 0 and role[:1] == "s"):
                    spoken += 1
                fault = FAULTS[codes[at] % 4] if letter != "I" else None
                rows.append((conversation, position, letter, role, text, fault, turn, logged))
                position += 1
                chars += len(text) + 50
                if chars >= BATCH_CHARS:
                    yield batch()
                    rows, chars = [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _REPAIRED)], schema=_REPAIRED)

    current = None
    codes = bytearray()
    with tempfile.SpooledTemporaryFile(max_size=SPOOL_BYTES) as turns:
        for logged in batches:
            for conversation, turn, role, text, code in zip(*(c.to_pylist() for c in logged.columns)):
                if conversation != current and codes:
                    yield from record(current)
                    turns.seek(0)
                    turns.truncate()
                    codes.clear()
                current = conversation
                pickle.dump((turn, role, text), turns)
                codes.append(code)
        if codes:
            yield from record(current)
    if rows:
        yield batch()


def repair_chats(turns: DataFrame) -> DataFrame:
    """One row per edit of each chat (conv_id, turn, role, text), sorted within its partition.

    ``edit`` is K (kept), R (other role), D (deleted) or I (inserted, with an empty text); the repaired chat is all
    rows but the deleted ones, in the order of ``position``.  ``fault`` tells what was wrong with a turn:
    blank, duplicate (role and text came earlier in the chat) or truncated (its last character ends no sentence).
    Turns without a number come first and equal numbers follow the order of role and text; null
    roles and texts count as empty.  A role counts by its first letter.
    """
    log = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")],
    ).repartition("conv_id")
    # rows already lie together by conversation, so this window only sorts them
    repeat = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    end = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    fault = F.when(end == "", 2).when(repeat, 3).when(end.isin(".", "!", "?"), 0).otherwise(1)
    initial = F.substring("role", 1, 1)
    code = F.when(initial == "s", 0).when(initial == "u", 4).when(initial == "a", 8).otherwise(12)
    return log.withColumn("code", (code + fault).cast("int")).sortWithinPartitions(
        "conv_id", "turn", "role", "text").mapInArrow(_repair, REPAIRED)


class _Report:
    """Counts and digest of one conversation while its rows pass."""

    FIELDS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

    def __init__(self) -> None:
        self.first = self.last = self.initial = None
        self.turns, self.kept = 0, 0
        self.count = dict.fromkeys(self.FIELDS, 0)
        self.audit: list[str] = []
        self.digest = hashlib.sha256()

    def add(self, edit: str, role: str, text: str, fault: str | None, turn: int | None, logged: str | None) -> None:
        self.audit.append(edit)
        self.count["cost"] += COSTS[edit] + (TRUNCATED_COST if fault == "truncated" and edit != "D" else 0)
        if edit != "D":
            self.digest.update(f"{chr(10) if self.kept else ''}{role}:{text}".encode())
            self.kept += 1
        if edit == "I":
            return
        if fault:
            self.count[fault] += 1
        if self.initial is not None:
            self.count["illegal"] += self.initial + logged[:1] not in ("su", "ua", "au")
        self.initial = logged[:1]
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1

    def row(self) -> tuple:
        if self.turns:
            self.count["gaps"] = self.last - self.first + 1 - self.turns
        return (*self.count.values(), "".join(self.audit), self.digest.hexdigest())


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", *_Report.FIELDS, "audit", "repaired_sha256"]
    types = [pa.int64()] * 7 + [pa.string()] * 2
    current, state, rows = None, None, []
    for edits in batches:
        columns = (edits[c].to_pylist() for c in ("conv_id", "edit", "role", "text", "fault", "turn", "logged_role"))
        for conversation, *values in zip(*columns):
            if state is None or conversation != current:
                if state is not None:
                    rows.append((current, *state.row()))
                current, state = conversation, _Report()
            state.add(*values)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
            rows = []
    if state is not None:
        last = (current, *state.row())
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(last, types)], names)


def repair_report(repaired: DataFrame) -> DataFrame:
    """Per conversation what was wrong with it, the edits made, their cost and a digest of the repaired chat.

    ``gaps`` counts the missing turn numbers and ``illegal`` the neighbouring turns whose roles may not follow one
    another.  Takes the result of ``repair_chats`` as it is: its rows lie together and in order.
    """
    counts = ", ".join(f"{name} long" for name in _Report.FIELDS)
    return repaired.mapInArrow(_report, f"conv_id long, {counts}, audit string, repaired_sha256 string")
