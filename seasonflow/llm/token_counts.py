"""Token counts of texts under a byte-level BPE tokenizer, by finite-state machines.

Two machines do the work, and neither builds the tokens.

The first cuts texts into pre-tokens.  Its nine states and eleven kinds of characters stand for the
tokenizer's split pattern.  A batch of texts is laid out in equal chunks that run side by side; since
a chunk doesn't know its start state, it maps every possible one to its end state.  Composing
these maps in a prefix scan gives each chunk's real start state, and a second run marks the cuts.

The second reads the bytes of a pre-token, and each transition says by how much the number of tokens grows
or shrinks.  It rests on this: the tokens of a beginning of a pre-token stay as they are up to its last
token, and that one is the only token which can follow the tokens before it.  A state is what later bytes
can still change: the longest ending that may grow into a token, with the last token and relative
count at each of its positions.  States are compiled when first reached and shared by all pre-tokens; a
pre-token seen before is only looked up.
"""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonflow.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
MAX_TOKENS = 1024
BATCH_CHARS = 1_000_000
CHUNK_CHARS = 512
KEPT_COUNTS = 200_000
KEPT_STATES = 200_000

# Kinds of characters.  Letters that can complete 's 't 'm 'd 're 've 'll have kinds of their own.
END, SPACE, BLANK, LETTER, NUMBER, OTHER, QUOTE, STMD, RV, L, E = range(11)
LETTERS = (LETTER, STMD, RV, L, E)
# States: nothing open; in letters, digits or other characters; after an opening quote, also with r or v, or
# l, behind it; in blanks that so far end with a space or with another blank.
FRESH, WORD, DIGITS, SIGNS, QUOTED, QUOTED_RV, QUOTED_L, SPACES, BLANKS = range(9)
OPENS = {SPACE: SPACES, BLANK: BLANKS, NUMBER: DIGITS, OTHER: SIGNS, QUOTE: QUOTED} | dict.fromkeys(LETTERS, WORD)


def split_machine() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Following state, and whether a pre-token begins at this character or at the one before it."""
    follow = np.zeros((9, 11), dtype=np.uint8)
    here, before = np.zeros((9, 11), dtype=bool), np.zeros((9, 11), dtype=bool)
    for kind, opened in OPENS.items():
        follow[:, kind], here[:, kind] = opened, True
    here[:, END] = True
    for state, kinds in ((WORD, LETTERS), (DIGITS, (NUMBER,)), (SIGNS, (OTHER, QUOTE)), (QUOTED, (OTHER, QUOTE))):
        for kind in kinds:
            here[state, kind] = False
    follow[SIGNS, QUOTE] = follow[QUOTED, QUOTE] = SIGNS
    follow[QUOTED, [STMD, RV, L]] = FRESH, QUOTED_RV, QUOTED_L
    here[QUOTED, [STMD, RV, L]] = False
    for state, last in ((QUOTED_RV, E), (QUOTED_L, L)):
        here[state], before[state] = here[WORD], True  # no contraction: a word began at the letter before
        here[state, last] = before[state, last] = False
        follow[state, last] = FRESH
    for state in (SPACES, BLANKS):
        here[state, [SPACE, BLANK]] = False
        before[state, [*LETTERS, NUMBER, OTHER, QUOTE]] = True  # the last blank parts from the others
    here[SPACES, [*LETTERS, NUMBER, OTHER, QUOTE]] = False  # and a space goes with what follows
    follow[SPACES, QUOTE] = SIGNS
    return follow, here, before


def character_kinds() -> np.ndarray:
    """The kind of every code point."""
    import regex

    everything = "".join(map(chr, range(0xD800))) + "\0" * 0x800 + "".join(map(chr, range(0xE000, 0x110000)))
    kinds = np.full(0x110000, OTHER, dtype=np.uint8)
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", BLANK)):
        for found in regex.finditer(pattern, everything):
            kinds[found.start():found.end()] = kind
    for chars, kind in ((" ", SPACE), ("'", QUOTE), ("stmd", STMD), ("rv", RV), ("l", L), ("e", E)):
        kinds[list(map(ord, chars))] = kind
    kinds[0x1C:0x20] = OTHER  # separators that the tokenizer doesn't take for blanks
    return kinds


class Splitter:
    """Marks where pre-tokens begin."""

    def __init__(self) -> None:
        self.follow, self.here, self.before = (table.ravel() for table in split_machine())
        self.kinds = character_kinds()

    def chunk_maps(self, kinds: np.ndarray) -> np.ndarray:
        """End state of each chunk for every start state.  Most chunks soon end up in one state
        wherever they started; only the others go on with all states."""
        width = len(kinds)
        first = np.zeros(kinds.shape[1], dtype=np.uint8)
        every, open_chunks = np.tile(np.arange(9, dtype=np.uint8), (kinds.shape[1], 1)), np.arange(kinds.shape[1])
        for at in range(width):
            first = self.follow[first * np.uint8(11) + kinds[at]]
            if len(open_chunks):
                every = self.follow[every * np.uint8(11) + kinds[at, open_chunks, None]]
                differ = (every != every[:, :1]).any(axis=1)
                every, open_chunks = every[differ], open_chunks[differ]
        maps = np.repeat(first[:, None], 9, axis=1)
        maps[open_chunks] = every
        return maps

    def starts(self, text: str, ends: np.ndarray) -> np.ndarray:
        """Positions where a pre-token or a text begins, in texts joined by one character each (at ``ends``)."""
        kinds = self.kinds[np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)]
        kinds[ends] = END
        chunks = -(-len(kinds) // CHUNK_CHARS)
        padded = np.full(chunks * CHUNK_CHARS, END, dtype=np.uint8)
        padded[:len(kinds)] = kinds
        side_by_side = np.ascontiguousarray(padded.reshape(chunks, CHUNK_CHARS).T)
        maps, reach = self.chunk_maps(side_by_side), 1
        while reach < chunks:  # prefix scan: each map takes in those of twice as many chunks before it
            maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach].astype(np.intp), axis=1)
            reach *= 2
        state = np.append(np.uint8(FRESH), maps[:-1, FRESH])
        steps = np.empty_like(side_by_side)
        for at in range(CHUNK_CHARS):
            steps[at] = state * np.uint8(11) + side_by_side[at]
            state = self.follow[steps[at]]
        steps = steps.T.ravel()[:len(kinds)]
        marks = self.here[steps]
        marks[:-1] |= self.before[steps[1:]]
        return np.flatnonzero(marks)


class State(dict):
    """What matters of the bytes read so far; maps the next byte to (state, gain in tokens)."""

    __slots__ = ("machine", "ending", "tokens", "counts")

    def __missing__(self, byte: int) -> tuple[State, int]:
        step = self[byte] = self.machine.compile(self, byte)
        return step


class CountMachine:
    """Counts the tokens of pre-tokens, given the merges in order of priority."""

    def __init__(self, merges: list[tuple[bytes, bytes]]):
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.parts = {left + right: (left, right) for left, right in merges}
        self.grows = {token[:cut] for token in self.parts for cut in range(1, len(token))}
        self.edges: dict[tuple[bytes, int], list[tuple[bytes, float]]] = {}
        self.reset()

    def reset(self) -> None:
        self.states: dict[tuple, State] = {}
        self.start = self.state(b"", (None,), (0,))

    def state(self, ending: bytes, tokens: tuple, counts: tuple) -> State:
        key = (ending, tokens, counts)
        found = self.states.get(key)
        if found is None:
            found = self.states[key] = State()
            found.machine, found.ending, found.tokens, found.counts = self, *key
        return found

    def edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """What stands at the left (0) or right (1) edge while a token is merged, and when it is merged away."""
        found = self.edges.get((token, side))
        if found is None:
            found, part, until = [], token, math.inf
            while part is not None:
                found.append((part, until))
                pair = self.parts.get(part)
                until, part = (self.ranks[pair], pair[side]) if pair else (until, None)
            self.edges[token, side] = found
        return found

    def can_follow(self, left: bytes, right: bytes) -> bool:
        """Whether no merge across the border comes before the merges inside the two tokens."""
        for a, a_until in self.edge(left, 1):
            for b, b_until in self.edge(right, 0):
                rank = self.ranks.get((a, b))
                if rank is not None and rank < a_until and rank <= b_until:
                    return False
        return True

    def compile(self, state: State, byte: int) -> tuple[State, int]:
        ending = state.ending + bytes([byte])
        for size in range(len(ending), 0, -1):
            token, previous = ending[-size:], state.tokens[size - 1]
            if (size == 1 or token in self.parts) and (previous is None or self.can_follow(previous, token)):
                break
        count = state.counts[size - 1] + 1
        kept = ending
        while kept and kept not in self.grows:
            kept = kept[1:]
        tokens, counts = [token], [0]
        for size in range(1, len(kept) + 1):
            matters = kept[-size:] in self.grows  # else no token can begin there any more
            tokens.append(state.tokens[size - 1] if matters else None)
            counts.append(state.counts[size - 1] - count if matters else 0)
        return self.state(kept, tuple(tokens), tuple(counts)), count

    def count(self, piece: bytes) -> int:
        state, total = self.start, 0
        for byte in piece:
            state, gain = state[byte]
            total += gain
        return total


def read_tokenizer(path: str) -> tuple[list[tuple[bytes, bytes]], list[str]]:
    """Merges and special tokens of a byte-level BPE tokenizer file.

    The file writes each byte as a character: printable ones of Latin-1 as themselves, the others as the
    characters from number 256 on.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    merges = [tuple(bytes(map(byte.__getitem__, part)) for part in pair) for pair in content["model"]["merges"]]
    return merges, [token["content"] for token in content["added_tokens"]]


def count_tokens(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every row, as the tokenizer in the file ``tokenizer`` would split its text.

    Special tokens written out in a text count as one token each.  Null and empty texts have none;
    repeated rows are counted one by one; other columns are left out.  Memory grows with the longest text.
    """
    # as large as the file; the dictionary holds the machines for all tasks of one worker process
    shared = docs.sparkSession.sparkContext.broadcast((*read_tokenizer(tokenizer), {}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        merges, special, built = shared.value
        if not built:
            built.update(splitter=Splitter(), machine=CountMachine(merges), known={})
        splitter, machine, known = built["splitter"], built["machine"], built["known"]
        cut = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))).split
        rows, pieces, owners, chars = [], [], [], 0

        def flush() -> pa.RecordBatch:
            joined = "\n".join([*pieces, ""])
            ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)) + 1) - 1
            starts = splitter.starts(joined, ends)
            cuts = starts.tolist()
            counts = []
            for begin, end in zip(cuts, [*cuts[1:], len(joined)]):
                token = joined[begin:end]
                found = known.get(token)
                if found is None:
                    found = known[token] = machine.count(token.encode())
                counts.append(found)
            sums = np.append(0, np.cumsum(counts))
            behind = np.searchsorted(starts, ends)  # an end is the start of a piece of one character: "\n"
            totals = np.diff(np.append(0, sums[behind])) - np.append(0, np.ones(len(ends) - 1, np.int64))
            tokens = np.array([r[2] for r in rows], dtype=np.int64)
            np.add.at(tokens, owners, totals)
            if len(known) > KEPT_COUNTS:
                known.clear()
            if len(machine.states) > KEPT_STATES:
                machine.reset()
            return pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()), pa.array(tokens)],
                ["doc_id", "n_bytes", "n_tokens"],
            )

        for batch in batches:
            for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = value.as_py() or ""
                parts = cut(text) if special else [text]
                owners.extend([len(rows)] * len(parts))
                rows.append((doc_id, len(text.encode()), len(parts) - 1))
                pieces.extend(parts)
                chars += len(text)
                if chars >= BATCH_CHARS:
                    yield flush()
                    rows, pieces, owners, chars = [], [], [], 0
        if rows:
            yield flush()

    return docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")).mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long"
    )


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context of MAX_TOKENS tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counts = count_tokens(read_table(spark, data_dir, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)
