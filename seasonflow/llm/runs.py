"""Passages that repeat back to back in a text, such as a line pasted ten times over.

A run is a stretch of words with a period: words that far apart are equal, the stretch holds at
least two periods and no neighbouring word continues it.  Runs are found in a suffix array.  Where
suffixes part after ``depth`` equal words, the two that start ``depth`` words apart form a square (a
passage and its repetition) whose period ends right behind it.  So for every boundary in the array
only the suffixes on its smaller side are looked at, and the inverse array tells whether the suffix
``depth`` words before or after lies on the other side.  Each square is then moved to the left as
far as its period holds; squares that arrive at the same stretch are one run, with the least period.

Texts of a batch share one array.  A word gets another number in every text, so texts have nothing in
common and a passage copied between documents costs nothing.  Memory grows with the number of words in
a batch, which is bounded unless a single text is longer, times the logarithm of the longest repetition.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 12
BATCH_WORDS = 250_000
PROBES = 1_000_000
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def rank_levels(symbols: np.ndarray) -> list[np.ndarray]:
    """Ranks of all stretches of 1, 2, 4, ... words, until every stretch is unique.

    Equal stretches have equal ranks, and the last level is the inverse suffix array.  Each level has
    one more item, -1, for the end.  Only suffixes that still share their rank are sorted again.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    heads = np.append(True, symbols[order][1:] != symbols[order][:-1])
    rank = np.full(n + 1, -1, dtype=np.int32)
    rank[order] = np.maximum.accumulate(np.where(heads, np.arange(n), 0))
    levels, width = [rank], 1
    single = heads & np.append(heads[1:], True)
    open_at = order[~single]
    while len(open_at):
        rank = levels[-1]
        own = rank[open_at].astype(np.int64)
        key = own * (n + 1) + rank[np.minimum(open_at + width, n)] + 1
        order = np.argsort(key, kind="stable")
        open_at, own, key = open_at[order], own[order], key[order]
        at = np.arange(len(key))
        heads = np.append(True, key[1:] != key[:-1])
        group = np.maximum.accumulate(np.where(np.append(True, own[1:] != own[:-1]), at, 0))
        finer = rank.copy()
        finer[open_at] = own + np.maximum.accumulate(np.where(heads, at, 0)) - group
        levels.append(finer)
        open_at = open_at[~(heads & np.append(heads[1:], True))]
        width *= 2
    return levels


def common_length(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, backwards: bool = False) -> np.ndarray:
    """How many words agree from positions ``a`` and ``b`` on, or before them."""
    total = np.zeros(len(a), dtype=np.int64)
    for power in range(len(levels) - 1, -1, -1):
        width = 1 << power
        if backwards:
            left = a - total - width  # `a` lies before `b`
            same = (left >= 0) & (levels[power][np.maximum(left, 0)] == levels[power][np.maximum(left, 0) + b - a])
        else:
            same = levels[power][a + total] == levels[power][b + total]
        total += np.where(same, width, 0)
    return total


def _sides(depths: list[int]) -> tuple[list[int], list[int]]:
    """For each boundary, the nearest one before it that is shallower and the nearest one
    after it that is not deeper (-1 and the length where there is none)."""
    before, after = [-1] * len(depths), [len(depths)] * len(depths)
    waiting: list[int] = []
    for at, depth in enumerate(depths):
        while waiting and depths[waiting[-1]] >= depth:
            after[waiting.pop()] = at
        if waiting:
            before[at] = waiting[-1]
        waiting.append(at)
    return before, after


def find_runs(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths and least periods of all runs of a sequence, by start and period."""
    n = len(symbols)
    none = np.zeros(0, dtype=np.int64)
    if n < 2:
        return none, none, none
    levels = rank_levels(symbols)
    rank = levels[-1]
    suffixes = np.empty(n, dtype=np.int64)
    suffixes[rank[:n]] = np.arange(n)
    # boundary k lies before suffix k; only neighbours that begin with the same word share anything
    shared = np.flatnonzero(levels[0][suffixes[1:]] == levels[0][suffixes[:-1]]) + 1
    depth = np.zeros(n + 1, dtype=np.int64)
    depth[shared] = common_length(levels, suffixes[shared - 1], suffixes[shared])
    before, after = (np.array(side, dtype=np.int64) for side in _sides(depth.tolist()))
    first, last = before[shared], after[shared] - 1  # the interval: suffixes first..last, cut before `shared`
    smaller_left = shared - first <= last - shared + 1
    begin = np.where(smaller_left, first, shared)
    sizes = np.where(smaller_left, shared - first, last - shared + 1)
    other_first, other_last = np.where(smaller_left, shared, first), np.where(smaller_left, last, shared - 1)
    starts, periods = [none], [none]
    ends = np.cumsum(sizes)
    low = 0
    while low < len(shared):
        done = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, done + PROBES)))
        part = slice(low, high)
        owner = np.repeat(np.arange(low, high), sizes[part])
        suffix = suffixes[np.arange(len(owner)) - (ends[owner] - sizes[owner] - done) + begin[owner]]
        period = depth[shared[owner]]
        for partner in (suffix + period, suffix - period):
            inside = rank[np.where((partner >= 0) & (partner < n), partner, n)]
            square = (inside >= other_first[owner]) & (inside <= other_last[owner])
            starts.append(np.minimum(suffix, partner)[square])
            periods.append(period[square])
        low = high
    start, period = np.concatenate(starts), np.concatenate(periods)
    end = start + 2 * period
    start = start - common_length(levels, start, start + period, backwards=True)
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    least = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[:len(start)]
    start, end, period = start[least], end[least], period[least]
    order = np.lexsort((period, start))
    return start[order], (end - start)[order], period[order]


def _collapse(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    ids: list[int] = []
    texts: list[list[bytes]] = []

    def flush() -> pa.RecordBatch:
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        number = defaultdict(count().__next__)
        words = np.concatenate([np.fromiter(map(number.__getitem__, own), np.int64, len(own)) for own in texts])
        start, length, period = find_runs(words + np.repeat(np.arange(len(texts)), sizes) * len(number))
        long = length >= min_words
        start, length, period = start[long], length[long], period[long]
        owner = np.searchsorted(offsets, start, side="right") - 1
        repeated = np.zeros(len(words) + 1, dtype=np.int64)  # +1 where a repetition begins, -1 behind its end
        np.add.at(repeated, start + period, 1)
        np.add.at(repeated, start + length, -1)
        kept = np.cumsum(repeated)[:-1] == 0
        collapsed = [b" ".join(own) for own in texts]
        for doc in np.unique(owner).tolist():
            chosen = np.flatnonzero(kept[offsets[doc]:offsets[doc + 1]]).tolist()
            collapsed[doc] = b" ".join(map(texts[doc].__getitem__, chosen))
        found = pa.StructArray.from_arrays([pa.array(start - offsets[owner]), pa.array(length), pa.array(period)], fields=list(_RUN))
        bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(sizes), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), found),
             pa.array(collapsed, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "runs", "collapsed"],
        )

    size = 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = (text.as_py() or b"").split()  # splits bytes at the six ASCII blanks
            ids.append(doc_id)
            texts.append(words)
            size += len(words)
            if size >= BATCH_WORDS:
                yield flush()
                ids, texts, size = [], [], 0
    if ids:
        yield flush()


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """(doc_id, n_words, runs, collapsed) of every row.

    ``runs`` lists the runs of at least ``min_words`` words by start and period; ``collapsed`` is the text
    with only the first period of each run left, its words joined by one blank.  Words are separated by
    ASCII blanks.  A null or blank text has no words and an empty ``collapsed``; repeated rows are
    treated one by one.  Other columns are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _collapse(batches, min_words)

    return docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string").cast("binary")).mapInArrow(
        run, f"doc_id long, n_words long, runs {RUNS}, collapsed string"
    )


def run_report(collapsed: DataFrame) -> DataFrame:
    """Per document the number of runs, its longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smaller period; without runs its
    columns are null.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter")
    )))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapsed.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.shorter")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.shorter")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
