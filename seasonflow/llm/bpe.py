"""Byte-level BPE: texts to token ids and back.

A vocabulary maps byte strings to ranks; a rank is also the token's id.  Text is cut into
pre-tokens by a pattern, and inside each pre-token the adjacent pair whose joined bytes have
the lowest rank merges first, the leftmost of equals, until no pair is in the vocabulary.

Merges run through a rank queue: one bucket per rank holds the positions (in a linked list
of symbols) where a pair of that rank begins, and a bitmap in three levels marks the buckets
that hold something, so the next rank is found by three find-first-set steps whatever the
length of the text.  Entries whose pair has changed since are skipped when their bucket comes
up.  All distinct pre-tokens of a batch share one list and one queue, which merges a whole
bucket at once; a pre-token of a million characters is just a long stretch of the same list.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonflow.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BATCH_CHARS = 2_000_000
KEPT_WORDS = 300_000
ENCODED_BYTES = 250_000
BLANK_RUN = re.compile(r"\s ")
WORD_START = re.compile(r"(?<=\S)(?= )")


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: one line per token, its bytes in base64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def rank_file(tokenizer_dir: str | None = None) -> str:
    """Path of the vocabulary in a folder of tokenizers (default: the one in TOKENIZER_DIR)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)


class RankQueue:
    """Positions by merge rank, lowest rank first."""

    def __init__(self, ranks: int):
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.words = [0] * ((ranks >> 6) + 1)
        self.blocks = [0] * ((ranks >> 12) + 1)
        self.top = 0

    def push(self, rank: int, positions: np.ndarray) -> None:
        bucket = self.buckets.get(rank)
        if bucket is None:
            self.buckets[rank] = [positions]
            self.words[rank >> 6] |= 1 << (rank & 63)
            self.blocks[rank >> 12] |= 1 << ((rank >> 6) & 63)
            self.top |= 1 << (rank >> 12)
        else:
            bucket.append(positions)

    def push_all(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add positions under their ranks; a negative rank means that the pair cannot merge."""
        valid = ranks >= 0
        ranks, positions = ranks[valid], positions[valid]
        if len(ranks) == 0:
            return
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        cuts = np.flatnonzero(np.diff(ranks)) + 1
        starts = [0, *cuts.tolist()]
        for rank, start, end in zip(ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]):
            self.push(rank, positions[start:end])

    def pop(self) -> tuple[int, np.ndarray] | None:
        """The lowest rank with entries and all its positions."""
        if not self.top:
            return None
        block = (self.top & -self.top).bit_length() - 1
        bits = self.blocks[block]
        word = (block << 6) | ((bits & -bits).bit_length() - 1)
        bits = self.words[word]
        rank = (word << 6) | ((bits & -bits).bit_length() - 1)
        self.words[word] &= ~(1 << (rank & 63))
        if not self.words[word]:
            self.blocks[block] &= ~(1 << (word & 63))
            if not self.blocks[block]:
                self.top &= ~(1 << block)
        found = self.buckets.pop(rank)
        return rank, found[0] if len(found) == 1 else np.concatenate(found)


class BytePairEncoder:
    """Encodes pre-tokens with a vocabulary of ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.size = max(ranks.values()) + 1
        pairs, merged = [], []
        # a rank is "early" when a lower rank can follow from its merge; then equal pairs that lie
        # near each other must merge one by one
        self.early = np.zeros(self.size, dtype=bool)
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs.append(left * self.size + right)
                    merged.append(rank)
                    if left > rank:
                        self.early[left] = True
                    if right > rank:
                        self.early[right] = True
        order = np.argsort(np.array(pairs, dtype=np.int64), kind="stable")
        self.pairs = np.append(np.array(pairs, dtype=np.int64)[order], np.iinfo(np.int64).max)
        self.merged = np.append(np.array(merged, dtype=np.int64)[order], -1)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        self.byte_pairs = self.pair_ranks(np.repeat(self.byte_ids, 256), np.tile(self.byte_ids, 256))
        self.longest = max(map(len, ranks))

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each joined pair, -1 where the vocabulary has none or a side is missing (-1)."""
        keys = np.where((left < 0) | (right < 0), np.int64(-1), left * self.size + right)
        at = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[at] == keys, self.merged[at], -1)

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces one after the other, and how many each piece has."""
        octets = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        n = len(octets)
        piece = np.repeat(np.arange(len(pieces), dtype=np.int32), sizes)
        symbol = np.append(self.byte_ids[octets], -1)  # the item after the last stands for "none"
        following, previous = np.arange(1, n + 2), np.arange(-1, n)
        ends = np.cumsum(sizes)[sizes > 0]
        following[ends - 1] = n
        previous[(ends - sizes[sizes > 0])] = n
        following[n] = previous[n] = n
        pair_rank = np.full(n + 1, -1, dtype=np.int64)
        if n > 1:
            inner = np.flatnonzero(following[:n] < n)
            pair_rank[inner] = self.byte_pairs[octets[inner].astype(np.int64) * 256 + octets[inner + 1]]
        queue = RankQueue(self.size)
        queue.push_all(pair_rank[:n], np.arange(n))
        alive = np.ones(n, dtype=bool)
        while (found := queue.pop()) is not None:
            rank, at = found
            at = at[pair_rank[at] == rank]  # skips entries whose pair has changed
            if len(at) == 0:
                continue
            if len(at) > 1:
                at = np.unique(at)
                if self.early[rank]:
                    # merges further apart than two of the longest tokens cannot touch
                    apart = (at[1:] - at[:-1] > 2 * self.longest) | (piece[at[1:]] != piece[at[:-1]])
                    first = np.append(True, apart)
                    if not first.all():
                        queue.push(rank, at[~first])
                        at = at[first]
                else:
                    joined = np.append(False, at[1:] == following[at[:-1]])
                    if joined.any():  # a run such as aaaa: every second pair, from the left
                        order = np.arange(len(at))
                        run_start = np.maximum.accumulate(np.where(joined, 0, order))
                        at = at[(order - run_start) % 2 == 0]
            gone = following[at]
            after = following[gone]
            symbol[at] = rank
            following[at] = after
            previous[after] = at
            previous[n] = n
            alive[gone] = False
            pair_rank[gone] = -1
            before = previous[at]
            before = before[before < n]
            changed = np.concatenate([at, before])
            ranks = self.pair_ranks(symbol[changed], symbol[following[changed]])
            pair_rank[changed] = ranks
            queue.push_all(ranks, changed)
        counts = np.bincount(piece[alive], minlength=len(pieces)) if n else np.zeros(len(pieces), np.int64)
        return symbol[:n][alive].astype(np.int32), counts


class WordTable:
    """Token ids of the distinct words seen so far, laid out for batch look-ups.

    A pre-token never goes on past a blank that follows a non-blank, so a text may be cut
    before such blanks and each distinct word, with its blank, split and encoded once.
    """

    def __init__(self, encoder: BytePairEncoder, pattern: str):
        import regex

        self.encoder, self.split = encoder, regex.compile(pattern).findall
        self.index: dict[str, int] = {}
        self.fresh: list[str] = []
        self.ids, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def numbers(self, text: str) -> np.ndarray:
        """The numbers of the text's words; new words are noted for the next ``settle``."""
        if BLANK_RUN.search(text):
            words = WORD_START.split(text)
        else:
            first, *words = text.split(" ")
            words = [first, *[" " + word for word in words]]
        index, fresh, numbers = self.index, self.fresh, []
        for word in words:
            number = index.get(word)
            if number is None:
                number = index[word] = len(index)
                fresh.append(word)
            numbers.append(number)
        return np.array(numbers, dtype=np.int32)

    def settle(self) -> None:
        """Encode the words noted since the last call, some megabytes at a time."""
        start = 0
        while start < len(self.fresh):
            end, size = start, 0
            while end < len(self.fresh) and size < ENCODED_BYTES:
                size += len(self.fresh[end])
                end += 1
            split = [self.split(word) for word in self.fresh[start:end]]
            ids, sizes = self.encoder.encode([piece.encode() for pieces in split for piece in pieces])
            owner = np.repeat(np.arange(len(split)), np.fromiter(map(len, split), np.int64, len(split)))
            per_word = np.bincount(owner, weights=sizes, minlength=len(split)).astype(np.int64)
            self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, per_word])
            start = end
        self.fresh = []
        self.starts = np.cumsum(self.sizes) - self.sizes

    def lookup(self, numbers: np.ndarray) -> np.ndarray:
        sizes = self.sizes[numbers]
        offset = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return self.ids[np.repeat(self.starts[numbers], sizes) + offset]


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, ids) of every row: the whole text's token ids.  A null text has none."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # as large as the vocabulary file

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BytePairEncoder(shared.value)
        table = WordTable(encoder, pattern)
        doc_ids, numbers, chars = [], [], 0

        def flush() -> pa.RecordBatch:
            table.settle()
            ids = [table.lookup(own) for own in numbers]
            offsets = np.concatenate([[0], np.cumsum([len(own) for own in ids])])
            flat = np.concatenate(ids) if ids else np.zeros(0, np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, pa.int32()))
            return pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), lists], ["doc_id", "ids"])

        for batch in batches:
            for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = value.as_py() or ""
                doc_ids.append(doc_id)
                numbers.append(table.numbers(text))
                chars += len(text)
                if chars >= BATCH_CHARS:
                    yield flush()
                    doc_ids, numbers, chars = [], [], 0
                    if len(table.index) > KEPT_WORDS:
                        table = WordTable(encoder, pattern)
        if doc_ids:
            yield flush()

    return docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")).mapInArrow(
        run, "doc_id long, ids array<int>"
    )


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``, the bytes of ``ids``, to (doc_id, ids)."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in shared.value.items()}
        for batch in batches:
            decoded = [b"".join(map(tokens.__getitem__, ids.values.to_numpy().tolist())) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")


def round_trip(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every text; token count and digests of the ids and of the bytes."""
    ranks = read_ranks(rank_file(tokenizer_dir))
    return decode_ids(encode_texts(docs, ranks), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )


def documents_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document, encoded and decoded again."""
    return round_trip(read_table(spark, data_dir, "documents"))
