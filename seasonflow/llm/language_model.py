"""Word probabilities from a hierarchical Pitman-Yor model of the whole corpus.

Every word is followed by words that are customers of a restaurant, seated at tables that each
serve one word.  A frequent word (and the end of a text) has a restaurant of its own; the rarer
words share one per class of endings, their last two letters, which tell language and word form.
All these restaurants have one parent, the corpus-wide restaurant, where each of their tables is
a customer.  The parent's own tables draw from a uniform distribution over the known words and one
unknown word.  Gibbs sampling reseats customers, and a word's probability after a context is the
average of the probabilities that the seatings of several sweeps predict.

How it runs: texts become chunks of about a million word numbers, written once.  Each chunk
asks for the statistics of its distinct words and (context, word) pairs; the questions go to
buckets of words, so all counts of a word meet in one place.  Tables of different words only
interact through totals: every bucket seats its words for some sweeps, then the totals are summed
over all buckets and handed to each for the next sweeps.  At the end a bucket answers every chunk.
What moves grows with the distinct words of the chunks, not
with their tokens, and the totals that every task needs have one entry per context.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonflow.llm.staging import whole_groups, write_once
from seasonflow.sources.tables import read_table

CHUNK_TOKENS = 1_000_000
BUCKET_CHUNKS = 2  # a bucket holds the counts of as many training tokens as so many chunks have
CONTEXT_SHARE = 0.0005  # of all tokens for a restaurant of its own, so at most 2000 words have one
ENDINGS = 256  # classes of the other words
DISCOUNT, CONCENTRATION = 0.8, 1.0  # of context restaurants
PARENT_DISCOUNT, PARENT_CONCENTRATION = 0.7, 1.0
ROUNDS, SWEEPS = 4, 10  # sweeps between two sums of the totals; the second half of the rounds is averaged
MOVED = 8  # a sweep reseats one customer in so many, at least one
EXACT_CUSTOMERS = 200
END_TOKEN = np.uint64(1)
SLICE_BYTES = 1_000_000

FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _byte_codes() -> tuple[np.ndarray, np.ndarray]:
    """A random number per byte, the same for A-Z and a-z, and which bytes separate words."""
    codes = np.random.default_rng(3).integers(1, 1 << 63, size=256, dtype=np.uint64)
    codes[65:91] = codes[97:123]
    blank = np.zeros(256, dtype=bool)
    blank[[32, *range(9, 14)]] = True
    return codes, blank


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hashes of the lower-cased words of a text, in order; the lowest byte is the class of the ending."""
    codes, blank = _byte_codes()
    parts, start = [], 0
    while start < len(text):
        end = min(len(text), start + SLICE_BYTES)
        while end < len(text) and not blank[text[end]]:
            end += 1
        octets = np.frombuffer(text, dtype=np.uint8, count=end - start, offset=start)
        inside = np.concatenate([[False], ~blank[octets], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        first, last = edges[::2], edges[1::2]
        # a word's hash is the sum of its codes times powers of a factor, shifted to its start
        steps = np.full(len(octets) + 1, FACTOR)
        steps[0] = 1
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes[octets] * np.multiply.accumulate(steps)[:-1])])
        steps[1:] = INVERSE
        value = (total[last] - total[first]) * np.multiply.accumulate(steps)[first]
        value ^= value >> np.uint64(31)
        value *= np.uint64(0xBF58476D1CE4E5B9)
        value ^= value >> np.uint64(29)
        letters = codes[octets]
        ending = (letters[last - 1] + FACTOR * np.where(last - first > 1, letters[last - 2], 0)) >> np.uint64(56)
        parts.append(value - value % np.uint64(ENDINGS) + ending)
        start = end
    return np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint64)


def pack(values: np.ndarray) -> bytes:
    """An array as compressed bytes, equal bytes of neighbouring numbers side by side."""
    raw = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()
    return len(values).to_bytes(8, "little") + (pa.compress(raw, codec="zstd", asbytes=True) if raw else b"")


def unpack(data: bytes, dtype) -> np.ndarray:
    n, width = int.from_bytes(data[:8], "little"), np.dtype(dtype).itemsize
    if n == 0:
        return np.zeros(0, dtype=dtype)
    raw = pa.decompress(data[8:], decompressed_size=n * width, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(width, n).T).view(dtype).ravel()


def _chunks(batches: Iterator[pa.RecordBatch], chunk_tokens: int) -> Iterator[pa.RecordBatch]:
    """Texts as chunks of word numbers; ``words`` holds a chunk's distinct hashes in ascending order."""
    number = TaskContext.get().partitionId() << 32
    docs, held, parts, tokens = [], [], [], 0

    def chunk() -> pa.RecordBatch:
        sizes = np.fromiter(map(len, parts), np.int32, len(parts))
        words, index = np.unique(np.concatenate(parts), return_inverse=True)
        trained = np.repeat(~np.array(held, dtype=bool), sizes)
        counts = np.bincount(index[trained], minlength=len(words))
        common = counts >= max(1.0, CONTEXT_SHARE * trained.sum())
        columns = {
            "chunk": pa.array([number]), "docs": pa.array([docs], pa.list_(pa.int64())),
            "held_out": pa.array([held], pa.list_(pa.bool_())), "sizes": pa.array([pack(sizes)]),
            "words": pa.array([pack(words)]), "tokens": pa.array([pack(index.astype(np.int32))]),
            "trained": pa.array([int(trained.sum())]),
            "common": pa.array([words[common].view(np.int64)], pa.list_(pa.int64())),
        }
        return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    for batch in batches:
        for doc_id, out, text in zip(*(batch.column(i) for i in range(3))):
            words = np.append(word_hashes(text.as_py() or b""), END_TOKEN)
            docs.append(doc_id.as_py())
            held.append(bool(out.as_py()))
            parts.append(words)
            tokens += len(words)
            if tokens >= chunk_tokens:
                yield chunk()
                number += 1
                docs, held, parts, tokens = [], [], [], 0
    if docs:
        yield chunk()


CHUNK_SCHEMA = ("chunk long, docs array<long>, held_out array<boolean>, sizes binary, words binary, tokens binary, "
                "trained long, common array<long>")


def frequent_words(chunks: DataFrame, trained: int) -> np.ndarray:
    """Hashes of the words with at least CONTEXT_SHARE of all training tokens, in ascending order.

    Such a word reaches that share in some chunk, so only words that do are counted, in every chunk.
    """
    reported = chunks.select(F.explode("common").alias("word")).distinct().collect()  # a few words per chunk
    candidates = np.sort(np.array([r["word"] for r in reported], dtype=np.int64).view(np.uint64))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words = unpack(row["words"], np.uint64)
                kept = np.repeat(~np.array(row["held_out"], dtype=bool), unpack(row["sizes"], np.int32))
                counts = np.bincount(unpack(row["tokens"], np.int32)[kept], minlength=len(words))
                asked = np.isin(words, candidates, assume_unique=True)
                yield pa.RecordBatch.from_arrays([pa.array(words[asked].view(np.int64)), pa.array(counts[asked])], ["word", "n"])

    counted = chunks.select("held_out", "sizes", "words", "tokens").mapInArrow(count, "word long, n long")
    found = counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= CONTEXT_SHARE * trained).collect()
    return np.sort(np.array([r["word"] for r in found], dtype=np.int64).view(np.uint64))  # at most 1 / CONTEXT_SHARE


def restaurant(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Number of the restaurant of what follows each word: its own, or that of its ending."""
    at = np.searchsorted(contexts, words)
    own = np.append(contexts, np.uint64(0))[at] == words
    return np.where(own & (at < len(contexts)), at, len(contexts) + (words % np.uint64(ENDINGS)).astype(np.int64))


class ChunkPairs:
    """The distinct words and (context, word) pairs of a chunk, ordered by bucket."""

    def __init__(self, words: np.ndarray, tokens: np.ndarray, contexts: np.ndarray, buckets: int):
        contexts_of = restaurant(contexts, words)
        context = np.concatenate([restaurant(contexts, np.array([END_TOKEN])), contexts_of[tokens[:-1]]])  # of the word before
        bucket = ((words >> np.uint64(8)) % np.uint64(buckets)).astype(np.int64)
        self.word_order = np.argsort(bucket, kind="stable")
        rank = np.empty_like(self.word_order)
        rank[self.word_order] = np.arange(len(words))
        self.token_word = rank[tokens]
        width = len(contexts) + ENDINGS
        keys, self.token_pair = np.unique(self.token_word * width + context, return_inverse=True)
        self.pair_word, self.pair_context = keys // width, keys % width
        self.word_cuts = np.searchsorted(bucket[self.word_order], np.arange(buckets + 1))
        self.pair_cuts = np.searchsorted(self.pair_word, self.word_cuts)


def _ask(contexts: np.ndarray, buckets: int, counted: bool):
    """Per chunk and bucket: the words and the pairs, and if ``counted`` how often training texts have them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, tokens = unpack(row["words"], np.uint64), unpack(row["tokens"], np.int32)
                own = ChunkPairs(words, tokens, contexts, buckets)
                if counted:
                    trained = np.repeat(~np.array(row["held_out"], dtype=bool), unpack(row["sizes"], np.int32))
                    counts = np.bincount(own.token_word[trained], minlength=len(words))
                    pair_counts = np.bincount(own.token_pair[trained], minlength=len(own.pair_word))
                ordered, out = words[own.word_order], []
                for b in np.flatnonzero(np.diff(own.word_cuts)).tolist():
                    w, p = slice(*own.word_cuts[b:b + 2]), slice(*own.pair_cuts[b:b + 2])
                    out.append((b, row["chunk"], pack(ordered[w]), pack((own.pair_word[p] - w.start).astype(np.int32)),
                                pack(own.pair_context[p].astype(np.int16)),
                                *((pack(counts[w]), pack(pair_counts[p])) if counted else ())))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in zip(*out)],
                    ["bucket", "chunk", "words", "pair_words", "pair_contexts", *(["counts", "pair_counts"] if counted else [])],
                )

    return run


def alone_ratios(discount: float) -> np.ndarray:
    """[customers, tables]: probability that a given customer of a word sits alone.

    From the generalised Stirling numbers S(c, t) = S(c-1, t-1) + (c-1 - discount * t) S(c-1, t),
    which count the seatings of c customers at t tables.
    """
    n = EXACT_CUSTOMERS + 1
    logs, ratio = np.full((n, n + 1), -np.inf), np.zeros((n, n + 1))
    logs[0, 0] = 0.0
    for c in range(1, n):
        t = np.arange(1, c + 1)
        alone = logs[c - 1, t - 1]
        with np.errstate(divide="ignore"):
            joined = logs[c - 1, t] + np.log(np.maximum(c - 1 - discount * t, 0))
        logs[c, t] = np.logaddexp(alone, joined)
        ratio[c, t] = np.exp(alone - logs[c, t])
    return ratio


class Seating:
    """Table counts of many words in their restaurants, one entry per word and restaurant."""

    def __init__(self, customers: np.ndarray, weight: np.ndarray, discount: float):
        self.discount, self.ratios = discount, alone_ratios(discount)
        # expected number of tables when customers arrive in ever larger groups
        tables, seated = np.minimum(customers, 1.0), np.minimum(customers, 1.0)
        while (rest := customers - seated).any():
            group = np.minimum(rest, np.maximum(1.0, seated // 8))
            tables += group * weight / (weight + seated - discount * tables)
            seated += group
        self.tables = np.minimum(np.maximum(np.round(tables), np.minimum(customers, 1)), customers)

    @classmethod
    def of(cls, tables: np.ndarray, discount: float) -> Seating:
        """Go on from known table counts."""
        seating = cls(np.zeros(0), np.zeros(0), discount)
        seating.tables = tables
        return seating

    def reseat(self, customers: np.ndarray, weight: np.ndarray, random: np.random.Generator) -> None:
        """Some customers of every word leave and sit down again; ``weight`` is that of a new table.

        One customer moves exactly as the model says.  Where several move at once, they choose independently.
        """
        tables = np.clip(self.tables, np.minimum(customers, 1), customers)
        several = np.flatnonzero(customers > 1)
        c, t, weight = customers[several], tables[several], weight[several]
        small = c <= EXACT_CUSTOMERS
        at = np.where(small, c, 0).astype(np.int64), np.where(small, t, 0).astype(np.int64)
        alone = np.where(small, self.ratios[at], self.discount * t / c)
        moved = np.maximum(c // MOVED, 1)
        t = np.maximum(t - _chosen(moved, alone, random), 1)
        fresh = weight / (weight + np.maximum(c - moved - self.discount * t, 0))
        tables[several] = np.minimum(t + _chosen(moved, fresh, random), c)
        self.tables = tables


def _chosen(trials: np.ndarray, chance: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """How many of several trials succeed."""
    found = (random.random(len(trials)) < chance).astype(float)
    many = np.flatnonzero(trials > 1)
    found[many] = random.binomial(trials[many].astype(np.int64), np.clip(chance[many], 0, 1))
    return found


def _merge(rows: list[dict], contexts: int) -> tuple:
    """All chunks' questions to a bucket as one: its pairs, and which word and pair each chunk's entries are."""
    asked = [unpack(r["words"], np.uint64) for r in rows]
    _, index = np.unique(np.concatenate(asked), return_inverse=True)
    starts = np.cumsum([0, *map(len, asked)])
    keys = np.concatenate([
        index[start + unpack(r["pair_words"], np.int32)] * contexts + unpack(r["pair_contexts"], np.int16)
        for r, start in zip(rows, starts)
    ])
    pairs, pair_index = np.unique(keys, return_inverse=True)
    return pairs, index, starts, pair_index


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[dict]]]:
    for table in whole_groups(batches, ["bucket"], 1):
        for bucket in np.unique(table["bucket"].to_numpy()).tolist():
            yield bucket, table.filter(pa.array(table["bucket"].to_numpy() == bucket)).to_pylist()


STATE = ["counts", "pairs", "pair_counts", "tables", "parent_tables", "chances"]
TYPES = {"pairs": np.int64, "chances": np.float32}
STATE_SCHEMA = "bucket long, " + ", ".join(f"{c} binary" for c in STATE) + ", totals array<double>"


def _state(bucket: int, contexts: int, values: list[np.ndarray]) -> pa.RecordBatch:
    """A bucket's seating and its part of the totals: known words, tokens, customers and tables of the
    parent, then customers and tables per context.  ``chances`` are the averaged probabilities of the pairs."""
    counts, pairs, pair_counts, tables, parent_tables, chances = values
    totals = [np.count_nonzero(counts), counts.sum(), tables.sum(), parent_tables.sum(),
              *np.bincount(pairs % contexts, weights=pair_counts, minlength=contexts),
              *np.bincount(pairs % contexts, weights=tables, minlength=contexts)]
    return pa.RecordBatch.from_arrays(
        [pa.array([bucket]), *(pa.array([pack(v)], pa.binary()) for v in (*values[:-1], chances.astype(np.float32))), pa.array([totals], pa.list_(pa.float64()))],
        ["bucket", *STATE, "totals"],
    )


def _open(contexts: int):
    """Per bucket: its words and pairs, with nobody seated yet."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, rows in _buckets(batches):
            pairs, index, _, pair_index = _merge(rows, contexts)
            counts, pair_counts = (
                np.bincount(i, weights=np.concatenate([unpack(r[c], np.int64) for r in rows]))
                for i, c in ((index, "counts"), (pair_index, "pair_counts"))
            )
            yield _state(bucket, contexts, [counts, pairs, pair_counts, np.zeros(len(pairs)), np.zeros(len(counts)), np.zeros(len(pairs))])

    return run


def _sweep(contexts: int, totals: np.ndarray, turn: int):
    """Per bucket: SWEEPS sweeps; ``totals`` are those of all buckets before them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, tokens, at_context = totals[0] + 1, totals[1], totals[4:4 + contexts]
        for batch in batches:
            for row in batch.to_pylist():
                counts, pairs, pair_counts, tables, parent_tables, chances = (
                    unpack(row[c], TYPES.get(c, np.float64)) for c in STATE
                )
                random = np.random.default_rng([row["bucket"], turn])
                word, context = pairs // contexts, pairs % contexts
                others = totals - np.array(row["totals"])  # what the other buckets have
                if turn == 0:
                    # before anything is seated, half of a context's customers are taken to have tables
                    share, at_tables = (counts + 1.0) / (tokens + known), at_context / 2
                    seats = Seating(pair_counts, (CONCENTRATION + DISCOUNT * at_tables[context]) * share[word], DISCOUNT)
                    customers = np.bincount(word, weights=seats.tables, minlength=len(counts))
                    parent = Seating(customers, np.full(len(counts), 0.5), PARENT_DISCOUNT)
                else:
                    seats, parent = Seating.of(tables, DISCOUNT), Seating.of(parent_tables, PARENT_DISCOUNT)
                    for _ in range(SWEEPS):
                        customers = np.bincount(word, weights=seats.tables, minlength=len(counts))
                        fresh = (PARENT_CONCENTRATION + PARENT_DISCOUNT * (others[3] + parent.tables.sum())) / known
                        parent.reseat(customers, np.full(len(counts), fresh), random)
                        fresh = (PARENT_CONCENTRATION + PARENT_DISCOUNT * (others[3] + parent.tables.sum())) / known
                        share = (customers - PARENT_DISCOUNT * parent.tables + fresh) / (
                            PARENT_CONCENTRATION + others[2] + customers.sum())
                        at_tables = others[4 + contexts:] + np.bincount(context, weights=seats.tables, minlength=contexts)
                        passed_on = (CONCENTRATION + DISCOUNT * at_tables[context]) * share[word]
                        if turn > ROUNDS // 2:
                            chance = (pair_counts - DISCOUNT * seats.tables + passed_on) / (CONCENTRATION + at_context[context])
                            chances = chances + chance / (SWEEPS * (ROUNDS - ROUNDS // 2))
                        seats.reseat(pair_counts, passed_on, random)
                yield _state(row["bucket"], contexts, [counts, pairs, pair_counts, seats.tables, parent.tables, chances])

    return run


def _sum(state: DataFrame, contexts: int) -> np.ndarray:
    """Totals over all buckets."""
    totals = np.zeros(4 + 2 * contexts)
    for r in state.select(F.posexplode("totals")).groupBy("pos").agg(F.sum("col").alias("n")).collect():
        totals[r["pos"]] = r["n"]
    return totals


def _answer(contexts: int):
    """Per bucket: answer each chunk from the averaged probabilities, which are in the row of chunk -1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, (seated, *rows) in _buckets(batches):
            _, index, starts, pair_index = _merge(rows, contexts)
            counts = unpack(seated["counts"], np.float64).astype(np.int64)
            # 16 binary digits of a probability: sampling is less exact than that, and zero bytes take no room
            chances = (unpack(seated["chances"], np.uint32) & np.uint32(0xFFFFFF00)).view(np.float32)
            out, at = [], 0
            for row, start, end in zip(rows, starts, starts[1:]):
                size = int.from_bytes(row["pair_words"][:8], "little")
                own = index[start:end]
                out.append((row["chunk"], bucket, pack(counts[own]),
                            pack(chances[pair_index[at:at + size]])))
                at += size
            types = [pa.int64(), pa.int32(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)],
                                             ["chunk", "bucket", "counts", "chances"])

    return run


def _score(contexts: np.ndarray, buckets: int, known: float, trained: int):
    """Scores of a chunk's texts from the answers of all buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, sizes = unpack(row["words"], np.uint64), unpack(row["sizes"], np.int32)
                own = ChunkPairs(words, unpack(row["tokens"], np.int32), contexts, buckets)
                answers = sorted(row["answers"], key=lambda a: a["bucket"])
                counts = np.concatenate([unpack(a["counts"], np.int64) for a in answers])
                chances = np.concatenate([unpack(a["chances"], np.float32) for a in answers]).astype(float)
                score = np.log10(chances)[own.token_pair]
                base = np.log10((counts + 0.1) / (trained + 0.1 * (known + 1)))[own.token_word]
                starts = np.cumsum(sizes) - sizes
                columns = {
                    "doc_id": pa.array(row["docs"], pa.int64()), "held_out": pa.array(row["held_out"]),
                    "n_tokens": pa.array(sizes.astype(np.int64)),
                    "n_known": pa.array(np.add.reduceat((counts > 0).astype(np.int64)[own.token_word], starts)),
                    "train_tokens": pa.array(np.full(len(sizes), trained, dtype=np.int64)),
                    "base_score": pa.array(np.add.reduceat(base, starts)), "score": pa.array(np.add.reduceat(score, starts)),
                }
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return run


def score_texts(docs: DataFrame, chunk_tokens: int = CHUNK_TOKENS) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text, held_out), learning from those not held out.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens that occur in training
    texts), train_tokens, base_score (log10, smoothed word frequencies) and score (log10, the model).
    Null texts are empty: their only token is the end.
    """
    chunks = write_once(
        docs.select(F.col("doc_id").cast("long"), F.coalesce("held_out", F.lit(False)), F.col("text").cast("string").cast("binary"))
        .mapInArrow(lambda batches: _chunks(batches, chunk_tokens), CHUNK_SCHEMA), "word-chunks",
    )
    trained = chunks.agg(F.coalesce(F.sum("trained"), F.lit(0))).first()[0]
    contexts = frequent_words(chunks, trained)
    width, buckets = len(contexts) + ENDINGS, max(1, -(-trained // (BUCKET_CHUNKS * chunk_tokens)))
    texts = chunks.select("chunk", "docs", "held_out", "sizes", "words", "tokens")
    question = "bucket long, chunk long, words binary, pair_words binary, pair_contexts binary"
    counted = texts.mapInArrow(_ask(contexts, buckets, True), question + ", counts binary, pair_counts binary")
    state = write_once(
        counted.repartition("bucket").sortWithinPartitions("bucket", "chunk").mapInArrow(_open(width), STATE_SCHEMA), "word-seats",
    )
    for turn in range(ROUNDS + 1):  # the first only seats everybody
        totals = _sum(state, width)
        state = write_once(state.mapInArrow(_sweep(width, totals, turn), STATE_SCHEMA), "word-seats")
    seated = state.select("bucket", F.lit(-1).cast("long").alias("chunk"), "counts", "chances")
    answers = (
        texts.mapInArrow(_ask(contexts, buckets, False), question).unionByName(seated, allowMissingColumns=True).repartition("bucket").sortWithinPartitions("bucket", "chunk")
        .mapInArrow(_answer(width), "chunk long, bucket int, counts binary, chances binary")
    )
    per_chunk = answers.groupBy("chunk").agg(
        F.collect_list(F.struct("bucket", "counts", "chances")).alias("answers")  # of one chunk's words
    )
    return texts.join(per_chunk, "chunk").mapInArrow(
        _score(contexts, buckets, totals[0], trained),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; a tenth, chosen by a checksum of doc_id, is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    return score_texts(docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 10 == 0))
