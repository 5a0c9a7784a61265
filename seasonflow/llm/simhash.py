"""Near-copies of documents: SimHash fingerprints linked within a few bits.

A document's fingerprint has 64 bits; a bit is set when more than half of the hashes of
its word shingles have it set.  Texts that share most shingles differ in few bits, and
documents whose fingerprints lie within ``max_bits`` belong together, also through others.

Finding the links never compares everything with everything.  The 64 bits are cut into
``max_bits + 2`` fields; two fingerprints within the radius agree in at least two of them,
so every pair of fields makes one shard key and all partners meet in some shard.  In each
shard a BK-tree keeps its fingerprints: the children of a node are keyed by their Hamming
distance to it, and a search for partners within the radius ``r`` of a fingerprint at
distance ``d`` from a node only follows the edges ``d - r`` to ``d + r``.  The trees of
many small shards are built and searched together with array operations.

Equal fingerprints are one node from the start, so thousands of copies cost one entry.
Shards above ``block_rows`` fingerprints are cut into pairs of blocks (see blocks.py).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonflow.llm.blocks import pair_cells
from seasonflow.llm.components import connected_components, merge_labels
from seasonflow.llm.staging import unused_name, whole_groups, write_once
from seasonflow.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
BLOCK_ROWS = 32_768

LOWER_ASCII = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# SPREAD[b] holds the eight bits of the byte b in eight separate bytes, lowest bit first
SPREAD = np.packbits(
    np.pad(np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")[:, :, None],
           ((0, 0), (0, 0), (0, 7))),
    axis=2, bitorder="little",
).reshape(256, 8).copy().view(np.uint64).ravel()


def shingle_hashes(text: bytes, shingle_words: int) -> list[int]:
    """XXH64 of every run of ``shingle_words`` lower-cased words, repeats included."""
    import xxhash

    words = text.translate(LOWER_ASCII).split()  # splits at blanks and the controls 9 to 13
    if not words:
        return []
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return [xxhash.xxh64_intdigest(joined, HASH_SEED)]
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = shingle_words - 1
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], HASH_SEED) for a, b in zip(starts[:-last or None].tolist(), ends[last:].tolist())]


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One 64-bit value per document: the bits set in over half of its hashes (0 for none).

    ``hashes`` holds the documents' hashes one after the other, ``counts`` how many each has.
    """
    result = np.zeros(len(counts), dtype=np.uint64)
    filled = np.flatnonzero(counts)
    if len(filled) == 0:
        return result
    sizes = counts[filled]
    starts = np.cumsum(sizes) - sizes
    # at most 255 hashes per run, so that a byte can count each bit
    runs = -(-sizes // 255)
    run_doc = np.repeat(np.arange(len(filled)), runs)
    run_starts = starts[run_doc] + 255 * (np.arange(len(run_doc)) - (np.cumsum(runs) - runs)[run_doc])
    octets = hashes.view(np.uint8).reshape(-1, 8)
    set_bits = np.empty((len(run_starts), 64), dtype=np.int64)
    for k in range(8):
        set_bits[:, 8 * k:8 * k + 8] = np.add.reduceat(SPREAD[octets[:, k]], run_starts).view(np.uint8).reshape(-1, 8)
    totals = np.add.reduceat(set_bits, np.cumsum(runs) - runs, axis=0)
    bits = (2 * totals > sizes[:, None]).astype(np.uint8)
    result[filled] = np.packbits(bits, axis=1, bitorder="little").view(np.uint64).ravel()
    return result


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of every row; null and blank texts have 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, counts, parts, pending = [], [], [], 0
            done = 0

            def flush():
                nonlocal pending, done
                hashes = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
                values.append(majority_bits(hashes, np.array(counts[done:], dtype=np.int64)))
                parts.clear()
                pending, done = 0, len(counts)

            for value in batch.column(1):
                text = value.as_py() or b""
                hashes = shingle_hashes(text, shingle_words)
                counts.append(len(hashes))
                parts.append(np.fromiter(hashes, np.uint64, len(hashes)))
                pending += len(hashes)
                if pending > 500_000:
                    flush()
            flush()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(values).view(np.int64))], ["doc_id", "fingerprint"]
            )

    return docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string").cast("binary")).mapInArrow(
        run, "doc_id long, fingerprint long"
    )


def shard_keys(fingerprint: Column, max_bits: int) -> Column:
    """Keys under which fingerprints within ``max_bits`` of each other meet at least once."""
    fields = max_bits + 2
    edges = [64 * i // fields for i in range(fields + 1)]
    part = [
        F.shiftrightunsigned(fingerprint, edges[i]).bitwiseAND(F.lit((1 << (edges[i + 1] - edges[i])) - 1))
        for i in range(fields)
    ]
    keys = [
        F.shiftleft(F.lit(n).cast("long"), 56)
        .bitwiseOR(F.shiftleft(part[i], edges[j + 1] - edges[j])).bitwiseOR(part[j])
        for n, (i, j) in enumerate(combinations(range(fields), 2))
    ]
    return F.array(*keys)


class BKForest:
    """BK-trees over many shards at once; ``tree`` gives each fingerprint's shard, in order.

    Fingerprints of one tree differ.  ``edge[i]`` is the distance of node ``i`` to its parent;
    the children of all nodes lie in one array sorted by (parent, edge).
    """

    def __init__(self, tree: np.ndarray, values: np.ndarray):
        n = len(values)
        self.values = values
        self.parent = np.full(n, -1, dtype=np.int64)
        self.edge = np.zeros(n, dtype=np.int64)
        self.levels: list[np.ndarray] = []
        waiting, group, above = np.arange(n), tree.astype(np.int64), None
        self.root = np.zeros(n, dtype=np.int64)
        while len(waiting):
            # the first waiting item of every (parent, distance) group becomes that child
            _, first, member = np.unique(group, return_index=True, return_inverse=True)
            nodes = waiting[first]
            if above is None:
                self.root[waiting] = nodes[member]
            else:
                self.parent[nodes], self.edge[nodes] = group[first] // 65, group[first] % 65
            self.levels.append(nodes)
            above = nodes[member]
            rest = np.ones(len(waiting), dtype=bool)
            rest[first] = False
            waiting, above = waiting[rest], above[rest]
            group = above * 65 + np.bitwise_count(values[waiting] ^ values[above])
        inner = np.flatnonzero(self.parent >= 0)
        keys = self.parent[inner] * 65 + self.edge[inner]
        order = np.argsort(keys, kind="stable")
        self.child_keys, self.children = keys[order], inner[order]

    def groups(self, radius: int, visits: int = 2_000_000) -> np.ndarray:
        """Smallest item index that each item reaches over steps of at most ``radius`` bits.

        Subtrees that already lie in the searching item's own group are skipped whole.
        """
        n = len(self.values)
        inner = self.parent >= 0
        near = np.flatnonzero(inner & (self.edge <= radius))
        labels = merge_labels(np.arange(n), near, self.parent[near])
        size = np.bincount(self.root, minlength=n)[self.root]
        slices = np.flatnonzero(np.diff(np.cumsum(size) // visits, prepend=-1))
        low, high = self._label_range(labels)
        for start, end in zip(slices, [*slices[1:], n]):
            query = np.arange(start, end)
            node = self.root[query]
            found_a, found_b = [], []
            while len(query):
                own = labels[query]
                open_ = (low[node] != own) | (high[node] != own)
                query, node, own = query[open_], node[open_], own[open_]
                distance = np.bitwise_count(self.values[query] ^ self.values[node]).astype(np.int64)
                hit = (distance <= radius) & (labels[node] != own)
                found_a.append(query[hit])
                found_b.append(node[hit])
                left = np.searchsorted(self.child_keys, node * 65 + np.maximum(distance - radius, 1))
                right = np.searchsorted(self.child_keys, node * 65 + np.minimum(distance + radius, 64), side="right")
                width = right - left
                query = np.repeat(query, width)
                offset = np.arange(len(query)) - np.repeat(np.cumsum(width) - width, width)
                node = self.children[np.repeat(left, width) + offset]
            a, b = np.concatenate(found_a), np.concatenate(found_b)
            if len(a):
                labels = merge_labels(labels, a, b)
                low, high = self._label_range(labels)
        return labels

    def _label_range(self, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Smallest and largest group label in the subtree of each node."""
        low, high = labels.copy(), labels.copy()
        for nodes in reversed(self.levels[1:]):
            np.minimum.at(low, self.parent[nodes], low[nodes])
            np.maximum.at(high, self.parent[nodes], high[nodes])
        return low, high


def _shard_links(max_bits: int):
    """Per shard, links from each document to the smallest one of its group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["shard", "low", "high"], 200_000):
            keys = np.stack([table[c].to_numpy() for c in ("shard", "low", "high")])
            tree = np.cumsum(np.any(np.diff(keys, axis=1, prepend=keys[:, :1]) != 0, axis=0))
            ids = table["doc_id"].to_numpy()
            labels = BKForest(tree, table["fingerprint"].to_numpy().view(np.uint64)).groups(max_bits)
            smallest = np.full(len(ids), np.iinfo(np.int64).max)
            np.minimum.at(smallest, labels, ids)
            target = smallest[labels]
            linked = target != ids
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(target[linked])], ["src", "dst"])

    return run


def fingerprint_groups(prints: DataFrame, max_bits: int = MAX_BITS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``component_id`` to (doc_id, fingerprint): the smallest doc_id reachable by links.

    Rows without a doc_id link nothing themselves; they belong to the group of the documents with
    the same fingerprint, or to none.
    """
    classes = write_once(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "fingerprint-classes")
    shards = classes.where("doc_id IS NOT NULL").withColumn(
        "shard", F.explode(shard_keys(F.col("fingerprint"), max_bits))
    )
    cells = pair_cells(shards, ["shard"], "fingerprint", block_rows).select("shard", "low", "high", "fingerprint", "doc_id")
    links = (
        cells.repartition("shard", "low", "high").sortWithinPartitions("shard", "low", "high")
        .mapInArrow(_shard_links(max_bits), "src long, dst long")
    )
    groups = connected_components(links)
    named = classes.join(groups, classes["doc_id"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id")
    )
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and group of every document.

    Null and blank texts have the fingerprint zero and link like any other.
    """
    docs = read_table(spark, data_dir, "documents")
    prints = write_once(fingerprints(docs), "fingerprints")
    return fingerprint_groups(prints).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """Documents without their near-copies: of each group one row with the smallest doc_id.

    Rows are numbered, so repeated rows are copies of each other and different texts under one
    doc_id are judged apart.  Rows without a doc_id cannot be named as copies and stay.
    """
    row = unused_name(docs, "_row")
    number = F.when(F.col("doc_id").isNotNull(), F.monotonically_increasing_id())
    numbered = write_once(docs.withColumn(row, number), "numbered-documents")  # the numbers must not change between reads
    prints = write_once(fingerprints(numbered, row), "fingerprints")
    groups = fingerprint_groups(prints).where("doc_id IS NOT NULL").select(F.col("doc_id").alias("_row"), "component_id")
    groups = write_once(groups.join(numbered.select(F.col(row).alias("_row"), F.col("doc_id").alias("_id")), "_row"), "numbered-groups")
    first = groups.groupBy("component_id").agg(F.min(F.struct("_id", "_row")).alias("first")).select("first._row")
    copies = groups.join(first, "_row", "left_anti").select(F.col("_row").alias(row))
    return numbered.join(copies, row, "left_anti").select(*docs.columns)
