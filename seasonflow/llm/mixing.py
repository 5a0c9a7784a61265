"""How often to use each document so that every source gets its share of a training mix.

Sources can overlap: a document may count for several of them.  Documents with the same set
of sources are interchangeable, so the plan works on these membership patterns, of which
there are as many as the catalog of sources allows, never on documents:

1. Sizes are summed per pattern.
2. Each source gets a quota: its weight's share of the budget, at most ``max_repeats`` times
   its own size; what a full source cannot take is shared again among the others by weight.
3. A min-cost flow sends the patterns' words to the quotas.  Using a document once costs
   nothing, each further use costs more (convex costs), so nothing repeats while unused
   text is left.  Costs sit on the first edge of every path only, so the cheapest flow is
   a sequence of maximum flows, one per repetition.
4. Within a pattern every document is used equally often, and the remainder goes to a seeded
   selection.  Documents fall into classes by size and buckets by a hash of their id; larger
   classes are filled first and the small documents make up for what those over- or undershot.
   The same input and seed select the same documents.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonflow.llm.staging import write_once
from seasonflow.sources.tables import read_table

SOURCE_WEIGHTS = (3, 1, 2)
BUDGET = 1.5
MAX_REPEATS = 2
SEED = 20_240_601
BUCKETS = 4096

WORDS = r"[^\x20\x09-\x0D]+"


def text_size(text: Column) -> Column:
    """Number of words between blanks and the controls 9 to 13; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def cycling_weights(sources: list[str | None]) -> dict[str | None, float]:
    """Weights 3, 1, 2, 3, ... in code point order, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: float(SOURCE_WEIGHTS[i % len(SOURCE_WEIGHTS)]) for i, s in enumerate(ordered)}


def share_budget(sizes: dict, weights: dict, budget: float, max_repeats: int) -> dict:
    """Quota per source: budget by weight, capped at ``max_repeats`` times its size, the excess reshared."""
    quota, open_, left = {}, set(sizes), float(budget)
    while open_:
        unit = left / (sum(weights[s] for s in open_) or 1.0)
        full = {s for s in open_ if unit * weights[s] >= max_repeats * sizes[s]}
        if not full:
            return quota | {s: unit * weights[s] for s in open_}
        quota |= {s: float(max_repeats * sizes[s]) for s in full}
        left = max(0.0, left - sum(quota[s] for s in full))
        open_ -= full
    return quota


class _Flow:
    """Maximum flow by shortest augmenting levels; capacities can be raised between calls."""

    def __init__(self, nodes: int):
        self.edges: list[list[int]] = [[] for _ in range(nodes)]
        self.to: list[int] = []
        self.room: list[int] = []

    def add(self, a: int, b: int, room: int) -> int:
        for x, y, r in ((a, b, room), (b, a, 0)):
            self.edges[x].append(len(self.to))
            self.to.append(y)
            self.room.append(r)
        return len(self.to) - 2

    def augment(self, source: int, sink: int) -> None:
        while True:
            level = {source: 0}
            queue = deque([source])
            while queue:
                x = queue.popleft()
                for e in self.edges[x]:
                    if self.room[e] > 0 and self.to[e] not in level:
                        level[self.to[e]] = level[x] + 1
                        queue.append(self.to[e])
            if sink not in level:
                return
            tried, path, x = dict.fromkeys(level, 0), [], source
            while True:
                if x == sink:
                    moved = min(self.room[e] for e in path)
                    for e in path:
                        self.room[e] -= moved
                        self.room[e ^ 1] += moved
                    path, x = [], source
                    continue
                while tried[x] < len(self.edges[x]):
                    e = self.edges[x][tried[x]]
                    if self.room[e] > 0 and level.get(self.to[e]) == level[x] + 1:
                        break
                    tried[x] += 1
                if tried[x] < len(self.edges[x]):
                    path.append(self.edges[x][tried[x]])
                    x = self.to[path[-1]]
                elif path:
                    x = self.to[path.pop() ^ 1]
                    tried[x] += 1
                else:
                    break


def route(patterns: list[tuple[tuple, int]], quota: dict, max_repeats: int) -> list[int]:
    """Words to take from each pattern (members, size), at most ``max_repeats`` times its size."""
    place = {s: 2 + len(patterns) + i for i, s in enumerate(quota)}
    flow = _Flow(2 + len(patterns) + len(quota))
    supply = [flow.add(0, 2 + i, 0) for i in range(len(patterns))]
    for i, (members, size) in enumerate(patterns):
        for s in members:
            flow.add(2 + i, place[s], max_repeats * size)
    for s, words in quota.items():
        flow.add(place[s], 1, round(words))
    for _ in range(max_repeats):
        for edge, (_, size) in zip(supply, patterns):
            flow.room[edge] += size
        flow.augment(0, 1)
    return [flow.room[edge ^ 1] for edge in supply]


def _bucket_limits(rows: pd.DataFrame) -> pd.DataFrame:
    """For one pattern, the bucket below which documents of each size class are selected."""
    need, left, limits = float(rows["need"].iloc[0]), float(rows["words"].sum()), []
    for size_class in sorted(rows["size_class"].unique(), reverse=True):
        own = rows[rows["size_class"] == size_class].sort_values("bucket")
        total = np.concatenate([[0], own["words"].to_numpy().cumsum()])
        want = need * total[-1] / left if left else 0.0
        taken = int(np.argmin(np.abs(total - want)))
        after = own["bucket"].iloc[taken - 1] + 1 if taken else 0
        limits.append((rows["pattern"].iloc[0], size_class, int(after)))
        need, left = need - total[taken], left - total[-1]
    return pd.DataFrame(limits, columns=["pattern", "size_class", "limit"])


def plan_mix(docs: DataFrame, weights: Callable[[list], dict] = cycling_weights, budget: float = BUDGET,
             max_repeats: int = MAX_REPEATS, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of ``docs`` (doc_id, sources array<string>, size long).

    Returns the selection (pattern, size_class, limit, repeats): a document is used ``repeats``
    times, and once more when its bucket lies below ``limit``; and the sources' sizes and quotas
    (source, source_size, target).  Null is a source like any other; repeated sources of a
    document count once; documents of size 0 are used ``repeats`` times.
    """
    spark = docs.sparkSession
    keyed = _with_keys(docs, seed)
    found = keyed.groupBy("pattern").agg(F.sum("size").alias("size"), F.first("members").alias("members")).collect()
    patterns = sorted(((r["pattern"], tuple(r["members"]), r["size"]) for r in found), key=lambda p: p[0])
    sizes: dict = {}
    for _, members, size in patterns:
        for s in members:
            sizes[s] = sizes.get(s, 0) + size
    quota = share_budget(sizes, weights(list(sizes)), budget * sum(p[2] for p in patterns), max_repeats)
    taken = route([(members, size) for _, members, size in patterns], quota, max_repeats)
    plan = [(key, words // size if size else 1, words % size if size else 0)
            for (key, _, size), words in zip(patterns, taken)]
    plan_table = spark.createDataFrame(plan, "pattern string, repeats long, need long")
    limits = (
        keyed.where("size > 0").groupBy("pattern", "size_class", "bucket").agg(F.sum("size").alias("words"))
        .join(plan_table, "pattern").groupBy("pattern").applyInPandas(
            _bucket_limits, "pattern string, size_class int, limit int"
        )
    )
    selection = limits.join(plan_table.drop("need"), "pattern")
    sources = spark.createDataFrame(
        [(s, sizes[s], float(quota[s])) for s in quota], "source string, source_size long, target double"
    )
    return selection, sources


def _with_keys(docs: DataFrame, seed: int, *columns: Column) -> DataFrame:
    """Size, membership pattern, size class and bucket of each document, beside ``columns``."""
    members = F.array_sort(F.array_distinct("sources"))
    return docs.select(
        *columns, "size", members.alias("members"), F.to_json(members).alias("pattern"),
        F.when(F.col("size") > 0, F.floor(F.log2("size"))).cast("int").alias("size_class"),
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BUCKETS)).cast("int").alias("bucket"),
    )


def copies_per_document(docs: DataFrame, selection: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``copies``, how often the mix uses a document, to the rows of ``docs``.

    A column of that name is replaced; all others keep their values.
    """
    keyed = _with_keys(docs, seed, F.struct(*[c for c in docs.columns if c != "copies"]).alias("document"))
    # a row per membership pattern and size class: as many as the source catalog allows
    chosen = keyed.join(selection, ["pattern", "size_class"], "left")
    copies = F.coalesce(F.col("repeats") + (F.col("bucket") < F.col("limit")).cast("long"), F.lit(1))
    return chosen.withColumn("copies", copies).select("document.*", "copies")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document, beside its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    sized = write_once(
        docs.select(F.col("doc_id").cast("long"), F.array(F.col("source").cast("string")).alias("sources"),
                    text_size(F.col("text")).alias("size")),
        "document-sizes",
    )
    selection, sources = plan_mix(sized)
    mixed = copies_per_document(sized, write_once(selection, "selection"))
    return mixed.join(sources, F.col("sources")[0].eqNullSafe(F.col("source")), "left").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source"
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, source, ...) as the mix uses them: left out, once or repeated."""
    columns = docs.columns
    sized = docs.select(
        *[F.col(c).alias(f"_in_{i}") for i, c in enumerate(columns)], F.col("doc_id").cast("long").alias("doc_id"),
        F.array(F.col("source").cast("string")).alias("sources"), text_size(F.col("text")).alias("size"),
    )
    selection, _ = plan_mix(write_once(sized.select("doc_id", "sources", "size"), "document-sizes"))
    used = copies_per_document(sized, write_once(selection, "selection")).where("copies > 0")
    repeated = used.withColumn("_use", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select(*[F.col(f"_in_{i}").alias(c) for i, c in enumerate(columns)])
