"""Nearest neighbours by inner product, along shifted space-filling curves.

Vectors are projected to a few dimensions and ordered along several Hilbert curves, each with
its own projection and shift, range-partitioned by curve key.  Consecutive vectors form windows;
a query and its neighbouring windows give it ``count`` candidates per curve, and the best
``count``-th score over the curves is a score that its true neighbours must reach.

The windows of the first curve then serve as an index.  Successive windows form a cell.  From the
centre and radius of a cell follows the highest inner product that any member can have with a query,
so a query is sent only to the cells that can reach its score; there the same bound picks the windows
that are merged and reranked on the original vectors.  The result is exact for any data; on clustered data
most cells never see a query, on data without any structure (where curve windows alone find few of the
neighbours) most are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seasonflow.llm.staging import write_once
from seasonflow.llm.vector_groups import usable_vector
from seasonflow.sources.tables import read_table

COUNT = 20
CURVES = 3
AXES = 4
AXIS_BITS = 12
WINDOW_ROWS = 256
CELL_ROWS = 16_384
MAX_CELLS = 100_000
SEED = 5


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of integer coordinates below ``2 ** bits``."""
    x = cells.astype(np.int64).T.copy()
    axes = len(x)
    for level in range(bits - 1, 0, -1):  # undo the reflections and swaps of the coarser levels
        low = (1 << level) - 1
        for i in range(axes):
            set_ = (x[i] >> level) & 1 == 1
            swap = np.where(set_, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(set_, low, swap)
            x[i] ^= swap
    for i in range(1, axes):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= flip
    keys = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(axes):
            keys = (keys << 1) | ((x[i] >> level) & 1)
    return keys


def dense_rows(column: pa.Array) -> np.ndarray:
    """A list column of equally long vectors as rows in double precision."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _curve_keys(curves: int, scale: float):
    """Repeat each vector once per curve, with its key there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            rows = dense_rows(batch.column(2))
            for curve in range(curves):
                drawn = np.random.default_rng([SEED, curve])
                projection = drawn.normal(size=(rows.shape[1], AXES))
                shift = drawn.uniform(0, 0.5, size=AXES)
                spread = 0.5 + np.arctan(rows @ projection / scale) / np.pi  # any real number to 0..1
                cells = ((spread + shift) / 1.5 * (1 << AXIS_BITS)).astype(np.int64).clip(0, (1 << AXIS_BITS) - 1)
                keys = pa.array(hilbert_keys(cells, AXIS_BITS))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), curve, np.int32)), keys, *batch.columns],
                    ["curve", "key", "id", "is_query", "vector"],
                )

    return run


def reachable(queries: np.ndarray, reached: np.ndarray, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """[query, ball]: whether a vector in the ball can have an inner product of ``reached`` with the query."""
    norms = np.sqrt((queries ** 2).sum(axis=1))
    return queries @ centres.T + norms[:, None] * radii >= (reached - _slack(reached))[:, None]


def _slack(reached: np.ndarray) -> np.ndarray:
    return 1e-9 * (1 + np.abs(reached, where=np.isfinite(reached), out=np.zeros(len(reached))))


def ball(rows: np.ndarray) -> tuple[np.ndarray, float]:
    """Centre and radius of a ball around all rows."""
    centre = rows.mean(axis=0)
    return centre, float(np.sqrt(((rows - centre) ** 2).sum(axis=1).max()))


def _windows(count: int, window_rows: int, cell_rows: int):
    """From vectors in curve order: windows and cells of the first curve, and what score each query has found.

    Rows are (kind 0: window with its cell, ids and vectors), (kind 1: query id and score) and (kind 2: cell with its
    radius as score and its centre as vector).
    """
    names = ["kind", "query_id", "score", "ids", "vectors", "cell"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, members = TaskContext.get().partitionId() << 32, []

        def pack(kind, query_id, score, ids, vectors, cells=None):
            types = [pa.int32(), pa.int64(), pa.float64(), pa.list_(pa.int64()), pa.list_(pa.float64()), pa.int64()]
            columns = (kind, query_id, score, ids, vectors, cells or [None] * len(kind))
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        def close_cell():
            nonlocal cell, members
            centre, radius = ball(np.concatenate(members))
            closed = pack([2], [None], [radius], [None], [centre], [cell])
            cell, members = cell + 1, []
            return closed

        def scores(left, own, right):
            _, ids, query, rows = own
            asked = np.flatnonzero(query)
            if len(asked) == 0:
                return None
            near = [w for w in (left, own, right) if w is not None and w[0] == own[0]]
            others = np.concatenate([w[1] for w in near])
            found = rows[asked] @ np.concatenate([w[3] for w in near]).T
            found[ids[asked][:, None] == others[None, :]] = -np.inf
            if len(others) < count:
                return None
            reached = np.partition(found, len(others) - count, axis=1)[:, len(others) - count]
            return pack([1] * len(asked), ids[asked], reached, [None] * len(asked), [None] * len(asked))

        def windows():
            held = None
            for batch in batches:
                if batch.num_rows == 0:
                    continue
                table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
                held = table.to_batches()[0]
                while held is not None and held.num_rows >= 2 * window_rows:
                    curve = held["curve"].to_numpy()
                    size = min(window_rows, int(np.searchsorted(curve, curve[0], side="right")))
                    yield held.slice(0, size)
                    held = held.slice(size)
            while held is not None and held.num_rows:
                curve = held["curve"].to_numpy()
                size = min(window_rows, int(np.searchsorted(curve, curve[0], side="right")))
                yield held.slice(0, size)
                held = held.slice(size)

        left = own = None
        for window in windows():
            right = (window["curve"][0].as_py(), window["id"].to_numpy(),
                     window["is_query"].to_numpy(zero_copy_only=False), dense_rows(window["vector"]))
            if right[0] == 0:
                yield pack([0], [None], [None], [right[1]], [right[3].ravel()], [cell])
                members.append(right[3])
                if sum(map(len, members)) >= cell_rows:
                    yield close_cell()
            if own is not None and (out := scores(left, own, right)) is not None:
                yield out
            left, own = own, right
        if own is not None and (out := scores(left, own, None)) is not None:
            yield out
        if members:
            yield close_cell()

    return run


def _send(cells: np.ndarray, centres: np.ndarray, radii: np.ndarray):
    """Repeat each query (query_id, score, vectors) once per cell that can reach its score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 128):
                part = batch.slice(start, 128)
                query, at = np.nonzero(reachable(dense_rows(part["vectors"]), part["score"].to_numpy(), centres, radii))
                for low in range(0, len(query), 4096):
                    sent = part.take(pa.array(query[low:low + 4096]))
                    yield pa.RecordBatch.from_arrays([pa.array(cells[at[low:low + 4096]]), *sent.columns], ["cell", *sent.schema.names])

    return run


def _rerank(count: int):
    """Per cell (windows first, then queries): the best members of its windows for each query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, ids, rows, index = None, [], [], None

        def prepare():
            centres, radii = map(np.array, zip(*map(ball, rows)))
            window = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
            return centres, radii, window, np.concatenate(ids), np.concatenate(rows)

        def search(query_ids, queries, reached):
            centres, radii, window, members, vectors = index
            slack = _slack(reached)
            use = reachable(queries, reached, centres, radii).any(axis=0)[window]
            members, vectors, window = members[use], vectors[use], window[use]
            found = queries @ vectors.T
            q, m = np.nonzero((found >= (reached - slack)[:, None]) & (query_ids[:, None] != members[None, :]))
            # summed anew in a fixed order, so that equal vectors have equal scores
            exact = np.concatenate([np.zeros(0)] + [
                (queries[q[i:i + 65_536]] * vectors[m[i:i + 65_536]]).sum(axis=1) for i in range(0, len(q), 65_536)
            ])
            order = np.lexsort((members[m], -exact, q))
            q, m, exact = q[order], m[order], exact[order]
            rank = np.arange(len(q)) - np.searchsorted(q, q)
            best = rank < count
            return pa.RecordBatch.from_arrays(
                [pa.array(query_ids[q[best]]), pa.array(members[m[best]]), pa.array(exact[best])],
                ["query_id", "vec_id", "score"],
            )

        for batch in batches:
            cells = batch["cell"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(cells)) + 1).tolist(), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                part = batch.slice(start, end - start)
                if cells[start] != cell:
                    cell, ids, rows, index = cells[start], [], [], None
                kinds = part["kind"].to_numpy()
                for i in np.flatnonzero(kinds == 0).tolist():
                    own = part["ids"][i].values.to_numpy()
                    ids.append(own)
                    rows.append(part["vectors"][i].values.to_numpy().reshape(len(own), -1))
                asked = part.filter(pa.array(kinds == 1))
                if asked.num_rows and rows:
                    index = index or prepare()
                    for at in range(0, asked.num_rows, 128):
                        block = asked.slice(at, 128)
                        yield search(block["query_id"].to_numpy(), dense_rows(block["vectors"]), block["score"].to_numpy())

    return run


def _sent_queries(usable: DataFrame, found: DataFrame) -> DataFrame:
    """The queries with the score they have reached, once per cell that they need."""
    balls = found.where("kind = 2").select("cell", "score", "vectors").collect()  # about MAX_CELLS at most, however many vectors
    reached = found.where("kind = 1").groupBy("query_id").agg(F.max("score").alias("score"))
    queries = usable.where("is_query").select(
        F.col("id").alias("query_id"), F.col("vector").cast("array<double>").alias("vectors")
    ).join(reached, "query_id", "left").select("query_id", F.coalesce("score", F.lit(float("-inf"))).alias("score"), "vectors")
    index = [np.array([b[c] for b in balls]) for c in ("cell", "vectors", "score")]
    sent = queries.mapInArrow(_send(*index), "cell long, query_id long, score double, vectors array<double>")
    return sent.select("cell", F.lit(1).alias("kind"), "query_id", "score", F.lit(None).cast("array<long>").alias("ids"), "vectors")


def nearest(vectors: DataFrame, is_query: Column, count: int = COUNT, curves: int = CURVES,
            window_rows: int = WINDOW_ROWS, cell_rows: int = CELL_ROWS) -> DataFrame:
    """The ``count`` rows with the largest inner product for each query among ``vectors`` (id, vector).

    Returns (query_id, rank from 1, vec_id, score), ties to the smaller id; a query never finds its own
    id.  Vectors are of one length; those that are null, zero or hold null or non-finite components,
    and rows without an id, take no part.
    """
    usable = vectors.where(F.col("id").isNotNull() & usable_vector(F.col("vector"))).select(
        "id", is_query.alias("is_query"), "vector"
    )
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    total, rows = usable.agg(F.avg(square), F.count(F.lit(1))).first()
    scale = float(np.sqrt(total)) if total else 1.0
    ordered = (
        usable.mapInArrow(_curve_keys(curves, scale), "curve int, key long, id long, is_query boolean, vector array<float>")
        .repartitionByRange("curve", "key").sortWithinPartitions("curve", "key", "id")
    )
    found = write_once(
        ordered.mapInArrow(_windows(count, window_rows, max(cell_rows, rows // MAX_CELLS)),
                           "kind int, query_id long, score double, ids array<long>, vectors array<double>, cell long"),
        "curve-windows",
    )
    windows = found.where("kind = 0").select("cell", "kind", "query_id", "score", "ids", "vectors")
    best = (
        windows.unionByName(_sent_queries(usable, found)).repartition("cell").sortWithinPartitions("cell", "kind")
        .mapInArrow(_rerank(count), "query_id long, vec_id long, score double")
    )
    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= count).select(
        "query_id", "rank", "vec_id", "score"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")
    )
    return nearest(vectors, F.col("id") % 20 == 0)
