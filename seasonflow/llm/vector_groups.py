"""Near-copies among embeddings, found through shared nearest pivots.

Every vector is described by its ``near`` closest reference directions, in order of closeness
(its pivot permutation).  An inverted list per pivot holds the vectors that name it; vectors
that share at least ``min_shared`` pivots are candidates, and the cosine in double precision
decides.  A pair can meet in several lists: the list of its smallest shared pivot reports it.

The references are seeded random directions, not members of the data, so that a large group
of near-copies cannot attract them and blur its own order.  With 1024 pivots, 12 of them per
vector and 2 shared, pairs at a cosine of 0.93 are found with a probability above 0.999 in 64
dimensions.  Equal vectors are one entry with a count; long lists are cut into pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonflow.llm.blocks import pair_cells
from seasonflow.llm.components import connected_components, merge_labels
from seasonflow.llm.staging import whole_groups, write_once
from seasonflow.sources.tables import read_table

MIN_COSINE = 0.93
PIVOTS = 1024
NEAR = 12
MIN_SHARED = 2
BLOCK_ROWS = 2048
SEED = 11


def usable_vector(vector: Column) -> Column:
    """True for vectors with finite components that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(column: pa.Array) -> np.ndarray:
    """A list column of equally long vectors as unit rows in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # keeps squares of extreme values finite
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _nearest_pivots(pivots: int, near: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        references: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = batch.column(1).value_lengths().to_numpy()
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                if size not in references:
                    drawn = np.random.default_rng(SEED + size).normal(size=(pivots, size))
                    references[size] = drawn / np.linalg.norm(drawn, axis=1, keepdims=True)
                for start in range(0, part.num_rows, 4096):
                    block = part.slice(start, 4096)
                    closeness = unit_rows(block.column(1)) @ references[size].T
                    nearest = np.argpartition(-closeness, near - 1, axis=1)[:, :near]
                    order = np.argsort(-np.take_along_axis(closeness, nearest, axis=1), axis=1, kind="stable")
                    named = np.take_along_axis(nearest, order, axis=1).astype(np.int32)
                    lists = pa.FixedSizeListArray.from_arrays(pa.array(named.ravel()), near).cast(pa.list_(pa.int32()))
                    yield pa.RecordBatch.from_arrays([block.column(0), lists], ["id", "pivots"])

    return run


def _cell_links(pivots: int, min_cosine: float, min_shared: int):
    """Within each cell of an inverted list: linked copies per vector and the smallest id of its group."""
    keys = ["group", "size", "pivot", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys, 20_000):
            changed = np.zeros(table.num_rows, dtype=bool)
            for key in keys:
                column = table[key].to_numpy()
                changed[1:] |= column[1:] != column[:-1]
            starts = np.append(0, np.flatnonzero(changed))
            for start, end in zip(starts.tolist(), [*starts[1:].tolist(), table.num_rows]):
                cell = table.slice(start, end - start).combine_chunks().to_batches()[0]
                found = links_in_cell(cell)
                if found is not None:
                    yield found

    def links_in_cell(cell: pa.RecordBatch) -> pa.RecordBatch | None:
        n = cell.num_rows
        ids, copies, block = (cell[c].to_numpy() for c in ("id", "copies", "block"))
        pivot, across = cell["pivot"][0].as_py(), cell["low"][0].as_py() != cell["high"][0].as_py()
        vectors = unit_rows(cell["vector"])
        if all((vectors[i:i + 512] @ vectors.T >= min_cosine).sum() == len(vectors[i:i + 512]) for i in range(0, n, 512)):
            return None  # every vector is close to itself only: nothing to count
        named = np.zeros((n, pivots), dtype=np.float32)
        named[np.repeat(np.arange(n), cell["pivots"].value_lengths().to_numpy()), cell["pivots"].flatten().to_numpy()] = 1
        before, after = named[:, :pivot], named[:, pivot + 1:]
        linked, labels = np.zeros(n, dtype=np.int64), np.arange(n)
        for start in range(0, n, 512):
            rows = slice(start, start + 512)
            first_shared = before[rows] @ before.T == 0  # no smaller pivot in common
            enough = after[rows] @ after.T >= min_shared - 1
            pair = first_shared & enough & (vectors[rows] @ vectors.T >= min_cosine)
            pair &= block[rows, None] != block[None, :] if across else True
            own = np.arange(start, min(start + 512, n))
            pair[own - start, own] = False
            linked[rows] = pair @ copies
            left, right = np.nonzero(pair)
            labels = merge_labels(labels, left + start, right)
        some = linked > 0
        if not some.any():
            return None
        smallest = np.full(n, np.iinfo(np.int64).max)
        np.minimum.at(smallest, labels, ids)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[some]), pa.array(linked[some]), pa.array(smallest[labels][some])], ["id", "linked", "target"]
        )

    return run


def vector_links(vectors: DataFrame, min_cosine: float = MIN_COSINE, pivots: int = PIVOTS, near: int = NEAR,
                 min_shared: int = MIN_SHARED, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links and groups of ``vectors`` (id long, group int, vector array), compared within a group only.

    Adds ``n_links`` (other rows linked directly) and ``component_id`` (smallest id reachable).
    Vectors that are null, zero or hold null or non-finite components, and rows without a group
    or an id, link with nothing.
    """
    usable = vectors.where(F.col("id").isNotNull() & F.col("group").isNotNull() & usable_vector(F.col("vector")))
    classes = write_once(
        usable.groupBy("group", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")),
        "vector-classes",
    )
    named = classes.select("id", "vector").mapInArrow(_nearest_pivots(pivots, near), "id long, pivots array<int>")
    lists = write_once(named, "pivots").withColumn("pivot", F.explode("pivots"))
    members = lists.join(classes, "id").withColumn("size", F.size("vector"))
    keys = ["group", "size", "pivot"]
    cells = pair_cells(members, keys, "id", block_rows).select(
        *keys, "low", "high", "block", "id", "copies", "pivots", "vector"
    )
    found = write_once(
        cells.repartition(*keys, "low", "high").sortWithinPartitions(*keys, "low", "high")
        .mapInArrow(_cell_links(pivots, min_cosine, min_shared), "id long, linked long, target long"),
        "vector-links",
    )
    groups = connected_components(found.select(F.col("id").alias("src"), F.col("target").alias("dst")))
    counted = (
        classes.join(found.groupBy("id").agg(F.sum("linked").alias("linked")), "id", "left")
        .join(groups, F.col("id") == F.col("node"), "left")
        .select("group", "vector", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
                F.coalesce("component", "id").alias("component_id"))
    )
    labelled = vectors.join(counted, ["group", "vector"], "left")
    own = F.when(F.col("id").isNotNull(), F.col("component_id"))
    return labelled.select(
        "id", "group", F.when(own.isNotNull(), F.col("n_links")).otherwise(0).cast("long").alias("n_links"),
        F.coalesce(own, "id").alias("component_id"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every embedding; of each group the vector with the smallest id is kept."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("int").alias("group"),
        F.col("embedding").alias("vector"),
    )
    return vector_links(vectors).select(
        F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )
