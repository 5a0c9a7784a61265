"""Connected components of very large link tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonflow.llm.staging import write_once
from seasonflow.operators.joins import HOT_GROUP_ROWS, with_group_values


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Join the groups of linked items; a label is the smallest index of its group.

    ``labels`` must come from an earlier call or be ``arange``; links inside a group are free.
    """
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while True:
            further = labels[labels]
            if np.array_equal(further, labels):
                break
            labels = further


def connected_components(links: DataFrame, hot_links: int = HOT_GROUP_ROWS) -> DataFrame:
    """(node, component) for every node of ``links`` (src, dst): the smallest node it reaches.

    Alternates two steps until nothing changes: hang every larger neighbour of a node on the
    node's smallest neighbour, then hang a node and its smaller neighbours on the smallest.
    The table never outgrows its input, rounds grow with the logarithm of the longest path,
    and each round is written to shared storage.  Minima are formed where the links are
    read.  They go back to the links by a join; nodes with more than ``hot_links`` links get theirs by broadcast, so
    that the links of one node stay spread over tasks.
    """
    links = links.where("src <> dst").select(
        F.greatest("src", "dst").alias("child"), F.least("src", "dst").alias("parent")
    )
    links, before = write_once(links.distinct(), "links"), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("child", "parent").cast("decimal(38,0)"))).first()
        if state[0] == 0 or tuple(state) == before:
            return links.select(F.col("child").alias("node"), F.col("parent").alias("component")).unionByName(
                links.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
            )
        before = tuple(state)
        both = links.unionByName(links.select(F.col("parent").alias("child"), F.col("child").alias("parent")))
        lowest = both.groupBy("child").agg(F.least(F.min("parent"), F.col("child")).alias("root"), F.count(F.lit(1)).alias("n"))
        hung = (
            with_group_values(both.where("parent > child"), lowest, ["child"], hot_rows=hot_links, total=2 * state[0])
            .select(F.col("parent").alias("child"), F.col("root").alias("parent")).distinct()
        )
        lowest = hung.groupBy("child").agg(F.min("parent").alias("root"), F.count(F.lit(1)).alias("n"))
        moved = (
            with_group_values(hung, lowest, ["child"], hot_rows=hot_links, total=2 * state[0])
            .where("parent <> root").select(F.col("parent").alias("child"), "root")
        )
        links = write_once(
            moved.unionByName(lowest.select("child", "root")).select("child", F.col("root").alias("parent")).distinct(), "links"
        )
