"""Following links to their end, in a number of steps that grows with the logarithm of the longest chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonflow.session import stage


def chain_ends(links: DataFrame) -> DataFrame:
    """(node, end, steps) of every row of ``links`` (node, next): where its chain ends and how many links away.

    ``next`` is another node, or null at the end of a chain; nodes are unique and chains hold no circle.  In every round each
    node takes over the link of the node it points to, so the distance covered doubles (pointer jumping).
    """
    ends = stage(links.select(
        "node", F.coalesce("next", "node").alias("end"), F.when(F.col("next").isNull(), 0).otherwise(1).alias("steps")), "chain-ends")
    while True:
        further = ends.select(F.col("node").alias("end"), F.col("end").alias("_end"), F.col("steps").alias("_steps"))
        jumped = stage(ends.join(further, "end").select(
            "node", F.col("_end").alias("end"), (F.col("steps") + F.col("_steps")).alias("steps"), "_steps"), "chain-ends")
        ends = jumped.drop("_steps")
        if jumped.filter("_steps > 0").isEmpty():
            return ends
