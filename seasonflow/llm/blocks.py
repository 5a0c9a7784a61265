"""Pairwise work inside groups, cut into cells of bounded size.

Comparing all members of a group is one task's work as long as the group is small.
A large group is cut into blocks of members by a hash; every pair of blocks is a cell
of its own, so any two members meet in exactly one cell of another pair of blocks, or in
all cells of their common block.  No task holds more than two blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_cells(rows: DataFrame, keys: list[str], member: str, block_rows: int) -> DataFrame:
    """Repeat each row once per cell it takes part in; adds ``block``, ``low`` and ``high``.

    ``keys`` name the group, ``member`` tells its members apart.  Groups of one row have no
    pair and are left out.  Cells with ``low == high`` hold one block; others hold two.
    """
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size")).where("_size > 1")
    blocks = F.ceil(F.col("_size") / F.lit(block_rows)).cast("int")
    own = F.pmod(F.xxhash64(F.col(member), F.lit(7)), F.col("_blocks")).cast("int")
    return (
        rows.join(sizes, keys)
        .withColumn("_blocks", blocks)
        .withColumn("block", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("low", F.least("block", "_other"))
        .withColumn("high", F.greatest("block", "_other"))
        .drop("_size", "_blocks", "_other")
    )
