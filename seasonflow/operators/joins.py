"""Joins of weekly facts with master and parameter tables.

Masters are catalogs that grow with the business, not with the fact volume.  A side
is broadcast only after a count proves it small in rows and in bytes; otherwise Spark plans a shuffle join, and adaptive execution
may still switch to a broadcast once it measures the real size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType

from seasonflow.session import stage

BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024
HOT_GROUP_ROWS = 5_000_000
MAX_HOT_GROUPS = 100_000
ROWS_PER_TASK = 250_000


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` to as many tasks as ``rows`` rows need, at least one per core.

    Sorts, windows and aggregates by these keys follow without another shuffle.  Tasks of automatic size hold more
    rows the larger the input is; here only their number grows.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))
    return df.repartition(tasks, *keys)


def groups_fit_tasks(df: DataFrame, *keys: str) -> bool:
    """Whether no group of ``keys`` holds more rows than ``spread`` plans for a task.

    Counts are combined within each partition first, so few rows move for the check.
    """
    largest = df.groupBy(*keys).count().agg(F.max("count")).first()[0]
    return (largest or 0) <= ROWS_PER_TASK


def _row_bytes(df: DataFrame) -> Column:
    """Size of a row in Spark's binary row format: 8 bytes per field, plus strings
    and binaries rounded up to 8 bytes, plus 8 bytes per element and a header for
    arrays of fixed-width values."""
    size = F.lit(8 * len(df.schema.fields)).cast("bigint")
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (StringType, BinaryType)):
            n = F.coalesce(F.octet_length(c), F.lit(0))
            size = size + F.ceil(n / F.lit(8)) * F.lit(8)
        elif isinstance(field.dataType, ArrayType):
            size = size + F.lit(16) + F.greatest(F.coalesce(F.size(c), F.lit(0)), F.lit(0)) * F.lit(8)
    return size


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows holding at most ``max_bytes``.

    Counts are combined within each partition first, so no rows move for the check.
    """
    rows, size = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(_row_bytes(df)), F.lit(0))).first()
    return rows <= max_rows and size <= max_bytes


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``df`` with a broadcast hint when proven small, else unchanged."""
    return F.broadcast(df) if is_small(df, max_rows, max_bytes) else df


def with_master(facts: DataFrame, master: DataFrame, on: Sequence[tuple[str, str]] | Column,
                how: str = "left", max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Attach master columns to facts; ``on`` pairs (fact column, master column)."""
    side = small_side(master, max_rows)
    if isinstance(on, Column):
        cond = on
    else:
        cond = None
        for fc, mc in on:
            c = facts[fc] == side[mc]
            cond = c if cond is None else cond & c
    return facts.join(side, cond, how)


def semi_join_values(facts: DataFrame, values: DataFrame, fact_col: str, value_col: str,
                     max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Facts whose ``fact_col`` equals some ``value_col`` of ``values`` (each kept once)."""
    side = small_side(values.select(F.col(value_col).alias("_v")).distinct(), max_rows)
    return facts.join(side, facts[fact_col] == side["_v"], "left_semi")


def with_group_values(rows: DataFrame, groups: DataFrame, keys: Sequence[str], size: str = "n",
                      hot_rows: int = HOT_GROUP_ROWS, total: int | None = None) -> DataFrame:
    """Rows with the values that ``groups`` holds for their group (inner join).

    ``groups`` has one row per group, with its number of rows in ``size``.  A shuffle by
    ``keys`` would put a group into one task, so groups above ``hot_rows`` rows get their
    values by broadcast and their rows stay in the tasks that read them.  ``total`` is the sum
    of ``size`` when the caller knows it; else the rows are counted.
    """
    keys = list(keys)
    total = rows.count() if total is None else total
    if total <= hot_rows:
        return rows.join(groups, keys)
    groups = stage(groups, "group-values")
    # at most MAX_HOT_GROUPS groups can exceed this size, so the broadcast side is bounded
    is_hot = F.col(size) > max(hot_rows, total // MAX_HOT_GROUPS)
    hot = small_side(groups.filter(is_hot))
    ordinary = rows.join(small_side(groups.filter(is_hot).select(*keys)), keys, "left_anti")
    return rows.join(hot, keys).unionByName(ordinary.join(groups.filter(~is_hot), keys))
