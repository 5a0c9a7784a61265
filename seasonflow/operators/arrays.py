"""Series held as array columns: nesting, sizes, extremes, filtering and sorting.

Arrays are built from weekly series, whose length is bounded by the number of
weeks; raw, unbounded groups are never collected into one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def nest_rows(df: DataFrame, keys: Sequence[str], order: str, fields: Sequence[str],
              name: str = "weeks") -> DataFrame:
    """One row per key with its rows as a list of structs sorted by ``order``."""
    item = F.struct(*[F.col(f) for f in [order, *[f for f in fields if f != order]]])
    return df.groupBy(*keys).agg(F.array_sort(F.collect_list(item)).alias(name))


def series_values(df: DataFrame, keys: Sequence[str], order: str, value: str,
                  name: str = "volumes") -> DataFrame:
    """One row per key with its values ordered by ``order``."""
    nested = nest_rows(df, keys, order, [value], "_rows")
    return nested.select(*keys, F.transform("_rows", lambda r: r[value]).alias(name))


def with_array_stats(df: DataFrame, values: str = "volumes") -> DataFrame:
    return df.select(
        "*",
        F.size(values).cast("int").alias("n"),
        F.array_min(values).alias("min_volume"),
        F.array_max(values).alias("max_volume"),
    )


def drop_minimum(values: str = "volumes"):
    """The array without every element equal to its minimum."""
    return F.filter(F.col(values), lambda x: x != F.array_min(F.col(values)))


def sorted_both(values: str = "volumes"):
    return F.sort_array(F.col(values), asc=True), F.sort_array(F.col(values), asc=False)


def set_element(values: str, position: int, value: float):
    """The array with the element at 0-based ``position`` replaced by ``value``
    (unchanged when the array is shorter)."""
    return F.transform(F.col(values), lambda x, i: F.when(i == F.lit(position), F.lit(float(value))).otherwise(x))


def cap_elements(values: str, maximum: float):
    """The array with every element greater than ``maximum`` replaced by it."""
    return F.transform(F.col(values), lambda x: F.least(x, F.lit(float(maximum))))
