"""Exact percentiles per group that stay distributed when one group is huge.

Spark's exact ``percentile`` aggregate merges one buffer per group (a count per
distinct value) in a single task.  That is right for ordinary groups, but a group
holding a large share of all rows would put all of its distinct values into one
task.  Groups above ``hot_rows`` rows therefore take another, still exact, path:

1. value counts per (group, value), partially aggregated before the shuffle;
2. per hot group, ``buckets - 1`` approximate split points from a mergeable
   sketch (``percentile_approx``, bounded memory per task);
3. counts per (group, bucket) and their running totals (at most ``buckets`` rows
   per group) locate the bucket and the rank within it of every wanted position;
4. only the value counts of those buckets are sorted, a small fraction of the
   group, and the values at the wanted ranks are read off exactly.

Positions and interpolation follow Spark's ``percentile``: position (n - 1) p over
the sorted values, linear between the values at its floor and ceiling ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seasonflow.operators.joins import HOT_GROUP_ROWS, small_side
from seasonflow.session import stage

BUCKETS = 256
SKETCH_ACCURACY = 100_000


def _interpolate(pos: Column, lo_value: Column, hi_value: Column) -> Column:
    lo, hi = F.floor(pos), F.ceil(pos)
    return (
        F.when((hi == lo) | (lo_value == hi_value), lo_value.cast("double"))
        .otherwise((hi - pos) * lo_value.cast("double") + (pos - lo) * hi_value.cast("double"))
    )


def _plain(df: DataFrame, keys: Sequence[str], value: str, probabilities: Sequence[float],
           extra: Sequence[Column] = ()) -> DataFrame:
    pct = F.percentile(F.col(value), F.array(*[F.lit(float(p)) for p in probabilities]))
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), pct.alias("_q"), *extra)


def _hot(df: DataFrame, sizes: DataFrame, keys: Sequence[str], value: str, probabilities: Sequence[float],
         buckets: int, accuracy: int) -> DataFrame:
    """(keys, n, _q) for the groups of ``sizes`` (keys, n), by bucketed selection."""
    keys = list(keys)
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    fractions = [i / buckets for i in range(1, buckets)]
    splits = df.groupBy(*keys).agg(F.percentile_approx(F.col(value), fractions, accuracy).alias("_s"))
    # bucket = number of split points below the value: equal values share a bucket
    bucket = F.size(F.filter(F.col("_s"), lambda s: s < F.col(value)))
    # one row of split points per hot group: broadcast when proven small, else a
    # shuffle join whose skewed side adaptive execution splits
    counted = counts.join(small_side(splits), keys).select(*keys, value, "_c", bucket.alias("_b"))
    per_bucket = counted.groupBy(*keys, "_b").agg(F.sum("_c").alias("_bc"))
    running = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = per_bucket.select(*keys, "_b", (F.sum("_bc").over(running) - F.col("_bc")).alias("_from"),
                              F.sum("_bc").over(running).alias("_to"))
    # wanted ranks: floor and ceiling of every position, 0-based
    wanted = sizes.select(
        *keys, "n",
        F.explode(F.array(*[
            F.struct(F.lit(i).alias("_i"), F.lit(end).alias("_end"),
                     rank((F.col("n") - 1).cast("double") * F.lit(float(p))).cast("bigint").alias("_r"))
            for i, p in enumerate(probabilities) for end, rank in (("lo", F.floor), ("hi", F.ceil))
        ])).alias("_w"),
    ).select(*keys, "n", "_w.*")
    located = wanted.join(spans, keys).filter((F.col("_r") >= F.col("_from")) & (F.col("_r") < F.col("_to")))
    located = located.select(*keys, "n", "_i", "_end", "_b", (F.col("_r") - F.col("_from")).alias("_rb"))
    needed = located.select(*keys, "_b").distinct()
    inside = counted.join(needed, [*keys, "_b"], "left_semi")
    within = Window.partitionBy(*keys, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = inside.select(*keys, "_b", value, (F.sum("_c").over(within) - F.col("_c")).alias("_lo"),
                           F.sum("_c").over(within).alias("_hi"))
    picked = located.join(ranked, [*keys, "_b"]).filter((F.col("_rb") >= F.col("_lo")) & (F.col("_rb") < F.col("_hi")))
    per_position = picked.groupBy(*keys, "n", "_i").agg(
        F.max(F.when(F.col("_end") == "lo", F.col(value))).alias("_vlo"),
        F.max(F.when(F.col("_end") == "hi", F.col(value))).alias("_vhi"),
    )
    pos = (F.col("n") - 1).cast("double") * F.element_at(
        F.array(*[F.lit(float(p)) for p in probabilities]), F.col("_i") + 1
    )
    quantiles = per_position.select(*keys, "n", "_i", _interpolate(pos, F.col("_vlo"), F.col("_vhi")).alias("_v"))
    return quantiles.groupBy(*keys, "n").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_i", "_v"))), lambda s: s["_v"]).alias("_q")
    )


def group_percentiles(df: DataFrame, keys: Sequence[str], value: str, probabilities: Sequence[float],
                      hot_rows: int = HOT_GROUP_ROWS, buckets: int = BUCKETS,
                      accuracy: int = SKETCH_ACCURACY, extra: Sequence[Column] = ()) -> DataFrame:
    """(keys, n, _q, extra...): row count and exact percentiles (array, in the order
    of ``probabilities``) of ``value`` per group, plus the ``extra`` aggregate
    columns computed in the same pass; rows with a null value are the caller's to
    drop.  Groups above ``hot_rows`` rows are split across tasks."""
    keys = list(keys)
    # no group can be hot when the whole input is not
    if df.count() <= hot_rows:
        return _plain(df, keys, value, probabilities, extra)
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    # written once: the check, the size proof of the broadcast and the wanted ranks
    # all read it (at most rows / hot_rows groups)
    hot = stage(sizes.filter(F.col("n") > hot_rows), "hot-groups")
    if hot.limit(1).count() == 0:
        return _plain(df, keys, value, probabilities, extra)
    # at most (rows / hot_rows) groups are hot, so their keys form a small side
    hot_keys = small_side(hot.select(*keys))
    ordinary = _plain(df.join(hot_keys, keys, "left_anti"), keys, value, probabilities, extra)
    hot_rows_df = df.join(hot_keys, keys, "left_semi")
    huge = _hot(hot_rows_df, hot, keys, value, probabilities, buckets, accuracy)
    if extra:
        huge = huge.join(hot_rows_df.groupBy(*keys).agg(*extra), keys)
    return ordinary.unionByName(huge)
