"""Grouping statistics: sizes, means, deviations, quartiles, fences, latest rows.

Collapsing statistics are hash aggregates (partial aggregation before the shuffle),
so a group holding a large share of all rows is combined on the map side.  Where a
statistic has to go back onto every row of a raw (unbounded) group, it is joined
back by key instead of computed with a window, by broadcast for groups too large for
one task.
Windows over weekly series (bounded by the number of weeks) are used directly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seasonflow.functions.scalars import round_half_up
from seasonflow.operators.joins import HOT_GROUP_ROWS, with_group_values
from seasonflow.operators.quantiles import group_percentiles


def _cols(keys: Sequence[str]) -> list[Column]:
    return [F.col(k) for k in keys]


def group_size(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def group_stats(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """n, mean and sample standard deviation (null for a single row)."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("stddev"),
    )


def group_variance(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """n, sample variance and standard deviation (both null for a single row)."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.var_samp(value).alias("var"),
        F.stddev_samp(value).alias("stddev"),
    )


def with_series_stats(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Every row with n, mean and stddev of its group (bounded weekly groups)."""
    w = Window.partitionBy(*keys)
    return df.select(
        "*",
        F.count(F.lit(1)).over(w).alias("n"),
        F.avg(value).over(w).alias("mean"),
        F.stddev_samp(value).over(w).alias("stddev"),
    )


def rounded_group_mean(df: DataFrame, keys: Sequence[str], value: str, name: str = "avg_qty") -> DataFrame:
    """floor(mean + 0.5) per group as a whole number."""
    return df.groupBy(*keys).agg(round_half_up(F.avg(value)).cast("bigint").alias(name))


def guarded_mean(df: DataFrame, keys: Sequence[str], value: str, condition: Column,
                 name: str = "avg_qty") -> DataFrame:
    """Mean of ``value`` over rows meeting ``condition``; 0.0 for a group with none."""
    return df.groupBy(*keys).agg(
        F.coalesce(F.avg(F.when(condition, F.col(value))), F.lit(0.0)).alias(name)
    )


def exact_quartiles(df: DataFrame, keys: Sequence[str], value: str,
                    probabilities: Sequence[float] = (0.25, 0.75)) -> DataFrame:
    """n and exact linear-interpolation percentiles (position (n-1)p over sorted values).

    Ordinary groups use Spark's exact ``percentile`` aggregate (one count per
    distinct value, partially aggregated); groups too large for one task are
    split across tasks by bucketed selection (``operators.quantiles``).
    """
    names = [f"q{int(round(p * 4))}" if p in (0.25, 0.5, 0.75) else f"p{int(p * 100)}" for p in probabilities]
    out = group_percentiles(df, keys, value, probabilities)
    return out.select(*keys, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def approx_quartiles(df: DataFrame, keys: Sequence[str], value: str, accuracy: int = 10000) -> DataFrame:
    """n and approximate q1, median, q3 (rank error at most n / accuracy)."""
    pct = F.percentile_approx(F.col(value), [0.25, 0.5, 0.75], accuracy)
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), pct.alias("_q"))
    return out.select(
        *keys, "n",
        F.col("_q")[0].cast("double").alias("q1"),
        F.col("_q")[1].cast("double").alias("q2"),
        F.col("_q")[2].cast("double").alias("q3"),
    )


def iqr_fences(quartiles: DataFrame, k: float = 1.5) -> DataFrame:
    """iqr = q3 - q1, lower = q1 - k iqr, upper = q3 + k iqr."""
    iqr = F.col("q3") - F.col("q1")
    return quartiles.withColumn("iqr", iqr).withColumn(
        "lower", F.col("q1") - F.lit(k) * F.col("iqr")
    ).withColumn("upper", F.col("q3") + F.lit(k) * F.col("iqr"))


def latest_rows(df: DataFrame, keys: Sequence[str], k: int, order: Sequence[Column],
                name: str = "rnk") -> DataFrame:
    """The first ``k`` rows of each group in ``order`` with their rank 1..k.

    A ``row_number() <= k`` filter lets Spark run a partial group limit before the
    shuffle, so each map task sends at most k rows per group.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(name, F.row_number().over(w).cast("int"))
    return ranked.filter(F.col(name) <= k)


def latest_k_mean(df: DataFrame, keys: Sequence[str], value: str, order_col: str, k: int = 4,
                  name: str = "average4week") -> DataFrame:
    """Sum of ``value`` over the k rows with the greatest ``order_col`` (ties: greater
    value first), divided by k, also for groups with fewer than k rows."""
    top = latest_rows(df, keys, k, [F.col(order_col).desc(), F.col(value).desc()])
    return top.groupBy(*keys).agg((F.sum(value) / F.lit(float(k))).alias(name))


def first_row_attributes(df: DataFrame, keys: Sequence[str], order_col: str,
                         attributes: Sequence[str]) -> DataFrame:
    """Each attribute taken from the group's row with the smallest ``order_col``;
    among rows tied on it, the smallest value of that attribute."""
    aggs = [F.min(F.struct(F.col(order_col), F.col(a))).getField(a).alias(a) for a in attributes]
    return df.groupBy(*keys).agg(*aggs)


def keep_large_groups(df: DataFrame, keys: Sequence[str], minimum: int, name: str = "n",
                      hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Rows of groups with at least ``minimum`` rows, with the group size attached."""
    sizes = group_size(df, keys, name).filter(F.col(name) >= minimum)
    return with_group_values(df, sizes, keys, name, hot_rows)
