"""Per-series window operators over weekly rows.

A series is the rows of one key (region, product by default) ordered by week code.
Positions count rows: missing weeks are not filled, so a window of 17 rows may
span more than 17 calendar weeks.  All operators are ROWS-frame window functions
over one partitioning and one ordering, so Spark shuffles and sorts once and
evaluates every window of a pipeline in the same sorted partitions.

Window partitions are series at weekly grain: their size is bounded by the number
of weeks in the data, not by the volume of raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from seasonflow.functions.scalars import cap, clamp, floor_nonpositive, round_half_up, safe_ratio
from seasonflow.functions.weeks import week_part

SERIES_KEYS = ("regionid", "product")


def ordered(keys: Sequence[str] = SERIES_KEYS, order: str = "yearweek") -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(order)


def whole_series(keys: Sequence[str] = SERIES_KEYS, order: str = "yearweek") -> WindowSpec:
    """Whole-series frame on the same ordering (shares the sort with moving frames)."""
    return ordered(keys, order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def centred(keys: Sequence[str], half_before: int, half_after: int, order: str = "yearweek") -> WindowSpec:
    return ordered(keys, order).rowsBetween(-half_before, half_after)


def with_position(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, order: str = "yearweek",
                  name: str = "idx") -> DataFrame:
    """0-based position of each row in its series."""
    return df.withColumn(name, (F.row_number().over(ordered(keys, order)) - 1).cast("int"))


def with_length(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, order: str = "yearweek",
                name: str = "n") -> DataFrame:
    return df.withColumn(name, F.count(F.lit(1)).over(whole_series(keys, order)))


def moving_average_valid(df: DataFrame, value: str, m: int, keys: Sequence[str] = SERIES_KEYS,
                         order: str = "yearweek", name: str = "ma") -> DataFrame:
    """Centred moving average where the full window exists.

    Odd m: mean of positions i-h..i+h with h = (m-1)/2, n-m+1 rows per series.
    Even m: the 2-by-m centred average, the mean of the m-row windows starting at
    i-k and at i-k+1 (k = m/2), n-m rows per series.
    """
    if m < 3:
        raise ValueError("moving average order must be at least 3")
    n = F.count(F.lit(1)).over(whole_series(keys, order))
    pos = F.row_number().over(ordered(keys, order)) - 1
    if m % 2 == 1:
        h = (m - 1) // 2
        ma = F.avg(value).over(centred(keys, h, h, order))
        lo, hi_gap = h, h
    else:
        k = m // 2
        first = F.avg(value).over(centred(keys, k, k - 1, order))
        second = F.avg(value).over(centred(keys, k - 1, k, order))
        ma = (first + second) / 2
        lo, hi_gap = k, k
    out = df.select("*", n.alias("_n"), pos.alias("_pos"), ma.alias(name))
    return out.filter((F.col("_pos") >= lo) & (F.col("_pos") <= F.col("_n") - 1 - hi_gap)).drop("_n", "_pos")


def rolling_with_head(agg: Column, pos: Column, head: int = 2) -> Column:
    """Rolling value rounded half up from position ``head`` on; first rows unrounded."""
    return F.when(pos >= head, round_half_up(agg)).otherwise(agg)


def seasonal_series(
    weekly: DataFrame,
    value: str = "volume",
    keys: Sequence[str] = SERIES_KEYS,
    scope: int = 17,
    band_window: int = 5,
    max_qty: float | None = 700000.0,
    repair_nonpositive: bool = False,
    weeks: tuple[int, int] = (1, 52),
    refine: bool = True,
) -> DataFrame:
    """The weekly seasonality series of every key with at least ``scope`` rows.

    Columns added: ``volume`` (repaired, week-filtered and capped), ``idx``, ``n``,
    ``ma`` (centred ``scope``-row mean, clipped at the series ends), ``ratio``
    (volume / ma, 1.0 where ma is 0); with ``refine``: ``sd`` (sample deviation of
    ma over a centred ``band_window`` frame), ``upper``/``lower`` (ma +- sd),
    ``refined`` (volume pulled into the band), ``smooth`` (centred mean of refined)
    and ``seasonality`` (refined / smooth, null where smooth is 0).  sd and smooth
    are rounded half up from position 2 on; the first two positions stay unrounded.
    """
    half = scope // 2
    band_half = band_window // 2
    v = F.col(value).cast("double")
    if repair_nonpositive:
        v = floor_nonpositive(v)
    if max_qty is not None:
        v = cap(v, max_qty)
    wk = week_part("yearweek")
    rows = weekly.filter((wk >= weeks[0]) & (wk <= weeks[1])).withColumn("volume", v)

    w = ordered(keys)
    stage1 = rows.select(
        "*",
        (F.row_number().over(w) - 1).cast("int").alias("idx"),
        F.count(F.lit(1)).over(whole_series(keys)).alias("n"),
        F.avg("volume").over(centred(keys, half, half)).alias("ma"),
    ).filter(F.col("n") >= scope)
    stage1 = stage1.withColumn("ratio", safe_ratio("volume", "ma", 1.0))
    if not refine:
        return stage1

    sd = F.stddev_samp("ma").over(centred(keys, band_half, band_half))
    stage2 = stage1.withColumn("sd", rolling_with_head(sd, F.col("idx"), band_half))
    stage2 = (
        stage2.withColumn("upper", F.col("ma") + F.col("sd"))
        .withColumn("lower", F.col("ma") - F.col("sd"))
        .withColumn("refined", clamp("volume", "lower", "upper"))
    )
    smooth = F.avg("refined").over(centred(keys, band_half, band_half))
    stage3 = stage2.withColumn("smooth", rolling_with_head(smooth, F.col("idx"), band_half))
    return stage3.withColumn("seasonality", safe_ratio("refined", "smooth", None))
