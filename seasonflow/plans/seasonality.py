"""Seasonality jobs: centred moving averages, deviation bands, refinement,
smoothing, seasonality index, and week-of-year profiles.

Plan shape: the feed is netted (one shuffle by report id, one by region/product/week),
then one shuffle by (region, product) feeds every window of the series and the final
week-of-year grouping, which the existing hash partitioning already satisfies.  The number
of tasks follows the size of the feed, so the rows that a task sorts don't.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonflow.functions.scalars import cap, round_half_away
from seasonflow.functions.weeks import week_string
from seasonflow.operators.joins import with_master
from seasonflow.operators.series import SERIES_KEYS, moving_average_valid, seasonal_series
from seasonflow.plans.common import net_series, net_volumes, table, with_net
from seasonflow.session import new_publication
from seasonflow.sources.sinks import publish_and_read

SCOPE = 17
BAND_WINDOW = 5
MAX_QTY = 700000.0

# Series of capped volume with its clipped centred 17-row mean, in SQL.
_MA17_SERIES = """
ma_in AS (
  SELECT regionid, product, yearweek,
    CASE WHEN volume > 700000 THEN 700000.0 ELSE volume END AS volume
  FROM net WHERE CAST(substr(yearweek, 5, 2) AS INT) BETWEEN 1 AND 52),
ma_s AS (
  SELECT *, count(*) OVER (PARTITION BY regionid, product) AS n,
    avg(volume) OVER (PARTITION BY regionid, product ORDER BY yearweek
                      ROWS BETWEEN 8 PRECEDING AND 8 FOLLOWING) AS ma
  FROM ma_in),
ma17 AS (
  SELECT regionid, product, yearweek, volume, ma,
    CASE WHEN ma = 0 THEN 1.0 ELSE volume / ma END AS ratio
  FROM ma_s WHERE n >= 17)
"""

MA17_SQL = with_net(", " + _MA17_SERIES + " SELECT regionid, product, yearweek, volume, ma FROM ma17")

RATIO_TO_MA_SQL = with_net(
    ", " + _MA17_SERIES
    + " SELECT regionid, product, yearweek, substr(yearweek, 5, 2) AS week, volume, ma, ratio FROM ma17"
)

SEASONALITY_PROFILE_SQL = with_net(
    ", " + _MA17_SERIES
    + " SELECT regionid, product, substr(yearweek, 5, 2) AS week, avg(volume) AS avg_volume,"
    " avg(ma) AS avg_ma, avg(ratio) AS avg_ratio FROM ma17 GROUP BY regionid, product, week"
)

PROFILE_WITH_NAMES_SQL = with_net(
    ", " + _MA17_SERIES
    + ", prof AS (SELECT regionid, product, substr(yearweek, 5, 2) AS week, avg(volume) AS avg_volume,"
    " avg(ma) AS avg_ma, avg(ratio) AS avg_ratio FROM ma17 GROUP BY regionid, product, week)"
    " SELECT p.regionid, r.regionname, p.product, m.product_name, p.week, p.avg_volume, p.avg_ma, p.avg_ratio"
    " FROM prof p LEFT JOIN region_master r ON p.regionid = r.regionid"
    " LEFT JOIN product_master m ON p.product = m.product_id"
)

# The refined series (repair, band, clamp, smooth, index), in SQL.
_REFINED_SERIES = """
r_in AS (
  SELECT regionid, product, yearweek,
    CASE WHEN v1 > 700000 THEN 700000.0 ELSE v1 END AS volume
  FROM (SELECT *, CASE WHEN volume <= 0 THEN 1.0 ELSE volume END AS v1 FROM net) t
  WHERE CAST(substr(yearweek, 5, 2) AS INT) BETWEEN 1 AND 52),
r1 AS (
  SELECT *, count(*) OVER (PARTITION BY regionid, product) AS n,
    row_number() OVER (PARTITION BY regionid, product ORDER BY yearweek) - 1 AS idx,
    avg(volume) OVER (PARTITION BY regionid, product ORDER BY yearweek
                      ROWS BETWEEN 8 PRECEDING AND 8 FOLLOWING) AS ma
  FROM r_in),
r2 AS (
  SELECT *, CASE WHEN idx >= 2 THEN floor(sd0 + 0.5) ELSE sd0 END AS sd
  FROM (SELECT *, stddev_samp(ma) OVER (PARTITION BY regionid, product ORDER BY yearweek
                                        ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS sd0
        FROM r1 WHERE n >= 17) t),
r3 AS (
  SELECT *, ma + sd AS upper, ma - sd AS lower,
    CASE WHEN volume >= ma + sd THEN ma + sd WHEN volume <= ma - sd THEN ma - sd ELSE volume END AS refined,
    CASE WHEN ma = 0 THEN 1.0 ELSE volume / ma END AS ratio
  FROM r2),
r4 AS (
  SELECT *, CASE WHEN idx >= 2 THEN floor(sm0 + 0.5) ELSE sm0 END AS smooth
  FROM (SELECT *, avg(refined) OVER (PARTITION BY regionid, product ORDER BY yearweek
                                     ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS sm0 FROM r3) t),
refined AS (
  SELECT *, CASE WHEN smooth = 0 THEN NULL ELSE refined / smooth END AS seasonality FROM r4)
"""


def _refined_sql(select: str) -> str:
    return with_net(", " + _REFINED_SERIES + " " + select)


ROLLING_STDEV_SQL = _refined_sql("SELECT regionid, product, yearweek, volume, ma, sd FROM refined")
BANDS_SQL = _refined_sql("SELECT regionid, product, yearweek, ma, sd, upper, lower FROM refined")
REFINED_QTY_SQL = _refined_sql("SELECT regionid, product, yearweek, volume, refined FROM refined")
SMOOTHING5_SQL = _refined_sql("SELECT regionid, product, yearweek, refined, smooth FROM refined")
SEASONALITY_INDEX_SQL = _refined_sql("SELECT regionid, product, yearweek, seasonality FROM refined")
REFINED_PROFILE_SQL = _refined_sql(
    "SELECT regionid, product, substr(yearweek, 5, 2) AS week,"
    " round(avg(volume), 6) AS qty, round(avg(ma), 6) AS movingvalue, round(avg(ratio), 6) AS ratio,"
    " round(avg(sd), 6) AS stdev_ma, round(avg(upper), 6) AS maxvalue, round(avg(lower), 6) AS minvalue,"
    " round(avg(refined), 6) AS refined_qty, round(avg(smooth), 6) AS smoothing,"
    " round(avg(seasonality), 6) AS seasonality"
    " FROM refined GROUP BY regionid, product, week"
)


def ma17_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capped weekly volume (weeks 1-52) of series with 17+ rows and its centred
    17-row mean, shortened at both series ends; also the ratio to that mean."""
    return seasonal_series(net_series(spark, data_dir), scope=SCOPE, max_qty=MAX_QTY, refine=False)


def refined_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full refined series: repaired, capped, banded, clamped and smoothed."""
    return seasonal_series(
        net_series(spark, data_dir), scope=SCOPE, band_window=BAND_WINDOW, max_qty=MAX_QTY,
        repair_nonpositive=True,
    )


def ma17(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred 17-week moving average of capped weekly volume, ends shortened."""
    return ma17_series(spark, data_dir).select(*SERIES_KEYS, "yearweek", "volume", "ma")


def ratio_to_ma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each week's capped volume over its centred 17-week moving average."""
    return ma17_series(spark, data_dir).select(
        *SERIES_KEYS, "yearweek", week_string("yearweek").alias("week"), "volume", "ma", "ratio"
    )


def seasonality_profile(series: DataFrame) -> DataFrame:
    """Week-of-year means of volume, moving average and ratio per series."""
    return series.groupBy(*SERIES_KEYS, week_string("yearweek").alias("week")).agg(
        F.avg("volume").alias("avg_volume"), F.avg("ma").alias("avg_ma"), F.avg("ratio").alias("avg_ratio")
    )


def seasonality17(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Weekly seasonality profile from the centred 17-week moving average of capped
    sell-out, per region, product and week of year; published, replacing the previous table."""
    profile = seasonality_profile(ma17_series(spark, data_dir))
    return publish_and_read(profile, target or new_publication(spark, "seasonality17"))


def profile_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 17-week seasonality profile with region and product names."""
    profile = seasonality_profile(ma17_series(spark, data_dir))
    regions = table(spark, data_dir, "region_master").select(F.col("regionid").alias("r_id"), "regionname")
    products = table(spark, data_dir, "product_master").select(F.col("product_id").alias("p_id"), "product_name")
    named = with_master(profile, regions, [("regionid", "r_id")], "left")
    named = with_master(named, products, [("product", "p_id")], "left")
    return named.select(
        "regionid", "regionname", "product", "product_name", "week", "avg_volume", "avg_ma", "avg_ratio"
    )


GROUP_KEYS = ("regionid", "productgroup")

SEASONALITY17_BY_GROUP_SQL = with_net("""
, g_in AS (
  SELECT n.regionid, m.productgroup, n.yearweek,
    sum(CASE WHEN n.volume > 700000 THEN 700000.0 ELSE n.volume END) AS volume
  FROM net n JOIN product_master m ON n.product = m.product_id
  WHERE CAST(substr(n.yearweek, 5, 2) AS INT) BETWEEN 1 AND 52
  GROUP BY n.regionid, m.productgroup, n.yearweek),
g_s AS (
  SELECT *, count(*) OVER (PARTITION BY regionid, productgroup) AS n,
    avg(volume) OVER (PARTITION BY regionid, productgroup ORDER BY yearweek
                      ROWS BETWEEN 8 PRECEDING AND 8 FOLLOWING) AS ma
  FROM g_in),
g17 AS (SELECT *, CASE WHEN ma = 0 THEN 1.0 ELSE volume / ma END AS ratio FROM g_s WHERE n >= 17)
SELECT regionid, productgroup, substr(yearweek, 5, 2) AS week, avg(volume) AS avg_volume,
  avg(ma) AS avg_ma, avg(ratio) AS avg_ratio
FROM g17 GROUP BY regionid, productgroup, week
""")


def seasonality17_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 17-week seasonality profile per region and product group.

    Each product's weekly volume is capped (an outlier rule per product and week),
    products are mapped to their catalog group at weekly grain, and the group's
    weekly total forms the series; products without a catalog row have no group
    and are left out.  Groups pool sparse products, so more of them reach the 17
    weeks a centred average needs.
    """
    weekly = net_volumes(spark, data_dir).filter(week_string("yearweek").between("01", "52"))
    weekly = weekly.withColumn("volume", cap("volume", MAX_QTY))
    groups = table(spark, data_dir, "product_master").select(F.col("product_id").alias("p_id"), "productgroup")
    grouped = with_master(weekly, groups, [("product", "p_id")], "inner").groupBy(
        "regionid", "productgroup", "yearweek"
    ).agg(F.sum("volume").alias("volume"))
    series = seasonal_series(grouped, keys=GROUP_KEYS, scope=SCOPE, max_qty=None, refine=False)
    return series.groupBy(*GROUP_KEYS, week_string("yearweek").alias("week")).agg(
        F.avg("volume").alias("avg_volume"), F.avg("ma").alias("avg_ma"), F.avg("ratio").alias("avg_ratio")
    )


def rolling_stdev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling five-week deviation of the moving average, rounded from position 2 on."""
    return refined_series(spark, data_dir).select(*SERIES_KEYS, "yearweek", "volume", "ma", "sd")


def bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper and lower deviation bands around the moving average."""
    return refined_series(spark, data_dir).select(*SERIES_KEYS, "yearweek", "ma", "sd", "upper", "lower")


def refined_qty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly volume pulled into its deviation band."""
    return refined_series(spark, data_dir).select(*SERIES_KEYS, "yearweek", "volume", "refined")


def smoothing5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-week centred smoothing of the band-refined volume."""
    return refined_series(spark, data_dir).select(*SERIES_KEYS, "yearweek", "refined", "smooth")


def seasonality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band-refined volume over its five-week smoothing."""
    return refined_series(spark, data_dir).select(*SERIES_KEYS, "yearweek", "seasonality")


def seasonality_refined(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Refined seasonality profile: means of the nine series values per region,
    product and week of year, rounded to 6 decimals; published, replacing the previous table."""
    series = refined_series(spark, data_dir)
    measures = {
        "qty": "volume", "movingvalue": "ma", "ratio": "ratio", "stdev_ma": "sd", "maxvalue": "upper",
        "minvalue": "lower", "refined_qty": "refined", "smoothing": "smooth", "seasonality": "seasonality",
    }
    profile = series.groupBy(*SERIES_KEYS, week_string("yearweek").alias("week")).agg(
        *[round_half_away(F.avg(src), 6).alias(name) for name, src in measures.items()]
    )
    return publish_and_read(profile, target or new_publication(spark, "seasonality_refined"))


MA_VALID_ONLY_SQL = with_net(
    "SELECT regionid, product, yearweek, volume, ma FROM ("
    " SELECT *, count(*) OVER (PARTITION BY regionid, product) AS n,"
    " row_number() OVER w - 1 AS idx,"
    " avg(volume) OVER (w ROWS BETWEEN 8 PRECEDING AND 8 FOLLOWING) AS ma"
    " FROM net WINDOW w AS (PARTITION BY regionid, product ORDER BY yearweek)) t"
    " WHERE idx >= 8 AND idx <= n - 9"
)


def ma_valid_only(spark: SparkSession, data_dir: str, m: int = 17) -> DataFrame:
    """Centred moving average of odd order m where the full window exists."""
    if m % 2 == 0:
        raise ValueError("order must be odd")
    return moving_average_valid(net_series(spark, data_dir), "volume", m)


MA_EVEN_CENTERED_SQL = with_net(
    "SELECT regionid, product, yearweek, volume, (a + b) / 2 AS ma FROM ("
    " SELECT *, count(*) OVER (PARTITION BY regionid, product) AS n,"
    " row_number() OVER w - 1 AS idx,"
    " avg(volume) OVER (w ROWS BETWEEN 2 PRECEDING AND 1 FOLLOWING) AS a,"
    " avg(volume) OVER (w ROWS BETWEEN 1 PRECEDING AND 2 FOLLOWING) AS b"
    " FROM net WINDOW w AS (PARTITION BY regionid, product ORDER BY yearweek)) t"
    " WHERE idx >= 2 AND idx <= n - 3"
)


def ma_even_centered(spark: SparkSession, data_dir: str, m: int = 4) -> DataFrame:
    """Centred 2-by-m moving average of even order m where fully defined."""
    if m % 2 == 1 or m < 4:
        raise ValueError("order must be even and at least 4")
    return moving_average_valid(net_series(spark, data_dir), "volume", m)
