"""Ratio profiles and planning extracts.

Two ratio profiles exist on purpose and differ in rounding: ``week_avg_ratio``
rounds the series mean to a whole number and the ratio half up to cents and leaves
the week average unrounded; ``week_ratio_sql`` rounds mean, ratio and week average
to cents, halves away from zero, computing the last step on whole cents so that
exact ties are decided exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seasonflow.functions.scalars import cap, half_away_integer_mean, round_half_away, round_half_up
from seasonflow.functions.weeks import week_part, week_string
from seasonflow.operators import filters
from seasonflow.operators.joins import semi_join_values
from seasonflow.operators.params import param_values, resolve_filter_params
from seasonflow.operators.series import SERIES_KEYS
from seasonflow.plans.common import net_volumes, table, with_net
from seasonflow.session import new_publication
from seasonflow.sources.sinks import Target, publish_and_read, publish_to_all

PRODUCTS = ("PRODUCT1", "PRODUCT2")
RATIO_CAP = 9999999.0
SCALE = 1.2

WEEK_AVG_RATIO_SQL = with_net("""
, f AS (
  SELECT regionid, product, yearweek, CASE WHEN volume > 9999999 THEN 9999999.0 ELSE volume END AS volume
  FROM net WHERE CAST(substr(yearweek, 1, 4) AS INT) >= 2015 AND CAST(substr(yearweek, 5, 2) AS INT) <= 52
    AND product IN ('PRODUCT1', 'PRODUCT2')),
a AS (SELECT *, floor(avg(volume) OVER (PARTITION BY regionid, product) + 0.5) AS avg_qty FROM f)
SELECT regionid, product, substr(yearweek, 5, 2) AS week,
  avg(CASE WHEN avg_qty = 0 THEN 1.0 ELSE floor(volume / avg_qty * 100 + 0.5) / 100 END) AS avg_ratio
FROM a GROUP BY regionid, product, week
""")


def week_avg_ratio(spark: SparkSession, data_dir: str, first_year: int = 2015,
                   products: Sequence[str] = PRODUCTS, target: str | None = None) -> DataFrame:
    """Week-of-year mean of each week's capped volume over the whole-number series
    mean (ratio to cents, halves up); published, replacing the previous table."""
    keep = filters.year_from(first_year) & (week_part("yearweek") <= 52) & F.col("product").isin(list(products))
    rows = net_volumes(spark, data_dir, where=keep).withColumn("volume", cap("volume", RATIO_CAP))
    w = Window.partitionBy(*SERIES_KEYS)
    rows = rows.withColumn("avg_qty", round_half_up(F.avg("volume").over(w)))
    ratio = F.when(F.col("avg_qty") == 0, F.lit(1.0)).otherwise(round_half_up(F.col("volume") / F.col("avg_qty"), 2))
    profile = rows.groupBy(*SERIES_KEYS, week_string("yearweek").alias("week")).agg(F.avg(ratio).alias("avg_ratio"))
    return publish_and_read(profile, target or new_publication(spark, "week_avg_ratio"))


WEEK_RATIO_SQL = with_net("""
, f AS (
  SELECT * FROM net WHERE CAST(substr(yearweek, 1, 4) AS INT) >= 2015 AND CAST(substr(yearweek, 5, 2) AS INT) <> 53
    AND product IN ('PRODUCT1', 'PRODUCT2')),
a AS (SELECT *, round(avg(volume) OVER (PARTITION BY regionid, product), 2) AS avg_qty FROM f),
r AS (SELECT *, CASE WHEN avg_qty = 0 THEN 1.0 ELSE round(volume / avg_qty, 2) END AS ratio FROM a),
c AS (SELECT *, CAST(round(ratio * 100, 0) AS BIGINT) AS cents FROM r)
SELECT regionid, product, substr(yearweek, 5, 2) AS week,
  CASE WHEN sum(cents) >= 0 THEN floor((2.0 * sum(cents) + count(*)) / (2.0 * count(*)))
       ELSE -floor((-2.0 * sum(cents) + count(*)) / (2.0 * count(*))) END / 100.0 AS avg_ratio
FROM c GROUP BY regionid, product, week
""")


def week_ratio_sql(spark: SparkSession, data_dir: str, first_year: int = 2015,
                   products: Sequence[str] = PRODUCTS, target: str | None = None) -> DataFrame:
    """Week-of-year mean of the two-decimal ratio of weekly volume to the two-decimal
    series mean, rounded to two decimals; published, replacing the previous table."""
    keep = filters.year_from(first_year) & (week_part("yearweek") != 53) & F.col("product").isin(list(products))
    rows = net_volumes(spark, data_dir, where=keep)
    w = Window.partitionBy(*SERIES_KEYS)
    rows = rows.withColumn("avg_qty", round_half_away(F.avg("volume").over(w), 2))
    ratio = F.when(F.col("avg_qty") == 0, F.lit(1.0)).otherwise(round_half_away(F.col("volume") / F.col("avg_qty"), 2))
    cents = F.round(ratio * 100, 0).cast("bigint")
    grouped = rows.groupBy(*SERIES_KEYS, week_string("yearweek").alias("week")).agg(
        F.sum(cents).alias("_cents"), F.count(F.lit(1)).alias("_n")
    )
    profile = grouped.select(
        *SERIES_KEYS, "week", (half_away_integer_mean("_cents", "_n") / 100.0).alias("avg_ratio")
    )
    return publish_and_read(profile, target or new_publication(spark, "week_ratio_sql"))


FILTERED_SCALED_SQL = with_net(
    "SELECT regionid, product, yearweek, volume AS qty, volume * 1.2 AS qty_new FROM net"
    " WHERE CAST(substr(yearweek, 1, 4) AS INT) >= 2016 AND CAST(substr(yearweek, 5, 2) AS INT) <> 52"
    " AND product IN ('PRODUCT1', 'PRODUCT2')"
)


def scaled_extract(rows: DataFrame, factor: float = SCALE) -> DataFrame:
    return rows.select(
        "regionid", "product", "yearweek", F.col("volume").alias("qty"),
        (F.col("volume") * F.lit(factor)).alias("qty_new"),
    )


def filtered_scaled(spark: SparkSession, data_dir: str, first_year: int = 2016, skip_week: int = 52,
                    products: Sequence[str] = PRODUCTS, target: str | None = None) -> DataFrame:
    """Recent weeks of selected products with quantities scaled by 1.2, for a
    planning scenario; published, replacing the previous table."""
    keep = (
        filters.year_from(first_year) & (week_part("yearweek") != skip_week)
        & F.col("product").isin(list(products))
    )
    rows = net_volumes(spark, data_dir, where=keep)
    return publish_and_read(scaled_extract(rows), target or new_publication(spark, "filtered_scaled"))


PARAM_FILTER_SQL = with_net("""
, p AS (SELECT * FROM batch_params WHERE use_yn = 'Y' AND param_category = 'COMMON'),
s AS (
  SELECT coalesce(min(TRY_CAST(trim(param_value, ' \t') AS INT)) FILTER (WHERE param_name = 'VALID_WEEK'), 53) AS vw,
         coalesce(min(TRY_CAST(trim(param_value, ' \t') AS INT)) FILTER (WHERE param_name = 'VALID_YEAR'), 2016) AS vy
  FROM p)
SELECT regionid, product, yearweek, volume AS qty, volume * 1.2 AS qty_new FROM net, s
WHERE CAST(substr(yearweek, 5, 2) AS INT) < s.vw AND CAST(substr(yearweek, 1, 4) AS INT) >= s.vy
  AND product IN (SELECT param_value FROM p WHERE param_name = 'VALID_PRODUCT')
""")


def parameter_filtered_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net weekly volume kept by the active parameters (week below VALID_WEEK, year
    from VALID_YEAR, product in VALID_PRODUCT), with the 1.2-scaled quantity."""
    params = table(spark, data_dir, "batch_params")
    scalars = resolve_filter_params(params)
    products = param_values(params, "VALID_PRODUCT")

    def keep(rows: DataFrame) -> DataFrame:
        in_window = rows.filter(
            (week_part("yearweek") < scalars.valid_week) & filters.year_from(scalars.valid_year)
        )
        return semi_join_values(in_window, products, "product", "param_value")

    rows = net_volumes(spark, data_dir, where=keep)
    return scaled_extract(rows)


def param_filter(spark: SparkSession, data_dir: str, targets: Sequence[Target] | None = None) -> DataFrame:
    """The parameter-filtered extract, computed once and written to every target
    (three database tables in production; by default three tables under the
    publish folder)."""
    extract = parameter_filtered_extract(spark, data_dir)
    if targets is None:
        targets = [new_publication(spark, f"param_filter_{i}") for i in (1, 2, 3)]
    return publish_to_all(extract, targets)
