"""Jobs over sell-out by sales channel and item: quartiles, outlier fences, latest
weeks, first-row attributes, group-size filters and the IQR-capped forecast input.

Groups here are raw rows and may be very large (one item of one channel can hold a
large share of all rows).  Statistics are therefore hash aggregates with partial
aggregation; exact quartiles of a group too large for one task are computed by
bucketed selection across tasks (``operators.quantiles``); latest-row selection
uses a ``row_number() <= k`` filter that Spark turns into a partial per-group
limit before the shuffle; and per-group results go back onto rows through a
join that leaves the rows of very large groups where they were read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonflow.functions.weeks import is_six_digits, post_week
from seasonflow.operators import stats
from seasonflow.operators.joins import HOT_GROUP_ROWS, with_group_values
from seasonflow.operators.quantiles import group_percentiles
from seasonflow.plans.common import table
from seasonflow.session import new_publication, stage
from seasonflow.sources.sinks import publish_and_read

KEYS = ["salesid", "item"]
MIN_ROWS = 26


def _with_qty(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "channel_sellout").filter(F.col("qty").isNotNull())


QUARTILES_SQL = (
    "SELECT salesid, item, count(*) AS n, quantile_cont(qty, 0.25) AS q1, quantile_cont(qty, 0.75) AS q3"
    " FROM channel_sellout WHERE qty IS NOT NULL GROUP BY ALL"
)


def quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact first and third quartiles of quantity per channel and item."""
    return stats.exact_quartiles(_with_qty(spark, data_dir), KEYS, "qty")


def approx_quartiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate q1, median and q3 per channel and item, in bounded memory per group."""
    return stats.approx_quartiles(_with_qty(spark, data_dir), KEYS, "qty", accuracy)


IQR_BOUNDS_SQL = """
WITH q AS (
  SELECT salesid, item, quantile_cont(qty, 0.25) AS q1, quantile_cont(qty, 0.75) AS q3
  FROM channel_sellout WHERE qty IS NOT NULL GROUP BY ALL),
b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT b.salesid, b.item, b.q1, b.q3, b.lower, b.upper,
  count(*) FILTER (WHERE c.qty > b.upper) AS n_above, count(*) FILTER (WHERE c.qty < b.lower) AS n_below
FROM b JOIN channel_sellout c ON c.salesid = b.salesid AND c.item = b.item AND c.qty IS NOT NULL
GROUP BY b.salesid, b.item, b.q1, b.q3, b.lower, b.upper
"""


def iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interquartile outlier fences per channel and item, with counts outside them."""
    return outlier_counts(_with_qty(spark, data_dir).select(*KEYS, "qty"))


def outlier_counts(rows: DataFrame, hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Quartiles and fences of quantity per series, with the numbers of rows outside the fences."""
    fences = stats.iqr_fences(stats.exact_quartiles(rows, KEYS, "qty"))
    return with_group_values(rows, fences, KEYS, hot_rows=hot_rows).groupBy(*KEYS, "q1", "q3", "lower", "upper").agg(
        F.count(F.when(F.col("qty") > F.col("upper"), F.lit(1))).alias("n_above"),
        F.count(F.when(F.col("qty") < F.col("lower"), F.lit(1))).alias("n_below"),
    )


LAST4_AVG_SQL = (
    "SELECT salesid, item, sum(qty) / 4.0 AS average4week FROM ("
    " SELECT *, row_number() OVER (PARTITION BY salesid, item ORDER BY yearweek DESC, qty DESC) AS r"
    " FROM channel_sellout WHERE qty IS NOT NULL) t WHERE r <= 4 GROUP BY ALL"
)


def last4_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of the four latest weeks' quantity over 4, per channel and item."""
    return stats.latest_k_mean(_with_qty(spark, data_dir), KEYS, "qty", "yearweek", 4)


GROUP_ATTRIBUTE_SQL = (
    "SELECT salesid, item, min(regionid) AS regionid, min(productgroup) AS productgroup, min(product) AS product"
    " FROM (SELECT *, min(yearweek) OVER (PARTITION BY salesid, item) AS first_week FROM channel_sellout) t"
    " WHERE yearweek = first_week GROUP BY ALL"
)


def group_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region, product group and product of each series from its earliest row."""
    return stats.first_row_attributes(
        table(spark, data_dir, "channel_sellout"), KEYS, "yearweek", ["regionid", "productgroup", "product"]
    )


MIN_GROUP_SIZE_SQL = (
    "SELECT salesid, item, yearweek, qty, n FROM ("
    " SELECT *, count(*) OVER (PARTITION BY salesid, item) AS n FROM channel_sellout WHERE qty IS NOT NULL) t"
    " WHERE n >= 26"
)


def min_group_size(spark: SparkSession, data_dir: str, minimum: int = MIN_ROWS) -> DataFrame:
    """All rows of the channel-item series with at least ``minimum`` rows."""
    rows = _with_qty(spark, data_dir).select(*KEYS, "yearweek", "qty")
    return stats.keep_large_groups(rows, KEYS, minimum).select(*KEYS, "yearweek", "qty", "n")


TOP_K_PER_GROUP_SQL = (
    "SELECT salesid, item, yearweek, qty, CAST(rnk AS INT) AS rnk FROM ("
    " SELECT *, row_number() OVER (PARTITION BY salesid, item ORDER BY yearweek DESC, qty DESC) AS rnk"
    " FROM channel_sellout WHERE qty IS NOT NULL) t WHERE rnk <= 4"
)


def top_k_per_group(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """The latest k weeks of every channel-item series, ranked 1 (latest) to k."""
    rows = _with_qty(spark, data_dir).select(*KEYS, "yearweek", "qty")
    return stats.latest_rows(rows, KEYS, k, [F.col("yearweek").desc(), F.col("qty").desc()])


IQR_CAP_SQL = """
WITH r AS (
  SELECT * FROM channel_sellout WHERE qty IS NOT NULL AND regexp_full_match(yearweek, '[0-9]{6}')),
g AS (
  SELECT salesid, item, count(*) AS n, quantile_cont(qty, 0.25) AS q1, quantile_cont(qty, 0.75) AS q3,
    max(yearweek) AS last_week
  FROM r GROUP BY ALL HAVING count(*) >= 26),
l4 AS (
  SELECT salesid, item, sum(qty) / 4.0 AS average4week FROM (
    SELECT *, row_number() OVER (PARTITION BY salesid, item ORDER BY yearweek DESC, qty DESC) AS k FROM r) t
  WHERE k <= 4 GROUP BY ALL),
a AS (
  SELECT salesid, item, min(regionid) AS ap2id, min(productgroup) AS productgroup, min(product) AS product
  FROM (SELECT *, min(yearweek) OVER (PARTITION BY salesid, item) AS fw FROM r) t WHERE yearweek = fw GROUP BY ALL),
pw AS (
  SELECT max(last_week) AS lw FROM g),
plan AS (
  SELECT strftime(make_date(CAST(substr(lw, 1, 4) AS INT), 1, 4)
    - CAST(isodow(make_date(CAST(substr(lw, 1, 4) AS INT), 1, 4)) - 1 AS INT)
    + 7 * (CAST(substr(lw, 5, 2) AS INT) - 1) + 7, '%G%V') AS planweek FROM pw)
SELECT r.salesid, r.item, r.yearweek, least(r.qty, g.q3 + 1.5 * (g.q3 - g.q1)) AS qty, l4.average4week,
  a.ap2id, a.productgroup, a.product, plan.planweek
FROM r JOIN g USING (salesid, item) JOIN l4 USING (salesid, item) JOIN a USING (salesid, item), plan
"""


def capped_forecast_input(rows: DataFrame, minimum: int = MIN_ROWS, k: float = 1.5,
                          hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Rows of series with at least ``minimum`` rows, quantity capped at the upper
    fence q3 + k (q3 - q1), with the latest-4-week mean, the first-row attributes and
    the planning week (the ISO week after the latest week of all kept rows)."""
    # one aggregate per group: size, quartiles, latest week and first-row attributes
    attributes = [
        F.max("yearweek").alias("last_week"),
        *[
            F.min(F.struct(F.col("yearweek"), F.col(a))).getField(a).alias(alias)
            for a, alias in [("regionid", "ap2id"), ("productgroup", "productgroup"), ("product", "product")]
        ],
    ]
    per_group = group_percentiles(rows, KEYS, "qty", (0.25, 0.75), extra=attributes).filter(
        F.col("n") >= minimum
    )
    per_group = per_group.withColumn(
        "upper", F.col("_q")[1] + F.lit(k) * (F.col("_q")[1] - F.col("_q")[0])
    ).drop("_q")
    # the per-group table is written once: the planning week and the join both read it
    per_group = stage(per_group, "iqr-groups")
    last_week, total = per_group.agg(F.max("last_week"), F.coalesce(F.sum("n"), F.lit(0))).first()
    latest = stats.latest_k_mean(rows.select(*KEYS, "yearweek", "qty"), KEYS, "qty", "yearweek", 4)
    groups = per_group.join(latest, KEYS)
    out = with_group_values(rows.select(*KEYS, "yearweek", "qty"), groups, KEYS, hot_rows=hot_rows, total=total)
    return out.select(
        *KEYS, "yearweek",
        F.least(F.col("qty"), F.col("upper")).alias("qty"),
        "average4week", "ap2id", "productgroup", "product",
        post_week(F.lit(last_week), 1).alias("planweek"),
    )


def iqr_cap(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Outlier quantities capped at the upper quartile fence per channel and item,
    with the last-four-week mean and the planning week, as forecast input;
    published, replacing the previous table."""
    rows = table(spark, data_dir, "channel_sellout").filter(
        F.col("qty").isNotNull() & is_six_digits("yearweek")
    )
    return publish_and_read(capped_forecast_input(rows), target or new_publication(spark, "iqr_cap"))
