"""Jobs over net weekly volume: netting, per-series statistics, filters, repairs,
joins with masters and parameters, and previews."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seasonflow.functions.scalars import cap, composite_key, floor_nonpositive, round_half_away, round_half_up
from seasonflow.functions.weeks import format_week_of, is_six_digits, week_part, weeks_between, year_part
from seasonflow.operators import arrays, filters, stats
from seasonflow.operators.joins import semi_join_values, with_master
from seasonflow.operators.netting import net_weekly
from seasonflow.operators.params import param_values
from seasonflow.operators.series import SERIES_KEYS, with_position
from seasonflow.plans.common import NET_WEEKLY_SQL, net_volumes, table, with_net

WEEK_COLS = ["regionid", "product", "yearweek", "volume"]
DEFAULT_PRODUCTS = ("PRODUCT1", "PRODUCT2")
MAX_QTY = 700000.0

# --------------------------------------------------------------------- netting

SELLOUT_NET_WEEKLY_SQL = NET_WEEKLY_SQL


def sellout_net_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """One net volume per region, product and week: the base of every series job."""
    return net_weekly(table(spark, data_dir, "weekly_sellout"))


AS_OF_DEFAULT = dt.datetime(2017, 1, 1, tzinfo=dt.timezone.utc)

NET_WEEKLY_AS_OF_SQL = NET_WEEKLY_SQL.replace(
    "WHERE regexp_full_match(yearweek, '[0-9]{6}')",
    "WHERE regexp_full_match(yearweek, '[0-9]{6}') AND loaded_at <= TIMESTAMPTZ '2017-01-01 00:00:00+00'",
)


def net_weekly_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF_DEFAULT) -> DataFrame:
    """Net weekly volume as known at ``as_of``: only loads up to that time count."""
    return net_weekly(table(spark, data_dir, "weekly_sellout"), as_of=as_of)


RESTATEMENT_DRIFT_SQL = """
WITH s AS (
  SELECT *, min(loaded_at) OVER (PARTITION BY report_id) AS first_at
  FROM weekly_sellout WHERE regexp_full_match(yearweek, '[0-9]{6}')),
f AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY loaded_at) = 1),
l AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY loaded_at DESC) = 1),
c AS (
  SELECT regionid, product, yearweek, qty AS first_qty, CAST(NULL AS DOUBLE) AS latest_qty, 0 AS restated
  FROM f WHERE qty IS NOT NULL
  UNION ALL
  SELECT regionid, product, yearweek, NULL, qty, CASE WHEN loaded_at > first_at THEN 1 ELSE 0 END
  FROM l WHERE qty IS NOT NULL)
SELECT regionid, product, yearweek, sum(first_qty) AS first_volume, sum(latest_qty) AS latest_volume,
  coalesce(sum(latest_qty), 0) - coalesce(sum(first_qty), 0) AS drift, sum(restated) AS restated_reports
FROM c GROUP BY regionid, product, yearweek
"""


def restatement_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far restatements moved each week's volume.

    Per region, product and week: ``first_volume`` sums every report's first
    version, ``latest_volume`` its latest version (the net volume), ``drift`` is
    their difference and ``restated_reports`` counts the latest versions loaded
    after their report's first.  Split deliveries are reports of their own, so they
    add to both sides; a report restated into another week moves its volume there.
    One aggregate per report picks both versions (partially aggregated before the
    shuffle); the two contributions are summed per week without a join.
    """
    rows = table(spark, data_dir, "weekly_sellout").filter(is_six_digits("yearweek"))
    version = F.struct("regionid", "product", "yearweek", "qty")
    per_report = rows.groupBy("report_id").agg(
        F.min_by(version, "loaded_at").alias("first"), F.max_by(version, "loaded_at").alias("latest"),
        F.min("loaded_at").alias("first_at"), F.max("loaded_at").alias("latest_at"),
    )
    none = F.lit(None).cast("double")
    sides = F.array(
        F.struct(*[F.col(f"first.{c}").alias(c) for c in WEEK_COLS[:3]], F.col("first.qty").alias("first_qty"),
                 none.alias("latest_qty"), F.lit(0).alias("restated")),
        F.struct(*[F.col(f"latest.{c}").alias(c) for c in WEEK_COLS[:3]], none.alias("first_qty"),
                 F.col("latest.qty").alias("latest_qty"),
                 (F.col("latest_at") > F.col("first_at")).cast("int").alias("restated")),
    )
    contributions = per_report.select(F.explode(sides).alias("c")).select("c.*").filter(
        F.coalesce("first_qty", "latest_qty").isNotNull()
    )
    first, latest = F.sum("first_qty"), F.sum("latest_qty")
    return contributions.groupBy(*WEEK_COLS[:3]).agg(
        first.alias("first_volume"), latest.alias("latest_volume"),
        (F.coalesce(latest, F.lit(0.0)) - F.coalesce(first, F.lit(0.0))).alias("drift"),
        F.sum("restated").cast("bigint").alias("restated_reports"),
    )


LATE_LOAD_IMPACT_SQL = """
WITH v AS (
  SELECT report_id, loaded_at, max(yearweek) AS yearweek, max(qty) AS qty
  FROM weekly_sellout WHERE regexp_full_match(yearweek, '[0-9]{6}') GROUP BY report_id, loaded_at),
e AS (
  SELECT strftime(CAST(loaded_at AS DATE), '%G%V') AS load_week, yearweek, qty,
    lag(yearweek) OVER (PARTITION BY report_id ORDER BY loaded_at) AS prev_week,
    lag(qty) OVER (PARTITION BY report_id ORDER BY loaded_at) AS prev_qty
  FROM v),
c AS (
  SELECT load_week, yearweek, qty AS change FROM e WHERE qty IS NOT NULL
  UNION ALL
  SELECT load_week, prev_week, -prev_qty FROM e WHERE prev_qty IS NOT NULL)
SELECT load_week, yearweek, sum(change) AS volume_change, count(*) AS changes FROM c GROUP BY load_week, yearweek
"""


def late_load_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load week (ISO week of the UTC load time) and sales week, the change in
    net volume that the report versions loaded that week made.

    A version adds its quantity to its sales week and takes its predecessor's
    quantity out of the predecessor's week, so summed over all load weeks up to a
    point the changes give the net volume as known then.  Copies are combined per
    (report, load time) with partial aggregation before the shuffle; the window
    that pairs each version with its predecessor then holds one report's versions.
    """
    rows = table(spark, data_dir, "weekly_sellout").filter(is_six_digits("yearweek"))
    versions = rows.groupBy("report_id", "loaded_at").agg(
        F.max("yearweek").alias("yearweek"), F.max("qty").alias("qty")
    )
    w = Window.partitionBy("report_id").orderBy("loaded_at")
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / F.lit(86_400_000_000)).cast("int"))
    paired = versions.select(
        format_week_of(utc_day).alias("load_week"), "yearweek", "qty",
        F.lag("yearweek").over(w).alias("prev_week"), F.lag("qty").over(w).alias("prev_qty"),
    )
    events = paired.select("load_week", F.explode(F.array(
        F.struct(F.col("yearweek").alias("yearweek"), F.col("qty").alias("change")),
        F.struct(F.col("prev_week").alias("yearweek"), (-F.col("prev_qty")).alias("change")),
    )).alias("e")).select("load_week", "e.*").filter(F.col("change").isNotNull())
    return events.groupBy("load_week", "yearweek").agg(
        F.sum("change").alias("volume_change"), F.count(F.lit(1)).alias("changes")
    )


# ------------------------------------------------------------ series statistics

GROUP_AVG_ROUNDED_SQL = with_net(
    "SELECT regionid, product, CAST(floor(avg(volume) + 0.5) AS BIGINT) AS avg_qty FROM net GROUP BY ALL"
)


def group_avg_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean weekly volume per series, rounded to a whole number halves up."""
    return stats.rounded_group_mean(net_volumes(spark, data_dir), SERIES_KEYS, "volume")


GROUP_SIZE_SQL = with_net("SELECT regionid, product, count(*) AS n FROM net GROUP BY ALL")


def group_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of weeks with net volume per series."""
    return stats.group_size(net_volumes(spark, data_dir), SERIES_KEYS)


GUARDED_AVG_SQL = with_net(
    "SELECT regionid, product, "
    "coalesce(avg(volume) FILTER (WHERE CAST(substr(yearweek, 5, 2) AS INT) <= 52), 0.0) AS avg_qty "
    "FROM net GROUP BY ALL"
)


def guarded_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean weekly volume over weeks 1-52 per series; 0.0 when a series has none."""
    return stats.guarded_mean(net_volumes(spark, data_dir), SERIES_KEYS, "volume", week_part("yearweek") <= 52)


GROUP_STATS_SQL = with_net(
    "SELECT regionid, product, count(*) AS n, avg(volume) AS mean, stddev_samp(volume) AS stddev "
    "FROM net GROUP BY ALL"
)


def group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, mean and sample standard deviation of weekly volume per series."""
    return stats.group_stats(net_volumes(spark, data_dir), SERIES_KEYS, "volume")


GROUP_STATS_PER_ROW_SQL = with_net(
    "SELECT regionid, product, yearweek, volume, "
    "count(*) OVER s AS n, avg(volume) OVER s AS mean, stddev_samp(volume) OVER s AS stddev "
    "FROM net WINDOW s AS (PARTITION BY regionid, product)"
)


def group_stats_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each weekly volume with the size, mean and deviation of its series."""
    return stats.with_series_stats(net_volumes(spark, data_dir), SERIES_KEYS, "volume")


GROUP_VARIANCE_SQL = with_net(
    "SELECT regionid, product, count(*) AS n, var_samp(volume) AS var, stddev_samp(volume) AS stddev "
    "FROM net GROUP BY ALL"
)


def group_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample variance and standard deviation of weekly volume per series."""
    return stats.group_variance(net_volumes(spark, data_dir), SERIES_KEYS, "volume")


PARTITION_AVG_SQL = with_net(
    "SELECT regionid, product, yearweek, volume, "
    "round(avg(volume) OVER (PARTITION BY regionid, product), 2) AS avg_qty FROM net"
)


def partition_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each weekly volume with its series mean rounded to two decimals."""
    w = Window.partitionBy(*SERIES_KEYS)
    return net_volumes(spark, data_dir).withColumn("avg_qty", round_half_away(F.avg("volume").over(w), 2))


SERIES_INDEX_SQL = with_net(
    "SELECT regionid, product, yearweek, volume, "
    "CAST(row_number() OVER (PARTITION BY regionid, product ORDER BY yearweek) - 1 AS INT) AS idx FROM net"
)


def series_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-based position of each week within its series."""
    return with_position(net_volumes(spark, data_dir))


RATIO_TO_GROUP_AVG_SQL = with_net(
    "SELECT regionid, product, yearweek, volume, avg_qty, "
    "CASE WHEN avg_qty = 0 THEN 1.0 ELSE floor(volume / avg_qty * 100 + 0.5) / 100 END AS ratio "
    "FROM (SELECT *, floor(avg(volume) OVER (PARTITION BY regionid, product) + 0.5) AS avg_qty FROM net) t"
)


def ratio_to_group_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each weekly volume over its whole-number series mean, to two decimals."""
    w = Window.partitionBy(*SERIES_KEYS)
    rows = net_volumes(spark, data_dir).withColumn("avg_qty", round_half_up(F.avg("volume").over(w)))
    ratio = F.when(F.col("avg_qty") == 0, F.lit(1.0)).otherwise(
        round_half_up(F.col("volume") / F.col("avg_qty"), 2)
    )
    return rows.withColumn("ratio", ratio)


ROUND_HALF_UP_SQL = with_net(
    "SELECT regionid, product, yearweek, volume / mean AS raw, "
    "floor(volume / mean * 100 + 0.5) / 100 AS r2, floor(volume / mean + 0.5) AS r0 "
    "FROM (SELECT *, avg(volume) OVER (PARTITION BY regionid, product) AS mean FROM net) t WHERE mean <> 0"
)


def round_half_up_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratios of weekly volume to the series mean, rounded with halves always up."""
    w = Window.partitionBy(*SERIES_KEYS)
    rows = net_volumes(spark, data_dir).withColumn("_mean", F.avg("volume").over(w)).filter(F.col("_mean") != 0)
    raw = F.col("volume") / F.col("_mean")
    return rows.select(
        "regionid", "product", "yearweek", raw.alias("raw"), round_half_up(raw, 2).alias("r2"),
        round_half_up(raw).alias("r0"),
    )


SERIES_COVERAGE_SQL = with_net("""
SELECT regionid, product, first_week, last_week, n, span, span - n AS missing, n >= 17 AS ready17
FROM (
  SELECT regionid, product, min(yearweek) AS first_week, max(yearweek) AS last_week, count(*) AS n,
    CAST(datediff('day', min(monday), max(monday)) / 7 AS BIGINT) + 1 AS span
  FROM (
    SELECT *, make_date(CAST(substr(yearweek, 1, 4) AS INT), 1, 4)
      - CAST(isodow(make_date(CAST(substr(yearweek, 1, 4) AS INT), 1, 4)) - 1 AS INT)
      + 7 * (CAST(substr(yearweek, 5, 2) AS INT) - 1) AS monday
    FROM net) m
  GROUP BY regionid, product) s
""")


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last week, rows, missing weeks and 17-week readiness per series."""
    agg = net_volumes(spark, data_dir).groupBy(*SERIES_KEYS).agg(
        F.min("yearweek").alias("first_week"), F.max("yearweek").alias("last_week"), F.count(F.lit(1)).alias("n")
    )
    span = weeks_between("first_week", "last_week")
    return agg.select(
        *SERIES_KEYS, "first_week", "last_week", "n", span.alias("span"), (span - F.col("n")).alias("missing"),
        (F.col("n") >= 17).alias("ready17"),
    )


SHARE_RECONCILE_SQL = with_net("""
SELECT regionid, year, product,
  (cents + CASE WHEN product = min(product) OVER g THEN 10000 - sum(cents) OVER g ELSE 0 END) / 100.0 AS share
FROM (
  SELECT regionid, year, product,
    CAST(floor(100.0 * pv / sum(pv) OVER (PARTITION BY regionid, year) * 100 + 0.5) AS BIGINT) AS cents
  FROM (SELECT regionid, CAST(substr(yearweek, 1, 4) AS INT) AS year, product, sum(volume) AS pv
        FROM net WHERE volume > 0 GROUP BY ALL) p
) c
WINDOW g AS (PARTITION BY regionid, year)
""")


def share_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product shares of each region-year in percent, two decimals, summing to 100.

    Shares are rounded half up in whole cents; the residual to 10000 cents goes to
    the product with the smallest code.  Windows run per region-year over product
    totals, so their size follows the catalog, not the fact volume.
    """
    pv = (
        net_volumes(spark, data_dir)
        .filter(F.col("volume") > 0)
        .groupBy("regionid", year_part("yearweek").alias("year"), "product")
        .agg(F.sum("volume").alias("pv"))
    )
    g = Window.partitionBy("regionid", "year")
    cents = F.floor(F.lit(100.0) * F.col("pv") / F.sum("pv").over(g) * 100 + 0.5).cast("bigint")
    with_cents = pv.withColumn("cents", cents)
    residual = F.when(F.col("product") == F.min("product").over(g), F.lit(10000) - F.sum("cents").over(g)).otherwise(0)
    return with_cents.select("regionid", "year", "product", ((F.col("cents") + residual) / 100.0).alias("share"))


# ------------------------------------------------------------------- filtering


def _week_filter_sql(cond: str) -> str:
    return with_net(f"SELECT regionid, product, yearweek, volume FROM net WHERE {cond}")


WEEK = "CAST(substr(yearweek, 5, 2) AS INT)"
YEAR = "CAST(substr(yearweek, 1, 4) AS INT)"

DROP_WEEK53_SQL = _week_filter_sql(f"{WEEK} <= 52")


def drop_week53(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly volumes without ISO week 53."""
    return filters.weeks_up_to(net_volumes(spark, data_dir), 52)


EXCLUDE_WEEK_SQL = _week_filter_sql(f"{WEEK} <> 52")


def exclude_week(spark: SparkSession, data_dir: str, week: int = 52) -> DataFrame:
    """Weekly volumes without one week of the year."""
    return filters.exclude_week(net_volumes(spark, data_dir), week)


MIN_YEAR_SQL = _week_filter_sql(f"{YEAR} >= 2016")


def min_year(spark: SparkSession, data_dir: str, year: int = 2016) -> DataFrame:
    """Weekly volumes from a first year on."""
    return filters.from_year(net_volumes(spark, data_dir), year)


PRODUCT_IN_LIST_SQL = _week_filter_sql("product IN ('PRODUCT1', 'PRODUCT2')")


def product_in_list(spark: SparkSession, data_dir: str, products: Sequence[str] = DEFAULT_PRODUCTS) -> DataFrame:
    """Weekly volumes of a product list (exact codes); only the listed products'
    reports are shuffled in full."""
    return net_volumes(spark, data_dir, where=lambda rows: filters.products_in(rows, products))


REGION_PRODUCT_FILTER_SQL = _week_filter_sql("regionid = 'HQ0001' AND product IN ('PRODUCT1', 'PRODUCT2')")


def region_product_filter(spark: SparkSession, data_dir: str, region: str = "HQ0001",
                          products: Sequence[str] = DEFAULT_PRODUCTS) -> DataFrame:
    """Weekly volumes of one region and a product list."""
    return net_volumes(spark, data_dir, where=lambda rows: filters.region_and_products(rows, region, products))


COMBINED_VALIDITY_SQL = _week_filter_sql(
    f"NOT ({WEEK} > 52 OR {YEAR} < 2015 OR product NOT IN ('PRODUCT1', 'PRODUCT2'))"
)


def combined_validity(spark: SparkSession, data_dir: str, max_week: int = 52, first_year: int = 2015,
                      products: Sequence[str] = DEFAULT_PRODUCTS) -> DataFrame:
    """Weekly volumes passing the week, year and product rules together."""
    return net_volumes(spark, data_dir, where=filters.validity(max_week, first_year, products))


POINT_LOOKUP_SQL = _week_filter_sql("regionid = 'HQ0001' AND product = 'PRODUCT1' AND yearweek = '201945'")


def point_lookup(spark: SparkSession, data_dir: str, region: str = "HQ0001", product: str = "PRODUCT1",
                 yearweek: str = "201945") -> DataFrame:
    """The net row of one region, product and week (or none)."""
    return net_volumes(spark, data_dir, where=lambda rows: filters.point(rows, region, product, yearweek))


QTY_THRESHOLD_SQL = _week_filter_sql("volume > 700000")


def qty_threshold(spark: SparkSession, data_dir: str, threshold: float = MAX_QTY) -> DataFrame:
    """Weekly volumes above a threshold, for outlier review."""
    return filters.above(net_volumes(spark, data_dir), threshold)


PREVIEW_N_SQL = with_net(
    "SELECT regionid, product, yearweek, volume FROM net ORDER BY regionid, product, yearweek LIMIT 20"
)


def preview_n(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first n net rows in (regionid, product, yearweek) order."""
    return net_volumes(spark, data_dir).orderBy("regionid", "product", "yearweek").limit(n)


# --------------------------------------------------------------------- repairs

FLOOR_NONPOSITIVE_SQL = with_net(
    "SELECT regionid, product, yearweek, CASE WHEN volume <= 0 THEN 1.0 ELSE volume END AS qty FROM net"
)


def floor_nonpositive_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-positive weekly volumes repaired to 1."""
    return net_volumes(spark, data_dir).select(
        "regionid", "product", "yearweek", floor_nonpositive("volume").alias("qty")
    )


CAP_QTY_SQL = with_net(
    "SELECT regionid, product, yearweek, CASE WHEN volume > 700000 THEN 700000.0 ELSE volume END AS qty FROM net"
)


def cap_qty(spark: SparkSession, data_dir: str, maximum: float = MAX_QTY) -> DataFrame:
    """Weekly volumes capped at a maximum, every row kept."""
    return net_volumes(spark, data_dir).select("regionid", "product", "yearweek", cap("volume", maximum).alias("qty"))


CAP_WITH_ORIGINAL_SQL = with_net(
    "SELECT regionid || '_' || product AS key, regionid, product, yearweek, volume AS org_qty, "
    "CASE WHEN volume > 700000 THEN 700000.0 ELSE volume END AS new_qty FROM net"
)


def cap_with_original(spark: SparkSession, data_dir: str, maximum: float = MAX_QTY) -> DataFrame:
    """Capped weekly volumes with the original value beside them."""
    return net_volumes(spark, data_dir).select(
        composite_key("regionid", "product").alias("key"), "regionid", "product", "yearweek",
        F.col("volume").alias("org_qty"), cap("volume", maximum).alias("new_qty"),
    )


# ----------------------------------------------------------------------- arrays

NESTED_GROUP_ROWS_SQL = with_net(
    "SELECT regionid, product, list({'yearweek': yearweek, 'volume': volume} ORDER BY yearweek) AS weeks "
    "FROM net GROUP BY ALL"
)


def nested_group_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per series with its weekly rows as a sorted list."""
    return arrays.nest_rows(net_volumes(spark, data_dir), SERIES_KEYS, "yearweek", ["volume"])


ARRAY_STATS_SQL = with_net(
    "SELECT regionid, product, list(volume ORDER BY yearweek) AS volumes, CAST(count(*) AS INT) AS n, "
    "min(volume) AS min_volume, max(volume) AS max_volume FROM net GROUP BY ALL"
)


def array_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series as a list of weekly volumes with size, minimum and maximum."""
    values = arrays.series_values(net_volumes(spark, data_dir), SERIES_KEYS, "yearweek", "volume")
    return arrays.with_array_stats(values)


ARRAY_DROP_MIN_SQL = with_net(
    "SELECT regionid, product, "
    "coalesce(list(volume ORDER BY yearweek) FILTER (WHERE volume <> mn), []) AS volumes "
    "FROM (SELECT *, min(volume) OVER (PARTITION BY regionid, product) AS mn FROM net) t GROUP BY ALL"
)


def array_drop_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' weekly volumes without every occurrence of its minimum."""
    vals = arrays.series_values(net_volumes(spark, data_dir), SERIES_KEYS, "yearweek", "volume")
    return vals.select(*SERIES_KEYS, arrays.drop_minimum("volumes").alias("volumes"))


ARRAY_SORT_BOTH_SQL = with_net(
    "SELECT regionid, product, list(volume ORDER BY volume) AS asc, list(volume ORDER BY volume DESC) AS desc "
    "FROM net GROUP BY ALL"
)


def array_sort_both(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' weekly volumes sorted ascending and descending."""
    vals = arrays.series_values(net_volumes(spark, data_dir), SERIES_KEYS, "yearweek", "volume")
    asc, desc = arrays.sorted_both("volumes")
    return vals.select(*SERIES_KEYS, asc.alias("asc"), desc.alias("desc"))


# ------------------------------------------------------------------------ joins

LEFT_JOIN_REGION_SQL = with_net(
    "SELECT n.regionid, m.regionname, n.product, n.yearweek, n.volume "
    "FROM net n LEFT JOIN region_master m ON n.regionid = m.regionid"
)


def left_join_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net weekly volume with region names, keeping regions missing from the master."""
    master = table(spark, data_dir, "region_master").select(F.col("regionid").alias("m_regionid"), "regionname")
    joined = with_master(net_volumes(spark, data_dir), master, [("regionid", "m_regionid")], "left")
    return joined.select("regionid", "regionname", "product", "yearweek", "volume")


def _product_join(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    master = table(spark, data_dir, "product_master")
    joined = with_master(net_volumes(spark, data_dir), master, [("product", "product_id")], how)
    return joined.select(*WEEK_COLS, "product_name", "productgroup")


LEFT_JOIN_PRODUCT_SQL = with_net(
    "SELECT n.regionid, n.product, n.yearweek, n.volume, m.product_name, m.productgroup "
    "FROM net n LEFT JOIN product_master m ON n.product = m.product_id"
)


def left_join_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net weekly volume with product name and group; uncatalogued products kept."""
    return _product_join(spark, data_dir, "left")


INNER_JOIN_PRODUCT_SQL = LEFT_JOIN_PRODUCT_SQL.replace("LEFT JOIN", "JOIN")


def inner_join_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net weekly volume of catalogued products only, with name and group."""
    return _product_join(spark, data_dir, "inner")


SEMI_JOIN_PARAMS_SQL = with_net(
    "SELECT regionid, product, yearweek, volume FROM net WHERE product IN ("
    "SELECT param_value FROM batch_params WHERE use_yn = 'Y' AND param_category = 'COMMON' "
    "AND param_name = 'VALID_PRODUCT')"
)


def semi_join_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net weekly volume of the products in the active valid-product parameter list."""
    values = param_values(table(spark, data_dir, "batch_params"), "VALID_PRODUCT")
    return net_volumes(spark, data_dir, where=lambda rows: semi_join_values(rows, values, "product", "param_value"))
