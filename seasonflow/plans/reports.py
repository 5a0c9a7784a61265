"""Business reports over sell-out: plan attainment, like-for-like growth, calendar months and
the reconciliation of the legacy export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seasonflow.functions.weeks import is_existing_week, monday_of, week_string, year_part
from seasonflow.operators.netting import net_weekly
from seasonflow.plans.common import net_volumes, table, with_net
from seasonflow.plans.catalog import LEGACY_LINES_LOAD_SQL
from seasonflow.sources.delimited import parse_legacy_lines

MAX_VOLUME = 700000.0

TARGET_ATTAINMENT_SQL = """
SELECT year, salesid, productgroup, count(*) AS n, sum(qty) AS qty, sum(target) AS target,
  CASE WHEN sum(target) <> 0 THEN sum(qty) / sum(target) END AS attainment
FROM (SELECT substr(yearweek, 1, 4) AS year, salesid, productgroup, qty, target FROM (SELECT DISTINCT * FROM channel_sellout) r) t
WHERE qty IS NOT NULL AND target IS NOT NULL
GROUP BY GROUPING SETS ((year, salesid, productgroup), (year, salesid), (year))
"""


def target_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sell-out against plan per year, channel and product group, with subtotals per channel and year.

    Rows without a quantity or a plan are left out and repeated rows count once.  The subtotals
    are built from the summed groups, not from the rows.
    """
    rows = table(spark, data_dir, "channel_sellout").filter("qty IS NOT NULL AND target IS NOT NULL").distinct()
    groups = rows.groupBy(F.substring("yearweek", 1, 4).alias("year"), "salesid", "productgroup").agg(
        F.count(F.lit(1)).alias("n"), F.sum("qty").alias("qty"), F.sum("target").alias("target")
    )
    year, channel, group = (F.col(c) for c in ("year", "salesid", "productgroup"))
    totals = groups.groupingSets([[year, channel, group], [year, channel], [year]], year, channel, group).agg(
        F.sum("n").alias("n"), F.sum("qty").alias("qty"), F.sum("target").alias("target")
    )
    return totals.withColumn("attainment", F.when(F.col("target") != 0, F.col("qty") / F.col("target")))


LIKE_FOR_LIKE_GROWTH_SQL = with_net("""
, w AS (
  SELECT regionid, product, CAST(substr(yearweek, 1, 4) AS INT) AS year, substr(yearweek, 5, 2) AS week,
    least(volume, 700000) AS volume
  FROM net WHERE substr(yearweek, 5, 2) BETWEEN '01' AND '52'),
pairs AS (
  SELECT c.regionid, c.year, count(*) AS n, sum(c.volume) AS volume, sum(p.volume) AS previous
  FROM w c JOIN w p ON p.regionid = c.regionid AND p.product = c.product AND p.week = c.week AND p.year = c.year - 1
  GROUP BY ALL)
SELECT regionid, year, n, volume, previous, CASE WHEN previous > 0 THEN volume / previous - 1 END AS growth, total
FROM pairs JOIN (SELECT regionid, year, sum(volume) AS total FROM w GROUP BY ALL) t USING (regionid, year)
""")


def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly growth per region over the products and weeks sold in both years, beside its whole volume.

    The same week of the year before is the preceding row of its product and week, so no self-join
    is needed.  Week 53 is left out, since most years lack it.
    """
    weeks = net_volumes(spark, data_dir).filter(week_string("yearweek").between("01", "52")).select(
        "regionid", "product", year_part("yearweek").alias("year"), week_string("yearweek").alias("week"),
        F.least("volume", F.lit(MAX_VOLUME)).alias("volume"),
    )
    by_year = Window.partitionBy("regionid", "product", "week").orderBy("year")
    before = F.when(F.lag("year").over(by_year) == F.col("year") - 1, F.lag("volume").over(by_year))
    yearly = weeks.withColumn("before", before).groupBy("regionid", "year").agg(
        F.count("before").alias("n"),
        F.sum(F.when(F.col("before").isNotNull(), F.col("volume"))).alias("volume"),
        F.sum("before").alias("previous"),
        F.sum("volume").alias("total"),
    )
    growth = F.when(F.col("previous") > 0, F.col("volume") / F.col("previous") - 1)
    return yearly.filter("n > 0").select("regionid", "year", "n", "volume", "previous", growth.alias("growth"), "total")


MONTHLY_SELLOUT_SQL = with_net("""
, days AS (
  SELECT strftime(d, '%G%V') AS yearweek, strftime(d, '%Y-%m') AS month
  FROM range(TIMESTAMP '1990-01-01', TIMESTAMP '2060-01-01', INTERVAL 1 DAY) t(d))
SELECT regionid, product, month, count(*) AS days, sum(volume / 7) AS volume
FROM net JOIN days USING (yearweek) GROUP BY regionid, product, month
""")


def monthly_sellout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly volume per region and product in calendar months, for finance reports.

    A week's volume is spread evenly over its days; a week touches at most two months, so each
    becomes one or two rows.  Codes that name no week of the calendar are left out.
    """
    monday = F.col("monday")
    in_first = F.least(F.datediff(F.last_day(monday), monday) + 1, F.lit(7))
    parts = F.array(
        F.struct(F.date_format(monday, "yyyy-MM").alias("month"), in_first.alias("days")),
        F.struct(F.date_format(F.date_add(monday, 6), "yyyy-MM").alias("month"), (7 - in_first).alias("days")),
    )
    weeks = net_volumes(spark, data_dir).filter(is_existing_week("yearweek")).withColumn("monday", monday_of("yearweek"))
    split = weeks.select("regionid", "product", "volume", F.inline(parts)).filter("days > 0")
    return split.groupBy("regionid", "product", "month").agg(
        F.sum("days").alias("days"), F.sum(F.col("volume") * F.col("days") / 7).alias("volume")
    )


LEGACY_RECONCILE_SQL = with_net(f"""
, old AS (
  SELECT regionid, product, yearweek, sum(qty) AS legacy_qty, count(*) AS n_lines
  FROM ({LEGACY_LINES_LOAD_SQL}) l GROUP BY ALL)
SELECT regionid, product, yearweek, legacy_qty, coalesce(n_lines, 0) AS n_lines, volume,
  coalesce(n_reports, 0) AS n_reports,
  CASE WHEN n_reports IS NULL THEN 'legacy_only' WHEN n_lines IS NULL THEN 'feed_only'
    WHEN abs(legacy_qty - volume) < 0.001 THEN 'equal' ELSE 'different' END AS status
FROM old FULL JOIN net USING (regionid, product, yearweek)
""")


def legacy_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every region, product and week of the legacy export or the feed, and whether the two agree.

    Keys are compared exactly, so a stray blank shows up as a week that exists on one side only.
    """
    keys = ["regionid", "product", "yearweek"]
    lines, _ = parse_legacy_lines(table(spark, data_dir, "legacy_lines"))
    legacy = lines.groupBy(*keys).agg(F.sum("qty").alias("legacy_qty"), F.count(F.lit(1)).alias("n_lines"))
    status = (
        F.when(F.col("n_reports").isNull(), "legacy_only").when(F.col("n_lines").isNull(), "feed_only")
        .when(F.abs(F.col("legacy_qty") - F.col("volume")) < 0.001, "equal").otherwise("different")
    )
    return legacy.join(net_weekly(table(spark, data_dir, "weekly_sellout")), keys, "full").select(
        *keys, "legacy_qty", F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        "volume", F.coalesce("n_reports", F.lit(0)).alias("n_reports"), status.alias("status"),
    )
