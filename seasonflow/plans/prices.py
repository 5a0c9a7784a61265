"""Promotion sell-out valued at list prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seasonflow.functions.weeks import is_existing_week, monday_of
from seasonflow.operators.joins import small_side
from seasonflow.sources.tables import read_table

NO_CHANGE = 1e-12  # sums of squares below this are rounding errors


def promotion_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List price in force, price after the promotion discount and sales value per promotion row."""
    sales = read_table(spark, data_dir, "promo_weekly").select("regionid", "item", "yearweek", "qty", "pro_percent")
    priced = with_prices(sales, read_table(spark, data_dir, "price_list"))
    return priced.withColumn("sales", F.col("qty") * F.col("promo_price"))


def with_prices(sales: DataFrame, price_list: DataFrame) -> DataFrame:
    """Sales rows (item, yearweek, pro_percent, ...) with ``price`` in force and discounted ``promo_price``.

    A price holds from its week until the item's next entry, also when it is null (item withdrawn).
    The price list is a catalog, so an item's entries fit one task.  Proven small it goes to every task, and the sales
    of a dominant item stay spread; otherwise sales join it by item.
    """
    entries = price_list.select("item", "valid_from", "price").dropDuplicates(["item", "valid_from"])
    following = F.lead("valid_from").over(Window.partitionBy("item").orderBy("valid_from"))
    periods = small_side(entries.withColumn("valid_to", following).withColumnRenamed("item", "priced_item"))
    in_force = (
        (F.col("item") == F.col("priced_item")) & (F.col("valid_from") <= F.col("yearweek"))
        & (F.col("valid_to").isNull() | (F.col("yearweek") < F.col("valid_to")))
    )
    promo_price = F.col("price") - F.col("price") * F.col("pro_percent") / 100
    return sales.join(periods, in_force, "left").select(*sales.columns, "price", promo_price.alias("promo_price"))


PROMO_RETURN_SQL = """
WITH weeks AS (
  SELECT DISTINCT CAST(d AS DATE) AS monday, strftime(d, '%G%V') AS yearweek
  FROM range(TIMESTAMP '1990-01-01', TIMESTAMP '2060-01-01', INTERVAL 7 DAY) t(d)),
prices AS (
  SELECT item, valid_from, any_value(price) AS price,
    lead(valid_from) OVER (PARTITION BY item ORDER BY valid_from) AS valid_to
  FROM price_list GROUP BY item, valid_from),
sales AS (
  SELECT row_number() OVER () AS id, s.*, monday FROM promo_weekly s JOIN weeks USING (yearweek)),
promoted AS (
  SELECT s.*, p.price, p.price - p.price * s.pro_percent / 100 AS promo_price,
    (SELECT avg(o.qty) FROM sales o WHERE o.regionid = s.regionid AND o.item = s.item AND o.promotion <> 'Y'
      AND abs(date_diff('day', o.monday, s.monday)) <= 56) AS baseline
  FROM sales s LEFT JOIN prices p
    ON p.item = s.item AND p.valid_from <= s.yearweek AND (p.valid_to IS NULL OR s.yearweek < p.valid_to)
  WHERE s.promotion = 'Y')
SELECT regionid, item, count(baseline + price + promo_price) AS counted,
  count(*) - count(baseline + price + promo_price) AS skipped,
  coalesce(sum(qty - baseline) FILTER (WHERE price + promo_price IS NOT NULL), 0.0) AS uplift_qty,
  coalesce(sum(qty * promo_price - baseline * price), 0.0) AS uplift_value
FROM promoted GROUP BY regionid, item
"""


def promotion_return(spark: SparkSession, data_dir: str, weeks: int = 8) -> DataFrame:
    """Volume and sales value that promotions added per region and item.

    A promotion week is held against the mean volume of the weeks without promotion at most
    ``weeks`` before or after it.  Promotions without such weeks or without a price are counted
    as skipped.  The window holds one weekly series, so it is bounded by the number of weeks.
    """
    sales = read_table(spark, data_dir, "promo_weekly").filter(is_existing_week("yearweek")).select(
        "regionid", "item", "yearweek", "qty", "pro_percent", (F.col("promotion") == "Y").alias("promoted"),
        F.datediff(monday_of("yearweek"), F.lit("1970-01-05").cast("date")).alias("day"),
    )
    nearby = Window.partitionBy("regionid", "item").orderBy("day").rangeBetween(-7 * weeks, 7 * weeks)
    ordinary_qty = F.when(~F.col("promoted"), F.col("qty"))
    promoted = sales.withColumn("baseline", F.avg(ordinary_qty).over(nearby)).filter("promoted")
    priced = with_prices(promoted, read_table(spark, data_dir, "price_list"))
    usable = F.col("baseline").isNotNull() & F.col("price").isNotNull() & F.col("promo_price").isNotNull()
    added_value = F.col("qty") * F.col("promo_price") - F.col("baseline") * F.col("price")
    return priced.groupBy("regionid", "item").agg(
        F.count(F.when(usable, 1)).alias("counted"),
        F.count(F.when(~usable, 1)).alias("skipped"),
        F.coalesce(F.sum(F.when(usable, F.col("qty") - F.col("baseline"))), F.lit(0.0)).alias("uplift_qty"),
        F.coalesce(F.sum(F.when(usable, added_value)), F.lit(0.0)).alias("uplift_value"),
    )


def price_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of weekly volume per change of price, by product group.

    Least squares of ln(qty) on ln(price paid) and a holiday flag, with a constant per region and item.  Such a fit needs only
    each series' sums of squares and products around its means, so rows are combined where they are read and no
    series or group has to fit a task.  Groups whose prices or holidays never change within a series get nulls.
    """
    sales = read_table(spark, data_dir, "promo_weekly").select(
        "productgroup", "regionid", "item", "yearweek", "qty", "pro_percent", "holiday")
    used = with_prices(sales, read_table(spark, data_dir, "price_list")).filter((F.col("qty") > 0) & (F.col("promo_price") > 0)).select(
        "productgroup", "regionid", "item", F.ln("qty").alias("y"), F.ln("promo_price").alias("x"),
        F.coalesce(F.col("holiday") == "Y", F.lit(False)).cast("double").alias("h"))
    n = F.count(F.lit(1))
    pairs = ("xx", "xy", "xh", "hy", "hh", "yy")
    series = used.groupBy("productgroup", "regionid", "item").agg(
        n.alias("n"), *[(F.covar_pop(a, b) * n).alias(a + b) for a, b in pairs])
    sums = series.groupBy("productgroup").agg(F.sum("n").alias("n"), n.alias("series"), *[F.sum(p).alias(p) for p in pairs])
    xx, xy, xh, hy, hh, yy = map(F.col, pairs)
    spread = xx * hh - xh * xh
    solvable = (xx > NO_CHANGE) & (hh > NO_CHANGE) & (spread > NO_CHANGE * xx * hh)
    left = F.col("n") - F.col("series") - 2
    fitted = sums.withColumns({
        "elasticity": F.when(solvable, (xy * hh - hy * xh) / spread), "holiday_effect": F.when(solvable, (hy * xx - xy * xh) / spread),
    })
    missed = F.greatest(yy - F.col("elasticity") * xy - F.col("holiday_effect") * hy, F.lit(0.0))
    return fitted.select("productgroup", "n", "series", "elasticity", "holiday_effect",
                         F.when(solvable & (left > 0), F.sqrt(missed / left * hh / spread)).alias("std_error"))
