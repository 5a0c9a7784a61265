"""What to keep on the shelf: classes of items by value and steadiness, and products that replaced others, and products to add."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seasonflow.functions.weeks import is_existing_week, monday_of
from seasonflow.operators.chains import chain_ends
from seasonflow.operators.joins import with_master
from seasonflow.operators.likeness import shares_in_similar_regions
from seasonflow.plans.common import net_volumes, table, with_net
from seasonflow.plans.prices import with_prices
from seasonflow.session import stage

YEAR_WEEKS = 52
HANDOVER_WEEKS = 8
MAX_VOLUME = 700_000.0
FIRST_PRODUCTS = 256

ABC_XYZ_SQL = """
WITH weeks AS (
  SELECT DISTINCT CAST(d AS DATE) AS monday, strftime(d, '%G%V') AS yearweek
  FROM range(TIMESTAMP '1990-01-01', TIMESTAMP '2060-01-01', INTERVAL 7 DAY) t(d)),
sales AS (
  SELECT *, max(monday) OVER () AS latest FROM (SELECT DISTINCT * FROM channel_sellout) JOIN weeks USING (yearweek)),
prices AS (
  SELECT item, valid_from, any_value(price) AS price, lead(valid_from) OVER (PARTITION BY item ORDER BY valid_from) AS valid_to
  FROM price_list GROUP BY item, valid_from),
weekly AS (
  SELECT salesid, s.item, s.yearweek, sum(coalesce(qty, 0)) AS qty, coalesce(sum(coalesce(qty, 0) * price), 0) AS value
  FROM sales s LEFT JOIN prices p ON p.item = s.item AND p.valid_from <= s.yearweek AND (p.valid_to IS NULL OR s.yearweek < p.valid_to)
  WHERE date_diff('day', monday, latest) < 364 GROUP BY ALL),
items AS (
  SELECT salesid, item, sum(value) AS value, sum(qty) / 52 AS mean,
    sqrt(greatest((sum((qty - m) * (qty - m)) + (52 - count(*)) * any_value(m * m)) / 52, 0)) AS deviation
  FROM (SELECT *, sum(qty) OVER (PARTITION BY salesid, item) / 52 AS m FROM weekly) GROUP BY ALL),
ranked AS (
  SELECT *, sum(value) OVER (PARTITION BY salesid) AS total,
    coalesce(sum(value) OVER (PARTITION BY salesid ORDER BY value DESC, item ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM items)
SELECT salesid, item, value,
  CASE WHEN NOT total > 0 THEN 'C' WHEN before < 0.8 * total THEN 'A' WHEN before < 0.95 * total THEN 'B' ELSE 'C' END AS abc,
  CASE WHEN mean > 0 THEN deviation / mean END AS cv,
  CASE WHEN mean > 0 AND deviation / mean < 0.5 THEN 'X' WHEN mean > 0 AND deviation / mean < 1 THEN 'Y' ELSE 'Z' END AS xyz
FROM ranked
"""


def abc_xyz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of every channel's items by their share of sales value (A, B, C) and steadiness of demand (X, Y, Z)
    over the latest 52 weeks.

    Sales are summed per week before anything else, so later steps hold at most 52 rows per item, and a channel's
    ranking one row per item.
    """
    sales = table(spark, data_dir, "channel_sellout").filter(is_existing_week("yearweek"))
    latest = sales.agg(F.max(monday_of("yearweek")).alias("latest"))  # one row
    recent = sales.join(F.broadcast(latest), F.datediff("latest", monday_of("yearweek")) < 7 * YEAR_WEEKS).drop("latest").distinct()
    priced = with_prices(recent.select("salesid", "item", "yearweek", F.coalesce("qty", F.lit(0.0)).alias("qty"), F.lit(0.0).alias("pro_percent")),
                         table(spark, data_dir, "price_list"))
    weekly = priced.groupBy("salesid", "item", "yearweek").agg(
        F.sum("qty").alias("qty"), F.coalesce(F.sum(F.col("qty") * F.col("price")), F.lit(0.0)).alias("value"))
    items = weekly.groupBy("salesid", "item").agg(
        F.sum("value").alias("value"), (F.sum("qty") / YEAR_WEEKS).alias("mean"), F.collect_list("qty").alias("weeks"))
    squares = F.aggregate("weeks", F.lit(0.0), lambda total, q: total + (q - F.col("mean")) * (q - F.col("mean")))
    silent = (YEAR_WEEKS - F.size("weeks")) * F.col("mean") * F.col("mean")  # weeks without sales
    cv = F.when(F.col("mean") > 0, F.sqrt((squares + silent) / YEAR_WEEKS) / F.col("mean"))
    ranking = Window.partitionBy("salesid").orderBy(F.col("value").desc(), "item")
    before = F.coalesce(F.sum("value").over(ranking.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    ranked = items.withColumns({"cv": cv, "before": before, "total": F.sum("value").over(
        ranking.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))})
    share = F.when(F.col("total") > 0, F.col("before") / F.col("total"))
    return ranked.select(
        "salesid", "item", "value", F.when(share < 0.8, "A").when(share < 0.95, "B").otherwise("C").alias("abc"), "cv",
        F.when(F.col("cv") < 0.5, "X").when(F.col("cv") < 1, "Y").otherwise("Z").alias("xyz"),
    )


def successors(lives: DataFrame, weeks: int = HANDOVER_WEEKS) -> DataFrame:
    """Add ``successor`` to product lives (regionid, productgroup, product, first_day, last_day).

    A product that hasn't sold in its region for more than ``weeks`` weeks was replaced by the product of its group that
    started nearest to its end, at most ``weeks`` weeks away, and outlived it.  Of equally near ones the smaller code counts.
    Starts and ends meet by region, group and stretch of the calendar, so a large group isn't compared as a whole.
    """
    latest = lives.groupBy("regionid").agg(F.max("last_day").alias("latest"))
    stretch = F.floor(F.unix_date("last_day") / (7 * weeks))
    ended = lives.join(latest, "regionid").filter(F.datediff("latest", "last_day") > 7 * weeks).select(
        "regionid", "productgroup", "product", "first_day", "last_day",
        F.explode(F.array(stretch - 1, stretch, stretch + 1)).alias("stretch"))
    started = lives.select("regionid", "productgroup", F.floor(F.unix_date("first_day") / (7 * weeks)).alias("stretch"),
                           F.col("product").alias("successor"), F.col("first_day").alias("start"), F.col("last_day").alias("end"))
    apart = F.abs(F.datediff("start", "last_day"))
    chosen = ended.join(started, ["regionid", "productgroup", "stretch"]).filter(
        (apart <= 7 * weeks) & (F.col("end") > F.col("last_day")) & (F.col("start") > F.col("first_day"))
    ).groupBy("regionid", "product").agg(F.min(F.struct(apart.alias("apart"), "successor"))["successor"].alias("successor"))
    return lives.join(chosen, ["regionid", "product"], "left")


def product_succession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chains of products that replaced one another in a region.

    One row per region and product: its first and last week with sales, the product that replaced it (null for none), the
    ``current`` product at the end of its chain and how many replacements away that is.  Summing sales by ``current`` gives a new
    product the history of its predecessors.  Products without a catalog entry have no group and form chains of one.
    """
    sold = net_volumes(spark, data_dir).filter((F.col("volume") > 0) & is_existing_week("yearweek"))
    lives = sold.groupBy("regionid", F.trim("product").alias("product")).agg(
        F.min("yearweek").alias("first_week"), F.max("yearweek").alias("last_week"))
    catalog = table(spark, data_dir, "product_master").select("product_id", "productgroup")
    grouped = with_master(lives, catalog, [("product", "product_id")]).drop("product_id").withColumns(
        {"first_day": monday_of("first_week"), "last_day": monday_of("last_week")})
    linked = stage(successors(grouped), "successors")
    node = F.struct("regionid", "product")
    ends = chain_ends(linked.select(node.alias("node"), F.when(F.col("successor").isNotNull(), F.struct(
        "regionid", F.col("successor").alias("product"))).alias("next")))
    found = ends.select("node.*", F.col("end.product").alias("current"), F.col("steps").alias("replacements"))
    return linked.join(found, ["regionid", "product"]).select(
        "regionid", "productgroup", "product", "first_week", "last_week", "successor", "current", "replacements")


ASSORTMENT_GAPS_SQL = with_net("""
, weeks AS (
  SELECT DISTINCT CAST(d AS DATE) AS monday, strftime(d, '%G%V') AS yearweek
  FROM range(TIMESTAMP '1990-01-01', TIMESTAMP '2060-01-01', INTERVAL 7 DAY) t(d)),
latest AS (SELECT max(monday) AS latest FROM weekly_sellout JOIN weeks USING (yearweek)),
sums AS (
  SELECT regionid, trim(product) AS product, sum(least(volume, 700000)) AS volume
  FROM net JOIN weeks USING (yearweek), latest
  WHERE date_diff('day', monday, latest) < 364 AND regionid IS NOT NULL AND product IS NOT NULL
  GROUP BY ALL HAVING sum(least(volume, 700000)) > 0),
sold AS (SELECT *, volume / sum(volume) OVER (PARTITION BY regionid) AS share FROM sums),
regions AS (SELECT regionid, list(product) AS products FROM sold GROUP BY regionid),
alike AS (
  SELECT a.regionid, b.regionid AS other,
    len(list_intersect(a.products, b.products)) / len(list_distinct(a.products || b.products)) AS likeness
  FROM regions a JOIN regions b ON a.regionid <> b.regionid),
sellers AS (SELECT product, count(*) AS sellers FROM sold GROUP BY product),
gaps AS (
  SELECT regionid, product, sellers,
    (SELECT sum(likeness * share) FROM alike JOIN sold ON sold.regionid = other WHERE alike.regionid = r.regionid AND sold.product = p.product)
    / (SELECT sum(likeness) FROM alike WHERE alike.regionid = r.regionid) AS expected
  FROM regions r, sellers p WHERE NOT list_contains(products, product))
SELECT regionid, CAST(row_number() OVER (PARTITION BY regionid ORDER BY round(expected, 12) DESC, product) AS INTEGER) AS rank,
  product, expected, sellers
FROM gaps WHERE expected > 0 QUALIFY rank <= 5
""")


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` products of each region with the greatest ``expected``, ranked; equal to 12 decimals, the smaller number wins."""
    best = Window.partitionBy("regionid").orderBy(F.round("expected", 12).desc(), "number")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def _expected(parts: DataFrame, regions: DataFrame) -> DataFrame:
    """(regionid, number, expected) from the sums over blocks of regions and the ``weight`` of each region."""
    return parts.select("regionid", F.explode(F.arrays_zip("products", "sums")).alias("part")).groupBy(
        "regionid", F.col("part.products").alias("number")).agg(F.sum("part.sums").alias("sum")).join(
        regions, "regionid").select("regionid", "number", (F.col("sum") / F.col("weight")).alias("expected"))


def missing_products(sold: DataFrame, k: int, first: int = FIRST_PRODUCTS) -> DataFrame:
    """The ``k`` products that each region lacks and that regions like it sell best.

    ``sold`` has one row per region and product it sells (regionid, product, volume).  Two regions are alike by the part of their
    products that they share.  ``expected`` is a product's mean share of sales in the other regions, weighted by their likeness;
    values equal to 12 decimals are ties, which the smaller code wins.

    The ``first`` products with the greatest shares in all regions together are looked at for every region.  A product's
    weighted sum is at most its total share times the region's greatest likeness to another, so of all other products
    only those are summed whose total can still bring them among a region's ``k`` best; for most regions, none.
    """
    volumes = sold.groupBy("regionid").agg(F.sum("volume").alias("sum"))
    shares = stage(sold.join(volumes, "regionid").select(
        "regionid", "product", (F.col("volume") / F.col("sum")).alias("share")), "shares")
    products = stage(  # numbered in the order of their codes
        shares.groupBy("product").agg(F.sum("share").alias("total"), F.count(F.lit(1)).alias("sellers"))
        .orderBy("product").withColumn("number", F.monotonically_increasing_id()), "products")
    regions = stage(
        shares.join(products, "product").groupBy("regionid").agg(F.collect_list(F.struct("number", "share", "total")).alias("sold"))
        .select("regionid", F.col("sold.number").alias("products"), F.col("sold.share").alias("shares"),
                F.col("sold.total").alias("totals")),
        "regions")

    following = products.orderBy(F.col("total").desc()).offset(first).select("total").first()
    bound = following.total if following else 0.0
    parts = stage(shares_in_similar_regions(
        regions.withColumns({"above": F.lit(bound), "up_to": F.lit(float("inf"))}), regions, first), "sums")
    weights = parts.groupBy("regionid").agg(F.sum("weight").alias("weight"), F.max("peak").alias("peak")).filter("peak > 0")
    best = _best(_expected(parts, weights), k)
    if following:
        best = stage(best, "best")
        last = best.filter(F.col("rank") == k).select("regionid", "expected")
        # a little less than the last one's value: sums are rounded, and ties go by code
        reach = F.coalesce(F.col("expected"), F.lit(0.0)) * (1 - 1e-9) - 2e-12
        unsettled = stage(weights.join(last, "regionid", "left").select(
            "regionid", "weight", (reach * F.col("weight") / F.col("peak")).alias("above")).filter(F.col("above") < bound), "unsettled")
        more = shares_in_similar_regions(
            regions.join(unsettled, "regionid").withColumn("up_to", F.lit(bound)), regions, products.count())
        best = _best(best.drop("rank").unionByName(_expected(more, unsettled)), k)
    return best.join(products, "number").select("regionid", "rank", "product", "expected", "sellers")


def assortment_gaps(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Products to list next: for every region the ``k`` it doesn't sell that similar regions sell best, from the latest 52 weeks.

    A region sells a product when its net volume, single weeks capped at 700,000, is above 0.  Rows without a region or
    product code don't count.  Regions that sell nothing, or nothing that another region sells, get no rows.
    """
    feed = table(spark, data_dir, "weekly_sellout").filter(is_existing_week("yearweek"))
    latest = feed.agg(F.max(monday_of("yearweek")).alias("latest"))  # one row
    recent = net_volumes(spark, data_dir).filter(
        is_existing_week("yearweek") & F.col("regionid").isNotNull() & F.col("product").isNotNull()
    ).join(F.broadcast(latest), F.datediff("latest", monday_of("yearweek")) < 7 * YEAR_WEEKS)
    sold = recent.groupBy("regionid", F.trim("product").alias("product")).agg(
        F.sum(F.least("volume", F.lit(MAX_VOLUME))).alias("volume")).filter("volume > 0")
    return missing_products(sold, k)
