"""Forecasts of products, product groups and regions that add up.

Each level is forecast on its own (``base``).  The reconciled values are those that add up and lie nearest to the base
forecasts, with squared distances weighted by 1 / base.  For a tree of sums this needs no matrix: going up, the
estimates of a total (its own base and the sum of its parts) are averaged by their weights; going down, each total is
shared among its parts in proportion to theirs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seasonflow.operators.joins import with_master
from seasonflow.operators.netting import SERIES_KEYS
from seasonflow.plans.common import net_volumes, table
from seasonflow.plans.feed import plan_week
from seasonflow.plans.levels import usable_weeks
from seasonflow.plans.outlook import forecast_from, with_forecast
from seasonflow.session import new_publication, stage
from seasonflow.sources.sinks import publish_and_read

MEMBER = ("level", "regionid", "productgroup", "product")


def reconcile(base: DataFrame) -> DataFrame:
    """Add ``forecast``, the values nearest to ``base`` that add up, to forecasts per level, member and ``yearweek``.

    A week's products, groups and regions must all be there, with base forecasts above 0.
    """
    region = Window.partitionBy("regionid", "yearweek")
    group = Window.partitionBy("regionid", "yearweek", "productgroup")

    def own(level: str) -> Column:
        return F.when(F.col("level") == level, F.col("base"))

    # going up: the sum of a group's products, then the weight of both estimates of its total
    summed = base.withColumn("_products", F.sum(own("product")).over(group)).withColumn("_group", F.max(own("group")).over(group))
    joint = F.col("_products") * F.col("_group") / (F.col("_products") + F.col("_group"))
    weighed = summed.withColumn("_weight", joint).withColumn(
        "_weights", F.sum(F.when(F.col("level") == "group", F.col("_weight"))).over(region)
    ).withColumn("_region", F.max(own("region")).over(region))
    total = 3 * F.col("_weights") * F.col("_region") / (F.col("_weights") + F.col("_region"))
    # going down: each total in proportion to the weights, then to the products' base forecasts
    group_total = total * F.col("_weight") / F.col("_weights")
    forecast = F.when(F.col("level") == "region", total).when(F.col("level") == "group", group_total).otherwise(
        group_total * F.col("base") / F.col("_products"))
    return weighed.withColumn("forecast", forecast).select(*base.columns, "forecast")


def reconciled_forecast(spark: SparkSession, data_dir: str, planweek: str | None = None, target: str | None = None) -> DataFrame:
    """Forecasts of the 13 weeks from the planning week on for products, product groups and regions that add up;
    published, replacing the previous table.

    Products without a catalog entry form one group without a name per region.
    """
    planweek = planweek or plan_week(spark, data_dir).first().plan_week
    known = usable_weeks(net_volumes(spark, data_dir, whole_series=True)).filter(F.col("yearweek") < planweek)
    weekly = stage(with_forecast(known.withColumn("planweek", F.lit(planweek).cast("string"))), "weekly")
    master = table(spark, data_dir, "product_master").select("product_id", "productgroup")
    products = stage(with_master(forecast_from(weekly, ready=True), master, [("product", "product_id")]).drop("product_id"), "products")
    none = F.lit(None).cast("string")
    totals = F.array(
        F.struct(F.lit("group").alias("level"), F.col("productgroup").alias("productgroup")),
        F.struct(F.lit("region").alias("level"), none.alias("productgroup")),
    )
    members = with_master(weekly.dropna(subset=SERIES_KEYS), master, [("product", "product_id")])
    sums = members.select("planweek", "regionid", "yearweek", "volume", F.inline(totals)).groupBy(
        "planweek", "level", "regionid", "productgroup", "yearweek").agg(F.sum("volume").alias("volume"))
    upper = forecast_from(sums, ["level", "regionid", "productgroup"], ready=True).withColumn("product", none)
    base = upper.unionByName(products.withColumn("level", F.lit("product"))).withColumnRenamed("forecast", "base")
    return publish_and_read(
        reconcile(base).select("planweek", *MEMBER, "yearweek", "horizon", "base", "forecast"),
        target or new_publication(spark, "reconciled_forecast"),
    )
