"""Inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonflow.operators.joins import groups_fit_tasks, spread
from seasonflow.operators.netting import SERIES_KEYS, RowSelection, net_weekly
from seasonflow.sources.tables import read_table

# Net weekly volume in SQL: latest version per report among six-digit week codes,
# reports with a quantity, summed per region, product and week.
NET_WEEKLY_SQL = """
SELECT regionid, product, yearweek, sum(qty) AS volume, count(*) AS n_reports
FROM (
  SELECT * FROM weekly_sellout
  WHERE regexp_full_match(yearweek, '[0-9]{6}')
  QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY loaded_at DESC) = 1
) latest
WHERE qty IS NOT NULL
GROUP BY regionid, product, yearweek
"""


def with_net(body: str) -> str:
    """SQL text with the net weekly volume available as ``net``."""
    return f"WITH net AS ({NET_WEEKLY_SQL}) {body}"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


NET_TABLE_CONF = "spark.seasonflow.netWeeklyTable"
NET_SCHEMA = "regionid string, product string, yearweek string, volume double, n_reports bigint, source string"


def publish_net_weekly(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Net the feed of ``data_dir`` once and write it to ``target``, replacing the
    previous table; returns the written table.

    Rows are clustered by series and sorted by week, so each file holds whole
    series and the scan can skip row groups by region and product.  Point
    ``spark.seasonflow.netWeeklyTable`` at ``target`` and the series jobs read it
    instead of netting the raw feed again.
    """
    net = net_weekly(table(spark, data_dir, "weekly_sellout")).withColumn("source", F.lit(data_dir))
    clustered = net.repartition("regionid", "product").sortWithinPartitions("regionid", "product", "yearweek")
    clustered.write.mode("overwrite").parquet(target)
    return spark.read.schema(NET_SCHEMA).parquet(target)


def net_volumes(spark: SparkSession, data_dir: str, where: RowSelection | None = None, many: bool = False,
                whole_series: bool = False) -> DataFrame:
    """(regionid, product, yearweek, volume) of the sell-out feed; with ``where``,
    only the weeks whose latest report versions meet that row condition (``many``: a
    Column that a large part of the feed meets).

    With ``whole_series`` each series is in one task.  Its reports are then dealt there at once,
    before they are summed per week, unless some series has more reports than a task should hold.

    When ``spark.seasonflow.netWeeklyTable`` names a table written by
    ``publish_net_weekly`` from the same ``data_dir``, it is read instead of netting the
    feed, and ``where`` becomes a filter on it.
    """
    feed = table(spark, data_dir, "weekly_sellout")
    published = spark.conf.get(NET_TABLE_CONF, None)
    rows = spark.read.schema(NET_SCHEMA).parquet(published) if published else None
    first = rows.select("source").first() if published else None
    if first and first.source == data_dir:
        if where is not None:
            rows = rows.filter(where) if isinstance(where, Column) else where(rows)
    elif whole_series and where is None and groups_fit_tasks(feed, *SERIES_KEYS):
        return net_weekly(feed, deal_by=SERIES_KEYS).select("regionid", "product", "yearweek", "volume")
    else:
        rows = net_weekly(feed, where=where, many=many)
    volumes = rows.select("regionid", "product", "yearweek", "volume")
    return spread(volumes, feed.count(), *SERIES_KEYS) if whole_series else volumes


def net_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """``net_volumes`` with each series in one task, for windows over whole series."""
    return spread(net_volumes(spark, data_dir), table(spark, data_dir, "weekly_sellout").count(), "regionid", "product")
