"""Distinct accounts over any period, from one stored sketch per product group and week.

Sketches of sets can be merged, and merging the same set twice changes nothing.  So a new week only adds its own
sketches, and a period of 52 weeks is put together from four of 13 weeks, those from overlapping ones of 4 weeks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonflow.functions.weeks import format_week_of, is_existing_week, monday_of
from seasonflow.operators.merge import BUCKET, BUCKETS, merge_with, read_merged
from seasonflow.plans.common import table
from seasonflow.session import publish_target, work_dir

SKETCH_BITS = 14  # 2^14 registers: a standard error of 0.8 %
# Length of a period, and where the periods of the length before (single weeks at first) begin to end in it.
PERIODS = ((4, (0, 1, 2, 3)), (13, (0, 4, 8, 9)), (52, (0, 13, 26, 39)))
SUMMARY = "productgroup string, yearweek string, accounts binary"


def add_sales(spark: SparkSession, summaries: str, sales: DataFrame) -> None:
    """Merge the accounts of ``sales`` into the summary table; sales already in it change nothing."""
    bought = sales.filter((F.col("qty") > 0) & is_existing_week("yearweek"))
    batch = bought.groupBy("productgroup", "yearweek").agg(F.hll_sketch_agg("accountid", SKETCH_BITS).alias("accounts"))

    def combine(rows: DataFrame) -> DataFrame:
        return rows.groupBy("productgroup", "yearweek", BUCKETS, BUCKET).agg(F.hll_union_agg("accounts").alias("accounts")).select(*rows.columns)

    merge_with(spark, summaries, batch, combine, "yearweek", buckets=16)


def _longer(rows: DataFrame, offsets: Sequence[int], latest: DataFrame) -> DataFrame:
    """Sketches of longer periods, each from those that end the given numbers of weeks earlier."""
    ends = F.explode(F.array(*[F.date_add("last_day", 7 * n) for n in offsets]))
    return rows.select("productgroup", ends.alias("last_day"), "accounts").join(F.broadcast(latest), F.col("last_day") <= F.col("latest")).groupBy(
        "productgroup", "last_day").agg(F.hll_union_agg("accounts").alias("accounts"))


def count_accounts(summaries: DataFrame) -> DataFrame:
    """Distinct accounts in the 4, 13 and 52 weeks up to each week, per product group and (group null) over all."""
    weeks = summaries.select("productgroup", monday_of("yearweek").alias("last_day"), "accounts")
    latest = weeks.agg(F.max("last_day").alias("latest"))  # one row
    everything = weeks.groupBy("last_day").agg(F.hll_union_agg("accounts").alias("accounts")).withColumn(
        "productgroup", F.lit(None).cast("string"))
    rows, counts = weeks.unionByName(everything), None
    for length, offsets in PERIODS:
        rows = _longer(rows, offsets, latest)
        own = rows.select("productgroup", format_week_of("last_day").alias("last_week"), F.lit(length).alias("weeks"),
                          F.hll_sketch_estimate("accounts").alias("accounts"))
        counts = own if counts is None else counts.unionByName(own)
    return counts


def active_accounts(spark: SparkSession, data_dir: str, summaries: str | None = None) -> DataFrame:
    """Distinct accounts that bought in the 4, 13 and 52 weeks up to each week, within about 1 %.

    ``summaries`` is the folder of the stored sketches; those of earlier sales are kept and counted.
    """
    summaries = summaries or publish_target(spark, "account_summaries") or work_dir(spark, "account-summaries")
    add_sales(spark, summaries, table(spark, data_dir, "channel_sellout"))
    schema = spark.createDataFrame([], SUMMARY).schema
    return count_accounts(read_merged(spark, summaries, schema))
