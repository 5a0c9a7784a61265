"""Alerts for weekly reports that have not arrived in time, while the feed arrives as a stream.

Two tables hold all there is to remember.  ``arrivals`` has the first load of each region and week, and the
latest load seen.  ``alerts`` is a log: each micro-batch adds the weeks that became overdue with its loads, in a
folder of its own.  A week is overdue once any load passes its due time, whether or not its report ever comes;
when it comes, reading the alerts shows its arrival.

A batch that is run again after a stop merges the same arrivals and writes the same folder, so no alert is lost or
raised twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seasonflow.functions.weeks import format_week_of, is_existing_week, monday_of, utc_start
from seasonflow.operators.merge import BUCKET, BUCKETS, merge_with, read_merged
from seasonflow.sources.tables import SCHEMAS

DUE_DAYS = 14
ARRIVALS = "regionid string, yearweek string, arrived timestamp, latest_load timestamp"
ALERTS = "regionid string, yearweek string, due timestamp, batch long"


def _first_arrivals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("regionid", "yearweek", BUCKETS, BUCKET).agg(
        F.min("arrived").alias("arrived"), F.max("latest_load").alias("latest_load")).select(*rows.columns)


def overdue_weeks(arrivals: DataFrame) -> DataFrame:
    """(regionid, yearweek, due) of the weeks that had not arrived when the loads passed their due time.

    Each region is expected to report from its first week to the latest week of any region.  Rows without a week
    only tell the time.
    """
    named = arrivals.filter(F.col("yearweek").isNotNull())
    clock = arrivals.agg(F.max("latest_load").alias("clock"), F.max(monday_of("yearweek")).alias("last"))  # one row
    regions = named.groupBy("regionid").agg(F.min(monday_of("yearweek")).alias("first")).join(F.broadcast(clock))
    mondays = F.explode(F.sequence("first", "last", F.expr("INTERVAL 7 DAYS")))
    expected = regions.select("regionid", "clock", mondays.alias("monday")).withColumn("yearweek", format_week_of("monday"))
    due = F.timestamp_seconds(F.unix_seconds(utc_start("yearweek")) + DUE_DAYS * 86400)
    return expected.withColumn("due", due).filter(F.col("due") < F.col("clock")).join(
        named.select("regionid", "yearweek", "arrived"), ["regionid", "yearweek"], "left"
    ).filter(F.col("arrived").isNull() | (F.col("arrived") > F.col("due"))).select("regionid", "yearweek", "due")


def start_overdue_stream(spark: SparkSession, source: str, state_dir: str, file_glob: str | None = None,
                         max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream from the feed files in ``source``; its tables and checkpoint lie in ``state_dir``."""
    reader = spark.readStream.schema(SCHEMAS["weekly_sellout"])
    if file_glob is not None:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    arrivals, alerts = os.path.join(state_dir, "arrivals"), os.path.join(state_dir, "alerts")

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        loads = batch.select("regionid", F.when(is_existing_week("yearweek"), F.col("yearweek")).alias("yearweek"),
                             F.col("loaded_at").alias("arrived"), F.col("loaded_at").alias("latest_load"))
        merge_with(session, arrivals, loads, _first_arrivals, "regionid", buckets=16)
        found = overdue_weeks(read_merged(session, arrivals, loads.schema))
        if batch_id > 0:
            earlier = session.read.schema(ALERTS).parquet(alerts).filter(F.col("batch") < batch_id)
            found = found.join(earlier, ["regionid", "yearweek"], "left_anti")
        found.write.mode("overwrite").parquet(os.path.join(alerts, f"batch={batch_id}"))

    writer = reader.parquet(source).writeStream.foreachBatch(update).option(
        "checkpointLocation", os.path.join(state_dir, "checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    """All alerts with the arrival of their report, null while it is missing.

    An alert goes when an earlier load of its report turns up late.
    """
    schema = spark.createDataFrame([], ARRIVALS).schema
    arrivals = read_merged(spark, os.path.join(state_dir, "arrivals"), schema).select("regionid", "yearweek", "arrived")
    alerts = spark.read.schema(ALERTS).parquet(os.path.join(state_dir, "alerts")).drop("batch")
    return alerts.join(arrivals, ["regionid", "yearweek"], "left").filter(
        F.col("arrived").isNull() | (F.col("arrived") > F.col("due")))
