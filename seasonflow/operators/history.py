"""Every version of every report with the time span in which it was current.

A version holds from its load until the report's next version is loaded.  With the spans stored, "what was
known on that day" is a filter on two columns instead of a search for the latest version among all loads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seasonflow.operators.merge import merge_with, read_merged

SPAN_COLUMNS = ("version", "valid_from", "valid_to")


def report_versions(loads: DataFrame, key: str = "report_id", order: str = "loaded_at") -> DataFrame:
    """``loads`` with ``version`` (1, 2, ... per report), ``valid_from`` and ``valid_to`` instead of the load time.

    Copies of a version are found by the same sort that gives the spans.  ``valid_to`` is null for the latest version.
    """
    by_load = Window.partitionBy(key).orderBy(order)
    following = loads.withColumns({"version": F.dense_rank().over(by_load), "_next": F.lead(F.struct(order)).over(by_load)})
    last_copy = F.col("_next").isNull() | ~F.col("_next")[order].eqNullSafe(F.col(order))
    return following.filter(last_copy).withColumns(
        {"valid_from": F.col(order), "valid_to": F.col("_next")[order]}).drop(order, "_next")


def merge_history(spark: SparkSession, target: str, batch: DataFrame, key: str = "report_id",
                  order: str = "loaded_at", buckets: int = 64) -> None:
    """Merge new loads into the history table at ``target``.

    Only the buckets of the batch's reports are read and written.  Versions and spans are worked out again from all
    loads of a report, so a late older version mends its neighbours, and a repeated batch changes nothing.
    """
    def combine(rows: DataFrame) -> DataFrame:
        return report_versions(rows.drop("version", "valid_to").withColumnRenamed("valid_from", order), key, order)

    spans = {"version": F.lit(None).cast("int"), "valid_to": F.lit(None).cast("timestamp")}
    merge_with(spark, target, batch.withColumnRenamed(order, "valid_from").withColumns(spans), combine, key, buckets)


def read_history(spark: SparkSession, target: str, loads: DataFrame, order: str = "loaded_at") -> DataFrame:
    """The stored history of loads with the columns of ``loads``."""
    schema = loads.withColumnRenamed(order, "valid_from").withColumns(
        {"version": F.lit(0), "valid_to": F.col("valid_from")}).schema
    return read_merged(spark, target, schema)


def current_before(time: Column) -> Column:
    """Whether a version was the latest one loaded before ``time``."""
    return (F.col("valid_from") < time) & (F.col("valid_to").isNull() | (F.col("valid_to") >= time))


def current_at(time: dt.datetime | Column) -> Column:
    """Whether a version was the latest one loaded by ``time``."""
    time = time if isinstance(time, Column) else F.lit(time)
    return (F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time))
