"""The history of sell-out reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seasonflow.operators.history import merge_history, read_history
from seasonflow.session import publish_target, work_dir
from seasonflow.sources.tables import read_table

REPORT_HISTORY_SQL = """
SELECT report_id, CAST(row_number() OVER by_load AS INT) AS version, regionid, product, yearweek, qty,
  loaded_at AS valid_from, lead(loaded_at) OVER by_load AS valid_to
FROM (SELECT DISTINCT * FROM weekly_sellout)
WINDOW by_load AS (PARTITION BY report_id ORDER BY loaded_at)
"""


def report_history(spark: SparkSession, data_dir: str, history: str | None = None) -> DataFrame:
    """Every version of each sell-out report with the time span in which it was current.

    The feed is merged into the table ``history``; a table that holds earlier loads is brought up to date.
    """
    feed = read_table(spark, data_dir, "weekly_sellout")
    history = history or publish_target(spark, "report_history") or work_dir(spark, "report_history")
    merge_history(spark, history, feed)
    return read_history(spark, history, feed).select(
        "report_id", "version", "regionid", "product", "yearweek", "qty", "valid_from", "valid_to"
    )
