"""Streaming jobs over a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from seasonflow.session import publish_target, work_dir
from seasonflow.sources.tables import table_path
from seasonflow.streaming.net_weekly import read_net_weekly, start_net_weekly_stream
from seasonflow.streaming.overdue import read_alerts, start_overdue_stream


def _is_folder(spark: SparkSession, path: str) -> bool:
    sc = spark.sparkContext
    folder = sc._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(sc._jsc.hadoopConfiguration()).getFileStatus(folder).isDirectory()


def _feed_files(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Folder and name pattern of the feed's files: a table is a folder of part files, or one file beside other tables."""
    table = table_path(data_dir, "weekly_sellout")
    return (table, "*.parquet") if _is_folder(spark, table) else (data_dir, "weekly_sellout*.parquet")


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def sellout_stream_net_weekly(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Net weekly volume maintained by the streaming job reading the feed files of
    ``data_dir``; runs until every available file is processed, then returns the
    net weekly table.  Re-running with the same ``state_dir`` resumes where the last
    run stopped."""
    base = state_dir or publish_target(spark, "sellout_stream_net_weekly") or work_dir(spark, "stream")
    source, files = _feed_files(spark, data_dir)
    _finish(start_net_weekly_stream(
        spark, source, os.path.join(base, "reports"), os.path.join(base, "checkpoint"), file_glob=files))
    return read_net_weekly(spark, os.path.join(base, "reports"))


OVERDUE_REPORTS_SQL = """
WITH weeks AS (
  SELECT DISTINCT CAST(d AS DATE) AS monday, strftime(d, '%G%V') AS yearweek
  FROM range(TIMESTAMP '1990-01-01', TIMESTAMP '2060-01-01', INTERVAL 7 DAY) t(d)),
arrivals AS (
  SELECT regionid, yearweek, monday, min(loaded_at) AS arrived FROM weekly_sellout JOIN weeks USING (yearweek) GROUP BY ALL),
expected AS (
  SELECT regionid, w.yearweek, CAST(w.monday AS TIMESTAMP) AT TIME ZONE 'UTC' + INTERVAL 14 DAY AS due
  FROM (SELECT regionid, min(monday) AS first FROM arrivals GROUP BY ALL), (SELECT max(monday) AS last FROM arrivals), weeks w
  WHERE w.monday BETWEEN first AND last)
SELECT regionid, yearweek, due, CAST(arrived AS TIMESTAMPTZ) AS arrived
FROM expected LEFT JOIN arrivals USING (regionid, yearweek)
WHERE due < (SELECT CAST(max(loaded_at) AS TIMESTAMPTZ) FROM weekly_sellout) AND (arrived IS NULL OR CAST(arrived AS TIMESTAMPTZ) > due)
"""


def overdue_reports(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Weeks of a region's sell-out that had not arrived two weeks after they began, as raised by the streaming job.

    Runs until every available feed file is processed; with the same ``state_dir`` it resumes where the last run stopped.
    """
    base = state_dir or publish_target(spark, "overdue_reports") or work_dir(spark, "overdue")
    source, files = _feed_files(spark, data_dir)
    _finish(start_overdue_stream(spark, source, base, file_glob=files))
    return read_alerts(spark, base)
