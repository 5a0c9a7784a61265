"""Net weekly volume maintained while the sell-out feed arrives as a stream.

Plan: file stream of feed rows -> drop rows without a six-digit week code -> merge each
micro-batch into a table with the latest version of every report (``operators.merge``) ->
net weekly volume = sum of that table per region, product and week.

Late rows land in the week they belong to, restatements replace what they restate, and
copies and older versions change nothing; no row is dropped for lateness.  The merge gives
the same table when a batch is applied again, so a stopped and restarted query resumes from
its checkpoint without losing or double-counting rows.  The table holds one row per report,
however many versions arrive, and a merge rewrites only the buckets a batch touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seasonflow.functions.weeks import is_six_digits
from seasonflow.operators.merge import merge_latest, read_merged
from seasonflow.operators.netting import sum_weeks
from seasonflow.sources.tables import SCHEMAS


def start_net_weekly_stream(
    spark: SparkSession,
    source: str,
    reports: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from the feed files in ``source`` into the table ``reports``."""
    reader = spark.readStream.schema(SCHEMAS["weekly_sellout"])
    if file_glob is not None:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch.sparkSession, reports, batch)

    writer = (
        reader.parquet(source).filter(is_six_digits("yearweek"))
        .writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_net_weekly(spark: SparkSession, reports: str) -> DataFrame:
    """Net weekly volume of the reports merged so far."""
    return sum_weeks(read_merged(spark, reports, SCHEMAS["weekly_sellout"]).filter(F.col("qty").isNotNull()))
