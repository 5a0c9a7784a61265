"""Latest-wins merge of report versions into a current-state parquet table.

The target table is partitioned into hash buckets of the key.  A merge reads only
the buckets that the batch touches, keeps the latest version of every key among
the stored and the incoming rows, cuts the lineage (so the result no longer reads
the files it replaces) and overwrites exactly those buckets.  Untouched buckets
keep their files.  The merge is idempotent and order-free: re-applying a batch or
applying batches in another order gives the same table.  The number of buckets is part of
the table: it is fixed by the first merge, and later merges keep to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from seasonflow.operators.netting import latest_versions
from seasonflow.session import stage

BUCKETS, BUCKET = "buckets", "bucket"


def _exists(spark: SparkSession, path: str) -> bool:
    sc = spark.sparkContext
    folder = sc._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(sc._jsc.hadoopConfiguration()).exists(folder)


def _stored(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The table with its bucket columns; a declared schema also reads a table without rows."""
    rows = StructType([f for f in schema.fields if f.name not in (BUCKETS, BUCKET)])
    return spark.read.schema(rows.add(BUCKETS, IntegerType()).add(BUCKET, IntegerType())).parquet(target)


def merge_latest(spark: SparkSession, target: str, batch: DataFrame, key: str = "report_id",
                 order: str = "loaded_at", buckets: int = 64) -> None:
    """Merge ``batch`` into the table at ``target``; per key the greatest ``order`` wins.

    ``buckets`` counts for a new table only.
    """
    merge_with(spark, target, batch, lambda rows: latest_versions(rows, key, order), key, buckets)


def merge_with(spark: SparkSession, target: str, batch: DataFrame, combine: Callable[[DataFrame], DataFrame],
               key: str, buckets: int = 64) -> None:
    """Replace the rows of the batch's buckets in ``target`` by ``combine`` of stored and new rows.

    ``combine`` keeps the columns, works within one ``key`` at a time, and gives the same rows when its result is
    combined with the same batch again.  ``buckets`` counts for a new table only.
    """
    current = _stored(spark, target, batch.schema) if _exists(spark, target) else None
    first = current.select(BUCKETS).first() if current is not None else None
    buckets = first[0] if first else buckets
    incoming = combine(batch.withColumns({
        BUCKETS: F.lit(buckets), BUCKET: F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int"),
    }))
    merged = incoming
    if first:
        # bucket ids are bounded by ``buckets``, so collecting them is cheap
        touched = [r[BUCKET] for r in incoming.select(BUCKET).distinct().collect()]
        merged = combine(current.filter(F.col(BUCKET).isin(touched)).unionByName(incoming))
    # buckets go to tasks by size: a large one is split over several, small ones share one
    merged = stage(merged.hint("rebalance", BUCKET), "merge")
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKETS, BUCKET)
        .parquet(target)
    )


def read_merged(spark: SparkSession, target: str, schema: StructType | None = None) -> DataFrame:
    """The current-state table without its bucket columns.

    ``schema`` is that of the merged batches; a table without any row can only be read with it.
    """
    table = _stored(spark, target, schema) if schema else spark.read.parquet(target)
    return table.drop(BUCKETS, BUCKET)
