"""Session-level helpers: shared work folders, checkpoints and publishing targets.

Jobs never hard-code folders.  Folders come from the session:

* ``spark.checkpoint.dir``          shared folder for checkpoints (cluster setting)
* ``spark.seasonflow.workDir``      shared folder for intermediate tables
* ``spark.seasonflow.publishDir``   folder where published job results are written
                                    (default: ``published`` under the work or
                                    checkpoint folder)

On a local master, and only there, a private temporary folder stands in for an
unset shared folder, because every task then runs on the same machine.
"""

from __future__ import annotations

import os
import re
import tempfile
import time
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spark.seasonflow.workDir"
PUBLISH_DIR_CONF = "spark.seasonflow.publishDir"
RUN = re.compile(r"run-[0-9]{20}-[0-9a-f]{32}")


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    return value or None


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder of the session, set from ``spark.checkpoint.dir`` if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or _conf(spark, "spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for intermediate files of one run, under the shared work folder."""
    base = _conf(spark, WORK_DIR_CONF) or checkpoint_dir(spark)
    if base is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {WORK_DIR_CONF} or spark.checkpoint.dir to a folder shared by the cluster"
            )
        base = tempfile.mkdtemp(prefix="seasonflow-")
    return os.path.join(base, f"{name}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several consumers.

    With a checkpoint folder the result is written there (reliable: lost executors
    do not force a recompute and the lineage is cut); otherwise it is persisted to
    memory and disk, and Spark recomputes lost blocks from the lineage.
    """
    if checkpoint_dir(df.sparkSession) is not None:
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def publish_target(spark: SparkSession, name: str) -> str | None:
    """The table ``name`` under the publish folder, or None when none is set."""
    base = _conf(spark, PUBLISH_DIR_CONF)
    return os.path.join(base, name) if base else None


_local_publish_root: str | None = None


def publish_root(spark: SparkSession) -> str:
    """Folder that holds published tables.

    ``spark.seasonflow.publishDir`` when set (the place to look for published
    tables across applications); else ``published`` under the shared work folder
    or the application's checkpoint folder; on a local master with neither, one
    private folder per process.
    """
    global _local_publish_root
    base = _conf(spark, PUBLISH_DIR_CONF)
    if base:
        return base
    # the application's own checkpoint folder: concurrent applications never share it
    shared = _conf(spark, WORK_DIR_CONF) or checkpoint_dir(spark)
    if shared:
        return os.path.join(shared, "published")
    if not is_local(spark):
        raise RuntimeError(
            f"set {PUBLISH_DIR_CONF}, {WORK_DIR_CONF} or spark.checkpoint.dir to a folder shared by the cluster"
        )
    if _local_publish_root is None:
        _local_publish_root = tempfile.mkdtemp(prefix="seasonflow-published-")
    return _local_publish_root


def new_publication(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run's result table ``name``.

    The table replaces the previous one once it is written in full: until then, and after a
    failed write, ``published_table`` still names the old one.  Old runs stay readable.
    """
    return os.path.join(publish_root(spark), name, f"run-{time.time_ns():020d}-{uuid.uuid4().hex}")


def published_table(spark: SparkSession, name: str) -> str:
    """Folder of the latest complete result table ``name``."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path
    base = path(os.path.join(publish_root(spark), name))
    files = base.getFileSystem(sc._jsc.hadoopConfiguration())
    runs = [s.getPath() for s in files.listStatus(base)] if files.exists(base) else []
    complete = [r.toString() for r in runs if RUN.fullmatch(r.getName()) and files.exists(path(r, "_SUCCESS"))]
    if not complete:
        raise FileNotFoundError(f"no complete table {name} under {publish_root(spark)}")
    return max(complete)


def stage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once to shared storage and return a DataFrame that reads it.

    Unlike ``persist``, the result no longer depends on its inputs, so a job may
    overwrite the files it read from, and lost executors cannot force a recompute.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark) is not None:
        return df.checkpoint(eager=True)
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
