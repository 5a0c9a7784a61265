"""Publishing results: parquet folders or database tables, replacing the previous one."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from seasonflow.session import materialize
from seasonflow.sources.jdbc import JdbcTarget, write_jdbc

Target = str | JdbcTarget


def publish(df: DataFrame, target: Target, mode: str = "overwrite") -> None:
    """Write ``df`` to a parquet folder or a database table."""
    if isinstance(target, JdbcTarget):
        write_jdbc(df, target, mode=mode)
    else:
        df.write.mode(mode).parquet(target)


def publish_to_all(df: DataFrame, targets: Sequence[Target], mode: str = "overwrite") -> DataFrame:
    """Compute ``df`` once and write the same rows to every target.

    The writes only read the computed rows, so they run as concurrent Spark jobs.
    """
    once = materialize(df)
    with ThreadPoolExecutor(max_workers=max(1, len(targets))) as pool:
        list(pool.map(lambda target: publish(once, target, mode), targets))
    return once


def publish_and_read(df: DataFrame, target: str | None) -> DataFrame:
    """Publish to a parquet folder and return the published table; or pass through."""
    if target is None:
        return df
    publish(df, target)
    return df.sparkSession.read.parquet(target)
