"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seasonflow.session import work_dir


def write_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work area and return the written table.

    Later steps read files instead of recomputing, and a lost executor costs only its
    running tasks.  An empty result keeps its columns.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one when ``df`` has a column called so."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables of about ``rows`` rows that never cut a group.

    A group is a run of equal values in ``keys``; the input is sorted by them.
    """
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if batch.num_rows == 0:
            continue
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        last = np.ones(count, dtype=bool)
        for key in keys:
            column = table[key].to_numpy()
            last &= column == column[-1]
        start = int(np.argmax(last))  # the last group starts here and may go on in the next batch
        if start:
            yield table.slice(0, start)
        held = table.slice(start).to_batches()
        count -= start
        if start == 0:
            rows = 2 * count  # one long group: look again when it has doubled
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
