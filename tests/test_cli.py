"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

import os
import uuid

from seasonflow.__main__ import jobs, main
from seasonflow.plans import weekly
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def test_jobs_are_listed():
    names = jobs()
    for name in ["seasonality17", "iqr_cap", "sellout_net_weekly", "week_suffix_profile", "csv_roundtrip"]:
        assert name in names
    assert "seasonal_series" not in names and "main" not in names


def test_runner_writes_the_result(spark, scratch):
    out = os.path.join(scratch, f"cli-{uuid.uuid4().hex}")
    assert main(["group_size", data_dir("odd"), out], spark=spark) == 0
    assert_same_rows(spark.read.parquet(out).toPandas(), weekly.group_size(spark, data_dir("odd")).toPandas())
