"""Overdue alerts against SQL, and raised once whatever the batches."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from seasonflow.plans.stream import OVERDUE_REPORTS_SQL, overdue_reports
from seasonflow.streaming.overdue import ALERTS, read_alerts, start_overdue_stream
from tests.compare import assert_same_rows
from tests.conftest import data_dir

FEED = "report_id long, regionid string, product string, yearweek string, qty double, loaded_at timestamp"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_alerts_match_sql(spark, duck_sf001, duck_odd, folder):
    duck = duck_sf001 if folder == "sf0.01" else duck_odd
    expected = duck.sql(OVERDUE_REPORTS_SQL).df()
    assert len(expected) > 0
    assert_same_rows(overdue_reports(spark, data_dir(folder)).toPandas(), expected)


def test_alerts_come_before_the_report_and_only_once(spark, scratch):
    # made up for the test: region S misses week 201903 (due 28 January) and delivers it on 5 February
    source, state = (os.path.join(scratch, f"{name}-{uuid.uuid4().hex}") for name in ("feed", "state"))

    def load(*rows):
        days = [(1, region, "P", week, 1.0, dt.datetime(2019, month, day)) for region, week, month, day in rows]
        spark.createDataFrame(days, FEED).coalesce(1).write.mode("append").parquet(source)
        start_overdue_stream(spark, source, state, max_files_per_trigger=1).awaitTermination()
        return {(r.regionid, r.yearweek, r.arrived and r.arrived.day) for r in read_alerts(spark, state).collect()}

    assert load(("R", "201902", 1, 16), ("S", "201902", 1, 16), ("R", "201903", 1, 28)) == set()
    assert load(("R", "2019-4", 1, 29)) == {("S", "201903", None)}  # a row without a valid week tells the time
    assert load(("R", "201904", 1, 30)) == {("S", "201903", None)}
    assert load(("S", "201903", 2, 5), ("S", "201904", 2, 4)) == {("S", "201903", 5)}
    assert spark.read.schema(ALERTS).parquet(f"{state}/alerts").count() == 1
