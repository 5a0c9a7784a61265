"""The report history against SQL, in batches of any order, and read as of past times."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from seasonflow.operators.history import current_at, current_before, merge_history, read_history
from seasonflow.plans.history import REPORT_HISTORY_SQL, report_history
from seasonflow.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_matches_sql(spark, duck_sf001, duck_odd, folder):
    duck = duck_sf001 if folder == "sf0.01" else duck_odd
    assert_same_rows(report_history(spark, data_dir(folder)).toPandas(), duck.sql(REPORT_HISTORY_SQL).df())


def at(day: int) -> dt.datetime:
    return dt.datetime(2019, 1, day, tzinfo=dt.timezone.utc)


def test_batches_in_any_order_give_one_table(spark, scratch):
    # reports made up for the test: 1 is restated twice, 2 only loaded again unchanged, 3 moves to another week
    loads = [(1, "R", "P", "201901", 5.0, at(3)), (1, "R", "P", "201901", None, at(5)), (1, "R", "P", "201901", 7.0, at(9)),
             (2, "R", "Q", "2019-1", 1.0, at(4)), (2, "R", "Q", "2019-1", 1.0, at(6)), (3, "S", "P", "201901", 2.0, at(4)),
             (3, "S", "P", "201902", 2.0, at(8))]
    expected = {(1, 1, at(3), at(5)), (1, 2, at(5), at(9)), (1, 3, at(9), None), (2, 1, at(4), at(6)), (2, 2, at(6), None),
                (3, 1, at(4), at(8)), (3, 2, at(8), None)}
    schema = "report_id long, regionid string, product string, yearweek string, qty double, loaded_at timestamp"
    feed = spark.createDataFrame(loads, schema)
    for batches in ([loads], [loads[:3], loads[3:]], [loads[4:], loads[2:5], loads[:2], loads[4:]], [loads[i:i + 1] for i in (2, 0, 1, 6, 3, 5, 4, 2)]):
        target = os.path.join(scratch, f"history-{uuid.uuid4().hex}")
        for batch in batches:
            merge_history(spark, target, spark.createDataFrame(batch, schema), buckets=3)
        rows = read_history(spark, target, feed).select(
            "report_id", "version", *[F.unix_timestamp(c).alias(c) for c in ("valid_from", "valid_to")]).collect()
        assert len(rows) == len(expected)
        assert {tuple(r) for r in rows} == {(r, v, a.timestamp(), b and b.timestamp()) for r, v, a, b in expected}


def test_past_states_are_the_latest_loads(spark):
    feed = read_table(spark, data_dir("odd"), "weekly_sellout")
    loads = feed.select("report_id", "loaded_at").distinct().toPandas()
    history = report_history(spark, data_dir("odd")).cache()
    for time in (loads.loaded_at.min(), loads.loaded_at.median(), loads.loaded_at.max()):
        time = time.floor("s")
        moment = F.lit(time.tz_localize("UTC").to_pydatetime())
        for holds, known in ((current_at(moment), loads[loads.loaded_at <= time]), (current_before(moment), loads[loads.loaded_at < time])):
            latest = known.groupby("report_id").loaded_at.max()
            rows = history.filter(holds).select("report_id", "valid_from").toPandas()
            assert rows.set_index("report_id").valid_from.sort_index().to_dict() == latest.sort_index().to_dict()
            assert len(rows) == len(latest)
