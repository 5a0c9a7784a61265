"""Physical plans keep their scale properties: filters reach the scan, selected
netting shuffles each side once, and the seasonality profile needs three shuffles
(report, week, series) whatever the data size."""

from __future__ import annotations

import math
import os
import re
import uuid

import pytest

from seasonflow.operators import joins, netting
from seasonflow.plans import extracts, feed, levels, seasonality, weekly
from seasonflow.plans.common import table
from tests.conftest import data_dir


@pytest.fixture()
def no_auto_broadcast(spark):
    # plan as for large inputs: no side is small enough for an automatic broadcast
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(plan: str) -> list[str]:
    return re.findall(r"Exchange (hashpartitioning\([^)]*\)|SinglePartition|rangepartitioning\([^)]*\))", plan)


def test_week_range_reaches_the_scan(spark):
    plan = _plan(extracts.yearweek_between(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(yearweek,201501)" in plan and "LessThanOrEqual(yearweek,201652)" in plan
    assert not _exchanges(plan)


def test_selected_netting_shuffles_each_side_once(no_auto_broadcast, monkeypatch):
    spark = no_auto_broadcast
    monkeypatch.setattr(netting, "SELECTED_MAX_ROWS", -1)  # as for a selection too large to broadcast
    plan = _plan(weekly.product_in_list(spark, data_dir("sf0.001")))
    assert "In(product, [PRODUCT1,PRODUCT2])" in plan
    # narrow latest-load aggregate, selected rows by report, weekly sum
    assert len(_exchanges(plan)) == 3, _exchanges(plan)
    assert "BroadcastExchange" not in plan


def test_profile_shuffles_three_times(no_auto_broadcast):
    spark = no_auto_broadcast
    profile = seasonality.seasonality_profile(seasonality.ma17_series(spark, data_dir("sf0.001")))
    keys = [e.split("(")[1].split("#")[0] for e in _exchanges(_plan(profile))]
    # by series (windows and the week-of-year means), by week (netting), by report
    assert keys == ["regionid", "regionid", "report_id"], keys


def test_drift_and_late_loads_need_no_join(no_auto_broadcast):
    spark = no_auto_broadcast
    drift = _plan(weekly.restatement_drift(spark, data_dir("sf0.001")))
    assert "Join" not in drift
    assert [e.split("(")[1].split("#")[0] for e in _exchanges(drift)] == ["regionid", "report_id"]
    late = _plan(weekly.late_load_impact(spark, data_dir("sf0.001")))
    assert "Join" not in late
    # copies combined per (report, load time), versions paired per report, changes summed per week pair
    assert [e.split("(")[1].split("#")[0] for e in _exchanges(late)] == ["load_week", "report_id", "report_id"]


def test_small_selections_shuffle_only_their_reports(no_auto_broadcast):
    plan = _plan(weekly.point_lookup(no_auto_broadcast, data_dir("sf0.001")))
    # the ids of the selected reports filter the feed before the latest load time is grouped
    grouped, below = plan.split("partial_max(loaded_at", 1)
    assert "Exchange hashpartitioning(report_id" in grouped
    following = re.search(r"BroadcastHashJoin|Exchange", below)
    assert following.group() == "BroadcastHashJoin" and "LeftSemi" in below


def test_tasks_follow_the_size_of_the_feed(no_auto_broadcast, monkeypatch):
    """A task sorts about as many rows of a large feed as of a small one."""
    spark, folder = no_auto_broadcast, data_dir("sf0.001")
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 50)
    tasks = math.ceil(table(spark, folder, "weekly_sellout").count() / 50)
    for jobs in (seasonality.refined_series, feed.sellout_quality_report):
        plan = _plan(jobs(spark, folder))
        by_key = re.findall(r"Exchange hashpartitioning\((?:report_id|regionid)#\d+L?, .*?(\d+)\), REPARTITION_BY_NUM", plan)
        assert by_key and set(by_key) == {str(tasks)}, plan


def test_ingest_sorts_no_rows(spark, scratch):
    store = spark._jsparkSession.sharedState().statusStore()
    before = store.executionsList().size()
    feed.ingest_sellout(spark, f"{data_dir('sf0.001')}/weekly_sellout.parquet", os.path.join(scratch, f"ingest-{uuid.uuid4().hex}"))
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    runs = store.executionsList()
    plans = [runs.apply(i).physicalPlanDescription() for i in range(before, runs.size())]
    assert any("status=clean" in p for p in plans) and not any(re.search(r"\bSort \(", p) for p in plans)


def test_level_shifts_shuffle_by_report_and_series_only(no_auto_broadcast, monkeypatch):
    def keys() -> list[str]:
        return re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+L?", "", _plan(levels.level_shifts(no_auto_broadcast, data_dir("sf0.001")))))

    assert keys() == ["regionid, product", "report_id"]
    # a series with more reports than a task should hold is summed by week first
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 50)
    assert keys() == ["regionid, product", "regionid, product, yearweek", "report_id"]
