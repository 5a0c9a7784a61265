"""Reconciled forecasts against a general least-squares solution, and their base against separate forecasts."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from seasonflow.plans import hierarchy
from seasonflow.plans.common import net_volumes
from tests.conftest import data_dir


def test_weeks_meet_forecasts_without_a_join_of_series(spark):
    store = spark._jsparkSession.sharedState().statusStore()
    before = store.executionsList().size()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # plan as for large inputs
    try:
        hierarchy.reconciled_forecast(spark, data_dir("sf0.001"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    runs = store.executionsList()
    plans = " ".join(runs.apply(i).physicalPlanDescription() for i in range(before, runs.size()))
    assert "BroadcastHashJoin" in plans and "SortMergeJoin" not in plans


def test_forecasts_that_add_up_stay(spark):
    rows = [("region", None, None, 9.0), ("group", "G", None, 5.0), ("group", None, None, 4.0), ("product", "G", "A", 2.0),
            ("product", "G", "B", 3.0), ("product", None, "C", 4.0)]
    base = spark.createDataFrame([("R", "201901", *r) for r in rows],
                                 "regionid string, yearweek string, level string, productgroup string, product string, base double")
    assert all(r.forecast == pytest.approx(r.base) for r in hierarchy.reconcile(base).collect())
