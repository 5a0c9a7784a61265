"""Level shifts against a plain search; smoothed forecasts against plain Python and from stored states."""

from __future__ import annotations

import datetime as dt
import math
import os
import uuid
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from seasonflow.operators import joins
from seasonflow.operators.segments import cheapest_cuts, median_costs
from seasonflow.plans import levels
from seasonflow.plans.common import net_volumes, table
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def plain_series(spark, folder, before="999999"):
    rows = net_volumes(spark, folder).toPandas()
    rows = rows[rows.yearweek.str[4:].astype(int).between(1, 52) & (rows.yearweek < before)].sort_values("yearweek")
    rows["volume"] = rows.volume.where(rows.volume > 0, 1.0).clip(upper=700000)
    return {key: list(zip(own.yearweek, own.volume)) for key, own in rows.groupby(["regionid", "product"])}


@pytest.mark.parametrize("rows_per_task", [50, 250_000])
def test_whole_series_are_in_one_task(spark, monkeypatch, rows_per_task):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", rows_per_task)
    for folder in ("sf0.001", "odd"):
        rows = net_volumes(spark, data_dir(folder), whole_series=True)
        tasks = rows.withColumn("task", F.spark_partition_id()).groupBy("regionid", "product").agg(F.countDistinct("task").alias("n"))
        assert {r.n for r in tasks.collect()} == {1}
        assert_same_rows(rows.toPandas(), net_volumes(spark, data_dir(folder)).toPandas())


def test_costs_and_cuts_equal_a_plain_search():
    rng = np.random.default_rng(4)
    for case in range(60):
        n = int(rng.integers(1, 16))
        values = rng.integers(0, 5, n).astype(float) + (np.arange(n) > n // 2) * rng.integers(0, 9)
        costs = median_costs(values)
        for start in range(n):
            for end in range(start + 1, n + 1):
                assert costs[start, end] == pytest.approx(np.abs(values[start:end] - np.median(values[start:end])).sum())
        options = []
        for mask in range(1 << (n - 1)):
            ends = [i + 1 for i in range(n - 1) if mask >> i & 1] + [n]
            bounds = [0, *ends]
            if len(ends) == 1 or min(b - a for a, b in zip(bounds, ends)) >= 3:
                cost = sum(costs[a, b] + 2 for a, b in zip(bounds, ends))
                options.append((round(cost, 6), len(ends), ends[0], ends))
        chosen = cheapest_cuts(values, 3, 2.0)
        assert (len(chosen), chosen[0]) == min(options)[1:3]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_segments_cover_their_series(spark, folder):
    series = plain_series(spark, data_dir(folder))
    found = levels.level_shifts(spark, data_dir(folder)).toPandas().sort_values("segment")
    assert found.segment.max() > (0 if folder == "odd" else 1)
    for key, own in found.groupby(["regionid", "product"]):
        rows = series.pop(key)
        ends = cheapest_cuts(np.log([v for _, v in rows]), 26, 10.0)
        former = None
        for number, (segment, start, end) in enumerate(zip(own.itertuples(), [0, *ends], ends), 1):
            level = median(v for _, v in rows[start:end])
            assert tuple(segment)[3:8] == (number, rows[start][0], rows[end - 1][0], end - start, pytest.approx(level))
            assert segment.change == pytest.approx(level / former - 1) if former else math.isnan(segment.change)
            former = level
        assert len(own) == len(ends)
    assert not series


def test_stored_states_give_the_forecasts_of_a_new_start(spark, scratch):
    folder, base = data_dir("sf0.001"), os.path.join(scratch, f"states-{uuid.uuid4().hex}")
    feed = table(spark, folder, "weekly_sellout")
    previous = None
    for number, day in enumerate([dt.datetime(2019, 3, 1), dt.datetime(2019, 3, 9), dt.datetime(2019, 9, 1), None]):
        known = f"{base}/{number}"
        (feed if day is None else feed.filter(feed.loaded_at < day)).write.parquet(f"{known}/weekly_sellout.parquet")
        new = levels.smoothed_forecast(spark, known).toPandas()
        found = levels.smoothed_forecast(spark, known, previous=previous, states=f"{known}/states").toPandas()
        assert len(new) > 0
        assert_same_rows(found, new)
        previous = f"{known}/states"
