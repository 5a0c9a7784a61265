"""Exact group percentiles: the split path for hot groups against Spark's
percentile aggregate and against a brute-force computation, on rows built here
(all values are made up for the test)."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from seasonflow.operators.quantiles import group_percentiles


def _brute(values, p):
    v = sorted(values)
    pos = (len(v) - 1) * p
    lo, hi = math.floor(pos), math.ceil(pos)
    if lo == hi or v[lo] == v[hi]:
        return float(v[lo])
    return (hi - pos) * v[lo] + (pos - lo) * v[hi]


def _rows():
    rnd = random.Random(7)
    rows = []
    # a hot group with repeats, returns, fractions and spikes
    for _ in range(3000):
        rows.append(("S1", "HOT", float(rnd.choice([rnd.randint(-5, 40), rnd.randint(0, 9) + 0.5, 9999.0]))))
    # a hot group whose values are all equal
    rows += [("S1", "FLAT", 7.0)] * 400
    # a hot group of distinct values only
    rows += [("S2", "DIST", float(i) * 1.25) for i in range(700)]
    # ordinary groups: one row, two rows, a few rows with ties
    rows += [("S3", "ONE", 4.0), ("S3", "TWO", 1.0), ("S3", "TWO", 2.0)]
    rows += [("S4", "FEW", float(x)) for x in (3, 1, 3, 3, 8, -2)]
    return rows


PROBS = (0.25, 0.5, 0.75, 0.1, 0.99)


@pytest.mark.parametrize("buckets", [2, 7, 64])
def test_split_path_equals_aggregate(spark, buckets):
    rows = _rows()
    df = spark.createDataFrame(rows, "salesid string, item string, qty double")
    split = group_percentiles(df, ["salesid", "item"], "qty", PROBS, hot_rows=100, buckets=buckets, accuracy=50)
    got = {(r.salesid, r.item): (r.n, list(r._q)) for r in split.collect()}
    plain = df.groupBy("salesid", "item").agg(
        F.count(F.lit(1)).alias("n"), F.percentile("qty", F.array(*[F.lit(p) for p in PROBS])).alias("q")
    )
    want = {(r.salesid, r.item): (r.n, list(r.q)) for r in plain.collect()}
    assert got == want
    groups = {}
    for s, i, q in rows:
        groups.setdefault((s, i), []).append(q)
    for key, values in groups.items():
        n, qs = got[key]
        assert n == len(values)
        for p, q in zip(PROBS, qs):
            assert math.isclose(q, _brute(values, p), rel_tol=1e-12, abs_tol=1e-12), (key, p)


def test_no_hot_group_keeps_the_aggregate(spark):
    df = spark.createDataFrame(_rows(), "salesid string, item string, qty double")
    out = group_percentiles(df, ["salesid", "item"], "qty", (0.25, 0.75))
    assert out.count() == 6


def test_extra_aggregates_ride_along(spark):
    df = spark.createDataFrame(_rows(), "salesid string, item string, qty double")
    extra = [F.max("qty").alias("top"), F.min("qty").alias("low")]
    split = group_percentiles(df, ["salesid", "item"], "qty", (0.5,), hot_rows=100, buckets=5, accuracy=50,
                              extra=extra)
    plain = group_percentiles(df, ["salesid", "item"], "qty", (0.5,), extra=extra)
    def rows_of(d):
        return sorted((r.salesid, r.item, r.n, tuple(r._q), r.top, r.low) for r in d.collect())

    assert rows_of(split) == rows_of(plain)
    assert split.columns == plain.columns == ["salesid", "item", "n", "_q", "top", "low"]
