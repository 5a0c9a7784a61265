"""Column functions and series windows against plain-Python brute force on rows
built here (including odd rows: nulls, week 53, malformed codes, short series)."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from seasonflow.functions import scalars, weeks
from seasonflow.operators.series import moving_average_valid, seasonal_series


def iso_code(d: dt.date) -> str:
    y, w, _ = d.isocalendar()
    return f"{y:04d}{w:02d}"


def monday(code: str) -> dt.date:
    return dt.date.fromisocalendar(int(code[:4]), int(code[4:]), 1)


def test_week_arithmetic_matches_calendar(spark):
    codes = sorted({iso_code(dt.date(2012, 12, 20) + dt.timedelta(days=7 * i)) for i in range(0, 420)})
    gaps = [0, 1, 4, 13, 26, 52, 53, 104]
    df = spark.createDataFrame([(c, g) for c in codes for g in gaps], "yearweek string, gap int")
    out = df.select(
        "yearweek", "gap", weeks.pre_week("yearweek", F.col("gap")).alias("pre"),
        weeks.post_week("yearweek", F.col("gap")).alias("post"),
        weeks.weeks_in_year(weeks.year_part("yearweek")).alias("wy"),
        weeks.is_existing_week("yearweek").alias("exists"),
    ).collect()
    for r in out:
        m = monday(r.yearweek)
        assert r.pre == iso_code(m - dt.timedelta(weeks=r.gap))
        assert r.post == iso_code(m + dt.timedelta(weeks=r.gap))
        assert r.wy == dt.date(int(r.yearweek[:4]), 12, 28).isocalendar()[1]
        assert r.exists


def test_week_code_checks(spark):
    rows = [("201553",), ("201453",), ("201400",), ("2016-07",), ("201607 ",), ("201607\n",), ("",), (None,),
            ("20165",), ("２０１６０７",)]
    df = spark.createDataFrame(rows, "yearweek string")
    got = {r.yearweek: (r.six, r.exists) for r in df.select(
        "yearweek", weeks.is_six_digits("yearweek").alias("six"), weeks.is_existing_week("yearweek").alias("exists")
    ).collect()}
    assert got["201553"] == (True, True)
    assert got["201453"] == (True, False)
    assert got["201400"] == (True, False)
    for bad in ["2016-07", "201607 ", "201607\n", "", None, "20165", "２０１６０７"]:
        assert got[bad] == (False, False)


def test_build_yearweek(spark):
    df = spark.createDataFrame([("2019", "5"), ("2019", "28"), ("2019", "54"), (None, "5"), ("2019", "x")],
                               "year string, week string")
    got = [r.b for r in df.select(weeks.build_yearweek("year", "week").alias("b")).collect()]
    assert got == ["201905", "201928", None, None, None]


def test_rounding_rules(spark):
    df = spark.createDataFrame([(-2.5,), (2.5,), (-0.125,), (0.125,), (1.005,), (None,)], "x double")
    got = df.select(scalars.round_half_up("x").alias("r0"), scalars.round_half_up("x", 2).alias("r2"),
                    scalars.round_half_away("x", 0).alias("a0")).collect()
    assert [r.r0 for r in got] == [-2.0, 3.0, 0.0, 0.0, 1.0, None]
    assert [r.r2 for r in got][:4] == [-2.5, 2.5, -0.12, 0.13]
    assert [r.a0 for r in got][:2] == [-3.0, 3.0]


def test_half_away_integer_mean(spark):
    cases = [(5, 2), (-5, 2), (7, 3), (-7, 3), (0, 4), (1, 2), (-1, 2)]
    df = spark.createDataFrame(cases, "s long, n long")
    got = [r.m for r in df.select(scalars.half_away_integer_mean("s", "n").alias("m")).collect()]
    assert got == [3.0, -3.0, 2.0, -2.0, 0.0, 1.0, -1.0]


def test_text_helpers(spark):
    # made-up product names
    df = spark.createDataFrame([("  Café  Mix\t950g ",), ("",), (None,), ("   ",)], "s string")
    got = df.select(scalars.name_key("s").alias("k"), scalars.words("s").alias("w")).collect()
    assert got[0].k == "café  mix\t950g" and got[0].w == ["Café", "Mix", "950g"]
    assert got[1].k == "" and got[1].w == []
    assert got[2].k is None and got[2].w is None
    assert got[3].w == []


def test_key_parts(spark):
    df = spark.createDataFrame([("R1", "P1"), ("R_1", "P1"), (None, "P1")], "r string, p string")
    got = df.select(scalars.composite_key("r", "p").alias("k")).select(
        "k", scalars.key_part("k", 0).alias("a"), scalars.key_part("k", 1).alias("b")).collect()
    assert [tuple(r) for r in got] == [("R1_P1", "R1", "P1"), ("R_1_P1", "R", "1_P1"), (None, None, None)]


# ------------------------------------------------------------- series brute force

def brute_series(values, scope=17, band=5, repair=True, cap_at=700000.0):
    v = [cap_at if x > cap_at else (1.0 if repair and x <= 0 else x) for x in values]
    n = len(v)
    if n < scope:
        return []
    h, b = scope // 2, band // 2
    ma = [statistics.fmean(v[max(0, i - h):min(n, i + h + 1)]) for i in range(n)]
    sd = []
    for i in range(n):
        s = statistics.stdev(ma[max(0, i - b):min(n, i + b + 1)])
        sd.append(math.floor(s + 0.5) if i >= b else s)
    refined = []
    for i in range(n):
        up, lo = ma[i] + sd[i], ma[i] - sd[i]
        refined.append(up if v[i] >= up else lo if v[i] <= lo else v[i])
    smooth = []
    for i in range(n):
        s = statistics.fmean(refined[max(0, i - b):min(n, i + b + 1)])
        smooth.append(math.floor(s + 0.5) if i >= b else s)
    season = [None if smooth[i] == 0 else refined[i] / smooth[i] for i in range(n)]
    return list(zip(v, ma, sd, refined, smooth, season))


def _weekly_rows(series):
    rows = []
    for key, values in series.items():
        start = dt.date(2015, 1, 5)
        for i, x in enumerate(values):
            rows.append((key, "P", iso_code(start + dt.timedelta(weeks=i)), float(x)))
    return rows


def test_refined_series_matches_brute_force(spark):
    rnd = random.Random(7)
    series = {}
    for k, n in enumerate([3, 16, 17, 18, 40, 60]):
        series[f"R{k}"] = [rnd.choice([0, -3, 5, 10, 50, 120, 800000, 1e7]) if rnd.random() < 0.2
                           else rnd.randint(1, 300) for _ in range(n)]
    series["R9"] = [0.0] * 20  # all repaired to 1
    rows = [r for r in _weekly_rows(series) if r[2][4:] != "53"]
    df = spark.createDataFrame(rows, "regionid string, product string, yearweek string, volume double")
    out = seasonal_series(df, repair_nonpositive=True).orderBy("regionid", "yearweek").collect()
    got = {}
    for r in out:
        got.setdefault(r.regionid, []).append((r.volume, r.ma, r.sd, r.refined, r.smooth, r.seasonality))
    for key in series:
        values = [r[3] for r in rows if r[0] == key]
        expected = brute_series(values)
        assert len(got.get(key, [])) == len(expected), key
        for g, e in zip(got.get(key, []), expected):
            for a, b in zip(g, e):
                assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (key, g, e)


@pytest.mark.parametrize("m", [3, 4, 5, 6, 17])
def test_valid_moving_average(spark, m):
    rnd = random.Random(m)
    series = {f"R{n}": [rnd.randint(-5, 100) for _ in range(n)] for n in [m - 1, m, m + 1, 30]}
    rows = _weekly_rows(series)
    df = spark.createDataFrame(rows, "regionid string, product string, yearweek string, volume double")
    out = moving_average_valid(df, "volume", m).orderBy("regionid", "yearweek").collect()
    for key, values in series.items():
        got = [r.ma for r in out if r.regionid == key]
        n = len(values)
        if m % 2:
            h = m // 2
            exp = [statistics.fmean(values[i - h:i + h + 1]) for i in range(h, n - h)]
        else:
            k = m // 2
            exp = [(statistics.fmean(values[i - k:i + k]) + statistics.fmean(values[i - k + 1:i + k + 1])) / 2
                   for i in range(k, n - k)]
        assert len(got) == len(exp) == max(0, n - m + (m % 2))
        assert all(math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12) for a, b in zip(got, exp))


def test_broadcast_check_bounds_rows_and_bytes(spark):
    from seasonflow.operators.joins import is_small

    # a made-up catalog: 100 rows of 3 fields with 20-byte names
    df = spark.createDataFrame([(i, "x" * 20, None) for i in range(100)], "id long, name string, grp string")
    # 100 rows * (3 * 8 + 24) bytes = 4800 bytes
    assert is_small(df, max_rows=100, max_bytes=4800)
    assert not is_small(df, max_rows=99, max_bytes=10**9)
    assert not is_small(df, max_rows=1000, max_bytes=4799)
    assert is_small(df.limit(0), max_rows=0, max_bytes=0)
