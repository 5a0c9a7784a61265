"""Randomised checks of the two exact shortcuts: selected netting equals filtering
after netting, and split quartiles equal Spark's percentile.  Feeds and values
are generated here; none of them is real data."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seasonflow.operators.netting import net_weekly
from seasonflow.operators.quantiles import group_percentiles
from seasonflow.sources.tables import SCHEMAS
from tests.compare import assert_same_rows

BASE = dt.datetime(2016, 1, 4, tzinfo=dt.timezone.utc)

versions = st.tuples(
    st.integers(1, 12),                                   # report id
    st.sampled_from(["R1", "R2", "HQ"]),                  # region
    st.sampled_from(["P1", "P2", "P3", " P1"]),           # product
    st.sampled_from(["201601", "201602", "201553", "2016-2", "201603"]),  # week code
    st.one_of(st.none(), st.sampled_from([-2.0, 0.0, 1.0, 2.5, 10.0, 800000.0])),  # quantity
    st.integers(0, 5),                                    # load day
)
conditions = st.sampled_from([
    "product = 'P1'",
    "product IN ('P1', 'P3') AND regionid <> 'HQ'",
    "yearweek = '201602'",
    "yearweek >= '201602' AND product <> 'P2'",
    "regionid = 'R2' AND yearweek = '201553'",
])

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _feed(spark, rows):
    # rows equal in (report id, load time) are copies: each takes the first one's values
    first = {}
    for r in rows:
        first.setdefault((r[0], r[5]), r)
    out = []
    for r in rows:
        rid, reg, prod, week, qty, day = first[(r[0], r[5])]
        out.append((rid, reg, prod, week, qty, BASE + dt.timedelta(days=day)))
    return spark.createDataFrame(out, SCHEMAS["weekly_sellout"])


@SETTINGS
@given(rows=st.lists(versions, min_size=1, max_size=40), condition=conditions)
def test_selected_netting_is_filtering_after_netting(spark, rows, condition):
    feed = _feed(spark, rows)
    where = F.expr(condition)
    assert_same_rows(net_weekly(feed, where=where).toPandas(), net_weekly(feed).filter(where).toPandas())


@SETTINGS
@given(
    groups=st.lists(
        st.tuples(st.sampled_from(["A", "B", "C"]), st.sampled_from([-3.0, 0.0, 1.0, 1.5, 2.0, 7.0, 100.0])),
        min_size=1, max_size=120,
    ),
    hot_rows=st.integers(1, 30),
    buckets=st.integers(2, 9),
)
def test_split_quartiles_equal_percentile(spark, groups, hot_rows, buckets):
    df = spark.createDataFrame(groups, "k string, v double")
    probs = (0.25, 0.5, 0.75)
    got = {r.k: (r.n, list(r._q)) for r in
           group_percentiles(df, ["k"], "v", probs, hot_rows=hot_rows, buckets=buckets, accuracy=20).collect()}
    want = {r.k: (r.n, list(r.q)) for r in df.groupBy("k").agg(
        F.count(F.lit(1)).alias("n"), F.percentile("v", F.array(*[F.lit(p) for p in probs])).alias("q")).collect()}
    assert got == want
