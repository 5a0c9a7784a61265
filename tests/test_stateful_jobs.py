"""Merge, streaming, ingest, CSV and legacy-file jobs on small rows built here.

All ids, names and quantities below are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from seasonflow.operators.merge import merge_latest, read_merged
from seasonflow.operators.netting import net_weekly
from seasonflow.plans import catalog, feed
from seasonflow.plans.stream import sellout_stream_net_weekly
from seasonflow.sources.delimited import parse_legacy_lines, read_csv, write_csv
from seasonflow.sources.tables import SCHEMAS
from seasonflow.streaming.net_weekly import read_net_weekly, start_net_weekly_stream
from tests.compare import assert_same_rows
from tests.conftest import data_dir

UTC = dt.timezone.utc


def t(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2016, 3, day, hour, tzinfo=UTC)


FEED = [
    # report_id, regionid, product, yearweek, qty, loaded_at
    (1, "R1", "P1", "201610", 10.0, t(1)),
    (1, "R1", "P1", "201610", 10.0, t(1)),      # replay
    (1, "R1", "P1", "201610", 12.5, t(5)),      # restatement
    (2, "R1", "P1", "201610", 3.0, t(2)),       # split delivery, same week
    (3, "R1", "P1", "201611", -4.0, t(3)),      # return
    (4, "R1", " P1", "201611", 7.0, t(3)),      # padded code is its own product
    (5, "R2", "P1", "2016-11", 9.0, t(3)),      # malformed week
    (6, "R2", "P1", "201612", None, t(4)),      # null quantity
    (7, "R2", "P1", "201612", 5.0, t(4)),
    (7, "R2", "P1", "201612", None, t(9)),      # latest version has no quantity
    (8, "R2", "P2", "201553", 1.0, t(6)),       # real week 53
    (9, "R2", "P2", "201412", 2.0, t(20, 5)),   # very late load
]


@pytest.fixture()
def feed_df(spark):
    return spark.createDataFrame(FEED, SCHEMAS["weekly_sellout"])


def _folder(scratch, name):
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex}")


def test_net_weekly_small(spark, feed_df):
    got = {(r.regionid, r.product, r.yearweek): (r.volume, r.n_reports) for r in net_weekly(feed_df).collect()}
    assert got == {
        ("R1", "P1", "201610"): (15.5, 2),
        ("R1", "P1", "201611"): (-4.0, 1),
        ("R1", " P1", "201611"): (7.0, 1),
        ("R2", "P2", "201553"): (1.0, 1),
        ("R2", "P2", "201412"): (2.0, 1),
    }


# reports whose versions change product, region or week (made up for the test)
MOVING = [
    (20, "R1", "P1", "201610", 4.0, t(1)),
    (20, "R1", "P3", "201610", 6.0, t(2)),      # restated to another product
    (21, "R1", "P3", "201610", 2.0, t(1)),
    (21, "R1", "P1", "201610", 8.0, t(3)),      # restated into the product
    (21, "R1", "P1", "201610", 8.0, t(3)),      # replay of the latest version
    (22, "R2", "P1", "201611", 1.0, t(1)),
    (22, "R2", "P1", "201612", 9.0, t(4)),      # restated to another week
    (23, "R2", "P1", "201611", 5.0, t(1)),
    (23, "R2", "P1", "201611", None, t(2)),     # latest version has no quantity
]


@pytest.mark.parametrize(
    "condition",
    [
        "product = 'P1'",
        "product IN ('P1', 'P3') AND regionid = 'R2'",
        "yearweek = '201611'",
        "yearweek >= '201611'",
    ],
)
def test_selected_netting_equals_filter_after_netting(spark, feed_df, condition):
    rows = feed_df.unionByName(spark.createDataFrame(MOVING, SCHEMAS["weekly_sellout"]))
    condition = F.expr(condition)
    expected = net_weekly(rows).filter(condition).toPandas()
    for many in (False, True):
        assert_same_rows(net_weekly(rows, where=condition, many=many).toPandas(), expected)


def test_selected_netting_with_a_semi_join(spark, feed_df):
    from seasonflow.operators.joins import semi_join_values

    rows = feed_df.unionByName(spark.createDataFrame(MOVING, SCHEMAS["weekly_sellout"]))
    listed = spark.createDataFrame([("P1",), ("P1",), ("P9",)], "v string")
    expected = net_weekly(rows).filter(F.col("product") == "P1").toPandas()
    actual = net_weekly(rows, where=lambda r: semi_join_values(r, listed, "product", "v")).toPandas()
    assert_same_rows(actual, expected)
    got = {(r.regionid, r.yearweek): r.volume for r in net_weekly(rows, where=F.col("product") == "P1").collect()}
    assert got[("R1", "201610")] == 15.5 + 8.0
    assert ("R2", "201611") not in got and got[("R2", "201612")] == 9.0


def test_merge_is_idempotent_and_order_free(spark, feed_df, scratch):
    early = feed_df.filter(F.col("loaded_at") < t(4))
    late = feed_df.filter(F.col("loaded_at") >= t(4))
    a, b = _folder(scratch, "merge-a"), _folder(scratch, "merge-b")
    merge_latest(spark, a, early, buckets=4)
    merge_latest(spark, a, late, buckets=4)
    merge_latest(spark, a, late, buckets=4)  # re-run changes nothing
    merge_latest(spark, b, late, buckets=4)
    merge_latest(spark, b, early, buckets=4)
    ra, rb = read_merged(spark, a).toPandas(), read_merged(spark, b).toPandas()
    assert len(ra) == 9 and len(ra) == ra.report_id.nunique()
    assert_same_rows(ra, rb[ra.columns])
    latest = ra.set_index("report_id")
    assert latest.loc[1, "qty"] == 12.5
    assert latest.loc[7, "qty"] != latest.loc[7, "qty"]  # null kept as loaded
    assert latest.loc[5, "yearweek"] == "2016-11"


def test_stream_resumes_exactly_once(spark, feed_df, scratch):
    source = _folder(scratch, "landing")
    state = _folder(scratch, "stream")
    sink, checkpoint = os.path.join(state, "reports"), os.path.join(state, "checkpoint")
    parts = [feed_df.filter(F.col("loaded_at") < t(3)), feed_df.filter(F.col("loaded_at").between(t(3), t(5, 23))),
             feed_df.filter(F.col("loaded_at") >= t(6))]
    parts[0].coalesce(1).write.parquet(os.path.join(source, "load=1"))
    q = start_net_weekly_stream(spark, source, sink, checkpoint, max_files_per_trigger=1)
    q.awaitTermination()
    first = read_net_weekly(spark, sink).toPandas()
    assert len(first) == 1  # only week 201610 so far
    # later loads arrive, including a restatement and a very late row; restart
    parts[1].coalesce(1).write.parquet(os.path.join(source, "load=2"))
    parts[2].coalesce(1).write.parquet(os.path.join(source, "load=3"))
    q = start_net_weekly_stream(spark, source, sink, checkpoint, max_files_per_trigger=1)
    q.awaitTermination()
    q = start_net_weekly_stream(spark, source, sink, checkpoint)  # nothing new: no change
    q.awaitTermination()
    final = read_net_weekly(spark, sink).toPandas()
    expected = net_weekly(feed_df).toPandas()
    assert_same_rows(final[expected.columns], expected)


def test_stream_job_equals_batch(spark):
    from seasonflow.plans.stream import sellout_stream_net_weekly
    from seasonflow.plans.weekly import sellout_net_weekly

    got = sellout_stream_net_weekly(spark, data_dir("odd")).toPandas()
    expected = sellout_net_weekly(spark, data_dir("odd")).toPandas()
    assert_same_rows(got[expected.columns], expected, rel=1e-9)


def test_ingest_splits_every_row(spark, feed_df, scratch):
    source = _folder(scratch, "raw")
    feed_df.write.parquet(source)
    target = _folder(scratch, "ingested")
    counts = feed.ingest_sellout(spark, source, target)
    assert counts == {"input": len(FEED), "clean": 9, "quarantined": 3}
    bad = feed.read_ingested(spark, target, "quarantine").toPandas()
    assert set(bad.reason) == {"yearweek is not 6 digits", "qty is null"}


def test_csv_round_trip_keeps_values(spark, scratch):
    rows = [
        Row(product_id="P1", product_name="  Café, \"Mix\"  ", productgroup="A"),
        Row(product_id="P2", product_name=None, productgroup="B"),
        Row(product_id="P3", product_name="", productgroup="C"),
        Row(product_id="P4", product_name="two\nlines", productgroup="D"),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["product_master"])
    path = _folder(scratch, "csv")
    write_csv(df, path)
    back = read_csv(spark, path, schema=SCHEMAS["product_master"])
    assert_same_rows(back.toPandas(), df.toPandas())
    again = _folder(scratch, "csv2")
    write_csv(back, again)
    assert_same_rows(read_csv(spark, again, schema=SCHEMAS["product_master"]).toPandas(), df.toPandas())


def test_csv_roundtrip_job(spark):
    out = catalog.csv_roundtrip(spark, data_dir("odd")).toPandas()
    src = spark.read.parquet(os.path.join(data_dir("odd"), "product_master.parquet")).toPandas()
    assert_same_rows(out, src[out.columns])


def test_legacy_lines(spark):
    lines = spark.createDataFrame(
        [
            (1, "regionid;product;year;week;qty"),
            (2, " R1 ; P1 ;2016;5;12,5 "),
            (3, "# comment"),
            (4, "   "),
            (5, "R1;P1;2016;20"),
            (6, "R1;P1;2016;20;3;extra"),
            (7, "R1;P1;2016;54;3"),
            (8, "R1;P1;16;20;3"),
            (9, "R1;P1;2016;20;n/a"),
            (10, "R2;P2;2017;07;-4"),
            (11, "REGIONID;x;y;z;w"),
        ],
        SCHEMAS["legacy_lines"],
    )
    rows, bad = parse_legacy_lines(lines)
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [(2, "R1", "P1", "201605", 12.5), (10, "R2", "P2", "201707", -4.0)]
    assert sorted(r.line_no for r in bad.collect()) == [5, 6, 7, 8, 9]


def test_restatement_drift_on_built_rows(spark, feed_df, scratch):
    from seasonflow.plans import weekly

    folder = _folder(scratch, "drift")
    rows = feed_df.unionByName(spark.createDataFrame(MOVING, SCHEMAS["weekly_sellout"]))
    rows.write.parquet(os.path.join(folder, "weekly_sellout.parquet"))
    got = {(r.regionid, r.product, r.yearweek): r for r in weekly.restatement_drift(spark, folder).collect()}
    net = {(r.regionid, r.product, r.yearweek): r.volume for r in net_weekly(rows).collect()}
    for key, volume in net.items():
        assert got[key].latest_volume == volume, key
    # report 1: first 10.0, restated to 12.5; report 2 adds 3.0 on both sides; report 21 moved in from P3
    week = got[("R1", "P1", "201610")]
    assert (week.first_volume, week.latest_volume) == (10.0 + 3.0 + 4.0, 12.5 + 3.0 + 8.0)
    assert week.restated_reports == 2
    # report 20 was first reported for P1 and restated to P3: its first volume stays behind
    assert got[("R1", "P3", "201610")].first_volume == 2.0
    assert got[("R1", "P3", "201610")].latest_volume == 6.0


def test_late_load_changes_add_up_to_net_volume(spark, feed_df, scratch):
    from seasonflow.plans import weekly

    folder = _folder(scratch, "late")
    rows = feed_df.unionByName(spark.createDataFrame(MOVING, SCHEMAS["weekly_sellout"]))
    rows.write.parquet(os.path.join(folder, "weekly_sellout.parquet"))
    impact = weekly.late_load_impact(spark, folder)
    totals = {r.yearweek: r.v for r in impact.groupBy("yearweek").agg(F.sum("volume_change").alias("v")).collect()}
    net = {r.yearweek: r.v for r in net_weekly(rows).groupBy("yearweek").agg(F.sum("volume").alias("v")).collect()}
    assert {k: v for k, v in totals.items() if v != 0} == {k: v for k, v in net.items() if v != 0}
    # loads of ISO week 201609 (4 March 2016): report 22 moves 1.0 out of 201611 and 9.0 into 201612,
    # report 7 adds 5.0 to 201612 (its null restatement of 9 March takes it out again in 201610)
    changes = {(r.load_week, r.yearweek): r.volume_change for r in impact.collect()}
    assert changes[("201609", "201612")] == 14.0
    assert changes[("201610", "201612")] == -5.0


def test_merge_keeps_its_bucket_count(spark, feed_df, scratch):
    target = _folder(scratch, "buckets")
    merge_latest(spark, target, feed_df, buckets=4)
    merge_latest(spark, target, feed_df, buckets=64)
    assert sorted(r.report_id for r in read_merged(spark, target).collect()) == list(range(1, 10))


def test_empty_loads_give_no_rows(spark, scratch):
    folder = _folder(scratch, "empty")
    spark.createDataFrame([], SCHEMAS["weekly_sellout"]).write.parquet(f"{folder}/weekly_sellout.parquet")
    only_header = [(1, "regionid;product;year;week;qty"), (2, ""), (3, "# note")]
    spark.createDataFrame(only_header, SCHEMAS["legacy_lines"]).write.parquet(f"{folder}/legacy_lines.parquet")
    assert feed.sellout_ingest(spark, folder, _folder(scratch, "ingest")).count() == 0
    assert feed.sellout_upsert(spark, folder).count() == 0
    assert catalog.legacy_lines_load(spark, folder, _folder(scratch, "legacy")).count() == 0
    assert [tuple(r) for r in feed.plan_week(spark, folder).collect()] in ([], [(None,)], [(None, None)])


def test_stream_reads_a_table_of_part_files(spark, feed_df, scratch):
    folder = _folder(scratch, "parts")
    feed_df.repartition(3).write.parquet(f"{folder}/weekly_sellout.parquet")
    streamed = sellout_stream_net_weekly(spark, folder, _folder(scratch, "stream-state")).toPandas()
    expected = net_weekly(feed_df).select(*streamed.columns).toPandas()
    assert_same_rows(streamed, expected)
