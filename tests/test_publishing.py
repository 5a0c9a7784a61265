"""Publishing, multi-target extracts, approximate quartiles and JDBC options."""

from __future__ import annotations

import math
import os
import uuid

import pytest

from seasonflow.plans import channel, ratios, seasonality
from seasonflow.sources.jdbc import JdbcTarget, jdbc_url, range_read_options
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def _folder(scratch, name):
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex}")


def test_param_filter_writes_three_targets(spark, scratch):
    targets = [_folder(scratch, f"target{i}") for i in range(3)]
    out = ratios.param_filter(spark, data_dir("sf0.01"), targets=targets).toPandas()
    assert len(out) > 0
    for t in targets:
        assert_same_rows(spark.read.parquet(t).toPandas(), out)


def test_profile_published_and_replaced(spark, scratch):
    target = _folder(scratch, "profile")
    first = seasonality.seasonality17(spark, data_dir("odd"), target=target).toPandas()
    again = seasonality.seasonality17(spark, data_dir("odd"), target=target).toPandas()
    assert_same_rows(again, first)
    assert spark.read.parquet(target).count() == len(first)


def test_approx_quartiles_within_rank_bound(spark):
    approx = channel.approx_quartiles(spark, data_dir("sf0.01")).toPandas().set_index(["salesid", "item"])
    rows = spark.read.parquet(os.path.join(data_dir("sf0.01"), "channel_sellout.parquet")).toPandas()
    rows = rows[rows.qty.notna()]
    for key, grp in rows.groupby(["salesid", "item"]):
        vals = sorted(grp.qty)
        n = len(vals)
        got = approx.loc[key]
        assert got.n == n
        for p, q in [(0.25, got.q1), (0.5, got.q2), (0.75, got.q3)]:
            positions = [i + 1 for i, v in enumerate(vals) if v == q]
            assert positions, (key, q)
            target = math.ceil(p * n)
            assert min(abs(pos - target) for pos in positions) <= 0.01 * n + 1


def test_jdbc_options():
    assert jdbc_url("oracle", "db:1521/svc")[0] == "jdbc:oracle:thin:@db:1521/svc"
    assert jdbc_url("PostgreSQL", "db:5432/x")[0] == "jdbc:postgresql://db:5432/x"
    with pytest.raises(ValueError):
        jdbc_url("nosuchdb", "x")
    opts = range_read_options("report_id", 1, 1000, 8)
    assert opts["numPartitions"] == "8" and opts["partitionColumn"] == "report_id"
    target = JdbcTarget("mysql", "db:3306/s", "sellout", user="u", password="p")
    conn = target.connection_options()
    assert conn["dbtable"] == "sellout" and conn["url"].startswith("jdbc:mysql://")


def test_jobs_publish_by_default(spark):
    from seasonflow.session import published_table

    out = ratios.week_avg_ratio(spark, data_dir("odd")).toPandas()
    assert_same_rows(spark.read.parquet(published_table(spark, "week_avg_ratio")).toPandas(), out)
    extract = ratios.param_filter(spark, data_dir("odd")).toPandas()
    for i in (1, 2, 3):
        written = spark.read.parquet(published_table(spark, f"param_filter_{i}")).toPandas()
        assert_same_rows(written, extract)


def test_legacy_load_quarantines_the_rest(spark, scratch):
    from seasonflow.plans import catalog

    target = _folder(scratch, "legacy")
    rows = catalog.legacy_lines_load(spark, data_dir("odd"), target=target).toPandas()
    bad = catalog.read_legacy_rows(spark, target, "bad").toPandas()
    lines = spark.read.parquet(os.path.join(data_dir("odd"), "legacy_lines.parquet")).toPandas()
    assert set(rows.line_no).isdisjoint(set(bad.line_no))
    assert bad.reason.notna().all() and len(bad) > 0
    skipped = set(lines.line_no) - set(rows.line_no) - set(bad.line_no)
    for text in lines.set_index("line_no").loc[sorted(skipped), "line"]:
        s = text.strip(" \t")
        assert s == "" or s.startswith("#") or s.split(";")[0].strip(" \t").lower() == "regionid", text


def test_ingest_reports_counts(spark, scratch):
    from seasonflow.plans import feed

    target = _folder(scratch, "ingest")
    clean = feed.sellout_ingest(spark, data_dir("odd"), target=target).count()
    counts = spark.read.parquet(f"{target}_counts").first()
    total = spark.read.parquet(os.path.join(data_dir("odd"), "weekly_sellout.parquet")).count()
    assert counts.input == total and counts.clean == clean and counts.quarantined == total - clean


def test_jobs_read_a_published_net_table(spark, scratch):
    from seasonflow.plans import weekly
    from seasonflow.plans.common import NET_TABLE_CONF, publish_net_weekly

    folder = data_dir("odd")
    direct = {
        "profile": seasonality.seasonality_profile(seasonality.ma17_series(spark, folder)).toPandas(),
        "products": weekly.product_in_list(spark, folder).toPandas(),
        "semi": weekly.semi_join_params(spark, folder).toPandas(),
    }
    target = _folder(scratch, "net")
    publish_net_weekly(spark, folder, target)
    spark.conf.set(NET_TABLE_CONF, target)
    try:
        assert_same_rows(seasonality.seasonality_profile(seasonality.ma17_series(spark, folder)).toPandas(),
                         direct["profile"])
        assert_same_rows(weekly.product_in_list(spark, folder).toPandas(), direct["products"])
        assert_same_rows(weekly.semi_join_params(spark, folder).toPandas(), direct["semi"])
        plan = weekly.product_in_list(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and "In(product, [PRODUCT1,PRODUCT2])" in plan
    finally:
        spark.conf.unset(NET_TABLE_CONF)


def test_results_of_two_folders_stay_readable(spark):
    small = seasonality.seasonality17(spark, data_dir("odd"))
    expected = small.toPandas()
    other = seasonality.seasonality17(spark, data_dir("sf0.001"))
    assert other.count() > 0
    assert_same_rows(small.toPandas(), expected)


def test_failed_write_leaves_the_old_table(spark):
    from pyspark.sql import functions as F
    from seasonflow.session import new_publication, published_table
    from seasonflow.sources.sinks import publish_and_read

    name = f"table-{uuid.uuid4().hex}"
    publish_and_read(spark.range(3), new_publication(spark, name))
    with pytest.raises(Exception, match="made to fail"):
        publish_and_read(spark.range(5).select(F.raise_error(F.lit("made to fail"))), new_publication(spark, name))
    assert spark.read.parquet(published_table(spark, name)).count() == 3


def test_append_keeps_the_rows_already_published(spark, scratch):
    from seasonflow.sources.sinks import publish

    target = _folder(scratch, "appended")
    publish(spark.range(3), target, mode="append")
    publish(spark.range(3, 5), target, mode="append")
    assert sorted(r.id for r in spark.read.parquet(target).collect()) == [0, 1, 2, 3, 4]


def test_net_table_of_another_folder_is_not_used(spark, scratch):
    from seasonflow.plans.common import NET_TABLE_CONF, net_volumes, publish_net_weekly

    expected = net_volumes(spark, data_dir("sf0.001")).toPandas()
    target = _folder(scratch, "net")
    publish_net_weekly(spark, data_dir("odd"), target)
    spark.conf.set(NET_TABLE_CONF, target)
    try:
        assert_same_rows(net_volumes(spark, data_dir("sf0.001")).toPandas(), expected)
    finally:
        spark.conf.unset(NET_TABLE_CONF)
