"""Jobs on small tables made up here, with the expected values worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from seasonflow.operators import stats
from seasonflow.operators.joins import with_group_values
from seasonflow.plans import channel, feed, forecast, ratios, weekly
from seasonflow.sources.tables import SCHEMAS
from tests.compare import assert_same_rows

UTC = dt.timezone.utc
MONDAY = dt.datetime(2016, 3, 7, tzinfo=UTC)  # of ISO week 201610


@pytest.fixture()
def folder_of(spark, scratch):
    """Writes rows, given as dicts with only the columns that matter, as a table of a new folder."""

    def write(name: str, rows: list[dict]) -> str:
        folder = os.path.join(scratch, f"by-hand-{uuid.uuid4().hex}")
        schema = SCHEMAS[name]
        full = [tuple(row.get(c) for c in schema.fieldNames()) for row in rows]
        spark.createDataFrame(full, schema).write.parquet(f"{folder}/{name}.parquet")
        return folder

    return write


def reports(*weeks: tuple[str, str, str, float]) -> list[dict]:
    """One report per (region, product, week, quantity)."""
    return [
        {"report_id": i, "regionid": r, "product": p, "yearweek": w, "qty": q, "loaded_at": MONDAY}
        for i, (r, p, w, q) in enumerate(weeks)
    ]


RATIO_ROWS = reports(
    # mean 12: ratios 0.83, 2.5, -0.42 and 1.08
    ("R1", "PRODUCT1", "201501", 10.0), ("R1", "PRODUCT1", "201502", 30.0),
    ("R1", "PRODUCT1", "201601", -5.0), ("R1", "PRODUCT1", "201602", 13.0),
    # left out: week 53, an early year, another product
    ("R1", "PRODUCT1", "201553", 100.0), ("R1", "PRODUCT1", "201401", 999.0), ("R1", "PRODUCT3", "201501", 5.0),
    # one huge week beside a tiny one, and a series whose mean is zero
    ("R2", "PRODUCT2", "201501", 20000000.0), ("R2", "PRODUCT2", "201502", 1.0),
    ("R3", "PRODUCT1", "201501", 3.0), ("R3", "PRODUCT1", "201502", -3.0),
)


def by_week(df) -> dict:
    return {(r.regionid, r.week): round(r.avg_ratio, 9) for r in df.collect()}


def test_ratio_to_whole_number_mean(spark, folder_of):
    assert by_week(ratios.week_avg_ratio(spark, folder_of("weekly_sellout", RATIO_ROWS))) == {
        ("R1", "01"): 0.205, ("R1", "02"): 1.79, ("R2", "01"): 2.0, ("R2", "02"): 0.0, ("R3", "01"): 1.0, ("R3", "02"): 1.0,
    }


def test_ratio_rounded_to_two_decimals(spark, folder_of):
    # week 01 of R1: 41 cents over two rows are 20.5, rounded away from zero
    assert by_week(ratios.week_ratio_sql(spark, folder_of("weekly_sellout", RATIO_ROWS))) == {
        ("R1", "01"): 0.21, ("R1", "02"): 1.79, ("R2", "01"): 2.0, ("R2", "02"): 0.0, ("R3", "01"): 1.0, ("R3", "02"): 1.0,
    }


def test_shares_sum_to_one_hundred(spark, folder_of):
    rows = reports(
        *[("R1", p, "201610", 1.0) for p in "ABC"], ("R1", "D", "201610", -5.0),
        ("R2", "A", "201610", 2.0), ("R2", "B", "201611", 1.0),
        *[("R3", p, "201610", 1.0) for p in "ABCDEF"],
    )
    shares = {(r.regionid, r["product"]): r.share for r in weekly.share_reconcile(spark, folder_of("weekly_sellout", rows)).collect()}
    assert shares == {
        ("R1", "A"): 33.34, ("R1", "B"): 33.33, ("R1", "C"): 33.33, ("R2", "A"): 66.67, ("R2", "B"): 33.33,
        ("R3", "A"): 16.65, **{("R3", p): 16.67 for p in "BCDEF"},
    }


def test_coverage_across_week_53(spark, folder_of):
    rows = reports(
        *[("R1", "A", w, 1.0) for w in ("201552", "201553", "201602")],
        *[("R2", "A", f"2016{w:02d}", 1.0) for w in range(1, 18)],
    )
    found = sorted(tuple(r) for r in weekly.series_coverage(spark, folder_of("weekly_sellout", rows)).collect())
    assert found == [
        ("R1", "A", "201552", "201602", 3, 4, 1, False), ("R2", "A", "201601", "201617", 17, 17, 0, True),
    ]


def test_quality_counts(spark, folder_of):
    two_weeks = MONDAY + dt.timedelta(days=14)
    versions = [
        (1, "201610", 10.0, two_weeks), (1, "201610", 10.0, two_weeks),  # a copy, just in time
        (1, "201610", 11.0, two_weeks + dt.timedelta(seconds=1)),  # restated, late
        (2, "2016-1", None, MONDAY),
        (3, "201610", 0.0, MONDAY),
        (4, "201653", 700001.0, MONDAY + dt.timedelta(days=900)),  # 2016 has no week 53, so not late
    ]
    rows = [
        {"report_id": i, "regionid": "R1", "product": "A", "yearweek": w, "qty": q, "loaded_at": at} for i, w, q, at in versions
    ]
    report = feed.sellout_quality_report(spark, folder_of("weekly_sellout", rows)).first().asDict()
    assert report == {
        "regionid": "R1", "rows": 6, "repeated": 1, "restated": 1, "bad_week": 1, "null_qty": 1, "nonpositive": 1,
        "over_cap": 1, "late": 1,
    }


def series(item: str, quantities: list[float], first_week: int = 1) -> list[dict]:
    return [
        {"salesid": "S", "item": item, "regionid": "B" if i == 0 else "A", "productgroup": "G", "product": "P",
         "yearweek": f"2016{first_week + i:02d}", "qty": q}
        for i, q in enumerate(quantities)
    ]


def test_capped_at_the_upper_fence(spark, folder_of):
    # 1..25 and 1000: quartiles 7.25 and 19.75, fence 19.75 + 1.5 * 12.5 = 38.5
    rows = series("long", [*map(float, range(1, 26)), 1000.0]) + series("short", [5.0] * 25, first_week=20)
    found = channel.iqr_cap(spark, folder_of("channel_sellout", rows)).orderBy("yearweek").collect()
    assert [r.qty for r in found] == [*map(float, range(1, 26)), 38.5]
    rest = {(r.item, r.average4week, r.ap2id, r.productgroup, r["product"], r.planweek) for r in found}
    assert rest == {("long", 268.0, "B", "G", "P", "201627")}


def test_actual_rows_of_the_long_table(spark, folder_of):
    sales = [("201601", 1.0, 0.0), ("201630", 9.0, 10.0), ("201631", 4.0, 0.0), ("201652", 6.0, 10.0),
             ("201640", 5.0, None), ("201701", 7.0, 0.0)]
    rows = [
        {"regionid": "R", "productgroup": "G", "product": "P", "item": "I", "yearweek": w, "year": w[:4], "week": w[4:],
         "qty": q, "holiday": "N", "hclus": "H0", "promotion": "N", "pro_percent": pro} for w, q, pro in sales
    ]
    long = forecast.actual_vs_prediction_long(spark, folder_of("promo_weekly", rows)).collect()
    actual = sorted(tuple(r)[1:] for r in long if r.measure == "REAL-QTY")
    assert actual == [("G", "P", "I", "201631", 4.0), ("G", "P", "I", "201652", 6.0)]
    assert len(long) == 4 and all(1.0 <= r.sales <= 9.0 for r in long if r.measure != "REAL-QTY")


def test_a_dominant_group_stays_spread_over_tasks(spark):
    rows = spark.range(0, 1000, numPartitions=8).select(
        F.lit("S").alias("salesid"), F.when(F.col("id") % 5 > 0, "hot").otherwise(F.concat(F.lit("i"), F.col("id") % 25)).alias("item"),
        F.format_string("2016%02d", F.col("id") % 52 + 1).alias("yearweek"), (F.col("id") * 7919 % 1009).cast("double").alias("qty"),
        *[F.lit(c).alias(c) for c in ("regionid", "productgroup", "product")],
    )
    keys = channel.KEYS
    joined = with_group_values(rows, stats.group_size(rows, keys), keys, hot_rows=100)
    tasks = joined.filter("item = 'hot'").select(F.spark_partition_id().alias("task")).distinct().count()
    assert tasks == 8 and joined.count() == 1000
    for job in (channel.outlier_counts, channel.capped_forecast_input, lambda df, **hot: stats.keep_large_groups(df, keys, 41, **hot)):
        assert_same_rows(job(rows, hot_rows=100).toPandas(), job(rows).toPandas())
