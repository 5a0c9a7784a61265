"""Business reports compared with their SQL statements, and their sums with the rows below them."""

from __future__ import annotations

import pytest

from seasonflow.plans import prices, reports
from tests.compare import assert_same_rows
from tests.conftest import data_dir

CASES = [
    (reports.target_attainment, reports.TARGET_ATTAINMENT_SQL),
    (reports.like_for_like_growth, reports.LIKE_FOR_LIKE_GROWTH_SQL),
    (reports.monthly_sellout, reports.MONTHLY_SELLOUT_SQL),
    (reports.legacy_reconcile, reports.LEGACY_RECONCILE_SQL),
    (prices.promotion_return, prices.PROMO_RETURN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, duck_sf001, duck_odd, job, sql, folder):
    duck = duck_sf001 if folder == "sf0.01" else duck_odd
    expected = duck.sql(sql).df()
    actual = job(spark, data_dir(folder)).toPandas()
    assert len(actual) > 0
    assert_same_rows(actual, expected, rel=1e-7)


def test_months_hold_the_volume_of_the_weeks(spark):
    months = reports.monthly_sellout(spark, data_dir("sf0.01")).toPandas()
    weeks = reports.net_volumes(spark, data_dir("sf0.01")).filter(reports.is_existing_week("yearweek")).toPandas()
    keys = ["regionid", "product"]
    by_month, by_week = months.groupby(keys), weeks.groupby(keys)
    assert (by_month.days.sum() == 7 * by_week.size()).all()
    assert (by_month.volume.sum() - by_week.volume.sum()).abs().max() < 1e-3
