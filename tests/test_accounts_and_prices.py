"""Active accounts against exact counts, price response against a general least-squares fit, item classes against SQL."""

from __future__ import annotations

import os
import uuid

import numpy as np
import pandas as pd
import pytest

from seasonflow.plans import accounts, assortment, prices
from seasonflow.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def exact_accounts(folder: str) -> dict:
    sales = pd.read_parquet(f"{folder}/channel_sellout.parquet")
    sales = sales[(sales.qty > 0) & sales.yearweek.str.fullmatch("[0-9]{6}").fillna(False)]
    sales["day"] = pd.to_datetime(sales.yearweek + "1", format="%G%V%u")
    found = {}
    groups = [*sales.groupby("productgroup"), (None, sales)]
    for last in pd.date_range(sales.day.min(), sales.day.max(), freq="7D"):
        for weeks in (4, 13, 52):
            for group, own in groups:
                n = own[(own.day <= last) & (own.day > last - pd.Timedelta(weeks=weeks))].accountid.nunique()
                if n:
                    found[group, last.strftime("%G%V"), weeks] = n
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_accounts_are_close_to_exact_counts(spark, scratch, folder):
    expected = exact_accounts(data_dir(folder))
    target = os.path.join(scratch, f"accounts-{uuid.uuid4().hex}")
    sales = read_table(spark, data_dir(folder), "channel_sellout")
    late = sales.yearweek >= "201940"
    accounts.add_sales(spark, target, sales.filter(~late))  # the later weeks and repeats come with the whole table
    found = {(r.productgroup, r.last_week, r.weeks): r.accounts for r in accounts.active_accounts(spark, data_dir(folder), target).collect()}
    assert found.keys() == expected.keys()
    assert all(abs(found[k] - n) <= max(1, 0.05 * n) for k, n in expected.items())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_price_response_is_the_least_squares_fit(spark, folder):
    found = prices.price_response(spark, data_dir(folder)).toPandas().set_index("productgroup")
    sales = prices.promotion_prices(spark, data_dir(folder)).toPandas()
    flags = read_table(spark, data_dir(folder), "promo_weekly").select("regionid", "item", "yearweek", "productgroup", "holiday").toPandas()
    flags["row"], sales["row"] = (df.groupby(["regionid", "item", "yearweek"]).cumcount() for df in (flags, sales))
    rows = sales.merge(flags, on=["regionid", "item", "yearweek", "row"])
    rows = rows[(rows.qty > 0) & (rows.promo_price > 0)]
    assert set(rows.productgroup) == set(found.index) and found.elasticity.notna().any()
    for group, own in rows.groupby("productgroup"):
        series = own.groupby(["regionid", "item"])
        x = np.column_stack([np.log(own.promo_price), (own.holiday == "Y").astype(float), pd.get_dummies(series.ngroup())]).astype(float)
        assert (found.n[group], found.series[group]) == (len(own), series.ngroups)
        if np.linalg.matrix_rank(x) < x.shape[1]:
            assert np.isnan(found.elasticity[group])
            continue
        best, missed, *_ = np.linalg.lstsq(x, np.log(own.qty), rcond=None)
        assert (found.elasticity[group], found.holiday_effect[group]) == pytest.approx(best[:2], rel=1e-6)
        free = len(own) - x.shape[1]
        if free > 0:
            assert found.std_error[group] == pytest.approx(np.sqrt(missed[0] / free * np.linalg.inv(x.T @ x)[0, 0]), rel=1e-6)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_item_classes_match_sql(spark, duck_sf001, duck_odd, folder):
    duck = duck_sf001 if folder == "sf0.01" else duck_odd
    assert_same_rows(assortment.abc_xyz(spark, data_dir(folder)).toPandas(), duck.sql(assortment.ABC_XYZ_SQL).df(), rel=1e-7)
