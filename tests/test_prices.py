"""Promotion prices on rows made up here, with the expected values worked out by hand."""

from __future__ import annotations

import os
import uuid

from seasonflow.plans.prices import promotion_prices
from seasonflow.sources.tables import SCHEMAS


def test_price_in_force_and_discount(spark, scratch):
    folder = os.path.join(scratch, f"prices-{uuid.uuid4().hex}")
    weeks = [("A", "201601", 25.0), ("A", "201605", 25.0), ("A", "201609", None), ("A", "201620", 10.0), ("B", "201605", 10.0)]
    sales = [("R", "G", "P", item, week, week[:4], week[4:], 2.0, "N", "H0", "N", pro) for item, week, pro in weeks]
    spark.createDataFrame(sales, SCHEMAS["promo_weekly"]).write.parquet(f"{folder}/promo_weekly.parquet")
    prices = [("A", "201605", 8.0), ("A", "201605", 8.0), ("A", "201609", 10.0), ("A", "201620", None)]
    spark.createDataFrame(prices, "item string, valid_from string, price double").write.parquet(f"{folder}/price_list.parquet")
    found = {(r["item"], r.yearweek): (r.price, r.promo_price, r.sales) for r in promotion_prices(spark, folder).collect()}
    assert found == {
        ("A", "201601"): (None, None, None), ("A", "201605"): (8.0, 6.0, 12.0), ("A", "201609"): (10.0, None, None),
        ("A", "201620"): (None, None, None), ("B", "201605"): (None, None, None),
    }
