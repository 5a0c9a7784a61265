"""Products that regions lack, against plain Python and SQL."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from seasonflow.operators import likeness
from seasonflow.plans import assortment
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def test_missing_products_by_hand(spark):
    """Region a sells x; b, which sells x too, has y at 3/4; c shares nothing with a."""
    sold = spark.createDataFrame(
        [("a", "x", 5.0), ("b", "x", 1.0), ("b", "y", 3.0), ("c", "y", 1.0), ("c", "z", 1.0), ("d", "alone", 1.0)],
        "regionid string, product string, volume double",
    )
    found = {(r.regionid, r["rank"]): (r["product"], r.expected, r.sellers) for r in assortment.missing_products(sold, 5).collect()}
    assert found == {
        ("a", 1): ("y", 0.75, 2),
        ("b", 1): ("z", pytest.approx(0.5 * (1 / 3) / (1 / 2 + 1 / 3)), 1),
        ("c", 1): ("x", 0.25, 2),
    }


def test_missing_products_of_random_regions(spark):
    rng = random.Random(3)
    sold = {(f"r{r}", f"p{p:02}"): float(rng.randrange(1, 9)) for r in range(12) for p in range(25) if rng.random() < 0.4}
    products = defaultdict(set)
    for region, product in sold:
        products[region].add(product)
    total = {r: sum(sold[r, p] for p in products[r]) for r in products}
    want = set()
    for r in products:
        alike = {s: len(products[r] & products[s]) / len(products[r] | products[s]) for s in products if s != r}
        lacking = sorted(set().union(*products.values()) - products[r])
        expected = {p: sum(w * sold.get((s, p), 0) / total[s] for s, w in alike.items()) / sum(alike.values()) for p in lacking}
        best = sorted((p for p in lacking if expected[p] > 0), key=lambda p: (-round(expected[p], 12), p))[:4]
        want |= {(r, i, p, round(expected[p], 9)) for i, p in enumerate(best, 1)}
    table = spark.createDataFrame([(*k, v) for k, v in sold.items()], "regionid string, product string, volume double")
    found = {(r.regionid, r["rank"], r["product"], round(r.expected, 9)) for r in assortment.missing_products(table, 4).collect()}
    assert found == want
    assert assortment.missing_products(table.limit(0), 4).collect() == []


@pytest.mark.parametrize("first", [0, 3, 10])
def test_missing_products_beyond_the_first_ones(spark, monkeypatch, first):
    """Regions in several blocks, and products outside the first ones, give the same result as all at once."""
    rng = random.Random(5)
    sold = [(f"r{r}", f"p{p:02}", float(rng.randrange(1, 99))) for r in range(20) for p in range(40) if rng.random() < 3 / (p + 3)]
    # made-up edge cases: one region sells everything, two sell the same, one shares nothing
    sold += [("all", f"p{p:02}", 1.0) for p in range(40)] + [(r, p, 2.0) for r in ("s", "t") for p in ("p01", "p39")] + [("u", "own", 1.0)]
    table = spark.createDataFrame(sold, "regionid string, product string, volume double")

    def rows(first):
        found = assortment.missing_products(table, 4, first).collect()
        return {(r.regionid, r["rank"], r["product"], round(r.expected, 9), r.sellers) for r in found}

    want = rows(1000)
    monkeypatch.setattr(likeness, "REGIONS_AT_ONCE", 7)
    monkeypatch.setattr(likeness, "PRODUCTS_AT_ONCE", 90)
    assert rows(first) == want


def test_region_pairs_and_rare_products_are_not_rows(spark):
    """What leaves the comparison of regions is one row per region, with the asked products only."""
    regions = spark.range(300).select(
        F.concat(F.lit("r"), "id").alias("regionid"), F.array(F.lit(0), F.col("id") + 1).alias("products"),
        F.array(F.lit(0.5), F.lit(0.5)).alias("shares"), F.array(F.lit(150.0), F.lit(0.5)).alias("totals"))
    asked = regions.withColumns({"above": F.lit(1.0), "up_to": F.lit(float("inf"))})
    found = likeness.shares_in_similar_regions(asked, regions, 1).collect()
    assert len(found) == 300
    assert all(r.products == [] and r.weight == pytest.approx(299 / 3) and r.peak == pytest.approx(1 / 3) for r in found)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_assortment_gaps_match_sql(spark, duck_sf001, duck_odd, folder):
    duck = duck_sf001 if folder == "sf0.01" else duck_odd
    found = assortment.assortment_gaps(spark, data_dir(folder)).toPandas()
    assert len(found) > 0
    assert_same_rows(found, duck.sql(assortment.ASSORTMENT_GAPS_SQL).df(), rel=1e-7)
