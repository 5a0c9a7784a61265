"""Product chains against plain Python."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest

from seasonflow.operators.chains import chain_ends
from seasonflow.plans.assortment import product_succession
from seasonflow.plans.common import net_volumes
from tests.conftest import data_dir


def test_ends_of_long_and_branching_chains(spark):
    rng = random.Random(2)
    following = {n: n + 1 if n < 40 else rng.randrange(n + 1, 200) if n < 180 else None for n in range(200)}
    links = spark.createDataFrame(list(following.items()), "node long, next long")
    found = {r.node: (r.end, r.steps) for r in chain_ends(links).collect()}

    def walk(node, steps=0):
        return (node, steps) if following[node] is None else walk(following[node], steps + 1)

    assert found == {n: walk(n) for n in following}
    assert chain_ends(links.limit(0)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_products_follow_one_another(spark, folder):
    net = net_volumes(spark, data_dir(folder)).toPandas()
    net = net[net.volume > 0].assign(product=net["product"].str.strip(" "))
    net["day"] = [dt.date.fromisocalendar(int(w[:4]), int(w[4:]), 1).toordinal() // 7 for w in net.yearweek]
    master = pd.read_parquet(f"{data_dir(folder)}/product_master.parquet").set_index("product_id").productgroup.to_dict()
    lives = {k: (v["min"], v["max"]) for k, v in net.groupby(["regionid", "product"]).day.agg(["min", "max"]).to_dict("index").items()}
    latest = net.groupby("regionid").day.max()
    following = {}
    for (region, product), (first, last) in lives.items():
        near = [
            (abs(start - last), other) for (own, other), (start, end) in lives.items()
            if own == region and master.get(other) is not None and master.get(other) == master.get(product)
            and abs(start - last) <= 8 and end > last and start > first
        ] if latest[region] - last > 8 else []
        following[region, product] = min(near)[1] if near else None
    rows = product_succession(spark, data_dir(folder)).collect()
    assert len(rows) == len(lives)
    assert {(r.regionid, r["product"]): r.successor for r in rows} == following
    for r in rows:
        current, steps = r["product"], 0
        while following[r.regionid, current]:
            current, steps = following[r.regionid, current], steps + 1
        assert (r.current, r.replacements) == (current, steps)
    assert folder == "odd" or max(r.replacements for r in rows) >= 2
