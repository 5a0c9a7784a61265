"""What similar regions sell: regions compared with one another by the products they sell.

Regions are dealt to blocks, and each pair of blocks meets in a task of its own, so a task's memory doesn't grow with the number
of regions.  Within a task the likeness of two regions is only an intermediate value: what leaves it is one row per region.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REGIONS_AT_ONCE = 1000
PRODUCTS_AT_ONCE = 500_000  # of all regions in a block together
SUMS_AT_ONCE = 5_000_000

SUMS_SCHEMA = "regionid string, weight double, peak double, products array<bigint>, sums array<double>"


def _weigh(regions: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
    """Sums for each of ``regions`` over one block of ``others``."""
    rows = []
    if len(regions) and len(others):
        sizes = others["sold"].str.len().to_numpy()
        place = {region: i for i, region in enumerate(others["other"])}
        totals = np.concatenate(others["totals"].to_list())
        order = np.argsort(totals)  # products between two totals are then one slice
        totals, share = totals[order], np.concatenate(others["shares"].to_list())[order]
        seller = np.repeat(np.arange(len(others)), sizes)[order]
        products, product = np.unique(np.concatenate(others["sold"].to_list())[order], return_inverse=True)
        for region, own, above, up_to in zip(regions["regionid"], regions["products"], regions["above"], regions["up_to"], strict=True):
            at = np.minimum(np.searchsorted(products, own), len(products) - 1)
            sold = np.zeros(len(products), bool)
            sold[at[products[at] == own]] = True
            both = np.bincount(seller[sold[product]], minlength=len(others))
            likeness = both / (len(own) + sizes - both)
            if region in place:
                likeness[place[region]] = 0
            start, end = np.searchsorted(totals, [above, up_to], side="right")
            sums = np.bincount(product[start:end], likeness[seller[start:end]] * share[start:end], len(products))
            sums[sold] = 0
            found = np.flatnonzero(sums)
            rows.append((region, likeness.sum(), likeness.max(), products[found], sums[found]))
    return pd.DataFrame(rows, columns=["regionid", "weight", "peak", "products", "sums"])


def _block(blocks: int) -> Column:
    return F.pmod(F.xxhash64("regionid"), F.lit(blocks)).cast("int")


def _every(blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))


def shares_in_similar_regions(regions: DataFrame, others: DataFrame, n_products: int) -> DataFrame:
    """Shares of the products that ``regions`` lack in ``others``, weighted by the likeness of the regions and summed.

    ``others`` has one row per region: regionid and, in arrays of equal order, the numbers of the ``products`` it sells, their
    ``shares`` of its sales and their ``totals`` of such shares over all regions.  ``regions`` has regionid and products, and the
    bounds ``above`` and ``up_to`` of the totals of the at most ``n_products`` products to sum.  The likeness of two regions is the
    part of their products that both sell.  Returns rows to be added up by region: ``weight`` is the sum of its likeness to the
    others in a block, ``peak`` the greatest one, and ``sums`` belong to ``products``.
    """
    held = F.coalesce(F.sum(F.size("products")), F.lit(0))
    n_regions, own = regions.agg(F.count(F.lit(1)), held).first()
    at_once = max(1, min(REGIONS_AT_ONCE, SUMS_AT_ONCE // max(n_products, 1)))
    blocks = max(1, math.ceil(n_regions / at_once), math.ceil(own / PRODUCTS_AT_ONCE))
    other_blocks = max(1, math.ceil(others.agg(held).first()[0] / PRODUCTS_AT_ONCE))
    keys = ["block", "other_block"]
    left = regions.select("regionid", "products", "above", "up_to",
                          _block(blocks).alias("block"), _every(other_blocks).alias("other_block"))
    right = others.select(F.col("regionid").alias("other"), F.col("products").alias("sold"), "shares", "totals",
                          _every(blocks).alias("block"), _block(other_blocks).alias("other_block"))
    tasks = blocks * other_blocks
    return left.repartition(tasks, *keys).groupBy(*keys).cogroup(
        right.repartition(tasks, *keys).groupBy(*keys)).applyInPandas(_weigh, SUMS_SCHEMA)


cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers need numpy and pandas but not this package
