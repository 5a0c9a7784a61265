"""Row filters over weekly volumes: weeks, years, product lists, thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonflow.functions.weeks import week_part, year_part


def weeks_up_to(df: DataFrame, last_week: int = 52) -> DataFrame:
    """Rows whose week of year is at most ``last_week`` (drops ISO week 53 by default)."""
    return df.filter(week_part("yearweek") <= last_week)


def exclude_week(df: DataFrame, week: int = 52) -> DataFrame:
    return df.filter(week_part("yearweek") != week)


def year_from(year: int) -> Column:
    """Week codes of ``year`` or later.  For six-digit codes the string bound says the
    same as the year comparison, and the scan can skip row groups with it."""
    return (year_part("yearweek") >= year) & (F.col("yearweek") >= F.lit(f"{year:04d}"))


def from_year(df: DataFrame, year: int = 2016) -> DataFrame:
    """Rows from ``year`` on."""
    return df.filter(year_from(year))


def products_in(df: DataFrame, products: Sequence[str], column: str = "product") -> DataFrame:
    """Rows whose product equals a list member exactly; an empty list keeps nothing."""
    if not products:
        return df.filter(F.lit(False))
    return df.filter(F.col(column).isin(list(products)))


def region_and_products(df: DataFrame, region: str, products: Sequence[str]) -> DataFrame:
    return products_in(df.filter(F.col("regionid") == F.lit(region)), products)


def validity(max_week: int = 52, min_year: int = 2015, products: Sequence[str] = ("PRODUCT1", "PRODUCT2")) -> Column:
    """Combined rule: not (week > max_week or year < min_year or product not listed)."""
    listed = F.col("product").isin(list(products)) if products else F.lit(False)
    bad = (week_part("yearweek") > max_week) | (year_part("yearweek") < min_year) | ~listed
    return ~bad & (F.col("yearweek") >= F.lit(f"{min_year:04d}"))


def above(df: DataFrame, threshold: float, column: str = "volume") -> DataFrame:
    return df.filter(F.col(column) > F.lit(float(threshold)))


def point(df: DataFrame, region: str, product: str, yearweek: str) -> DataFrame:
    return df.filter(
        (F.col("regionid") == region) & (F.col("product") == product) & (F.col("yearweek") == yearweek)
    )
