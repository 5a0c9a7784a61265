"""Job parameters from the parameter table.

Active rows have ``use_yn = 'Y'`` exactly.  Scalar parameters resolve to the smallest
integer value (defaults when absent) in a one-row aggregate; list parameters stay a
distributed table used by semi joins, since the product list grows with the catalog.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMMON = "COMMON"


def active(params: DataFrame, category: str | None = None) -> DataFrame:
    rows = params.filter(F.col("use_yn") == F.lit("Y"))
    if category is not None:
        rows = rows.filter(F.col("param_category") == F.lit(category))
    return rows


def param_lists(params: DataFrame) -> DataFrame:
    """One row per (category, name): distinct values as stored, sorted by code point."""
    return active(params).groupBy("param_category", "param_name").agg(
        F.array_sort(F.collect_set("param_value")).alias("param_values")
    )


def _smallest_int(name: str):
    value = F.regexp_replace(F.col("param_value"), r"^[ \t]+|[ \t]+$", "").try_cast("int")
    return F.min(F.when(F.col("param_name") == F.lit(name), value))


def scalar_params(params: DataFrame, valid_week: int = 53, valid_year: int = 2016) -> DataFrame:
    """One row: valid_week, valid_year (smallest integer values, defaults when none)
    and n_products (distinct VALID_PRODUCT values) of the active COMMON rows."""
    rows = active(params, COMMON)
    return rows.agg(
        F.coalesce(_smallest_int("VALID_WEEK"), F.lit(valid_week)).cast("int").alias("valid_week"),
        F.coalesce(_smallest_int("VALID_YEAR"), F.lit(valid_year)).cast("int").alias("valid_year"),
        F.countDistinct(F.when(F.col("param_name") == F.lit("VALID_PRODUCT"), F.col("param_value"))).alias(
            "n_products"
        ),
    )


def param_values(params: DataFrame, name: str, category: str = COMMON) -> DataFrame:
    """Active values of one list parameter, as stored: (param_value)."""
    return active(params, category).filter(F.col("param_name") == F.lit(name)).select("param_value")


@dataclass(frozen=True)
class FilterParams:
    valid_week: int
    valid_year: int


def resolve_filter_params(params: DataFrame) -> FilterParams:
    """Scalar filter parameters as Python values (a one-row aggregate)."""
    row = scalar_params(params).first()
    return FilterParams(valid_week=int(row["valid_week"]), valid_year=int(row["valid_year"]))
