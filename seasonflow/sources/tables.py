"""Declared schemas of the sell-out tables and a reader that applies them.

Tables are stored one folder (or file) per table under a data folder, named
``<table>.parquet``.  Reading with the declared schema keeps the job independent
of schema inference and lets Spark prune columns and push filters to the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, L, T = StringType(), DoubleType(), LongType(), TimestampType()

SCHEMAS: dict[str, StructType] = {
    # raw weekly sell-out feed: one row per version of a report
    "weekly_sellout": _schema(
        ("report_id", L), ("regionid", S), ("product", S), ("yearweek", S), ("qty", D), ("loaded_at", T)
    ),
    # sell-out by sales channel and item
    "channel_sellout": _schema(
        ("salesid", S), ("accountid", S), ("regionid", S), ("productgroup", S), ("product", S),
        ("item", S), ("yearweek", S), ("year", S), ("week", S), ("qty", D), ("target", D),
    ),
    # weekly sales with calendar and promotion features
    "promo_weekly": _schema(
        ("regionid", S), ("productgroup", S), ("product", S), ("item", S), ("yearweek", S),
        ("year", S), ("week", S), ("qty", D), ("holiday", S), ("hclus", S), ("promotion", S),
        ("pro_percent", D),
    ),
    "product_master": _schema(("product_id", S), ("product_name", S), ("productgroup", S)),
    "region_master": _schema(("regionid", S), ("regionname", S)),
    "batch_params": _schema(("param_category", S), ("param_name", S), ("param_value", S), ("use_yn", S)),
    "legacy_lines": _schema(("line_no", L), ("line", S)),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def register_views(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> list[str]:
    """Register the tables of ``data_dir`` as temporary views under their names
    (replacing views of the same name), for SQL text run with ``spark.sql``."""
    names = list(SCHEMAS) if names is None else names
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return names
