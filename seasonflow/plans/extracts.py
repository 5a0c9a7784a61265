"""Row-level extracts of the sell-out feed and of net weekly volume: week-code
ranges, quantities as text, constant and scaled columns, case packing, growth
outlooks, round-number reviews, the effective first year of a window, per-row
series means, week-of-year profiles by code suffix and array edits of series.

Every extract is a projection, a filter or a grouping over the feed or over net
weekly rows; filters on feed columns are written so that Spark pushes them into
the parquet scan, and per-series work runs on weekly grain (at most one row per
week).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seasonflow.functions.scalars import cap, composite_key
from seasonflow.functions.weeks import is_six_digits, week_suffix, year_part
from seasonflow.operators import arrays
from seasonflow.operators.series import SERIES_KEYS
from seasonflow.plans.common import net_volumes, table, with_net

MAX_QTY = 700000.0

# ------------------------------------------------------------ week-code range

YEARWEEK_BETWEEN_SQL = "SELECT * FROM weekly_sellout WHERE yearweek BETWEEN '201501' AND '201652'"


def yearweek_between(spark: SparkSession, data_dir: str, first: str = "201501", last: str = "201652") -> DataFrame:
    """Feed rows whose week code lies between ``first`` and ``last`` inclusive.

    Codes compare as strings, the way the modelling window of the forecast jobs is
    cut; the bounds reach the parquet scan, so row groups outside the window are
    skipped by their statistics.
    """
    return table(spark, data_dir, "weekly_sellout").filter(F.col("yearweek").between(first, last))


# --------------------------------------------------------------- typed columns


def cast_qty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed quantities as text and parsed back to double.

    Row-level exports carry quantities as text; the text form of a double reads
    back to the same double, and a null stays null.
    """
    text = F.col("qty").cast("string")
    return table(spark, data_dir, "weekly_sellout").select(
        "report_id", "loaded_at", "qty", text.alias("qty_text"), text.try_cast("double").alias("qty_parsed")
    )


CONSTANT_COLUMN_SQL = with_net(
    "SELECT regionid AS accountid, product, yearweek, volume AS qty, 'test' AS productname FROM net"
)


def constant_column(spark: SparkSession, data_dir: str, product_name: str = "test") -> DataFrame:
    """Net weekly rows at account level with a constant product-name column, the
    input layout of the refinement job when no catalog name is attached."""
    return net_volumes(spark, data_dir).select(
        F.col("regionid").alias("accountid"), "product", "yearweek", F.col("volume").alias("qty"),
        F.lit(product_name).alias("productname"),
    )


SCALED_QTY_SQL = with_net("SELECT regionid, product, yearweek, volume, volume * 1.2 AS qty_new FROM net")


def scaled_qty(spark: SparkSession, data_dir: str, factor: float = 1.2) -> DataFrame:
    """Net weekly volume with a scenario quantity ``volume * factor`` beside it."""
    return net_volumes(spark, data_dir).withColumn(
        "qty_new", (F.col("volume") * F.lit(float(factor))).cast("double")
    )


# ------------------------------------------------------------------ arithmetic

ARITH_OPS_SQL = with_net(
    "SELECT regionid, product, yearweek, volume, floor(volume / 12) AS full_cases, "
    "ceil(volume / 12) AS cases_needed, volume % 12 AS loose_units, "
    "volume * power(1 + 0.02, 4) AS outlook FROM net"
)


def arith_ops(spark: SparkSession, data_dir: str, pack: int = 12, growth: float = 0.02,
              horizon: int = 4) -> DataFrame:
    """Case packing and growth outlook of net weekly volume.

    full_cases = floor(volume / pack), cases_needed = ceil(volume / pack),
    loose_units = volume % pack (sign of the volume, so returns stay negative) and
    outlook = volume * (1 + growth) ^ horizon.
    """
    v = F.col("volume")
    p = F.lit(float(pack))
    return net_volumes(spark, data_dir).select(
        "regionid", "product", "yearweek", "volume",
        F.floor(v / p).alias("full_cases"),
        F.ceil(v / p).alias("cases_needed"),
        (v % p).alias("loose_units"),
        (v * F.pow(F.lit(1.0 + growth), F.lit(float(horizon)))).alias("outlook"),
    )


MULTIPLE_OF_TEN_SQL = with_net(
    "SELECT regionid, product, yearweek, volume, volume % 10 = 0 AS multiple_of_ten, "
    "volume = floor(volume) AND right(CAST(CAST(abs(volume) AS BIGINT) AS VARCHAR), 1) = '0' AS ends_in_zero "
    "FROM net"
)


def multiple_of_ten(spark: SparkSession, data_dir: str, base: int = 10) -> DataFrame:
    """Every net weekly volume flagged when it is a whole multiple of ``base`` (by
    remainder, and for ten also by its last digit): round numbers often mark an
    estimated rather than a counted report.  Every row is kept."""
    v = F.col("volume")
    whole = v == F.floor(v)
    last_digit = F.right(F.abs(v).cast("bigint").cast("string"), F.lit(1))
    return net_volumes(spark, data_dir).select(
        "regionid", "product", "yearweek", "volume",
        (v % F.lit(float(base)) == 0).alias("multiple_of_ten"),
        (whole & (last_digit == F.lit("0"))).alias("ends_in_zero"),
    )


# ---------------------------------------------------------------- window years

EFFECTIVE_YEAR_SQL = """
SELECT current_year, delta_year,
  CASE WHEN delta_year <> 0 THEN current_year - delta_year ELSE 2015 END AS valid_year
FROM (SELECT max(CAST(substr(yearweek, 1, 4) AS INT)) AS current_year FROM weekly_sellout
      WHERE regexp_full_match(yearweek, '[0-9]{6}')) c,
     (SELECT unnest([0, 1, 2, 3]) AS delta_year) d
"""


def effective_year(spark: SparkSession, data_dir: str, deltas: Sequence[int] = (0, 1, 2, 3),
                   default_year: int = 2015) -> DataFrame:
    """First year of the modelling window for each look-back ``delta_year``:
    the latest year of the feed minus the look-back, or ``default_year`` when the
    look-back is 0.  One aggregate over the feed; the look-backs are a literal list
    exploded on its single row."""
    current = table(spark, data_dir, "weekly_sellout").filter(is_six_digits("yearweek")).agg(
        F.max(year_part("yearweek")).alias("current_year")
    )
    rows = current.select("current_year", F.explode(F.array(*[F.lit(int(d)) for d in deltas])).alias("delta_year"))
    valid = F.when(F.col("delta_year") != 0, F.col("current_year") - F.col("delta_year")).otherwise(
        F.lit(int(default_year))
    )
    return rows.withColumn("valid_year", valid)


# ------------------------------------------------------------- series profiles

WEEK_SUFFIX_SQL = with_net(
    "SELECT regionid, product, right(yearweek, 2) AS week, avg(volume) AS avg_volume, count(*) AS n_years "
    "FROM net GROUP BY ALL"
)


def week_suffix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean net volume per region, product and week of year, the week taken as the
    last two characters of the code."""
    return net_volumes(spark, data_dir).groupBy(
        *SERIES_KEYS, week_suffix("yearweek").alias("week")
    ).agg(F.avg("volume").alias("avg_volume"), F.count(F.lit(1)).alias("n_years"))


GROUP_AVG_PER_ROW_SQL = with_net(
    "SELECT regionid || '_' || product AS key, regionid, product, yearweek, volume AS org_qty, new_qty, "
    "avg(new_qty) OVER (PARTITION BY regionid, product) AS avg_qty "
    "FROM (SELECT *, CASE WHEN volume > 700000 THEN 700000.0 ELSE volume END AS new_qty FROM net) t"
)


def group_avg_per_row(spark: SparkSession, data_dir: str, maximum: float = MAX_QTY) -> DataFrame:
    """Each capped weekly volume with the mean of its series' capped volumes.

    The window runs over weekly series (at most one row per week), never over raw
    feed rows.
    """
    w = Window.partitionBy(*SERIES_KEYS)
    rows = net_volumes(spark, data_dir).withColumn("new_qty", cap("volume", maximum))
    return rows.select(
        composite_key("regionid", "product").alias("key"), "regionid", "product", "yearweek",
        F.col("volume").alias("org_qty"), "new_qty", F.avg("new_qty").over(w).alias("avg_qty"),
    )


ARRAY_UPDATE_SQL = with_net(
    "SELECT regionid, product, volumes, "
    "list_transform(volumes, lambda x, i: CASE WHEN i = 1 THEN 100000.0 ELSE x END) AS updated, "
    "list_transform(volumes, lambda x: least(x, 700000.0)) AS capped, "
    "list_append(volumes, 100000.0) AS appended "
    "FROM (SELECT regionid, product, list(volume ORDER BY yearweek) AS volumes FROM net GROUP BY ALL) t"
)


def array_update(spark: SparkSession, data_dir: str, position: int = 0, value: float = 100000.0,
                 maximum: float = MAX_QTY) -> DataFrame:
    """Each series' weekly volumes as a list, with the element at 0-based
    ``position`` overwritten by ``value``, with every element capped at
    ``maximum`` (an element-wise map), and with ``value`` appended at the end."""
    vals = arrays.series_values(net_volumes(spark, data_dir), SERIES_KEYS, "yearweek", "volume")
    return vals.select(
        *SERIES_KEYS, "volumes",
        arrays.set_element("volumes", position, value).alias("updated"),
        arrays.cap_elements("volumes", maximum).alias("capped"),
        F.array_append("volumes", F.lit(float(value))).alias("appended"),
    )
