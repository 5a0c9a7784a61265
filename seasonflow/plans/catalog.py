"""Jobs over catalogs, parameters, extracts and legacy files: name keys and words,
CSV export and import, parameter resolution, schema conformance, week-code
rebuilding and the legacy ';' export."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonflow.functions.scalars import name_key, words
from seasonflow.functions.weeks import build_yearweek
from seasonflow.operators.params import param_lists, scalar_params
from seasonflow.plans.common import table
from seasonflow.session import new_publication
from seasonflow.sources.delimited import (
    classify_legacy_lines,
    parse_legacy_lines,
    read_csv,
    read_lines,
    write_csv,
    year_week_fields,
)
from seasonflow.sources.tables import SCHEMAS

CASE_FOLD_SQL = (
    "SELECT product_id, product_name, lower(regexp_replace(product_name, '^\\s+|\\s+$', '', 'g')) AS name_key"
    " FROM product_master"
)


def case_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case- and blank-insensitive product name key for catalog matching."""
    return table(spark, data_dir, "product_master").select(
        "product_id", "product_name", name_key("product_name").alias("name_key")
    )


SPLIT_STRING_SQL = (
    "SELECT product_id, CASE WHEN product_name IS NULL THEN NULL ELSE"
    " list_filter(regexp_split_to_array(regexp_replace(product_name, '^\\s+|\\s+$', '', 'g'), '\\s+'),"
    " lambda x: x <> '') END AS words FROM product_master"
)


def split_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product names split into words."""
    return table(spark, data_dir, "product_master").select("product_id", words("product_name").alias("words"))


STRING_LENGTH_REPLACE_SQL = (
    "SELECT product_id, CAST(length(product_name) AS INT) AS name_length,"
    " replace(product_name, ' ', '_') AS name_underscored FROM product_master"
)


def string_length_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name length in code points and the name with spaces replaced by '_'."""
    return table(spark, data_dir, "product_master").select(
        "product_id",
        F.length("product_name").cast("int").alias("name_length"),
        F.replace(F.col("product_name"), F.lit(" "), F.lit("_")).alias("name_underscored"),
    )


CSV_ROUNDTRIP_SQL = "SELECT product_id, product_name, productgroup FROM product_master"


def csv_roundtrip(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Export the product catalog as CSV with a header and read it back unchanged."""
    target = folder or new_publication(spark, "csv_roundtrip")
    write_csv(table(spark, data_dir, "product_master"), target)
    return read_csv(spark, target, schema=SCHEMAS["product_master"])


CSV_SEMICOLON_SQL = "SELECT param_category, param_name, param_value, use_yn FROM batch_params"


def csv_semicolon(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the parameter table as the ';'-separated parameter file with a header,
    and load that file back with the declared column types."""
    target = folder or new_publication(spark, "csv_semicolon")
    write_csv(table(spark, data_dir, "batch_params"), target, sep=";")
    return read_csv(spark, target, schema=SCHEMAS["batch_params"], sep=";")


TEXT_LINES_SQL = "SELECT line AS value FROM legacy_lines"


def text_lines(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the legacy export lines as a plain text file and load it back, one row
    (value) per line, blank lines included."""
    target = folder or new_publication(spark, "text_lines")
    table(spark, data_dir, "legacy_lines").select("line").write.mode("overwrite").text(target)
    return read_lines(spark, target)


PARAM_MAP_SQL = (
    "SELECT param_category, param_name, list_sort(list(DISTINCT param_value)) AS param_values"
    " FROM batch_params WHERE use_yn = 'Y' GROUP BY ALL"
)


def param_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active parameters as one sorted list of distinct values per category and name."""
    return param_lists(table(spark, data_dir, "batch_params"))


PARAM_LOOKUP_DEFAULT_SQL = """
SELECT
  coalesce(min(TRY_CAST(trim(param_value, ' \t') AS INT)) FILTER (WHERE param_name = 'VALID_WEEK'), 53) AS valid_week,
  coalesce(min(TRY_CAST(trim(param_value, ' \t') AS INT)) FILTER (WHERE param_name = 'VALID_YEAR'), 2016) AS valid_year,
  count(DISTINCT param_value) FILTER (WHERE param_name = 'VALID_PRODUCT') AS n_products
FROM batch_params WHERE use_yn = 'Y' AND param_category = 'COMMON'
"""


def param_lookup_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scalar filter parameters, falling back to defaults."""
    return scalar_params(table(spark, data_dir, "batch_params"))


CONFORM_COLUMNS = [
    ("salesid", "string"), ("item", "string"), ("yearweek", "string"), ("regionid", "string"),
    ("productgroup", "string"), ("product", "string"), ("year", "int"), ("week", "int"), ("qty", "double"),
    ("target", "double"),
]


def conform(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Columns of ``df`` matched by name ignoring case, cast to the declared types
    (values that do not convert become null), in the declared order."""
    by_lower = {c.lower(): c for c in df.columns}
    missing = [name for name, _ in columns if name.lower() not in by_lower]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    return df.select(*[F.col(f"`{by_lower[name.lower()]}`").try_cast(dtype).alias(name) for name, dtype in columns])


CONFORM_SCHEMA_SQL = (
    "SELECT salesid, item, yearweek, regionid, productgroup, product, TRY_CAST(year AS INT) AS year,"
    " TRY_CAST(week AS INT) AS week, qty, target FROM channel_sellout"
)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The channel extract brought to its declared typed schema."""
    return conform(table(spark, data_dir, "channel_sellout"), CONFORM_COLUMNS)


FORMAT_YEARWEEK_SQL = """
SELECT salesid, item, yearweek, built, built = yearweek AS agrees FROM (
  SELECT *, CASE WHEN regexp_full_match(year, '[0-9]+') AND regexp_full_match(week, '[0-9]+')
    AND CAST(week AS INT) BETWEEN 1 AND 53 THEN year || lpad(CAST(CAST(week AS INT) AS VARCHAR), 2, '0') END AS built
  FROM channel_sellout) t
"""


def format_yearweek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week codes rebuilt from year and week, and whether they agree with the stored code."""
    rows = table(spark, data_dir, "channel_sellout").select(
        "salesid", "item", "yearweek", build_yearweek("year", "week").alias("built")
    )
    return rows.withColumn("agrees", F.col("built") == F.col("yearweek"))


def legacy_lines_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Typed weekly rows parsed from the legacy ';' export, published.

    Every line is classified once and written in one pass to ``target`` split by
    kind: ``kind=data`` holds the typed rows and ``kind=bad`` the quarantined lines
    with their reason; blank, comment and header lines are skipped.  Returns the
    typed rows as written.
    """
    target = target or new_publication(spark, "legacy_lines_load")
    tagged = classify_legacy_lines(table(spark, data_dir, "legacy_lines")).filter(F.col("kind") != "skip")
    is_data = F.col("kind") == "data"
    out = tagged.select(
        "line_no", "kind",
        *[F.when(is_data, F.col(c)).alias(c) for c in ("regionid", "product", "yearweek", "qty")],
        F.when(~is_data, F.col("line")).alias("line"), "reason",
    )
    out.write.mode("overwrite").partitionBy("kind").parquet(target)
    return read_legacy_rows(spark, target)


def read_legacy_rows(spark: SparkSession, target: str, kind: str = "data") -> DataFrame:
    """Typed rows (``kind='data'``) or quarantined lines (``kind='bad'``) of a load."""
    # a declared schema, because a load without any row has no files to infer one from
    schema = "line_no long, regionid string, product string, yearweek string, qty double, line string, reason string, kind string"
    written = spark.read.schema(schema).parquet(target).filter(F.col("kind") == kind)
    if kind == "data":
        return written.select("line_no", "regionid", "product", "yearweek", "qty")
    return written.select("line_no", "line", "reason")


PARSE_YEAR_WEEK_SQL = (
    "SELECT line_no, TRY_CAST(trim(f[3], ' \t') AS INT) AS year, TRY_CAST(trim(f[4], ' \t') AS INT) AS week"
    " FROM (SELECT line_no, string_split(line, ';') AS f FROM legacy_lines) t WHERE len(f) >= 4"
)


def parse_year_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year and week fields of the legacy export lines as integers."""
    return year_week_fields(table(spark, data_dir, "legacy_lines"))


LEGACY_LINES_LOAD_SQL = r"""
WITH p AS (
  SELECT line_no, regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g') AS s,
    list_transform(string_split(line, ';'), lambda x: regexp_replace(x, '^[ \t]+|[ \t]+$', '', 'g')) AS t
  FROM legacy_lines)
SELECT line_no, t[1] AS regionid, t[2] AS product, t[3] || lpad(t[4], 2, '0') AS yearweek,
  TRY_CAST(replace(t[5], ',', '.') AS DOUBLE) AS qty
FROM p
WHERE s <> '' AND NOT starts_with(s, '#') AND lower(t[1]) <> 'regionid' AND len(t) = 5
  AND regexp_full_match(t[3], '[0-9]{4}') AND regexp_full_match(t[4], '[0-9]{1,2}')
  AND TRY_CAST(t[4] AS INT) BETWEEN 1 AND 53 AND regexp_full_match(t[5], '-?[0-9]+([.,][0-9]+)?')
"""
