"""Jobs over the raw sell-out feed: week-code checks and arithmetic, keys,
projections, data-quality counts, validated ingest and the current-state merge."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonflow.functions.scalars import composite_key, key_part
from seasonflow.functions.weeks import (
    is_existing_week,
    is_six_digits,
    monday_of,
    post_week,
    pre_week,
    week_part,
    week_suffix,
    weeks_in_year,
    year_part,
)
from seasonflow.operators.joins import spread
from seasonflow.operators.merge import merge_latest, read_merged
from seasonflow.plans.common import table
from seasonflow.session import publish_target, new_publication, work_dir
from seasonflow.sources.tables import SCHEMAS, table_path

log = logging.getLogger(__name__)

SHIFT_GAPS = (0, 1, 4, 13, 26, 52, 53, 104)
MAX_QTY = 700000.0
LATE_DAYS = 14


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "weekly_sellout")


DISTINCT_PRODUCTS_SQL = "SELECT DISTINCT product FROM weekly_sellout"


def distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product codes that have sell-out, as stored."""
    return _feed(spark, data_dir).select("product").distinct()


VALID_YEARWEEK_SQL = (
    "SELECT yearweek, count(*) AS rows, coalesce(regexp_full_match(yearweek, '[0-9]{6}'), false) AS valid "
    "FROM weekly_sellout GROUP BY yearweek"
)


def valid_yearweek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per distinct week code and whether the code is well formed."""
    return (
        _feed(spark, data_dir).groupBy("yearweek").agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("valid", is_six_digits("yearweek"))
    )


YEARWEEK_PARTS_SQL = """
SELECT yearweek,
  CASE WHEN v THEN CAST(substr(yearweek, 1, 4) AS INT) END AS year,
  CASE WHEN v THEN CAST(substr(yearweek, 5, 2) AS INT) END AS week,
  right(yearweek, 2) AS week_suffix, v AS valid
FROM (SELECT DISTINCT yearweek, coalesce(regexp_full_match(yearweek, '[0-9]{6}'), false) AS v FROM weekly_sellout) t
"""


def yearweek_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, week and suffix of each distinct week code, with a validity flag."""
    codes = _feed(spark, data_dir).select("yearweek").distinct().withColumn("valid", is_six_digits("yearweek"))
    return codes.select(
        "yearweek",
        F.when(F.col("valid"), year_part("yearweek")).alias("year"),
        F.when(F.col("valid"), week_part("yearweek")).alias("week"),
        week_suffix("yearweek").alias("week_suffix"),
        "valid",
    )


def _valid_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feed(spark, data_dir).select("yearweek").filter(is_six_digits("yearweek")).distinct()


def _with_gaps(codes: DataFrame) -> DataFrame:
    return codes.select("yearweek", F.explode(F.array(*[F.lit(g) for g in SHIFT_GAPS])).alias("gap"))


_ISO_MONDAY = (
    "(make_date(CAST(substr(yearweek, 1, 4) AS INT), 1, 4)"
    " - CAST(isodow(make_date(CAST(substr(yearweek, 1, 4) AS INT), 1, 4)) - 1 AS INT)"
    " + 7 * (CAST(substr(yearweek, 5, 2) AS INT) - 1))"
)
_GAPS = "unnest([0, 1, 4, 13, 26, 52, 53, 104])"

PRE_WEEK_SQL = (
    f"SELECT yearweek, gap, strftime({_ISO_MONDAY} - 7 * gap, '%G%V') AS pre_week FROM ("
    f"SELECT yearweek, {_GAPS} AS gap FROM (SELECT DISTINCT yearweek FROM weekly_sellout"
    " WHERE regexp_full_match(yearweek, '[0-9]{6}')) c) t"
)
POST_WEEK_SQL = PRE_WEEK_SQL.replace("- 7 * gap", "+ 7 * gap").replace("pre_week", "post_week")


def pre_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid week code shifted back by each standard gap."""
    return _with_gaps(_valid_codes(spark, data_dir)).withColumn("pre_week", pre_week("yearweek", F.col("gap")))


def post_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid week code shifted forward by each standard gap."""
    return _with_gaps(_valid_codes(spark, data_dir)).withColumn("post_week", post_week("yearweek", F.col("gap")))


WEEKS_IN_YEAR_SQL = (
    "SELECT year, CAST(weekofyear(make_date(year, 12, 28)) AS INT) AS weeks FROM ("
    "SELECT DISTINCT CAST(substr(yearweek, 1, 4) AS INT) AS year FROM weekly_sellout"
    " WHERE regexp_full_match(yearweek, '[0-9]{6}')) t"
)


def weeks_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of ISO weeks (52 or 53) of each year in the feed."""
    years = _valid_codes(spark, data_dir).select(year_part("yearweek").alias("year")).distinct()
    return years.withColumn("weeks", weeks_in_year("year"))


PLAN_WEEK_SQL = (
    f"SELECT last_week, strftime({_ISO_MONDAY.replace('yearweek', 'last_week')} + 7, '%G%V') AS plan_week FROM ("
    "SELECT max(yearweek) AS last_week FROM weekly_sellout WHERE regexp_full_match(yearweek, '[0-9]{6}')) t"
)


def plan_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest valid week of the feed and the ISO week after it."""
    last = _feed(spark, data_dir).filter(is_six_digits("yearweek")).agg(F.max("yearweek").alias("last_week"))
    return last.withColumn("plan_week", post_week("last_week", 1))


COMPOSITE_KEY_SQL = "SELECT report_id, loaded_at, regionid || '_' || product AS key FROM weekly_sellout"


def series_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region_product series key of every feed row."""
    return _feed(spark, data_dir).select("report_id", "loaded_at", composite_key("regionid", "product").alias("key"))


SPLIT_KEY_SQL = (
    "SELECT key, CASE WHEN strpos(key, '_') > 0 THEN substr(key, 1, strpos(key, '_') - 1) ELSE key END"
    " AS regionid_part, CASE WHEN strpos(key, '_') > 0 THEN substr(key, strpos(key, '_') + 1) END AS product_part"
    " FROM (SELECT DISTINCT regionid || '_' || product AS key FROM weekly_sellout) t"
)


def split_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region and product recovered from each distinct series key."""
    keys = _feed(spark, data_dir).select(composite_key("regionid", "product").alias("key")).distinct()
    return keys.select("key", key_part("key", 0).alias("regionid_part"), key_part("key", 1).alias("product_part"))


PROJECT_ALIAS_SQL = "SELECT regionid AS accountid, product, yearweek, qty FROM weekly_sellout"


def project_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed at account level: region renamed to account."""
    return _feed(spark, data_dir).select(F.col("regionid").alias("accountid"), "product", "yearweek", "qty")


RENAME_COLUMNS_SQL = "SELECT regionid AS _1, product AS _2 FROM weekly_sellout"


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region-product pairs under the positional names _1 and _2."""
    return _feed(spark, data_dir).select("regionid", "product").toDF("_1", "_2")


STRING_FOLD_SQL = (
    "SELECT regionid, string_agg(product, ',' ORDER BY product) AS products, count(*) AS n_products"
    " FROM (SELECT DISTINCT regionid, product FROM weekly_sellout) t GROUP BY regionid"
)


def string_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text per region listing its sold products (sets are bounded by the catalog)."""
    per_region = _feed(spark, data_dir).groupBy("regionid").agg(F.array_sort(F.collect_set("product")).alias("_p"))
    return per_region.select(
        "regionid", F.array_join("_p", ",").alias("products"), F.size("_p").cast("bigint").alias("n_products")
    )


# ------------------------------------------------------------ quality report

SELLOUT_QUALITY_REPORT_SQL = f"""
WITH f AS (
  SELECT *, regexp_full_match(yearweek, '[0-9]{{6}}') AS six FROM weekly_sellout),
g AS (
  SELECT *, CASE WHEN six AND CAST(substr(yearweek, 5, 2) AS INT) BETWEEN 1 AND
      weekofyear(make_date(CAST(substr(yearweek, 1, 4) AS INT), 12, 28)) THEN {_ISO_MONDAY} END AS monday
  FROM f),
per_row AS (
  SELECT regionid, count(*) AS rows,
    count(*) FILTER (WHERE NOT coalesce(six, false)) AS bad_week,
    count(*) FILTER (WHERE qty IS NULL) AS null_qty,
    count(*) FILTER (WHERE qty <= 0) AS nonpositive,
    count(*) FILTER (WHERE qty > 700000) AS over_cap,
    count(*) FILTER (WHERE monday IS NOT NULL AND
      loaded_at > CAST(monday AS TIMESTAMP) AT TIME ZONE 'UTC' + INTERVAL 14 DAY) AS late
  FROM g GROUP BY regionid),
dist AS (SELECT regionid, count(*) AS d FROM (SELECT DISTINCT * FROM weekly_sellout) t GROUP BY regionid),
rest AS (
  SELECT regionid, count(*) AS restated FROM (
    SELECT regionid, report_id FROM weekly_sellout GROUP BY regionid, report_id
    HAVING count(DISTINCT loaded_at) >= 2) t GROUP BY regionid)
SELECT p.regionid, p.rows, p.rows - d.d AS repeated, coalesce(r.restated, 0) AS restated, p.bad_week, p.null_qty,
  p.nonpositive, p.over_cap, p.late
FROM per_row p JOIN dist d ON p.regionid = d.regionid LEFT JOIN rest r ON p.regionid = r.regionid
"""


def sellout_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality counts of the raw feed per region.

    Rows equal in (report_id, loaded_at) are copies, so distinct rows are distinct
    versions: the feed is reduced to one row per version with its copy count, then
    per report, then per region.  One shuffle by (region, report) serves both the
    version and the report step (a report has few versions, so no partition is
    hot), in as many tasks as the feed needs; only the per-report rows move again,
    partially aggregated per region.
    """
    feed = _feed(spark, data_dir)
    monday = F.when(is_existing_week("yearweek"), monday_of("yearweek"))
    late_bound = (F.unix_date(monday) + F.lit(LATE_DAYS)).cast("bigint") * F.lit(86400 * 1_000_000)
    flags = feed.select(
        "regionid", "report_id", "loaded_at",
        (~is_six_digits("yearweek")).cast("int").alias("bad_week"),
        F.col("qty").isNull().cast("int").alias("null_qty"),
        F.coalesce((F.col("qty") <= 0).cast("int"), F.lit(0)).alias("nonpositive"),
        F.coalesce((F.col("qty") > MAX_QTY).cast("int"), F.lit(0)).alias("over_cap"),
        F.coalesce((F.unix_micros("loaded_at") > late_bound).cast("int"), F.lit(0)).alias("late"),
    )
    measures = ["bad_week", "null_qty", "nonpositive", "over_cap", "late"]
    versions = spread(flags, feed.count(), "regionid", "report_id").groupBy("regionid", "report_id", "loaded_at").agg(
        F.count(F.lit(1)).alias("copies"), *[F.max(m).alias(m) for m in measures]
    )
    reports = versions.groupBy("regionid", "report_id").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        *[F.sum(F.col(m) * F.col("copies")).alias(m) for m in measures],
    )
    return reports.groupBy("regionid").agg(
        F.sum("rows").alias("rows"),
        (F.sum("rows") - F.sum("versions")).alias("repeated"),
        F.count(F.when(F.col("versions") >= 2, F.lit(1))).alias("restated"),
        *[F.sum(m).cast("bigint").alias(m) for m in measures],
    )


# ------------------------------------------------------------------- ingest

INGEST_COLUMNS = ["report_id", "regionid", "product", "yearweek", "year", "week", "qty", "loaded_at"]

SELLOUT_INGEST_SQL = """
SELECT report_id, regionid, product, yearweek, CAST(substr(yearweek, 1, 4) AS INT) AS year,
  CAST(substr(yearweek, 5, 2) AS INT) AS week, qty, loaded_at
FROM weekly_sellout
WHERE regexp_full_match(yearweek, '[0-9]{6}') AND qty IS NOT NULL
  AND CAST(substr(yearweek, 5, 2) AS INT) BETWEEN 1 AND
      weekofyear(make_date(CAST(substr(yearweek, 1, 4) AS INT), 12, 28))
"""


def validate_feed(feed: DataFrame) -> DataFrame:
    """The feed with year, week and a rejection ``reason`` (null for a valid row)."""
    reason = (
        F.when(~is_six_digits("yearweek"), F.lit("yearweek is not 6 digits"))
        .when(~is_existing_week("yearweek"), F.lit("week does not exist in that ISO year"))
        .when(F.col("qty").isNull(), F.lit("qty is null"))
    )
    valid = is_six_digits("yearweek")
    return feed.select(
        "report_id", "regionid", "product", "yearweek",
        F.when(valid, year_part("yearweek")).alias("year"),
        F.when(valid, week_part("yearweek")).alias("week"),
        "qty", "loaded_at", reason.alias("reason"),
    )


def ingest_sellout(spark: SparkSession, source: str, target: str) -> dict:
    """Load a raw feed with its declared schema, validate every row, and write
    ``target/status=clean`` and ``target/status=quarantine``.

    Each part is written by itself, straight from the scan: writing both at once would
    sort the rows of every task by status.  Returns the input, clean and quarantined row
    counts, also logged and written as a one-row table beside the target (``<target>_counts``).
    """
    tagged = validate_feed(spark.read.schema(SCHEMAS["weekly_sellout"]).parquet(source))
    for status, rows in (("clean", F.col("reason").isNull()), ("quarantine", F.col("reason").isNotNull())):
        tagged.filter(rows).write.mode("overwrite").parquet(os.path.join(target, f"status={status}"))
    tagged = tagged.withColumn("status", F.lit(""))
    # adds no rows: marks the whole table as complete
    tagged.limit(0).write.mode("append").partitionBy("status").parquet(target)
    written = spark.read.schema(tagged.schema).parquet(target)
    counts = {r["status"]: r["n"] for r in written.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
    clean, bad = counts.get("clean", 0), counts.get("quarantine", 0)
    report = {"input": clean + bad, "clean": clean, "quarantined": bad}
    spark.createDataFrame([report], "input long, clean long, quarantined long").write.mode("overwrite").parquet(
        f"{target}_counts"
    )
    log.info("ingested %s: %d rows, %d clean, %d quarantined", source, report["input"], clean, bad)
    return report


def read_ingested(spark: SparkSession, target: str, status: str = "clean") -> DataFrame:
    # a declared schema, because an empty load has no files to infer one from
    feed = spark.createDataFrame([], SCHEMAS["weekly_sellout"])
    schema = validate_feed(feed).withColumn("status", F.lit("")).schema
    rows = spark.read.schema(schema).parquet(target).filter(F.col("status") == status)
    cols = INGEST_COLUMNS if status == "clean" else INGEST_COLUMNS + ["reason"]
    return rows.select(*cols)


def sellout_ingest(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The clean typed feed as published: valid rows with year and week; invalid
    rows are quarantined with a reason and the counts are reported."""
    target = target or new_publication(spark, "sellout_ingest")
    ingest_sellout(spark, table_path(data_dir, "weekly_sellout"), target)
    return read_ingested(spark, target)


# -------------------------------------------------------------------- upsert

SELLOUT_UPSERT_SQL = (
    "SELECT report_id, regionid, product, yearweek, qty, loaded_at FROM weekly_sellout"
    " QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY loaded_at DESC) = 1"
)


def sellout_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-state table keyed by report id after merging the feed: the latest
    load of every report wins."""
    target = publish_target(spark, "sellout_upsert") or os.path.join(work_dir(spark, "sellout_upsert"), "table")
    merge_latest(spark, target, _feed(spark, data_dir))
    return read_merged(spark, target, SCHEMAS["weekly_sellout"])
