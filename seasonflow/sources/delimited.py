"""Delimited text: lossless CSV export/import and the legacy ';' sell-out export.

CSV options are chosen so that a value survives the round trip exactly: blanks at
either end are kept, quotes are doubled (RFC 4180), values may span lines, a null
is written as an empty field and an empty string as a quoted empty field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LOSSLESS_CSV = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "quoteAll": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False,
              sep: str = ",") -> None:
    """Write ``df`` as CSV with a header line; ``single_file`` coalesces to one file
    (only for small extracts: it funnels the data through one task)."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).options(**LOSSLESS_CSV).option("sep", sep).csv(path)


# Value the reader gives unquoted empty fields, mapped to null (never a real value).
NULL_MARK = "\u0000null\u0000"


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None, sep: str = ",") -> DataFrame:
    """Read CSV with a header line; all columns are strings unless ``schema`` is given."""
    # An unquoted empty field is a null; a quoted empty field is an empty string.
    reader = (
        spark.read.options(**LOSSLESS_CSV)
        .option("sep", sep)
        .option("nullValue", NULL_MARK)
        .option("emptyValue", "")
    )
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A text file as one row per line: (value)."""
    return spark.read.text(path)


# --- legacy ';'-separated export: regionid;product;year;week;qty -------------------

_TRIM = r"^[ \t]+|[ \t]+$"
LEGACY_FIELDS = 5


def _field(i: int):
    """Field ``i`` (0-based) trimmed of blanks and tabs; null when the line is shorter."""
    return F.regexp_replace(F.get(F.col("_f"), F.lit(i)), _TRIM, "")


def classify_legacy_lines(lines: DataFrame) -> DataFrame:
    """Tag each legacy line: kind = 'data', 'skip' or 'bad', with parsed fields and a
    reason for bad lines.  Input columns: line_no, line."""
    text = F.col("line")
    stripped = F.regexp_replace(text, _TRIM, "")
    parts = lines.select("line_no", "line", F.split(text, ";", -1).alias("_f"), stripped.alias("_s"))
    n = F.size("_f")
    region, product, year, week, qty = (_field(i) for i in range(5))
    is_blank = F.col("_s") == F.lit("")
    is_comment = F.col("_s").startswith("#")
    is_header = F.lower(_field(0)) == F.lit("regionid")
    year_ok = year.rlike(r"\A[0-9]{4}\z")
    week_num = week.try_cast("int")
    week_ok = week.rlike(r"\A[0-9]{1,2}\z") & (week_num >= 1) & (week_num <= 53)
    qty_ok = qty.rlike(r"\A-?[0-9]+([.,][0-9]+)?\z")
    reason = (
        F.when(n != LEGACY_FIELDS, F.format_string("expected %d fields, found %d", F.lit(LEGACY_FIELDS), n))
        .when(~year_ok, F.lit("year is not 4 digits"))
        .when(~week_ok, F.lit("week is not 1..53"))
        .when(~qty_ok, F.lit("quantity is not a number"))
    )
    kind = F.when(is_blank | is_comment | is_header, F.lit("skip")).when(reason.isNull(), F.lit("data")).otherwise(
        F.lit("bad")
    )
    return parts.select(
        "line_no",
        "line",
        kind.alias("kind"),
        F.when(kind == "bad", reason).alias("reason"),
        region.alias("regionid"),
        product.alias("product"),
        F.concat(year, F.lpad(week, 2, "0")).alias("yearweek"),
        F.regexp_replace(qty, ",", ".").try_cast("double").alias("qty"),
    )


def parse_legacy_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantine) of legacy export lines; blanks, comments and headers
    go to neither."""
    tagged = classify_legacy_lines(lines)
    rows = tagged.filter(F.col("kind") == "data").select("line_no", "regionid", "product", "yearweek", "qty")
    bad = tagged.filter(F.col("kind") == "bad").select("line_no", "line", "reason")
    return rows, bad


def year_week_fields(lines: DataFrame) -> DataFrame:
    """line_no, year and week (fields 3 and 4, trimmed, as integers) of lines with at
    least 4 fields."""
    parts = lines.select("line_no", F.split("line", ";", -1).alias("_f"))
    return parts.filter(F.size("_f") >= 4).select(
        "line_no", _field(2).try_cast("int").alias("year"), _field(3).try_cast("int").alias("week")
    )
