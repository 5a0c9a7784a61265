"""Extract jobs compared with their SQL statements, and the text round trip of
quantities checked against the original values."""

from __future__ import annotations

import math

import pytest

from seasonflow.plans import catalog, extracts
from tests.compare import assert_same_rows
from tests.conftest import data_dir

CASES = [
    (extracts.yearweek_between, extracts.YEARWEEK_BETWEEN_SQL),
    (extracts.constant_column, extracts.CONSTANT_COLUMN_SQL),
    (extracts.scaled_qty, extracts.SCALED_QTY_SQL),
    (extracts.arith_ops, extracts.ARITH_OPS_SQL),
    (extracts.multiple_of_ten, extracts.MULTIPLE_OF_TEN_SQL),
    (extracts.effective_year, extracts.EFFECTIVE_YEAR_SQL),
    (extracts.week_suffix_profile, extracts.WEEK_SUFFIX_SQL),
    (extracts.group_avg_per_row, extracts.GROUP_AVG_PER_ROW_SQL),
    (extracts.array_update, extracts.ARRAY_UPDATE_SQL),
    (catalog.csv_semicolon, catalog.CSV_SEMICOLON_SQL),
    (catalog.text_lines, catalog.TEXT_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_extract_matches_sql(spark, duck_sf001, duck_odd, job, sql, folder):
    duck = duck_sf001 if folder == "sf0.01" else duck_odd
    expected = duck.sql(sql).df()
    actual = job(spark, data_dir(folder)).toPandas()
    assert_same_rows(actual, expected, rel=1e-7)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cast_qty_reads_back_every_value(spark, folder):
    rows = extracts.cast_qty(spark, data_dir(folder)).toPandas()
    feed = spark.read.parquet(f"{data_dir(folder)}/weekly_sellout.parquet").count()
    assert len(rows) == feed
    for qty, text, parsed in zip(rows["qty"], rows["qty_text"], rows["qty_parsed"]):
        if qty is None or (isinstance(qty, float) and math.isnan(qty)):
            assert text is None
        else:
            assert parsed == qty, (qty, text, parsed)


def test_cast_qty_odd_values(spark):
    # quantities built for the test: returns, fractions, huge values, null
    df = spark.createDataFrame(
        [(1, -3.0), (2, 0.1), (3, 12345678901.25), (4, None), (5, 1e-7), (6, 700000.0)], "report_id long, qty double"
    )
    text = df.qty.cast("string")
    back = df.select("qty", text.alias("t"), text.try_cast("double").alias("p")).collect()
    for r in back:
        assert (r.qty is None and r.t is None) or r.p == r.qty


def test_array_update_edits_one_position(spark):
    from seasonflow.operators import arrays

    df = spark.createDataFrame([([5.0, 900000.0, 7.0],), ([1.0],), ([],)], "volumes array<double>")
    out = df.select(
        arrays.set_element("volumes", 1, -1.0).alias("u"), arrays.cap_elements("volumes", 700000.0).alias("c")
    ).collect()
    assert [r.u for r in out] == [[5.0, -1.0, 7.0], [1.0], []]
    assert [r.c for r in out] == [[5.0, 700000.0, 7.0], [1.0], []]
