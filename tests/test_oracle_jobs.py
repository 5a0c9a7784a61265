"""Feed, catalog, channel, ratio and forecast-input jobs compared with their SQL."""

from __future__ import annotations

import pytest

from seasonflow.plans import catalog, channel, feed, forecast, ratios
from tests.compare import assert_same_rows
from tests.conftest import data_dir

CASES = [
    (feed.distinct_products, feed.DISTINCT_PRODUCTS_SQL, False),
    (feed.valid_yearweek, feed.VALID_YEARWEEK_SQL, False),
    (feed.yearweek_parts, feed.YEARWEEK_PARTS_SQL, False),
    (feed.pre_weeks, feed.PRE_WEEK_SQL, False),
    (feed.post_weeks, feed.POST_WEEK_SQL, False),
    (feed.weeks_per_year, feed.WEEKS_IN_YEAR_SQL, False),
    (feed.plan_week, feed.PLAN_WEEK_SQL, False),
    (feed.series_keys, feed.COMPOSITE_KEY_SQL, False),
    (feed.split_key, feed.SPLIT_KEY_SQL, False),
    (feed.project_alias, feed.PROJECT_ALIAS_SQL, False),
    (feed.rename_columns, feed.RENAME_COLUMNS_SQL, False),
    (feed.string_fold, feed.STRING_FOLD_SQL, False),
    (feed.sellout_quality_report, feed.SELLOUT_QUALITY_REPORT_SQL, False),
    (feed.sellout_ingest, feed.SELLOUT_INGEST_SQL, False),
    (feed.sellout_upsert, feed.SELLOUT_UPSERT_SQL, False),
    (catalog.case_fold, catalog.CASE_FOLD_SQL, False),
    (catalog.split_string, catalog.SPLIT_STRING_SQL, False),
    (catalog.string_length_replace, catalog.STRING_LENGTH_REPLACE_SQL, False),
    (catalog.csv_roundtrip, catalog.CSV_ROUNDTRIP_SQL, False),
    (catalog.param_map, catalog.PARAM_MAP_SQL, False),
    (catalog.param_lookup_default, catalog.PARAM_LOOKUP_DEFAULT_SQL, False),
    (catalog.conform_schema, catalog.CONFORM_SCHEMA_SQL, False),
    (catalog.format_yearweek, catalog.FORMAT_YEARWEEK_SQL, False),
    (catalog.legacy_lines_load, catalog.LEGACY_LINES_LOAD_SQL, False),
    (catalog.parse_year_week, catalog.PARSE_YEAR_WEEK_SQL, False),
    (channel.quartiles, channel.QUARTILES_SQL, False),
    (channel.iqr_bounds, channel.IQR_BOUNDS_SQL, False),
    (channel.last4_avg, channel.LAST4_AVG_SQL, False),
    (channel.group_attribute, channel.GROUP_ATTRIBUTE_SQL, False),
    (channel.min_group_size, channel.MIN_GROUP_SIZE_SQL, False),
    (channel.top_k_per_group, channel.TOP_K_PER_GROUP_SQL, False),
    (channel.iqr_cap, channel.IQR_CAP_SQL, False),
    (ratios.week_avg_ratio, ratios.WEEK_AVG_RATIO_SQL, False),
    (ratios.week_ratio_sql, ratios.WEEK_RATIO_SQL, False),
    (ratios.filtered_scaled, ratios.FILTERED_SCALED_SQL, False),
    (ratios.param_filter, ratios.PARAM_FILTER_SQL, False),
    (forecast.feature_table, forecast.FEATURE_TABLE_SQL, False),
    (forecast.flag_encode, forecast.FLAG_ENCODE_SQL, False),
    (forecast.train_test_split, forecast.TRAIN_TEST_SPLIT_SQL, False),
    (forecast.sort_yearweek, forecast.SORT_YEARWEEK_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, duck_sf001, duck_odd, job, sql, ordered, folder):
    duck = duck_sf001 if folder == "sf0.01" else duck_odd
    expected = duck.sql(sql).df()
    actual = job(spark, data_dir(folder)).toPandas()
    assert_same_rows(actual, expected, ordered=ordered, rel=1e-7)
