"""Jobs compared with their SQL statements on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import pytest

from seasonflow.plans import seasonality, weekly
from tests.compare import assert_same_rows
from tests.conftest import data_dir

CASES = [
    (weekly.sellout_net_weekly, weekly.SELLOUT_NET_WEEKLY_SQL, False),
    (weekly.net_weekly_as_of, weekly.NET_WEEKLY_AS_OF_SQL, False),
    (weekly.restatement_drift, weekly.RESTATEMENT_DRIFT_SQL, False),
    (weekly.late_load_impact, weekly.LATE_LOAD_IMPACT_SQL, False),
    (weekly.group_avg_rounded, weekly.GROUP_AVG_ROUNDED_SQL, False),
    (weekly.group_size, weekly.GROUP_SIZE_SQL, False),
    (weekly.guarded_avg, weekly.GUARDED_AVG_SQL, False),
    (weekly.group_stats, weekly.GROUP_STATS_SQL, False),
    (weekly.group_stats_per_row, weekly.GROUP_STATS_PER_ROW_SQL, False),
    (weekly.group_variance, weekly.GROUP_VARIANCE_SQL, False),
    (weekly.partition_avg, weekly.PARTITION_AVG_SQL, False),
    (weekly.series_index, weekly.SERIES_INDEX_SQL, False),
    (weekly.ratio_to_group_avg, weekly.RATIO_TO_GROUP_AVG_SQL, False),
    (weekly.round_half_up_ratios, weekly.ROUND_HALF_UP_SQL, False),
    (weekly.series_coverage, weekly.SERIES_COVERAGE_SQL, False),
    (weekly.share_reconcile, weekly.SHARE_RECONCILE_SQL, False),
    (weekly.drop_week53, weekly.DROP_WEEK53_SQL, False),
    (weekly.exclude_week, weekly.EXCLUDE_WEEK_SQL, False),
    (weekly.min_year, weekly.MIN_YEAR_SQL, False),
    (weekly.product_in_list, weekly.PRODUCT_IN_LIST_SQL, False),
    (weekly.region_product_filter, weekly.REGION_PRODUCT_FILTER_SQL, False),
    (weekly.combined_validity, weekly.COMBINED_VALIDITY_SQL, False),
    (weekly.point_lookup, weekly.POINT_LOOKUP_SQL, False),
    (weekly.qty_threshold, weekly.QTY_THRESHOLD_SQL, False),
    (weekly.preview_n, weekly.PREVIEW_N_SQL, True),
    (weekly.floor_nonpositive_volumes, weekly.FLOOR_NONPOSITIVE_SQL, False),
    (weekly.cap_qty, weekly.CAP_QTY_SQL, False),
    (weekly.cap_with_original, weekly.CAP_WITH_ORIGINAL_SQL, False),
    (weekly.nested_group_rows, weekly.NESTED_GROUP_ROWS_SQL, False),
    (weekly.array_stats, weekly.ARRAY_STATS_SQL, False),
    (weekly.array_drop_min, weekly.ARRAY_DROP_MIN_SQL, False),
    (weekly.array_sort_both, weekly.ARRAY_SORT_BOTH_SQL, False),
    (weekly.left_join_region, weekly.LEFT_JOIN_REGION_SQL, False),
    (weekly.left_join_product, weekly.LEFT_JOIN_PRODUCT_SQL, False),
    (weekly.inner_join_product, weekly.INNER_JOIN_PRODUCT_SQL, False),
    (weekly.semi_join_params, weekly.SEMI_JOIN_PARAMS_SQL, False),
    (seasonality.ma17, seasonality.MA17_SQL, False),
    (seasonality.ratio_to_ma, seasonality.RATIO_TO_MA_SQL, False),
    (seasonality.seasonality17, seasonality.SEASONALITY_PROFILE_SQL, False),
    (seasonality.profile_with_names, seasonality.PROFILE_WITH_NAMES_SQL, False),
    (seasonality.rolling_stdev, seasonality.ROLLING_STDEV_SQL, False),
    (seasonality.bands, seasonality.BANDS_SQL, False),
    (seasonality.refined_qty, seasonality.REFINED_QTY_SQL, False),
    (seasonality.smoothing5, seasonality.SMOOTHING5_SQL, False),
    (seasonality.seasonality_index, seasonality.SEASONALITY_INDEX_SQL, False),
    (seasonality.seasonality_refined, seasonality.REFINED_PROFILE_SQL, False),
    (seasonality.ma_valid_only, seasonality.MA_VALID_ONLY_SQL, False),
    (seasonality.ma_even_centered, seasonality.MA_EVEN_CENTERED_SQL, False),
    (seasonality.seasonality17_by_group, seasonality.SEASONALITY17_BY_GROUP_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, duck_sf001, duck_odd, job, sql, ordered, folder):
    duck = duck_sf001 if folder == "sf0.01" else duck_odd
    expected = duck.sql(sql).df()
    actual = job(spark, data_dir(folder)).toPandas()
    assert_same_rows(actual, expected, ordered=ordered, rel=1e-7)
