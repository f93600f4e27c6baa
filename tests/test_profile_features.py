import pytest
from oracle import assert_same, duck

from cohortkit.plans import profile as jobs

CASES = {
    "impute_sentinels": jobs.IMPUTE_SENTINELS_SQL,
    "cast_codes": jobs.CAST_CODES_SQL,
    "os_indicator": jobs.OS_INDICATOR_SQL,
    "weekday_features": jobs.WEEKDAY_FEATURES_SQL,
    "hour_band_features": jobs.HOUR_BAND_FEATURES_SQL,
    "hourly_features": jobs.HOURLY_FEATURES_SQL,
    "array_stat_features": jobs.ARRAY_STAT_FEATURES_SQL,
    "array_size_features": jobs.ARRAY_SIZE_FEATURES_SQL,
    "epoch_hour_features": jobs.EPOCH_HOUR_FEATURES_SQL,
    "timestamp_hour_features": jobs.TIMESTAMP_HOUR_FEATURES_SQL,
    "login_features": jobs.LOGIN_FEATURES_SQL,
    "sql_array_stats": jobs.ARRAY_STATS_SQL_FUNCTIONS_SQL,
    "wide_features": jobs.WIDE_FEATURES_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("where", ["sf", "odd"])
def test_matches_sql(spark, request, name, where):
    root = request.getfixturevalue(where)
    df = getattr(jobs, name)(spark, root)
    assert_same(df, duck(root), CASES[name])
