"""Plan shape: built-in expressions only, narrow feature projections, partitioned windows."""

import re

import pytest

from cohortkit.plans import activity, labels, metrics, profile


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF")


@pytest.mark.parametrize("job", [
    profile.weekday_features, profile.hour_band_features, profile.hourly_features, profile.array_stat_features,
    profile.login_features, profile.wide_features, profile.impute_sentinels, profile.cast_codes,
])
def test_feature_projection_is_narrow(spark, sf, job):
    plan = _plan(job(spark, sf))
    assert "Exchange" not in plan
    assert not PYTHON_NODES.search(plan)


@pytest.mark.parametrize("job", [
    labels.build_labels, labels.id_audit_counts, metrics.roc_pr_areas, metrics.pair_counting_metrics,
    activity.build_profile, activity.monthly_activity, metrics.intra_list_similarity, metrics.catalog_coverage,
])
def test_no_python_and_no_cartesian(spark, sf, job):
    plan = _plan(job(spark, sf))
    assert not PYTHON_NODES.search(plan)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_roc_windows_are_partitioned(spark, sf):
    df = metrics.roc_points(spark, sf)
    txt = df._jdf.queryExecution().optimizedPlan().toString()
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", txt)
    assert windows and all(w.strip() for w in windows)


def test_latest_registration_limits_before_shuffle(spark, sf):
    plan = _plan(labels.latest_registration(spark, sf))
    assert "WindowGroupLimit" in plan


def test_scans_are_pruned(spark, sf):
    txt = profile.login_features(spark, sf)._jdf.queryExecution().executedPlan().toString()
    schema = re.search(r"ReadSchema: struct<(.*?)>\s*$", txt, re.M)
    assert "PushedFilters: [IsNotNull(ds), IsNotNull(tenant), EqualTo(ds,2026-05-28), EqualTo(tenant,fjord)]" in txt
    assert schema is None or "pc_pay_hour_money" not in schema.group(1)


def test_results_do_not_depend_on_session_zone(spark, sf):
    def run():
        return sorted(map(tuple, profile.timestamp_hour_features(spark, sf).collect()))

    zone = spark.conf.get("spark.sql.session.timeZone")
    first = run()
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        second = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert first == second
