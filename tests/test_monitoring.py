import pytest
from oracle import assert_same, duck, spark_rows

from cohortkit.operators import monitoring as mon
from cohortkit.plans import monitoring as jobs

CASES = {
    "prediction_changes": jobs.PREDICTION_CHANGES_SQL,
    "feature_drift": jobs.FEATURE_DRIFT_SQL,
    "audience_interests": jobs.AUDIENCE_INTERESTS_SQL,
    "recommend_items": jobs.RECOMMEND_ITEMS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("where", ["sf", "odd"])
def test_matches_sql(spark, request, name, where):
    root = request.getfixturevalue(where)
    assert_same(getattr(jobs, name)(spark, root), duck(root), CASES[name])


def test_drift_by_hand(spark):
    day = lambda *values: spark.createDataFrame([(v, 3) for v in values], "x double, y int")
    drift = lambda a, b: {r.feature: tuple(r)[1:] for r in mon.feature_drift(a, b, ["x", "y"]).collect()}
    old, new = day(-5.0, 0.0, None, 1000.0), day(-5.0, 1e9)
    # up to 0 lie three of four values before, and one of two after
    assert drift(old, new) == {"x": (248.75, 499999997.5, 0.5), "y": (3, 3, 0)}
    old = day(-5.0, 0.0, None, 1000.0, 1000.5, 1001.0, 1001.5, 1002.0)
    assert drift(old, new)["x"][2] == 0.5 and drift(new, old)["x"][2] == 0.5
    assert drift(old, old)["x"][2] == 0
    assert drift(old, day()) == {"x": (pytest.approx(5000 / 8), None, None), "y": (3, None, None)}
    assert drift(day(), day()) == {"x": (None,) * 3, "y": (None,) * 3}


def test_drift_counts_values_once(spark):
    day = spark.createDataFrame([(1.0, 3), (float("nan"), None), (float("inf"), 3)], "x double, y int")
    drift = mon.feature_drift(day, day, ["x", "y"])
    assert {r.feature: r.distance for r in drift.collect()} == {"x": 0, "y": 0}
    final = drift._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("Expand") == 2  # one for each day


def test_recommendations_go_as_far_down_as_clicks_push(spark):
    # made-up users: one clicked everything, one the two most popular items
    results = spark.createDataFrame([(" 1", 1, 0), ("2", 1, 0), ("3", 1, 0), ("4", 2, 0), ("x", 1, 0)], "uid string, model_sex int, model_age int")
    lists = spark.createDataFrame([(1, list("abcd"), [1, 2, 3, 4, 9, None]), (2, ["b", "a", None], [1, 2, 3]), (2, ["b"], [1]), (9, ["z"], [1])],
                                  "user_id long, items array<string>, clicked array<int>")
    got = {r.uid: list(r["items"]) for r in mon.recommend_items(results, lists, top=2).collect()}
    assert got == {" 1": [], "2": ["c", "d"], "3": ["a", "b"], "4": [], "x": ["a", "b"]}


def test_changes_add_up_and_swap(spark, sf):
    published = spark.read.parquet(f"{sf}/published_results.parquet")
    one, other = published.where("ds = '2026-05-27'"), published.where("ds = '2026-05-28'")
    there, back = (mon.prediction_changes(*days) for days in ((one, other), (other, one)))
    assert sorted(map(repr, spark_rows(there))) == sorted(map(repr, spark_rows(back.select("target", "after_class", "before_class", "users"))))
    everyone = published.select("uid").distinct().count()
    assert {r[0]: r[1] for r in there.groupBy("target").sum("users").collect()} == {"sex": everyone, "age": everyone}
