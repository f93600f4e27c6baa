import pytest
from oracle import assert_same, duck

from cohortkit.operators import metrics as m
from cohortkit.plans import metrics as jobs

CASES = {
    "class_distribution": jobs.CLASS_DISTRIBUTION_SQL,
    "confusion_matrix": jobs.CONFUSION_MATRIX_SQL,
    "per_class_metrics": jobs.PER_CLASS_METRICS_SQL,
    "weighted_metrics": jobs.WEIGHTED_METRICS_SQL,
    "binary_metrics": jobs.BINARY_METRICS_SQL,
    "roc_points": jobs.ROC_POINTS_SQL,
    "trapezoid_auc": jobs.TRAPEZOID_AUC_SQL,
    "roc_pr_areas": jobs.ROC_PR_AREAS_SQL,
    "rmse": jobs.RMSE_SQL,
    "mae": jobs.MAE_SQL,
    "pair_counting_metrics": jobs.PAIR_COUNTING_METRICS_SQL,
    "rank_score": jobs.RANK_SCORE_SQL,
    "mean_reciprocal_rank": jobs.MEAN_RECIPROCAL_RANK_SQL,
    "mean_average_precision": jobs.MEAN_AVERAGE_PRECISION_SQL,
    "ndcg": jobs.NDCG_SQL,
    "intra_list_similarity": jobs.INTRA_LIST_SIMILARITY_SQL,
    "intra_list_similarity_overall": jobs.INTRA_LIST_SIMILARITY_OVERALL_SQL,
    "catalog_coverage": jobs.CATALOG_COVERAGE_SQL,
    "published_accuracy_by_day": jobs.PUBLISHED_ACCURACY_BY_DAY_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("where", ["sf", "odd"])
def test_matches_sql(spark, request, name, where):
    root = request.getfixturevalue(where)
    df = getattr(jobs, name)(spark, root)
    assert_same(df, duck(root), CASES[name])


def _cls(spark):
    rows = [("a", 1.0, 1.0), ("a", 1.0, 1.0), ("a", 1.0, 2.0), ("a", 2.0, 2.0), ("a", 2.0, 1.0)]
    return spark.createDataFrame(rows, "split string, label double, prediction double")


def test_small_classification(spark):
    w = m.weighted_metrics(_cls(spark)).collect()[0]
    assert [round(w[k], 6) for k in ("accuracy", "precision", "recall", "f1")] == [0.6] * 4
    b = {r["positive"]: r for r in m.binary_metrics(_cls(spark)).collect()}[2]
    assert (b.tp, b.fp, b.tn, b.fn) == (1, 1, 2, 1) and round(b.f1, 6) == 0.5
    p = m.pair_counting_metrics(_cls(spark)).collect()[0]
    assert (p.tp, p.fp, p.fn, p.tn) == (1, 3, 3, 3)
    assert round(p.precision, 6) == 0.25 and round(p.rand_index, 6) == 0.4


def test_small_auc_and_errors(spark):
    df = spark.createDataFrame(
        [("a", 0.9, 2.0), ("a", 0.9, 1.0), ("a", 0.5, 2.0), ("a", 0.1, 1.0)], "split string, score double, label double"
    )
    assert round(m.trapezoid_auc(df).collect()[0].auc, 6) == 0.625
    e = spark.createDataFrame([("a", 3.0, 0.0), ("a", -5.0, 0.0)], "split string, prediction double, label double")
    assert round(m.rmse(e).collect()[0].rmse, 6) == 4.123106
    assert round(m.mae(e).collect()[0].mae, 6) == 4.0


def test_auc_matches_mllib(spark, sf):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.sql import functions as F

    df = spark.read.parquet(f"{sf}/holdout_scores.parquet").where("task = 'sex' AND score IS NOT NULL")
    ours = {r.split: (r.roc_area, r.pr_area) for r in m.roc_pr_areas(df).collect()}
    for split, (roc, pr) in ours.items():
        part = df.where(F.col("split") == split).select(
            F.col("score").alias("rawPrediction"), (F.col("label") == 2).cast("double").alias("label")
        )
        ev = BinaryClassificationEvaluator(numBins=0)
        assert abs(ev.evaluate(part, {ev.metricName: "areaUnderROC"}) - roc) < 1e-9
        assert abs(ev.evaluate(part, {ev.metricName: "areaUnderPR"}) - pr) < 1e-9


def test_ranking_small(spark):
    df = spark.createDataFrame(
        [(1, 1, ["a", "b", "a"], "a", [1, 3, 6], [3, 2, 3, 0, 1, 2], [0.2, 0.4]),
         (2, 2, ["a", "d", "e"], None, [], [2, 0, 0, 0, 0, 3], [0.5])],
        "list_id long, user_id long, items array<string>, target string, clicked array<int>, "
        "relevance array<int>, pair_sims array<double>",
    )
    assert m.mean_reciprocal_rank(df).collect()[0].mrr == 0.5
    assert round(m.mean_average_precision(df).collect()[0].map, 6) == 0.361111
    nd = {r.list_id: round(r.ndcg, 6) for r in m.ndcg(df).collect()}
    assert nd == {1: 0.948811, 2: 0.617742}
    ils = {r.user_id: (round(r.plain, 6), round(r.doubled, 6)) for r in m.intra_list_similarity(df).collect()}
    assert ils == {1: (0.3, 0.6), 2: (0.5, 1.0)}
    lists = spark.createDataFrame([(["a", "b", "c"],), (["a", "d", "e"],)], "items array<string>")
    cov = m.catalog_coverage(lists, 2).collect()[0]
    assert (cov.top_items, cov.all_items, round(cov.coverage, 6)) == (3, 5, 0.6)


def test_classification_and_regression_match_mllib(spark, sf):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
    from pyspark.sql import functions as F

    hs = spark.read.parquet(f"{sf}/holdout_scores.parquet")
    age = hs.where("task = 'age' AND prediction IS NOT NULL")
    ours = {r.split: r for r in m.weighted_metrics(age).collect()}
    per = {(r.split, r["class"]): r for r in m.per_class_metrics(age).collect()}
    for split, w in ours.items():
        part = age.where(F.col("split") == split)
        ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction")
        for ours_name, name in (("accuracy", "accuracy"), ("precision", "weightedPrecision"),
                                ("recall", "weightedRecall"), ("f1", "weightedFMeasure")):
            assert abs(ev.evaluate(part, {ev.metricName: name}) - w[ours_name]) < 1e-9, (split, name)
        for c in range(8):
            if part.where(F.col("label") == c).count() == 0:
                continue
            lab = {ev.metricLabel: float(c)}
            assert abs(ev.evaluate(part, {**lab, ev.metricName: "precisionByLabel"}) - per[(split, c)].precision) < 1e-9
            assert abs(ev.evaluate(part, {**lab, ev.metricName: "recallByLabel"}) - per[(split, c)].recall) < 1e-9
            assert abs(ev.evaluate(part, {**lab, ev.metricName: "fMeasureByLabel"}) - per[(split, c)].f1) < 1e-9
    spend = hs.where("task = 'spend' AND prediction IS NOT NULL")
    r1 = {r.split: r.rmse for r in m.rmse(spend).collect()}
    r2 = {r.split: r.mae for r in m.mae(spend).collect()}
    for split in r1:
        part = spend.where(F.col("split") == split)
        ev = RegressionEvaluator(labelCol="label", predictionCol="prediction")
        assert abs(ev.evaluate(part, {ev.metricName: "rmse"}) - r1[split]) < 1e-9
        assert abs(ev.evaluate(part, {ev.metricName: "mae"}) - r2[split]) < 1e-9


def test_roc_on_empty_and_single_score(spark):
    empty = spark.createDataFrame([], "split string, score double, label double")
    assert m.roc_points(empty).count() == 0
    assert m.trapezoid_auc(empty).count() == 0
    one = spark.createDataFrame([("a", 0.5, 2.0), ("a", 0.5, 1.0)], "split string, score double, label double")
    assert [tuple(r) for r in m.roc_points(one).collect()] == [("a", 0.5, 1, 1, 1, 1)]
    assert m.trapezoid_auc(one).first().auc == 0.5
