import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from cohortkit.config import ForestParams
from cohortkit.operators import datasets as ds_ops
from cohortkit.operators import models as mdl
from cohortkit.plans import datasets, training
from cohortkit.spec import WIDE


def test_l1_and_minmax_match_numpy(spark, sf):
    vec = mdl.assemble_vectors(training.wide_features(spark, sf), WIDE.names)
    raw = np.array([r.x.toArray() for r in vec.orderBy("uid").collect()])
    uids = [r.uid for r in vec.orderBy("uid").collect()]
    l1 = mdl.l1_normalize(vec)
    got = {r.uid: r.x.toArray() for r in l1.collect()}
    for u, row in zip(uids, raw):
        s = np.abs(row).sum()
        want = row / s if s else row
        assert np.allclose(got[u], want)
        if s:
            assert abs(np.abs(got[u]).sum() - 1) < 1e-9
    mm = {r.uid: r.x.toArray() for r in mdl.minmax_scale(vec).collect()}
    lo, hi = raw.min(axis=0), raw.max(axis=0)
    for u, row in zip(uids, raw):
        want = np.where(hi > lo, (row - lo) / np.where(hi > lo, hi - lo, 1), 0.5)
        assert np.allclose(mm[u], want)


def test_split_is_a_function_of_key(spark, sf):
    a = datasets.split_train_validation(spark, sf)
    per_key = a.groupBy("ouid").agg(F.countDistinct("split").alias("n"))
    assert per_key.where("n > 1").count() == 0
    again = ds_ops.split_train_validation(a.drop("split").repartition(7), 42)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, again.collect()))
    keys = spark.range(20000).select(F.col("id").cast("string").alias("ouid"))
    share = ds_ops.split_train_validation(keys, 42).where("split = 'train'").count() / 20000
    assert 0.75 <= share <= 0.85


def test_oversample_law(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 1), ("a", 1), ("a", 2), ("b", 2), ("b", 3), ("b", None)], "tenant string, y int"
    )
    out = ds_ops.oversample(df, "y", {1: 1, 2: 2}, tenant_col="tenant", per_tenant={"b": {1: 1, 2: 5}})
    counts = {(r.tenant, r.y): r["count"] for r in out.groupBy("tenant", "y").count().collect()}
    assert counts == {("a", 1): 3, ("a", 2): 2, ("b", 2): 5}


def test_keep_unique_features(spark):
    df = spark.createDataFrame(
        [("a", 1, 2), ("b", 1, 2), ("c", 1, None), ("d", 1, 0)], "id string, f1 int, f2 int"
    )
    kept = sorted(r.id for r in ds_ops.keep_unique_features(df, ["f1", "f2"]).collect())
    assert kept == ["c", "d"]


@pytest.fixture(scope="module")
def planted(spark):
    """A made-up training set whose label follows the first two features."""
    rng = np.random.default_rng(7)
    rows = []
    for i in range(600):
        x = rng.normal(size=6)
        y = 2.0 if x[0] + 0.5 * x[1] > 0 else 1.0
        rows.append((str(i), y, [float(v) + 10 for v in x]))
    df = spark.createDataFrame(rows, "ouid string, y double, x array<double>")
    return ds_ops.split_train_validation(df, 1).withColumn("xv", mdl.array_to_vector("x"))


def test_forest_predicts_seen_classes_and_beats_majority(spark, planted, scratch):
    params = ForestParams("gini", 6, 20, seed=3)
    model = mdl.train_forest(planted.where("split = 'train'"), params)
    scored = mdl.predict(model, planted)
    rows = scored.collect()
    assert len(rows) == planted.count()
    assert {r.prediction for r in rows} <= {1.0, 2.0}
    for r in rows:
        assert abs(sum(r.probability) - 1) < 1e-9
        assert r.probability[int(r.prediction)] == max(r.probability)
    valid = [r for r in rows if r.split == "valid"]
    train = [r for r in rows if r.split == "train"]
    majority = max({1.0, 2.0}, key=lambda c: sum(r.y == c for r in train))
    acc = sum(r.y == r.prediction for r in valid) / len(valid)
    base = sum(r.y == majority for r in valid) / len(valid)
    assert acc > base
    path = f"{scratch}/model"
    mdl.save_model(model, path, ["f"] * 6, "sex")
    mdl.save_model(model, path, ["f"] * 6, "sex")
    loaded, meta = mdl.load_model(spark, path)
    again = mdl.score_with(loaded, meta, planted).select("ouid", "prediction").collect()
    assert sorted(map(tuple, again)) == sorted((r.ouid, r.prediction) for r in rows)
    with pytest.raises(ValueError):
        mdl.check_feature_order(meta, ["g"] * 6)
    refit = mdl.predict(mdl.train_forest(planted.where("split = 'train'"), params), planted)
    assert sorted(map(tuple, refit.select("ouid", "prediction").collect())) == sorted(map(tuple, again))


def test_tuning_grid_shape(spark, planted):
    data = planted.withColumn("fold", ds_ops.fold_column(F.col("ouid"), 1, 2))
    model, rows, offset = mdl.tune_forest(data, "sex", folds=2, grid=((5, 10), (10,), (2, 3)), parallelism=2)
    assert len(rows) == 4 and offset == 1.0
    assert all(0 <= m <= 1 for *_, m in rows)
    pred = mdl.score_with(model, {"label_offset": offset}, data).select("prediction").distinct().collect()
    assert {r.prediction for r in pred} <= {1.0, 2.0}


def test_vector_width(spark, sf):
    vec = mdl.assemble_vectors(training.wide_features(spark, sf), WIDE.names)
    widths = vec.select(F.size(vector_to_array("x")).alias("n")).distinct().collect()
    assert [r.n for r in widths] == [104]


@pytest.mark.parametrize("scaler", ["minmax", "none"])
def test_other_scalers_save_and_reload(spark, planted, scratch, scaler):
    params = ForestParams("gini", 4, 5, seed=3)
    model = mdl.train_forest(planted.where("split = 'train'"), params, scaler=scaler)
    path = f"{scratch}/{scaler}"
    mdl.save_model(model, path, ["f"] * 6, "sex")
    loaded, meta = mdl.load_model(spark, path)
    a = sorted(map(tuple, mdl.predict(model, planted).select("ouid", "prediction").collect()))
    b = sorted(map(tuple, mdl.score_with(loaded, meta, planted).select("ouid", "prediction").collect()))
    assert a == b
    with pytest.raises(ValueError):
        mdl.scaler_stage("zscore")


def test_binary_forest_after_a_partition_write(spark, planted, scratch):
    from cohortkit.sources.partitions import overwrite_partition

    assert overwrite_partition(planted.select("ouid", "y"), f"{scratch}/t", "2026-05-28") == planted.count()
    binary = planted.withColumn("y", F.col("y") - 1.0)
    model = mdl.train_forest(binary.where("split = 'train'"), ForestParams("gini", 3, 5, seed=1))
    assert mdl.predict(model, binary).count() == planted.count()


def test_one_way_full_set_report(spark, planted):
    from cohortkit.plans.training import validation_rows

    model = mdl.train_forest(planted.where("split = 'train'"), ForestParams("gini", 4, 5, seed=3))
    out = validation_rows(model, planted, "sex", sets=("all",), positives=(2,)).collect()
    assert sorted((r.split, r["class"]) for r in out) == [("all", -1), ("all", 2)]
    assert {r.support for r in out if r["class"] == -1} == {planted.count()}


def test_trees_share_the_cores_instead_of_rows(spark, planted, scratch):
    """A small training set is one task; its trees are fitted in groups, and together they are one forest."""
    assert [mdl.tasks_for(n) for n in (0, 1000, 200_001)] == [1, 1, 2]
    data = planted.where("split = 'train'").coalesce(1)
    model = mdl.train_forest(data, ForestParams("gini", 4, 11, seed=3))
    trees = [t.toDebugString.split("\n", 1)[1] for t in model.stages[-1].trees]
    assert len(trees) == model.stages[-1].getNumTrees == 11 and len(set(trees)) > 5
    assert (model.stages[-1].getImpurity(), model.stages[-1].getMaxDepth()) == ("gini", 4)
    path = mdl.save_model(model, f"{scratch}/grouped", ["a"] * 6, "sex")
    loaded, _ = mdl.load_model(spark, path)
    before, after = ({r.ouid: (r.prediction, r.probability) for r in mdl.predict(m, planted).collect()} for m in (model, loaded))
    assert before == after and loaded.stages[-1].getNumTrees == 11


def test_saved_forest_predicts_as_sparks_own_model_without_its_files(spark, planted, scratch):
    """A loaded forest is applied as arrays: same votes as Spark's model, also saved over its own files or after they changed."""
    path = f"{scratch}/stored"
    train = planted.where("split = 'train'")
    mdl.save_model(mdl.train_forest(train, ForestParams("gini", 7, 9, seed=3)), path, ["a"] * 6, "sex")
    loaded, _ = mdl.load_model(spark, path)
    # the made-up row holds no number in a feature, which goes right at every split
    odd = planted.limit(1).withColumn("xv", mdl.array_to_vector(F.array(F.lit(float("nan")), *[F.lit(1.0)] * 5))).withColumn("ouid", F.lit("odd"))
    rows = planted.union(odd)
    columns = lambda model: {r.ouid: (r.prediction, r.probability) for r in mdl.predict(model, rows).collect()}
    stock = mdl.PipelineModel.load(path)
    assert isinstance(stock.stages[-1], mdl.RandomForestClassificationModel)
    want = columns(stock)
    assert str(columns(loaded)) == str(want) and len(want) == planted.count() + 1
    mdl.save_model(loaded, path, ["a"] * 6, "sex")
    assert str(columns(mdl.load_model(spark, path)[0])) == str(want)
    mdl.save_model(mdl.train_forest(train, ForestParams("gini", 1, 3, seed=4)), path, ["a"] * 6, "sex")
    assert str(columns(loaded)) == str(want)
