"""Model stages: vector assembly, scaling, random forests, tuning, save and reload.

All fitting uses stock ``pyspark.ml`` estimators, which train on the
executors (tree statistics are aggregated per partition and merged), so
training scales with the cluster rather than the driver.
"""

from __future__ import annotations

import json
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import MinMaxScaler, Normalizer, SQLTransformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.pipeline import PipelineSharedReadWrite
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ForestParams
from ..plans.workspace import run_dir
from .datasets import feature_array
from .forests import DeepForest, StoredForest

# Grid searched by ``tune_forest``: trees x bins x depth (64 points).
GRID_TREES = (20, 40, 60, 80)
GRID_BINS = (10, 40, 80, 130)
GRID_DEPTH = (3, 6, 9, 12)

# Training rows in one task of a forest's fit.
ROWS_PER_TASK = 200_000
# The same for deep forests, whose tasks put features into bins and send few statistics.
DEEP_ROWS_PER_TASK = 10_000

META_FILE = "cohortkit_model.json"


def assemble_vectors(df: DataFrame, names: list[str], keep: tuple[str, ...] = ("uid",), out: str = "x") -> DataFrame:
    """Pack the named features, in order, into one dense vector; null is 0.0."""
    return df.select(*keep, array_to_vector(feature_array(names)).alias(out))


def l1_normalize(df: DataFrame, col: str = "x") -> DataFrame:
    """Divide each vector by the sum of its absolute values; an all-zero vector stays zero."""
    n = Normalizer(p=1.0, inputCol=col, outputCol="_n")
    return n.transform(df).drop(col).withColumnRenamed("_n", col).select(df.columns)


def minmax_scale(df: DataFrame, col: str = "x") -> DataFrame:
    """Rescale each vector position to [0, 1] over all rows; a constant position gives 0.5.

    The minima and maxima come from one distributed aggregation.
    """
    m = MinMaxScaler(inputCol=col, outputCol="_s").fit(df)
    return m.transform(df).drop(col).withColumnRenamed("_s", col).select(df.columns)


def at_once(spark: SparkSession, calls: list, threads: int) -> list:
    """The results of the calls, in order, of which several run at the same time."""
    # each call needs its own copy of the session's properties, which wrapping them one by one gives it
    ready = [inheritable_thread_target(spark)(call) for call in calls]
    with ThreadPool(max(1, min(threads, len(ready)))) as pool:
        return pool.map(lambda call: call(), ready, chunksize=1)


class GroupedForest(RandomForestClassifier):
    """A random forest whose trees are fitted in groups, all at the same time.

    Every task of a fit sends statistics of each tree node, however few of
    the node's rows it has. So deep trees take as long on more tasks, while
    trees in groups share the cores. The groups differ in their seeds and
    each sees all rows, as the trees of one forest do. Of several forests
    that are fitted at once (``beside``), each has so many groups fewer.
    """

    beside = 1

    def _fit(self, dataset: DataFrame) -> RandomForestClassificationModel:
        context = dataset.sparkSession.sparkContext
        columns = {self.getFeaturesCol(), self.getLabelCol()} | ({self.getWeightCol()} if self.isSet("weightCol") else set())
        rows = dataset.select(*sorted(columns)).persist()
        try:
            n = min(self.getNumTrees() // 2, context.defaultParallelism // (rows.rdd.getNumPartitions() * self.beside))
            if n < 2:
                return super()._fit(rows)
            sizes = [len(range(i, self.getNumTrees(), n)) for i in range(n)]
            groups = [self.copy({self.numTrees: size, self.seed: self.getSeed() + 1_000_003 * i}) for i, size in enumerate(sizes)]
            fitted = at_once(dataset.sparkSession, [lambda group=group: group._fit_java(rows) for group in groups], n)
        finally:
            rows.unpersist()
        classes = context._jvm.org.apache.spark.ml.classification
        trees = context._gateway.new_array(classes.DecisionTreeClassificationModel, self.getNumTrees())
        for i, tree in enumerate(tree for model in fitted for tree in model.trees()):
            trees[i] = tree
        whole = classes.RandomForestClassificationModel(self.uid, trees, fitted[0].numFeatures(), fitted[0].numClasses())
        model = self._copyValues(self._create_model(whole))
        model._transfer_params_to_java()
        return model


def tasks_for(rows: int, per_task: int = ROWS_PER_TASK) -> int:
    """In how many tasks a forest's fit reads so many rows."""
    return max(1, -(-rows // per_task))


def forest(params: ForestParams, features: str = "features", label: str = "y", weight: str | None = None,
           beside: int = 0) -> RandomForestClassifier:
    """A random-forest classifier with the given preset; rows may count by a ``weight`` column.

    ``beside`` is how many small forests are fitted at the same time; a
    forest fitted alone may be as deep as it likes.
    """
    classifier = (GroupedForest if beside else DeepForest)(
        **({"weightCol": weight} if weight else {}),
        featuresCol=features, labelCol=label,
        impurity=params.impurity, maxDepth=params.max_depth, numTrees=params.num_trees,
        maxBins=params.max_bins, featureSubsetStrategy=params.feature_subset, seed=params.seed,
        cacheNodeIds=params.cache_node_ids, maxMemoryInMB=params.max_memory_mb,
    )
    if beside:
        classifier.beside = beside
    return classifier


def scaler_stage(kind: str = "l1"):
    """The stage that turns ``xv`` into ``features``: L1 row normalisation, min-max column scaling, or none.

    L1 is the default; the 1,000,000 sentinels of missing login segments
    dominate an L1-normalised row, so min-max scaling is offered too.
    """
    if kind == "l1":
        return Normalizer(p=1.0, inputCol="xv", outputCol="features")
    if kind == "minmax":
        return MinMaxScaler(inputCol="xv", outputCol="features")
    if kind == "none":
        return SQLTransformer(statement="SELECT *, xv AS features FROM __THIS__")
    raise ValueError(f"unknown scaler {kind!r}")


def forest_pipeline(params: ForestParams, label: str = "y", scaler: str = "l1", weight: str | None = None) -> Pipeline:
    """Row or column scaling (L1 by default), then a random forest."""
    return Pipeline(stages=[scaler_stage(scaler), forest(params, label=label, weight=weight)])


def with_vector(df: DataFrame, x: str = "x") -> DataFrame:
    """Add the ``xv`` vector column the pipelines read, from an array or vector column."""
    dtype = dict(df.dtypes)[x]
    v = array_to_vector(F.col(x)) if dtype.startswith("array") else F.col(x)
    return df.withColumn("xv", v)


def train_forest(
    train: DataFrame, params: ForestParams, label: str = "y", scaler: str = "l1", weight: str | None = None,
) -> PipelineModel:
    """Fit scaling + forest on rows with vector column ``xv``, label ``label`` and, if named, a ``weight`` column."""
    return forest_pipeline(params, label, scaler, weight).fit(train)


def predict(model, df: DataFrame) -> DataFrame:
    """Score rows carrying ``xv``; adds ``prediction`` and ``probability`` (array<double>)."""
    scored = model.transform(df)
    return scored.withColumn("probability", vector_to_array("probability")).drop("rawPrediction", "features")


def save_model(model, path: str, feature_names: list[str], target: str, label_offset: float = 0.0) -> str:
    """Save a fitted model with overwrite, with its ordered feature names beside it."""
    spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    if isinstance(model, PipelineModel):
        # a forest whose own files are about to be replaced is stored elsewhere first
        model = PipelineModel([stage.copy_to(f"{run_dir(spark, 'forests')}/model") if isinstance(stage, StoredForest)
                               and stage.path.startswith(f"{path.rstrip('/')}/") else stage for stage in model.stages])
    model.write().overwrite().save(path)
    meta = {
        "kind": "cv" if isinstance(model, CrossValidatorModel) else "pipeline",
        "features": list(feature_names),
        "target": target,
        "label_offset": label_offset,
    }
    spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{path}/{META_FILE}"
    )
    return path


def load_model(spark: SparkSession, path: str):
    """Reload a saved model of either kind; returns (model, metadata)."""
    meta = json.loads(spark.read.text(f"{path}/{META_FILE}").first()["value"])
    if meta["kind"] == "cv":
        return CrossValidatorModel.load(path), meta
    uids, stages = DefaultParamsReader.loadMetadata(path, spark)["paramMap"]["stageUids"], []
    for i, uid in enumerate(uids):
        stage = PipelineSharedReadWrite.getStagePath(uid, i, len(uids), f"{path}/stages")
        about = DefaultParamsReader.loadMetadata(stage, spark)
        is_forest = about["class"].endswith(".RandomForestClassificationModel")
        stages.append(StoredForest(stage, about).read_nodes() if is_forest else DefaultParamsReader.loadParamsInstance(stage, spark))
    return PipelineModel(stages), meta


def check_feature_order(meta: dict, names: list[str]) -> None:
    """Fail when a model was trained on another feature order than the one being scored."""
    if list(meta["features"]) != list(names):
        raise ValueError(
            f"model feature order differs from the scoring features "
            f"({len(meta['features'])} vs {len(names)} features)"
        )


def score_with(model, meta: dict, df: DataFrame) -> DataFrame:
    """Predict with a loaded model and undo any label offset used in training."""
    out = predict(model, df)
    off = float(meta.get("label_offset", 0.0))
    if off:
        out = out.withColumn("prediction", F.col("prediction") + F.lit(off))
    return out


# Message of a rare failure inside Spark when many fits run from parallel threads.
_PARALLEL_FIT_RACE = "Cannot parse null string"


def _fit_with_one_retry(cv: CrossValidator, data: DataFrame):
    """Fit, retrying once when the parallel-fit race inside Spark interrupts the search.

    The search is seeded and has no side effects, so a rerun gives the same model.
    """
    try:
        return cv.fit(data)
    except Exception as e:
        if _PARALLEL_FIT_RACE not in str(e):
            raise
        return cv.fit(data)


def tune_forest(
    data: DataFrame,
    target: str,
    *,
    folds: int | None = None,
    seed: int = 42,
    parallelism: int = 4,
    grid: tuple[tuple[int, ...], tuple[int, ...], tuple[int, ...]] = (GRID_TREES, GRID_BINS, GRID_DEPTH),
    scaler: str = "l1",
):
    """K-fold grid search over trees x bins x depth with scaling (L1 by default) first.

    ``data`` needs ``xv``, ``y`` and an integer ``fold`` column. Age is
    scored by weighted F1 over 3 folds; sex by exact ROC area over 2 folds
    on the class-2 probability, with labels 1/2 mapped to 0/1. Returns
    (CrossValidatorModel, rows of (num_trees, max_bins, max_depth, metric), label_offset).
    """
    if target == "sex":
        folds = folds or 2
        data = data.withColumn("yt", F.col("y") - F.lit(1.0))
        evaluator = BinaryClassificationEvaluator(
            labelCol="yt", rawPredictionCol="probability", metricName="areaUnderROC", numBins=0
        )
        offset = 1.0
    else:
        folds = folds or 3
        data = data.withColumn("yt", F.col("y"))
        evaluator = MulticlassClassificationEvaluator(labelCol="yt", metricName="weightedFMeasure")
        offset = 0.0
    rf = forest(ForestParams("gini" if target == "sex" else "entropy", 5, 20, seed=seed), label="yt", beside=parallelism)
    pipe = Pipeline(stages=[scaler_stage(scaler), rf])
    trees, bins, depths = grid
    pgrid = (
        ParamGridBuilder()
        .addGrid(rf.numTrees, list(trees))
        .addGrid(rf.maxBins, list(bins))
        .addGrid(rf.maxDepth, list(depths))
        .build()
    )
    cv = CrossValidator(
        estimator=pipe, estimatorParamMaps=pgrid, evaluator=evaluator,
        numFolds=folds, foldCol="fold", parallelism=parallelism, seed=seed,
    )
    model = _fit_with_one_retry(cv, data)
    rows = [
        (int(pm[rf.numTrees]), int(pm[rf.maxBins]), int(pm[rf.maxDepth]), float(m))
        for pm, m in zip(pgrid, model.avgMetrics)
    ]
    return model, rows, offset
