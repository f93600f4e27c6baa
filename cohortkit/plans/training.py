"""Training, tuning, saving, reloading and reporting of the sex and age forests.

A training partition of exported feature lines is parsed, rows with an
unknown target dropped, users split 80/20 by a seeded hash of ``ouid``,
and only the training rows weighted by class. Reports score every row once and
aggregate per set (``all``, ``train``, ``valid``) in one pass.
"""

from __future__ import annotations

import logging

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import (
    AGE_FOREST, AGE_KEEP_ALL, AGE_OVERSAMPLE_BAND0, SEX_FOREST, SEX_OVERSAMPLE, ForestParams, tenant_config,
)
from ..operators import datasets as ds_ops
from ..operators import metrics as m
from ..operators import models as mdl
from ..sources.tables import load_table
from ..spec import WIDE, FeatureSpec
from .datasets import POOLED, SEED, TRAIN_DS, tenant_of, training_partition
from .profile import wide_features
from .workspace import run_dir

log = logging.getLogger(__name__)

CLASSES = {"sex": (1, 2), "age": tuple(range(8))}
FORESTS = {"sex": SEX_FOREST, "age": AGE_FOREST}
FACTORS = {"sex": SEX_OVERSAMPLE, "age": AGE_OVERSAMPLE_BAND0}


def model_input(parsed: DataFrame, spec: FeatureSpec, target: str, seed: int = SEED) -> DataFrame:
    """Known-target rows with ``y``, the features as ``x``/``xv`` and the seeded ``split``."""
    ycol = ds_ops.TARGETS[target]
    keep = [c for c in ("tenant",) if c in parsed.columns]
    sel = parsed.where(F.col(ycol).isNotNull() & (F.col(ycol) != -1)).select(
        "ouid", *keep, F.col(ycol).cast("double").alias("y"), ds_ops.feature_array(spec.names).alias("x")
    )
    return ds_ops.split_train_validation(sel, seed).withColumn("xv", array_to_vector("x"))


def fit(
    data: DataFrame, target: str, params: ForestParams | None = None, factors: dict | None = None,
    per_tenant: dict | None = None, scaler: str = "l1",
):
    """Fit scaling (L1 by default) + forest on the training rows, each weighted by its class's factor.

    A weight has the effect of so many copies of the row without storing
    them. Rows are dealt by user, so that the same rows give the same forest.
    """
    tenant = F.col("tenant") if per_tenant else None
    weight = ds_ops.factor_column(F.col("y"), factors or FACTORS[target], tenant, per_tenant).cast("double")
    train = data.where(F.col("split") == "train").withColumn("weight", weight).where("weight > 0")
    train = train.repartition(mdl.tasks_for(train.count(), mdl.DEEP_ROWS_PER_TASK), "ouid").sortWithinPartitions("ouid", "x")
    return mdl.train_forest(train, params or FORESTS[target], scaler=scaler, weight="weight")


def class_counts(data: DataFrame) -> DataFrame:
    """Rows per split and class of the (not oversampled) model input, in one aggregation."""
    return ds_ops.class_distribution(data, "split", "y")


def log_class_counts(data: DataFrame, target: str) -> None:
    """Report the class counts per split of a training input (a few rows) in the job log."""
    for r in class_counts(data).orderBy("split", "class").collect():
        log.info("%s training input: split=%s class=%s rows=%d", target, r["split"], r["class"], r["rows"])


def report(model, data: DataFrame, target: str, label_offset: float = 0.0) -> DataFrame:
    """Per set in (all, train, valid) and class: support, precision, recall, F1."""
    return m.class_metrics(scored_matrix(model, data, label_offset), CLASSES[target])


def scored_matrix(model, data: DataFrame, label_offset: float = 0.0) -> DataFrame:
    """Confusion matrix of each set in (all, train, valid), computed at once: every row is scored a single time."""
    scored = mdl.predict(model, data)
    if label_offset:
        scored = scored.withColumn("prediction", F.col("prediction") + label_offset)
    sets = scored.select(F.explode(F.array(F.lit("all"), F.col("split"))).alias("split"), "y", "prediction")
    matrix = m.confusion_matrix(sets, label="y")
    return data.sparkSession.createDataFrame(matrix.collect(), matrix.schema)


def materialize_small(df: DataFrame, release: DataFrame) -> DataFrame:
    """Compute a small report (a few rows per class and set) and release the cached input it used."""
    rows = df.collect()
    out = df.sparkSession.createDataFrame(rows, df.schema)
    release.unpersist()
    return out


def train_and_save(
    data: DataFrame, spec: FeatureSpec, target: str, path: str, **kw
):
    """Fit the target's model on the training rows and save it with its feature order."""
    model = fit(data, target, **kw)
    mdl.save_model(model, path, spec.names, target)
    return model


def _astra(spark: SparkSession, root: str, target: str) -> DataFrame:
    return model_input(training_partition(spark, root, TRAIN_DS), WIDE, target)


def train_tenant_model(spark: SparkSession, root: str, target: str = "age") -> DataFrame:
    """Train and save one product's model, then report it per set and class."""
    data = _astra(spark, root, target).persist()
    log_class_counts(data, target)
    path = f"{run_dir(spark, 'train_tenant_model')}/{target}"
    model = train_and_save(data, WIDE, target, path)
    return materialize_small(report(model, data, target), data)


def train_pooled_model(spark: SparkSession, root: str, target: str = "sex") -> DataFrame:
    """One model over the training sets exported for several products; class 2 is repeated five times for the second."""
    from .export import AS_OF, DATA_DAY, export_training_rows  # which itself builds on this module's scoring

    table = f"{run_dir(spark, 'train_pooled_model')}/features"
    profile, registration = load_table(spark, root, "user_profile"), load_table(spark, root, "registration")
    tenants = [tenant_of(p) for p in POOLED]
    pooled = ds_ops.pool_tenants({
        t: export_training_rows(spark, profile, registration, tenant_config(t), DATA_DAY, AS_OF, table) for t in tenants})
    data = model_input(pooled, WIDE, target).persist()
    log_class_counts(data, target)
    per_tenant = {tenants[1]: {1: 1, 2: 5}} if target == "sex" else None
    factors = SEX_OVERSAMPLE if target == "sex" else AGE_KEEP_ALL
    path = f"{run_dir(spark, 'train_pooled_model')}/{target}"
    model = train_and_save(data, WIDE, target, path, factors=factors, per_tenant=per_tenant)
    return materialize_small(report(model, data, target), data)


def revalidate(spark: SparkSession, model_path: str, data: DataFrame, target: str) -> DataFrame:
    """Per-class quality of a saved model on labelled rows, over classes in labels or predictions."""
    model, meta = mdl.load_model(spark, model_path)
    mdl.check_feature_order(meta, WIDE.names)
    scored = mdl.score_with(model, meta, data)
    cm = m.confusion_matrix(scored.withColumn("_all", F.lit("all")), "_all", "y", "prediction")
    present = tuple(sorted({int(r[0]) for r in cm.select("label").union(cm.select("prediction")).distinct().collect()}))
    per = m.per_class_metrics(scored.withColumn("_all", F.lit("all")), present, "_all", "y", "prediction")
    return per.drop("_all")


def revalidate_model(spark: SparkSession, root: str, target: str = "age") -> DataFrame:
    """Train and save a model, then report the reloaded model's per-class quality without refitting."""
    data = _astra(spark, root, target).persist()
    path = f"{run_dir(spark, 'revalidate_model')}/{target}"
    train_and_save(data, WIDE, target, path)
    return materialize_small(revalidate(spark, path, data, target), data)


def validation_rows(
    model, data: DataFrame, target: str, sets: tuple[str, ...] = ("all", "train", "valid"),
    positives: tuple[int, ...] = (1, 2), label_offset: float = 0.0,
) -> DataFrame:
    """Score ``data`` once and report each set: per-class rows (age) or per-positive rows (sex),
    then one support-weighted row per set with class -1.

    ``sets`` picks among the full set and the two splits; ``positives`` the
    sex classes taken as positive (one of them gives the one-way report).
    """
    matrix = scored_matrix(model, data, label_offset).where(F.col("split").isin(*sets))
    per = m.class_metrics(matrix, CLASSES["age"] if target == "age" else positives)
    w = m.averaged_metrics(matrix)
    n = matrix.groupBy("split").agg(F.sum("rows").alias("support"))
    weighted = w.join(n, "split").select("split", F.lit(-1).alias("class"), "support", "precision", "recall", "f1")
    return per.unionByName(weighted)


def validation_report(spark: SparkSession, root: str, target: str = "age") -> DataFrame:
    """Per-set class rows (age) or per-positive rows (sex), then one weighted row per set with class -1."""
    data = _astra(spark, root, target).persist()
    path = f"{run_dir(spark, 'validation_report')}/{target}"
    model = train_and_save(data, WIDE, target, path)
    return materialize_small(validation_rows(model, data, target), data)


def train_forest(spark: SparkSession, root: str, target: str = "age") -> DataFrame:
    """Fit on the training split and return every row's prediction and class probabilities."""
    data = _astra(spark, root, target)
    model = fit(data, target, factors={c: 1 for c in CLASSES[target]})
    return mdl.predict(model, data).select("ouid", "split", "y", "prediction", "probability")


def tune_forest(spark: SparkSession, root: str, target: str = "age") -> DataFrame:
    """Grid search by k-fold cross-validation; the best point is refit on all rows and saved."""
    data = _astra(spark, root, target)
    folds = 2 if target == "sex" else 3
    data = data.withColumn("fold", ds_ops.fold_column(F.col("ouid"), SEED, folds))
    data = data.repartition(mdl.tasks_for(data.count()), "ouid").sortWithinPartitions("ouid", "x").persist()
    cores = spark.sparkContext.defaultParallelism
    model, rows, offset = mdl.tune_forest(data, target, folds=folds, seed=SEED, parallelism=max(8, cores))
    data.unpersist()
    mdl.save_model(model, f"{run_dir(spark, 'tune_forest')}/{target}", WIDE.names, target, offset)
    return spark.createDataFrame(rows, "num_trees int, max_bins int, max_depth int, metric double")


def score_saved_model(spark: SparkSession, root: str, target: str = "age") -> DataFrame:
    """Save a fitted model twice to one path, reload it and score the snapshot day's profiles."""
    data = _astra(spark, root, target)
    path = f"{run_dir(spark, 'score_saved_model')}/{target}"
    model = fit(data, target, factors={c: 1 for c in CLASSES[target]})
    mdl.save_model(model, path, WIDE.names, target)
    mdl.save_model(model, path, WIDE.names, target)
    loaded, meta = mdl.load_model(spark, path)
    mdl.check_feature_order(meta, WIDE.names)
    vectors = mdl.assemble_vectors(wide_features(spark, root), WIDE.names, keep=("uid",), out="xv")
    return mdl.score_with(loaded, meta, vectors).select("uid", "prediction")


def l1_normalize(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot day's wide feature vectors divided by their absolute sums."""
    vec = mdl.assemble_vectors(wide_features(spark, root), WIDE.names)
    return mdl.l1_normalize(vec)


def minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot day's wide feature vectors rescaled to [0, 1] per position."""
    vec = mdl.assemble_vectors(wide_features(spark, root), WIDE.names)
    return mdl.minmax_scale(vec)
