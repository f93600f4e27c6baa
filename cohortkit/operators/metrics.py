"""Classification, ranking, regression and clustering metrics as table jobs.

Each metric reads a table and returns a small table, grouped by optional
columns (usually the data split). Work over the raw rows is a single
aggregation with map-side partial aggregation; anything after it runs on
the already-aggregated (tiny) result. Nothing is collected to the driver
except the bounded list of score-range edges used by ``roc_points``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Age bands reported by ``per_class_metrics`` whether present or not.
AGE_CLASSES = tuple(range(8))

# Score ranges for the two-level running sum of ``roc_points``.
ROC_BUCKETS = 1024


def _ratio(num: Column, den: Column) -> Column:
    """num / den as double, 0 when the denominator is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def _f1(p: Column, r: Column, beta: float = 1.0) -> Column:
    b2 = beta * beta
    return F.when((b2 * p + r) != 0, (b2 + 1) * p * r / (b2 * p + r)).otherwise(F.lit(0.0))


def confusion_matrix(df: DataFrame, by: str = "split", label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows per (group, true class, predicted class)."""
    return df.groupBy(F.col(by).alias(by), F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def _class_stats(cm: DataFrame, by: str) -> DataFrame:
    """From a confusion matrix: per (group, class) support, predicted count and true positives."""
    as_label = cm.select(
        by, F.col("label").alias("cls"), F.col("rows").alias("support"),
        F.lit(0).cast("bigint").alias("predicted"),
        F.when(F.col("label") == F.col("prediction"), F.col("rows")).otherwise(0).cast("bigint").alias("tp"),
    )
    as_pred = cm.select(
        by, F.col("prediction").alias("cls"), F.lit(0).cast("bigint").alias("support"),
        F.col("rows").alias("predicted"), F.lit(0).cast("bigint").alias("tp"),
    )
    return as_label.unionByName(as_pred).groupBy(by, "cls").agg(
        F.sum("support").alias("support"), F.sum("predicted").alias("predicted"), F.sum("tp").alias("tp")
    )


def per_class_metrics(
    df: DataFrame, classes: tuple[int, ...] = AGE_CLASSES, by: str = "split",
    label: str = "label", prediction: str = "prediction", compat: bool = False,
) -> DataFrame:
    """Support, precision, recall and F1 of each listed class per group, 0 when undefined.

    Every listed class gets a row for every group, present or not. With
    ``compat`` the F column of class c is the support-weighted F-measure of
    all classes with beta = c (the legacy per-class figure).
    """
    return class_metrics(confusion_matrix(df, by, label, prediction), classes, by, compat)


def class_metrics(cm: DataFrame, classes: tuple[int, ...], by: str = "split", compat: bool = False) -> DataFrame:
    """``per_class_metrics`` from a confusion matrix."""
    stats = _class_stats(cm, by)
    grid = cm.select(by).distinct().withColumn("cls", F.explode(F.array(*[F.lit(c) for c in classes])))
    joined = grid.join(
        stats.withColumn("cls", F.col("cls").cast("int")), [by, "cls"], "left"
    ).na.fill(0, ["support", "predicted", "tp"])
    p = _ratio(F.col("tp"), F.col("predicted"))
    r = _ratio(F.col("tp"), F.col("support"))
    out = joined.select(
        by, F.col("cls").cast("int").alias("class"), F.col("support").cast("bigint").alias("support"),
        p.alias("precision"), r.alias("recall"), _f1(p, r).alias("f1"),
    )
    if not compat:
        return out
    # weighted F-beta over the classes present in the labels, beta = this row's class
    present = stats.where(F.col("support") > 0).select(
        by, F.col("support").alias("w"), _ratio(F.col("tp"), F.col("predicted")).alias("p"),
        _ratio(F.col("tp"), F.col("support")).alias("r"),
    ).groupBy(by).agg(F.collect_list(F.struct("w", "p", "r")).alias("_k"), F.sum("w").alias("_n"))
    beta2 = F.col("class").cast("double") * F.col("class").cast("double")

    def fb(k: Column) -> Column:
        den = beta2 * k["p"] + k["r"]
        return F.when(den != 0, (beta2 + 1) * k["p"] * k["r"] / den).otherwise(F.lit(0.0)) * k["w"]

    weighted = F.aggregate(F.col("_k"), F.lit(0.0), lambda a, k: a + fb(k)) / F.col("_n")
    return out.join(present, by, "left").select(
        by, "class", "support", "precision", "recall", F.coalesce(weighted, F.lit(0.0)).alias("f1")
    )


def weighted_metrics(df: DataFrame, by: str = "split", label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1 per group over the classes present in the labels."""
    return averaged_metrics(confusion_matrix(df, by, label, prediction), by)


def averaged_metrics(cm: DataFrame, by: str = "split") -> DataFrame:
    """``weighted_metrics`` from a confusion matrix."""
    stats = _class_stats(cm, by).where(F.col("support") > 0)
    p = _ratio(F.col("tp"), F.col("predicted"))
    r = _ratio(F.col("tp"), F.col("support"))
    per = stats.select(by, "support", "tp", p.alias("p"), r.alias("r"), _f1(p, r).alias("f"))
    n = F.sum("support")
    return per.groupBy(by).agg(
        (F.sum("tp") / n).alias("accuracy"),
        (F.sum(F.col("support") * F.col("p")) / n).alias("precision"),
        (F.sum(F.col("support") * F.col("r")) / n).alias("recall"),
        (F.sum(F.col("support") * F.col("f")) / n).alias("f1"),
    )


def binary_metrics(
    df: DataFrame, positives: tuple[int, ...] = (1, 2), by: str = "split",
    label: str = "label", prediction: str = "prediction", beta: float = 1.0,
) -> DataFrame:
    """TP, FP, TN, FN and rates with each listed class taken as positive, per group."""
    y, yhat = F.col(label), F.col(prediction)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for p in positives:
        aggs += [
            F.count_if((y == p) & (yhat == p)).alias(f"tp{p}"),
            F.count_if((yhat == p) & ~(y == p)).alias(f"fp{p}"),
            F.count_if((y == p) & ~(yhat == p)).alias(f"fn{p}"),
        ]
    g = df.groupBy(by).agg(*aggs)
    per = F.explode(F.array(*[
        F.struct(
            F.lit(p).alias("positive"), F.col(f"tp{p}").alias("tp"), F.col(f"fp{p}").alias("fp"),
            (F.col("rows") - F.col(f"tp{p}") - F.col(f"fp{p}") - F.col(f"fn{p}")).alias("tn"),
            F.col(f"fn{p}").alias("fn"),
        )
        for p in positives
    ]))
    e = g.select(by, "rows", per.alias("m")).select(by, "rows", "m.*")
    prec = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    rec = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return e.select(
        by, F.col("positive").cast("int").alias("positive"), "tp", "fp", "tn", "fn",
        _ratio(F.col("tp") + F.col("tn"), F.col("rows")).alias("accuracy"),
        prec.alias("precision"), rec.alias("recall"), _f1(prec, rec, beta).alias("f1"),
    )


def roc_points(
    df: DataFrame, by: str = "split", score: str = "score", positive: Column | None = None,
    buckets: int = ROC_BUCKETS,
) -> DataFrame:
    """Per group and distinct score: positives, negatives and their running totals from the top score down.

    The running sum is two-level so that no window ever holds a whole
    group: scores are cut into ranges at approximate quantiles of the score
    column (one pass over that column; at most ``buckets`` ranges), range
    totals are prefix-summed over a table of groups x ranges rows, and the
    rows of each (group, range) are summed within their range only. The
    small offsets table is joined back; adaptive execution broadcasts it
    from its measured size.
    """
    from pyspark.ml.feature import Bucketizer

    pos_flag = positive if positive is not None else (F.col("label") == 2)
    scored = df.where(F.col(score).isNotNull())
    probs = [i / buckets for i in range(1, buckets)]
    quantiles = scored.select(F.col(score).cast("double").alias("s")).approxQuantile("s", probs, 1.0 / (4 * buckets))
    edges = sorted({e for e in quantiles if e is not None and e == e})
    pts = (
        scored.select(F.col(by).alias(by), F.col(score).cast("double").alias("score"), pos_flag.cast("int").alias("_p"))
        .groupBy(by, "score")
        .agg(F.sum("_p").cast("bigint").alias("pos"), F.sum(1 - F.col("_p")).cast("bigint").alias("neg"))
    )
    # range index by binary search over the edges (a range holds scores from its edge up)
    if edges:
        splits = [float("-inf"), *edges, float("inf")]
        pts = Bucketizer(splits=splits, inputCol="score", outputCol="_bd", handleInvalid="keep").transform(pts)
        pts = pts.withColumn("_b", F.col("_bd").cast("int")).drop("_bd")
    else:
        pts = pts.withColumn("_b", F.lit(0))
    totals = pts.groupBy(by, "_b").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    higher = Window.partitionBy(by).orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        by, "_b",
        F.coalesce(F.sum("_bp").over(higher), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("_bn").over(higher), F.lit(0)).alias("_on"),
    )
    within = Window.partitionBy(by, "_b").orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return pts.join(offsets, [by, "_b"]).select(
        by, "score", "pos", "neg",
        (F.col("_op") + F.sum("pos").over(within)).cast("bigint").alias("cum_pos"),
        (F.col("_on") + F.sum("neg").over(within)).cast("bigint").alias("cum_neg"),
    )


def _curve_areas(points: DataFrame, by: str, omit_origin: bool = False) -> DataFrame:
    """ROC and precision-recall areas from ``roc_points`` output, one trapezoid per point.

    ``omit_origin`` starts the ROC curve at the first point instead of
    (0, 0) (the legacy curve).
    """
    prev_p = F.col("cum_pos") - F.col("pos")
    prev_n = F.col("cum_neg") - F.col("neg")
    prec = F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    prev_prec = F.when(prev_p + prev_n > 0, prev_p / (prev_p + prev_n)).otherwise(prec)
    # trapezoid under the ROC segment ending at this point, scaled by P * N
    roc = F.col("neg") * (F.col("cum_pos") - F.col("pos") / 2.0)
    if omit_origin:
        first_segment = F.when(prev_p + prev_n == 0, F.col("neg") * F.col("pos") / 2.0).otherwise(0.0)
        roc = roc - first_segment
    pts = points.select(
        by, "pos", "neg", "cum_pos", "cum_neg", roc.alias("_roc"),
        (F.col("pos") * (prec + prev_prec) / 2.0).alias("_pr"),
    )
    g = pts.groupBy(by).agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.sum("_roc").alias("_roc"), F.sum("_pr").alias("_pr")
    )
    return g.select(
        by,
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_roc") / (F.col("P") * F.col("N"))).alias("roc_area"),
        F.when(F.col("P") > 0, F.col("_pr") / F.col("P")).alias("pr_area"),
    )


def trapezoid_auc(
    df: DataFrame, by: str = "split", score: str = "score", positive: Column | None = None, compat: bool = False
) -> DataFrame:
    """Exact ROC area with tied scores grouped, starting at (0, 0); null without both classes.

    ``compat`` omits the segment from the origin to the first point.
    """
    a = _curve_areas(roc_points(df, by, score, positive), by, omit_origin=compat)
    return a.select(by, F.col("roc_area").alias("auc"))


def roc_pr_areas(df: DataFrame, by: str = "split", score: str = "score", positive: Column | None = None) -> DataFrame:
    """Exact areas under the ROC and precision-recall curves (no score binning)."""
    return _curve_areas(roc_points(df, by, score, positive), by)


def rmse(df: DataFrame, by: str = "split", prediction: str = "prediction", actual: str = "label") -> DataFrame:
    """Root mean squared error per group."""
    err = F.col(prediction) - F.col(actual)
    return df.groupBy(by).agg(F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(err * err)).alias("rmse"))


def mae(
    df: DataFrame, by: str = "split", prediction: str = "prediction", actual: str = "label", compat: bool = False
) -> DataFrame:
    """Mean absolute error per group; ``compat`` returns its square root (the legacy figure)."""
    m = F.avg(F.abs(F.col(prediction) - F.col(actual)))
    return df.groupBy(by).agg(F.count(F.lit(1)).alias("rows"), (F.sqrt(m) if compat else m).alias("mae"))


def _pairs(n: Column) -> Column:
    d = n.cast("decimal(38,0)")
    return ((d * (d - 1)) / 2).cast("decimal(38,0)")


def pair_counting_metrics(df: DataFrame, by: str = "split", truth: str = "label", found: str = "prediction") -> DataFrame:
    """Pair-counting agreement of two groupings: exact pair counts, precision, recall, F1, Rand index.

    Counts come from the cell, group and total sizes of one aggregation;
    no pair of rows is ever formed.
    """
    cells = df.groupBy(F.col(by).alias(by), F.col(truth).alias("_t"), F.col(found).alias("_f")).agg(
        F.count(F.lit(1)).alias("n")
    )
    tp = cells.groupBy(by).agg(F.sum(_pairs(F.col("n"))).alias("tp_"), F.sum("n").alias("rows"))
    fg = cells.groupBy(by, "_f").agg(F.sum("n").alias("n")).groupBy(by).agg(F.sum(_pairs(F.col("n"))).alias("pf"))
    tg = cells.groupBy(by, "_t").agg(F.sum("n").alias("n")).groupBy(by).agg(F.sum(_pairs(F.col("n"))).alias("pt"))
    j = tp.join(fg, by).join(tg, by)
    dec = "decimal(38,0)"
    tpc = F.col("tp_").cast(dec)
    fp = (F.col("pf") - F.col("tp_")).cast(dec)
    fn = (F.col("pt") - F.col("tp_")).cast(dec)
    total = _pairs(F.col("rows"))
    tn = (total - F.col("tp_") - fp - fn).cast(dec)
    p = _ratio(tpc, tpc + fp)
    r = _ratio(tpc, tpc + fn)
    return j.select(
        by, tpc.alias("tp"), fp.alias("fp"), fn.alias("fn"), tn.alias("tn"),
        p.alias("precision"), r.alias("recall"), _f1(p, r).alias("f1"),
        F.when(total > 0, (tpc + tn).cast("double") / total.cast("double")).alias("rand_index"),
    )


def rank_score(df: DataFrame, items: str = "items", target: str = "target") -> DataFrame:
    """Mean of (1-based first position of the target) / (list length) over lists containing the target."""
    pos = F.array_position(F.col(items), F.col(target))
    hit = df.where(F.col(target).isNotNull() & (pos > 0))
    return hit.agg(
        F.count(F.lit(1)).alias("lists"),
        F.avg(pos / F.size(F.col(items))).alias("rank_score"),
    )


def reciprocal_rank(items: Column, target: Column, compat: bool = False) -> Column:
    """1 / position of the target (first occurrence; the last one with ``compat``); 0 on a miss."""
    pos = F.array_position(items, target)
    if compat:
        pos = F.when(pos > 0, F.size(items) - F.array_position(F.reverse(items), target) + 1).otherwise(pos)
    return F.when(target.isNotNull() & (pos > 0), 1.0 / pos).otherwise(F.lit(0.0))


def mean_reciprocal_rank(df: DataFrame, items: str = "items", target: str = "target", compat: bool = False) -> DataFrame:
    """Mean over all lists of 1 / first position of the target; a miss counts 0."""
    return df.agg(
        F.count(F.lit(1)).alias("lists"),
        F.avg(reciprocal_rank(F.col(items), F.col(target), compat)).alias("mrr"),
    )


def average_precision(clicked: Column, compat: bool = False) -> Column:
    """Mean of i / p_i over ascending clicked positions p_i (real division); 0 with no clicks.

    ``compat`` divides integers, so only an unbroken run of clicks from
    position 1 counts (the legacy figure).
    """
    c = F.array_compact(clicked)

    def term(p: Column, i: Column) -> Column:
        return ((i + 1).cast("bigint") / p).cast("bigint").cast("double") if compat else (i + 1) / p

    s = F.aggregate(F.transform(c, term), F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(c) > 0, s / F.size(c)).otherwise(F.lit(0.0))


def mean_average_precision(df: DataFrame, clicked: str = "clicked", compat: bool = False) -> DataFrame:
    """Mean over lists of their average click precision."""
    return df.agg(F.count(F.lit(1)).alias("lists"), F.avg(average_precision(F.col(clicked), compat)).alias("map"))


def _dcg(rel: Column) -> Column:
    gains = F.transform(rel, lambda r, i: (F.pow(F.lit(2.0), F.coalesce(r, F.lit(0))) - 1) / F.log(i + 2.0))
    return F.aggregate(gains, F.lit(0.0), lambda acc, x: acc + x)


def _ideal_by_discounted_gain(rel: Column) -> Column:
    """Relevance reordered by each item's gain discounted at its own position, later item first on ties."""
    keyed = F.transform(rel, lambda r, i: F.struct(
        (-(F.pow(F.lit(2.0), F.coalesce(r, F.lit(0))) - 1) / F.log(i + 2.0)).alias("d"), (-i).alias("p"),
        F.coalesce(r, F.lit(0)).alias("r"),
    ))
    return F.transform(F.sort_array(keyed), lambda x: x["r"])


def ndcg_column(rel: Column, compat: bool = False) -> Column:
    """DCG / ideal DCG with gain 2^r - 1 and discount ln(1 + rank); 0 when the ideal is 0.

    ``compat`` orders the ideal list by discounted gain (later item first
    on ties) and gives NaN for an all-zero list (the legacy figure).
    """
    if compat:
        ideal = _dcg(_ideal_by_discounted_gain(rel))
        return F.when(ideal != 0, _dcg(rel) / ideal).otherwise(F.lit(float("nan")))
    ideal = _dcg(F.sort_array(F.transform(rel, lambda r: F.coalesce(r, F.lit(0))), asc=False))
    return F.when(ideal > 0, _dcg(rel) / ideal).otherwise(F.lit(0.0))


def ndcg(
    df: DataFrame, relevance: str = "relevance", keys: tuple[str, ...] = ("list_id", "user_id"), compat: bool = False
) -> DataFrame:
    """Per list with graded relevance: its normalised discounted cumulative gain."""
    return df.where(F.col(relevance).isNotNull()).select(*keys, ndcg_column(F.col(relevance), compat).alias("ndcg"))


def intra_list_similarity(df: DataFrame, user: str = "user_id", sims: str = "pair_sims") -> DataFrame:
    """Per user: count, mean and doubled mean of all pair similarities of the lists shown.

    Each list is reduced to (count, sum) before the shuffle, so a user with
    very many lists costs one partial aggregate per partition.
    """
    s = F.array_compact(F.col(sims))
    per_list = df.select(
        F.col(user).alias(user), F.size(s).cast("bigint").alias("_n"),
        F.aggregate(s, F.lit(0.0), lambda acc, x: acc + x).alias("_s"),
    )
    g = per_list.groupBy(user).agg(F.sum("_n").alias("pairs"), F.sum("_s").alias("_sum")).where(F.col("pairs") > 0)
    return g.select(
        user, "pairs", (F.col("_sum") / F.col("pairs")).alias("plain"),
        (2 * F.col("_sum") / F.col("pairs")).alias("doubled"),
    )


def catalog_coverage(df: DataFrame, n: int = 5, items: str = "items") -> DataFrame:
    """Distinct items in the first n places of some list / distinct items anywhere."""
    exploded = df.select(F.posexplode(F.col(items)).alias("pos", "item")).where(F.col("item").isNotNull())
    best = exploded.groupBy("item").agg(F.min("pos").alias("first"))
    return best.agg(
        F.count_if(F.col("first") < n).alias("top_items"),
        F.count(F.lit(1)).alias("all_items"),
    ).select(
        "top_items", "all_items",
        F.when(F.col("all_items") > 0, F.col("top_items") / F.col("all_items")).alias("coverage"),
    )


def published_accuracy_by_day(results: DataFrame) -> DataFrame:
    """Per day and target: labelled rows, correct predictions and their ratio."""
    sex_l = F.col("real_sex") != -1
    age_l = F.col("label_age") != -1
    g = results.groupBy("ds").agg(
        F.count_if(sex_l).alias("sl"), F.count_if(sex_l & (F.col("model_sex") == F.col("real_sex"))).alias("sc"),
        F.count_if(age_l).alias("al"), F.count_if(age_l & (F.col("model_age") == F.col("label_age"))).alias("ac"),
    )
    both = F.explode(F.array(
        F.struct(F.lit("sex").alias("target"), F.col("sl").alias("labelled"), F.col("sc").alias("correct")),
        F.struct(F.lit("age").alias("target"), F.col("al").alias("labelled"), F.col("ac").alias("correct")),
    ))
    return g.select("ds", both.alias("m")).select(
        "ds", "m.target", "m.labelled", "m.correct",
        F.when(F.col("labelled") > 0, F.col("correct") / F.col("labelled")).alias("accuracy"),
    )


def intra_list_similarity_overall(df: DataFrame, user: str = "user_id", sims: str = "pair_sims") -> DataFrame:
    """The overall figure: mean over users of their plain and doubled mean pair similarity."""
    per_user = intra_list_similarity(df, user, sims)
    return per_user.agg(
        F.count(F.lit(1)).alias("users"), F.avg("plain").alias("plain"), F.avg("doubled").alias("doubled")
    )
