"""Metric jobs over ``holdout_scores``, ``rec_lists`` and ``published_results``.

``holdout_scores`` holds model outputs on held-out users for three tasks:
``sex`` (classes 1/2 with a class-2 probability score), ``age`` (bands 0-7)
and ``spend`` (money). The SQL constants state the same results in portable
SQL over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import metrics as m
from ..sources.tables import load_table

COVERAGE_TOP_N = 5


def _scores(spark: SparkSession, root: str, task: str, need: str | None = "prediction") -> DataFrame:
    df = load_table(spark, root, "holdout_scores").where(F.col("task") == task)
    return df.where(F.col(need).isNotNull()) if need else df


def _lists(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "rec_lists")


def class_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows per split and age class of the held-out age scores."""
    from ..operators.datasets import class_distribution as dist

    return dist(_scores(spark, root, "age", None), "split", "label")


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Rows per split, true and predicted age band."""
    return m.confusion_matrix(_scores(spark, root, "age"))


def per_class_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per split and age band 0-7: support, precision, recall and F1."""
    return m.per_class_metrics(_scores(spark, root, "age"))


def weighted_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per split: accuracy and support-weighted precision, recall and F1 of the age model."""
    return m.weighted_metrics(_scores(spark, root, "age"))


def binary_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per split and positive class: counts and rates of the sex predictions."""
    return m.binary_metrics(_scores(spark, root, "sex"))


def pair_counting_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per split: pair-counting agreement between true and predicted age bands."""
    return m.pair_counting_metrics(_scores(spark, root, "age"))


def roc_points(spark: SparkSession, root: str) -> DataFrame:
    """Per split and distinct sex score: positives, negatives and their running totals."""
    return m.roc_points(_scores(spark, root, "sex", "score"))


def trapezoid_auc(spark: SparkSession, root: str) -> DataFrame:
    """Per split: exact ROC area of the sex scores."""
    return m.trapezoid_auc(_scores(spark, root, "sex", "score"))


def roc_pr_areas(spark: SparkSession, root: str) -> DataFrame:
    """Per split: exact ROC and precision-recall areas of the sex scores."""
    return m.roc_pr_areas(_scores(spark, root, "sex", "score"))


def rmse(spark: SparkSession, root: str) -> DataFrame:
    """Per split: root mean squared error of the spend predictions."""
    return m.rmse(_scores(spark, root, "spend"))


def mae(spark: SparkSession, root: str) -> DataFrame:
    """Per split: mean absolute error of the spend predictions."""
    return m.mae(_scores(spark, root, "spend"))


def rank_score(spark: SparkSession, root: str) -> DataFrame:
    """Mean relative rank of the taken item over lists that contain it."""
    return m.rank_score(_lists(spark, root))


def mean_reciprocal_rank(spark: SparkSession, root: str) -> DataFrame:
    """Mean reciprocal rank of the taken item over all lists."""
    return m.mean_reciprocal_rank(_lists(spark, root))


def mean_average_precision(spark: SparkSession, root: str) -> DataFrame:
    """Mean average precision of the clicks over all lists."""
    return m.mean_average_precision(_lists(spark, root))


def ndcg(spark: SparkSession, root: str) -> DataFrame:
    """Normalised discounted cumulative gain of every list with graded relevance."""
    return m.ndcg(_lists(spark, root))


def intra_list_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Per user: count, plain and doubled mean of the pair similarities of the lists shown."""
    return m.intra_list_similarity(_lists(spark, root))


def intra_list_similarity_overall(spark: SparkSession, root: str) -> DataFrame:
    """The mean over users of their plain and doubled intra-list similarity."""
    return m.intra_list_similarity_overall(_lists(spark, root))


def catalog_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of all recommended items that appear in the first five places of some list."""
    return m.catalog_coverage(_lists(spark, root), COVERAGE_TOP_N)


def published_accuracy_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per published day and target: labelled users, correct predictions and accuracy."""
    return m.published_accuracy_by_day(load_table(spark, root, "published_results"))


# ---- portable SQL statements of the same results --------------------------------

_AGE = "SELECT * FROM holdout_scores WHERE task = 'age' AND prediction IS NOT NULL"
_SEX = "SELECT * FROM holdout_scores WHERE task = 'sex' AND prediction IS NOT NULL"
_SEX_SCORED = "SELECT * FROM holdout_scores WHERE task = 'sex' AND score IS NOT NULL"
_SPEND = "SELECT * FROM holdout_scores WHERE task = 'spend' AND prediction IS NOT NULL"

CLASS_DISTRIBUTION_SQL = (
    "SELECT split, label AS class, count(*) AS rows FROM holdout_scores WHERE task = 'age' GROUP BY split, label"
)
CONFUSION_MATRIX_SQL = f"SELECT split, label, prediction, count(*) AS rows FROM ({_AGE}) GROUP BY ALL"

_PER_CLASS_STATS = f"""s AS ({_AGE}),
stats AS (
  SELECT split, c AS class,
    count(*) FILTER (WHERE label = c) AS support,
    count(*) FILTER (WHERE prediction = c) AS predicted,
    count(*) FILTER (WHERE label = c AND prediction = c) AS tp
  FROM s, (SELECT DISTINCT label AS c FROM s UNION SELECT DISTINCT prediction FROM s) cls
  GROUP BY split, c
), rates AS (
  SELECT *, CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS p,
    CASE WHEN support > 0 THEN tp / support ELSE 0 END AS r FROM stats
), scored AS (
  SELECT *, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END AS f FROM rates
)"""

PER_CLASS_METRICS_SQL = f"""WITH s AS ({_AGE}),
grid AS (SELECT DISTINCT split, c FROM s, range(0, 8) t(c)),
agg AS (
  SELECT g.split, g.c,
    count(*) FILTER (WHERE s.label = g.c) AS support,
    count(*) FILTER (WHERE s.prediction = g.c) AS predicted,
    count(*) FILTER (WHERE s.label = g.c AND s.prediction = g.c) AS tp
  FROM grid g JOIN s ON s.split = g.split GROUP BY g.split, g.c
), rates AS (
  SELECT *, CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS p,
    CASE WHEN support > 0 THEN tp / support ELSE 0 END AS r FROM agg
)
SELECT split, CAST(c AS INTEGER) AS class, support, p AS precision, r AS recall,
  CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END AS f1 FROM rates"""

WEIGHTED_METRICS_SQL = f"""WITH {_PER_CLASS_STATS}
SELECT split, sum(tp) / sum(support) AS accuracy,
  sum(support * p) / sum(support) AS precision, sum(support * r) / sum(support) AS recall,
  sum(support * f) / sum(support) AS f1
FROM scored WHERE support > 0 GROUP BY split"""

BINARY_METRICS_SQL = f"""WITH s AS ({_SEX}),
c AS (
  SELECT split, p AS positive,
    count(*) FILTER (WHERE label = p AND prediction = p) AS tp,
    count(*) FILTER (WHERE prediction = p AND label <> p) AS fp,
    count(*) FILTER (WHERE label = p AND prediction <> p) AS fn,
    count(*) AS n
  FROM s, (VALUES (1), (2)) v(p) GROUP BY split, p
), r AS (
  SELECT *, n - tp - fp - fn AS tn,
    CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS pr,
    CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS rc
  FROM c
)
SELECT split, CAST(positive AS INTEGER) AS positive, tp, fp, tn, fn,
  CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0 END AS accuracy, pr AS precision, rc AS recall,
  CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0 END AS f1 FROM r"""

ROC_POINTS_SQL = f"""WITH p AS (
  SELECT split, score, count(*) FILTER (WHERE label = 2) AS pos, count(*) FILTER (WHERE label IS DISTINCT FROM 2) AS neg
  FROM ({_SEX_SCORED}) GROUP BY split, score
)
SELECT split, score, pos, neg,
  sum(pos) OVER (PARTITION BY split ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS cum_pos,
  sum(neg) OVER (PARTITION BY split ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS cum_neg
FROM p"""

_PAIR_AUC = f"""WITH s AS ({_SEX_SCORED}),
pos AS (SELECT split, score FROM s WHERE label = 2),
neg AS (SELECT split, score FROM s WHERE label IS DISTINCT FROM 2),
w AS (
  SELECT n.split, sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS wins
  FROM neg n JOIN pos p ON p.split = n.split GROUP BY n.split
),
t AS (SELECT split, count(*) FILTER (WHERE label = 2) AS P, count(*) FILTER (WHERE label IS DISTINCT FROM 2) AS N FROM s GROUP BY split)
SELECT t.split, CASE WHEN P > 0 AND N > 0 THEN coalesce(wins, 0) / (P * N) END AS auc
FROM t LEFT JOIN w ON w.split = t.split"""

TRAPEZOID_AUC_SQL = _PAIR_AUC

ROC_PR_AREAS_SQL = f"""WITH pts AS ({ROC_POINTS_SQL}),
tot AS (SELECT split, sum(pos) AS P, sum(neg) AS N FROM pts GROUP BY split),
seg AS (
  SELECT pts.split, P, N,
    (cum_neg - coalesce(lag(cum_neg) OVER w, 0)) / N * (cum_pos + coalesce(lag(cum_pos) OVER w, 0)) / 2.0 / P AS roc,
    (cum_pos - coalesce(lag(cum_pos) OVER w, 0)) / P *
      (cum_pos / (cum_pos + cum_neg) + coalesce(lag(cum_pos) OVER w / (lag(cum_pos) OVER w + lag(cum_neg) OVER w),
                                                 cum_pos / (cum_pos + cum_neg))) / 2.0 AS pr
  FROM pts JOIN tot ON tot.split = pts.split
  WINDOW w AS (PARTITION BY pts.split ORDER BY score DESC)
)
SELECT split, CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(roc) END AS roc_area,
  CASE WHEN max(P) > 0 THEN sum(pr) END AS pr_area
FROM seg GROUP BY split"""

RMSE_SQL = f"SELECT split, count(*) AS rows, sqrt(avg((prediction - label) ^ 2)) AS rmse FROM ({_SPEND}) GROUP BY split"
MAE_SQL = f"SELECT split, count(*) AS rows, avg(abs(prediction - label)) AS mae FROM ({_SPEND}) GROUP BY split"

PAIR_COUNTING_METRICS_SQL = f"""WITH s AS ({_AGE}),
cells AS (SELECT split, label, prediction, count(*)::HUGEINT AS n FROM s GROUP BY ALL),
tp AS (SELECT split, sum(n * (n - 1) / 2) AS tp, sum(n) AS rows FROM cells GROUP BY split),
fg AS (SELECT split, sum(n * (n - 1) / 2) AS pf FROM (SELECT split, prediction, sum(n) AS n FROM cells GROUP BY ALL) GROUP BY split),
tg AS (SELECT split, sum(n * (n - 1) / 2) AS pt FROM (SELECT split, label, sum(n) AS n FROM cells GROUP BY ALL) GROUP BY split),
j AS (
  SELECT tp.split, tp.tp, pf - tp.tp AS fp, pt - tp.tp AS fn, rows * (rows - 1) / 2 AS total
  FROM tp JOIN fg USING (split) JOIN tg USING (split)
), r AS (
  SELECT *, total - tp - fp - fn AS tn,
    CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0 END AS p,
    CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0 END AS rc
  FROM j
)
SELECT split, tp::DECIMAL(38,0) AS tp, fp::DECIMAL(38,0) AS fp, fn::DECIMAL(38,0) AS fn, tn::DECIMAL(38,0) AS tn,
  p AS precision, rc AS recall, CASE WHEN p + rc > 0 THEN 2 * p * rc / (p + rc) ELSE 0 END AS f1,
  CASE WHEN total > 0 THEN (tp + tn)::DOUBLE / total END AS rand_index
FROM r"""

RANK_SCORE_SQL = """SELECT count(*) AS lists, avg(list_position(items, target) / len(items)) AS rank_score
FROM rec_lists WHERE target IS NOT NULL AND coalesce(list_position(items, target), 0) > 0"""

MEAN_RECIPROCAL_RANK_SQL = """SELECT count(*) AS lists,
  avg(CASE WHEN target IS NOT NULL AND coalesce(list_position(items, target), 0) > 0
           THEN 1.0 / list_position(items, target) ELSE 0.0 END) AS mrr
FROM rec_lists"""

MEAN_AVERAGE_PRECISION_SQL = """WITH c AS (SELECT list_id, list_filter(clicked, lambda x: x IS NOT NULL) AS c FROM rec_lists),
e AS (SELECT list_id, generate_subscripts(c, 1) AS i, unnest(c) AS p FROM c),
ap AS (SELECT c.list_id, CASE WHEN len(c.c) > 0 THEN coalesce(sum(e.i / e.p), 0) / len(c.c) ELSE 0.0 END AS ap
       FROM c LEFT JOIN e ON e.list_id = c.list_id GROUP BY c.list_id, c.c)
SELECT count(*) AS lists, avg(ap) AS map FROM ap"""

NDCG_SQL = """WITH r AS (SELECT list_id, user_id, list_transform(relevance, lambda x: coalesce(x, 0)) AS rel FROM rec_lists
                    WHERE relevance IS NOT NULL),
e AS (SELECT list_id, generate_subscripts(rel, 1) AS i, unnest(rel) AS g FROM r),
s AS (SELECT list_id, generate_subscripts(list_sort(rel, 'DESC'), 1) AS i, unnest(list_sort(rel, 'DESC')) AS g FROM r),
dcg AS (SELECT list_id, sum((2 ^ g - 1) / ln(1 + i)) AS d FROM e GROUP BY list_id),
idcg AS (SELECT list_id, sum((2 ^ g - 1) / ln(1 + i)) AS d FROM s GROUP BY list_id)
SELECT r.list_id, r.user_id, CASE WHEN coalesce(idcg.d, 0) > 0 THEN dcg.d / idcg.d ELSE 0.0 END AS ndcg
FROM r LEFT JOIN dcg ON dcg.list_id = r.list_id LEFT JOIN idcg ON idcg.list_id = r.list_id"""

INTRA_LIST_SIMILARITY_SQL = """WITH e AS (SELECT user_id, unnest(pair_sims) AS s FROM rec_lists)
SELECT user_id, count(s) AS pairs, sum(s) / count(s) AS plain, 2 * sum(s) / count(s) AS doubled
FROM e GROUP BY user_id HAVING count(s) > 0"""

INTRA_LIST_SIMILARITY_OVERALL_SQL = f"""WITH u AS ({INTRA_LIST_SIMILARITY_SQL})
SELECT count(*) AS users, avg(plain) AS plain, avg(doubled) AS doubled FROM u"""

CATALOG_COVERAGE_SQL = f"""WITH e AS (SELECT unnest(items) AS item, generate_subscripts(items, 1) AS pos FROM rec_lists),
b AS (SELECT item, min(pos) AS first FROM e WHERE item IS NOT NULL GROUP BY item)
SELECT count(*) FILTER (WHERE first <= {COVERAGE_TOP_N}) AS top_items, count(*) AS all_items,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE first <= {COVERAGE_TOP_N}) / count(*) END AS coverage FROM b"""

PUBLISHED_ACCURACY_BY_DAY_SQL = """SELECT ds, 'sex' AS target, count(*) FILTER (WHERE real_sex <> -1) AS labelled,
  count(*) FILTER (WHERE real_sex <> -1 AND model_sex = real_sex) AS correct,
  CASE WHEN count(*) FILTER (WHERE real_sex <> -1) > 0 THEN
    count(*) FILTER (WHERE real_sex <> -1 AND model_sex = real_sex) / count(*) FILTER (WHERE real_sex <> -1) END AS accuracy
FROM published_results GROUP BY ds
UNION ALL
SELECT ds, 'age', count(*) FILTER (WHERE label_age <> -1),
  count(*) FILTER (WHERE label_age <> -1 AND model_age = label_age),
  CASE WHEN count(*) FILTER (WHERE label_age <> -1) > 0 THEN
    count(*) FILTER (WHERE label_age <> -1 AND model_age = label_age) / count(*) FILTER (WHERE label_age <> -1) END
FROM published_results GROUP BY ds"""
