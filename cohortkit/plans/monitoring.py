"""Jobs that watch published predictions and model features, and put the predictions to use.

The SQL constants state the same results over views of the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import monitoring as mon
from ..operators.features import wide_features
from ..sources.tables import load_table, scan_partition
from ..spec import WIDE
from .profile import feature_columns_sql

BEFORE, AFTER = "2026-05-27", "2026-05-28"


def _published(spark: SparkSession, root: str, day: str) -> DataFrame:
    return scan_partition(load_table(spark, root, "published_results"), day)


def prediction_changes(spark: SparkSession, root: str) -> DataFrame:
    """How many users kept or changed their predicted class between two days, appeared or vanished."""
    return mon.prediction_changes(_published(spark, root, BEFORE), _published(spark, root, AFTER))


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each feature's distribution over all users moved between two snapshot days."""
    profile = load_table(spark, root, "user_profile")
    # rows that share a user and a day are copies
    days = (wide_features(scan_partition(profile, day)).dropDuplicates(["uid"]) for day in (BEFORE, AFTER))
    return mon.feature_drift(*days, WIDE.names)


def audience_interests(spark: SparkSession, root: str) -> DataFrame:
    """The interest tags that each predicted audience favours over the average user."""
    return mon.audience_interests(_published(spark, root, AFTER), load_table(spark, root, "news_interest"), load_table(spark, root, "video_interest"))


def recommend_items(spark: SparkSession, root: str) -> DataFrame:
    """Ten items for every user that the user's predicted audience clicks most and the user hasn't clicked."""
    return mon.recommend_items(_published(spark, root, AFTER), load_table(spark, root, "rec_lists"))


PREDICTION_CHANGES_SQL = f"""WITH b AS (SELECT * FROM published_results WHERE ds = '{BEFORE}'),
a AS (SELECT * FROM published_results WHERE ds = '{AFTER}')
SELECT 'sex' AS target, b.model_sex AS before_class, a.model_sex AS after_class, count(*) AS users
FROM b FULL JOIN a ON a.uid = b.uid GROUP BY ALL
UNION ALL SELECT 'age', b.model_age, a.model_age, count(*) FROM b FULL JOIN a ON a.uid = b.uid GROUP BY ALL"""

FEATURE_DRIFT_SQL = f"""WITH f AS (
  SELECT DISTINCT ON (ds, uid) uid, ds, {", ".join(feature_columns_sql(WIDE))} FROM user_profile WHERE ds IN ('{BEFORE}', '{AFTER}')
), v AS (
  UNPIVOT (SELECT ds, {", ".join(f"coalesce({n}, 0)::DOUBLE AS {n}" for n in WIDE.names)} FROM f)
  ON {", ".join(WIDE.names)} INTO NAME feature VALUE value
), c AS (
  SELECT feature, value, count(*) FILTER (WHERE ds = '{BEFORE}') AS b, count(*) FILTER (WHERE ds = '{AFTER}') AS a FROM v GROUP BY ALL
), r AS (
  SELECT *, sum(b) OVER upto AS cb, sum(a) OVER upto AS ca, sum(b) OVER whole AS nb, sum(a) OVER whole AS na
  FROM c WINDOW upto AS (PARTITION BY feature ORDER BY value), whole AS (PARTITION BY feature)
)
SELECT feature, sum(value * b) / max(nb) AS mean_before, sum(value * a) / max(na) AS mean_after, max(abs(cb / nb - ca / na)) AS distance
FROM r GROUP BY feature"""

AUDIENCE_INTERESTS_SQL = f"""WITH tags AS (
  SELECT DISTINCT key, unnest(list_transform(list_concat(coalesce(c, []), coalesce(k, [])), lambda x: x.tag)) AS tag
  FROM (FROM news_interest UNION ALL FROM video_interest)
), u AS (SELECT *, count(*) OVER (PARTITION BY model_sex, model_age) AS size, count(*) OVER () AS everyone
         FROM published_results WHERE ds = '{AFTER}'
), n AS (SELECT model_sex, model_age, tag, count(*) AS users, users / any_value(size) AS share, any_value(everyone) AS everyone
         FROM u JOIN tags ON tags.key = unhex(md5(uid)) WHERE tag IS NOT NULL GROUP BY ALL)
SELECT model_sex, model_age, tag, users, share, share / (sum(users) OVER (PARTITION BY tag) / everyone) AS lift FROM n"""

RECOMMEND_ITEMS_SQL = f"""WITH u AS (
  SELECT uid, model_sex AS s, model_age AS a, TRY_CAST(regexp_replace(uid, '^\\s+|\\s+$', '', 'g') AS BIGINT) AS id
  FROM published_results WHERE ds = '{AFTER}'
), c AS (
  SELECT DISTINCT user_id AS id, items[p] AS item FROM (SELECT user_id, items, unnest(clicked) AS p FROM rec_lists)
  WHERE p BETWEEN 1 AND len(items) AND items[p] IS NOT NULL
), p AS (SELECT s, a, item, count(DISTINCT id) AS n FROM u JOIN c USING (id) GROUP BY ALL
), r AS (
  SELECT uid, item, row_number() OVER (PARTITION BY uid ORDER BY n DESC, item) AS place
  FROM u JOIN p USING (s, a) ANTI JOIN c ON c.id = u.id AND c.item = p.item
)
SELECT u.uid, coalesce(list(item ORDER BY place) FILTER (WHERE place <= 10), []) AS items FROM u LEFT JOIN r USING (uid) GROUP BY u.uid"""
