"""Interest-tag jobs over ``news_interest``, ``video_interest`` and ``published_results``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import tags as tg
from ..sources import partitions as parts
from ..sources.tables import load_table, scan_partition
from ..sources.tagstore import scan_tag_store as scan
from .workspace import run_dir

DATA_DAY = "2026-05-28"


def scan_tag_store(spark: SparkSession, root: str) -> DataFrame:
    """The news interest store with null tag cells as empty lists."""
    return scan(load_table(spark, root, "news_interest"))


def top_tags_per_source(spark: SparkSession, root: str) -> DataFrame:
    """Each news-store user's top ten weighted tags."""
    return tg.top_tags_per_source(load_table(spark, root, "news_interest"))


def merge_top_tags(spark: SparkSession, root: str) -> DataFrame:
    """Top ten tag names merged from both stores for users present in both."""
    return tg.merge_top_tags(load_table(spark, root, "news_interest"), load_table(spark, root, "video_interest"))


def merge_top_tags_full(spark: SparkSession, root: str) -> DataFrame:
    """Top ten distinct tag names merged from both stores for users present in either."""
    return tg.merge_top_tags_full(load_table(spark, root, "news_interest"), load_table(spark, root, "video_interest"))


def refresh_tags_into(
    spark: SparkSession, results_day: DataFrame, news: DataFrame, video: DataFrame,
    table_path: str, ds: str, staging_path: str, key: str = "uid",
) -> DataFrame:
    """Rewrite one day's results with merged top tags and overwrite that day's partition.

    The rewritten rows are staged as Parquet first, so the partition can be
    overwritten even when it is also the source being read. ``key`` names
    the user key column whose MD5 digest is the store key.
    """
    cols = [n for n, _ in parts.result_columns(key)]
    merged = tg.merge_top_tags(news, video)
    rewritten = tg.enrich_by_hashed_key(results_day.select(*cols), merged, uid=key)
    staged = parts.stage_parquet(rewritten, staging_path)
    parts.overwrite_partition(staged, table_path, ds)
    return parts.read_partition(spark, table_path, ds, parts.results_ddl(key)).drop("ds")


def refresh_interest_tags(spark: SparkSession, root: str) -> DataFrame:
    """The last published day rewritten with merged interest tags, staged then overwritten."""
    out = run_dir(spark, "refresh_interest_tags")
    day = scan_partition(load_table(spark, root, "published_results"), DATA_DAY)
    return refresh_tags_into(
        spark, day, load_table(spark, root, "news_interest"), load_table(spark, root, "video_interest"),
        f"{out}/results", DATA_DAY, f"{out}/staging",
    )


# ---- portable SQL statements of the same results --------------------------------

def top_tags_sql(store: str) -> str:
    """SQL of one store's per-user top ten tags."""
    return f"""SELECT key, CASE WHEN len(coalesce(k, [])) >= 10 THEN coalesce(k, [])[1:10]
  ELSE list_transform(list_sort(list_transform(coalesce(c, []) || coalesce(k, []),
         lambda x, i: {{'nw': x.weight IS NULL, 'w': -x.weight, 'p': i, 'v': x}})), lambda s: s.v)[1:10] END AS tags
FROM {store}"""


_MERGED = f"""a AS ({top_tags_sql('news_interest')}), b AS ({top_tags_sql('video_interest')})"""
_SORTED_NAMES = (
    "list_transform(list_sort(list_transform({x}, lambda x, i: {{'nw': x.weight IS NULL, 'w': -x.weight, 'p': i, 'v': x}})),"
    " lambda s: s.v.tag)"
)

SCAN_TAG_STORE_SQL = (
    "SELECT key, coalesce(c, []::STRUCT(tag VARCHAR, weight DOUBLE)[]) AS c, "
    "coalesce(k, []::STRUCT(tag VARCHAR, weight DOUBLE)[]) AS k FROM news_interest"
)
TOP_TAGS_PER_SOURCE_SQL = top_tags_sql("news_interest")
MERGE_TOP_TAGS_SQL = (
    f"WITH {_MERGED} SELECT a.key, {_SORTED_NAMES.format(x='a.tags || b.tags')}[1:10] AS tags "
    "FROM a JOIN b ON a.key = b.key"
)
MERGE_TOP_TAGS_FULL_SQL = f"""WITH {_MERGED},
m AS (SELECT coalesce(a.key, b.key) AS key, {_SORTED_NAMES.format(x='coalesce(a.tags, []) || coalesce(b.tags, [])')} AS names
      FROM a FULL JOIN b ON a.key = b.key),
e AS (SELECT key, unnest(names) AS name, generate_subscripts(names, 1) AS pos FROM m),
f AS (SELECT key, name, min(pos) AS pos FROM e GROUP BY key, name)
SELECT m.key, coalesce((SELECT list(name ORDER BY pos) FROM f WHERE f.key = m.key), [])[1:10] AS tags FROM m"""
REFRESH_INTEREST_TAGS_SQL = f"""WITH {_MERGED},
m AS (SELECT a.key, {_SORTED_NAMES.format(x='a.tags || b.tags')}[1:10] AS tags FROM a JOIN b ON a.key = b.key)
SELECT r.uid, r.real_sex, r.real_age, r.label_age, r.model_sex, r.model_age, coalesce(m.tags, r.game_label) AS game_label
FROM published_results r LEFT JOIN m ON m.key = unhex(md5(r.uid)) WHERE r.ds = '{DATA_DAY}'"""
