"""Top interest tags per user and their merge across the news and video stores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tagstore import scan_tag_store, user_key

TOP_N = 10


def stable_by_weight_desc(tags: Column) -> Column:
    """Sort (tag, weight) pairs by weight descending; equal weights keep their order, null weights last."""
    keyed = F.transform(
        tags,
        lambda x, i: F.struct(
            x["weight"].isNull().alias("nw"), (-x["weight"]).alias("w"), i.alias("pos"), x.alias("v")
        ),
    )
    return F.transform(F.sort_array(keyed), lambda s: s["v"])


def top_tags_column(c: Column, k: Column, n: int = TOP_N) -> Column:
    """A full keyword list (n or more) wins in stored order; else c ++ k by weight, first n."""
    return F.when(F.size(k) >= n, F.slice(k, 1, n)).otherwise(
        F.slice(stable_by_weight_desc(F.concat(c, k)), 1, n)
    )


def top_tags_per_source(store: DataFrame, n: int = TOP_N) -> DataFrame:
    """Each store row's top ``n`` weighted tags (a full keyword list wins)."""
    s = scan_tag_store(store)
    return s.select("key", top_tags_column(F.col("c"), F.col("k"), n).alias("tags"))


def _names(tags: Column) -> Column:
    return F.transform(tags, lambda x: x["tag"])


def merge_top_tags(
    news: DataFrame, video: DataFrame, n: int = TOP_N, how: str = "inner", distinct: bool = False
) -> DataFrame:
    """News then video top tags per key, stably sorted by weight descending, first ``n`` names.

    ``how="inner"`` keeps keys present in both stores; ``how="full"``
    keeps keys in either (a missing side counts as empty). With
    ``distinct`` each name is kept only at its first place; otherwise a
    name may repeat.
    """
    empty = F.array().cast("array<struct<tag:string,weight:double>>")
    a = top_tags_per_source(news, n).withColumnRenamed("tags", "_a")
    b = top_tags_per_source(video, n).withColumnRenamed("tags", "_b")
    merged = stable_by_weight_desc(F.concat(F.coalesce(F.col("_a"), empty), F.coalesce(F.col("_b"), empty)))
    names = _names(merged)
    if distinct:
        names = F.array_distinct(names)
    return a.join(b, "key", how).select("key", F.slice(names, 1, n).alias("tags"))


def merge_top_tags_full(news: DataFrame, video: DataFrame, n: int = TOP_N) -> DataFrame:
    """Keys in either store: merged by weight, each name kept at its first place, first n names."""
    return merge_top_tags(news, video, n, how="full", distinct=True)


def enrich_by_hashed_key(results: DataFrame, tags: DataFrame, uid: str = "uid", column: str = "game_label") -> DataFrame:
    """Replace ``column`` by the user's tag list when the uid's MD5 key has one (even an empty one)."""
    keyed = results.withColumn("_key", user_key(F.col(uid)))
    t = tags.select(F.col("key").alias("_key"), F.col("tags").alias("_tags"))
    out = keyed.join(t, "_key", "left")
    return out.select(
        *[F.coalesce(F.col("_tags"), F.col(column)).alias(column) if c == column else F.col(c) for c in results.columns]
    )
