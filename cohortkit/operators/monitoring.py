"""What published predictions and model features look like: changes between days, drift, and audiences' interests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import text_to_int, trim_ws
from ..sources.tagstore import scan_tag_store, user_key

AUDIENCE = ("model_sex", "model_age")


def prediction_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """(target, before_class, after_class, users): users by their predicted classes on two days.

    A user who is published on one day only has null as the other's class.
    """
    one, other = (day.select("uid", *(F.col(c).alias(f"{name}_{c}") for c in AUDIENCE)) for day, name in ((before, "before"), (after, "after")))
    pairs = one.join(other, "uid", "full").groupBy("before_model_sex", "after_model_sex", "before_model_age", "after_model_age").count()
    targets = F.array(*(F.struct(F.lit(target).alias("target"), F.col(f"before_{c}").alias("before_class"), F.col(f"after_{c}").alias("after_class"))
                        for target, c in zip(("sex", "age"), AUDIENCE)))
    return pairs.select("count", F.inline(targets)).groupBy("target", "before_class", "after_class").agg(F.sum("count").alias("users"))


def feature_drift(before: DataFrame, after: DataFrame, names: list[str]) -> DataFrame:
    """(feature, mean_before, mean_after, distance) for each of ``names``: how far its distribution moved.

    ``distance`` is the greatest difference between the shares of rows up to
    any value, exact over all values, with null as 0. Values are counted
    first. Their running counts are taken within ranges of values and over
    the ranges, so no task has to sort all values of a feature. Means and
    distances are null for a day without rows.
    """
    def values(day: DataFrame, n_before: int) -> DataFrame:
        numbers = day.select(*(F.coalesce(F.col(name).cast("double"), F.lit(0.0)).alias(name) for name in names))
        return numbers.unpivot([], names, "feature", "value").withColumn("old", F.lit(n_before))

    counts = values(before, 1).union(values(after, 0)).groupBy("feature", "value").agg(
        F.sum("old").alias("before"), F.sum(1 - F.col("old")).alias("after"))
    # ranges widen with the size of the values and keep their order
    counts = counts.withColumn("range", F.floor(16 * F.signum("value") * F.log1p(F.abs("value"))))
    earlier = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    feature = Window.partitionBy("feature")
    sums = {f"{sums}_{day}": (F.sum(day) if sums == "n" else F.sum(F.col("value") * F.col(day))) for day in ("before", "after") for sums in ("n", "total")}
    ranges = counts.groupBy("feature", "range").agg(*(c.alias(name) for name, c in sums.items())).select(
        "feature", "range", *(F.coalesce(F.sum(f"n_{day}").over(earlier), F.lit(0)).alias(f"below_{day}") for day in ("before", "after")),
        *(F.sum(name).over(feature).alias(name) for name in sums))
    within = Window.partitionBy("feature", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)

    def share(day: str) -> Column:
        return (F.col(f"below_{day}") + F.sum(day).over(within)) / F.nullif(f"n_{day}", F.lit(0))

    # Every value has its range. An inner join would filter one side's values before they are counted, and so count them twice.
    found = counts.join(ranges, ["feature", "range"], "left").withColumn("apart", F.abs(share("before") - share("after"))).groupBy("feature").agg(
        *(F.first(F.col(f"total_{day}") / F.nullif(f"n_{day}", F.lit(0))).alias(f"mean_{day}") for day in ("before", "after")),
        F.max("apart").alias("distance"))
    every = before.sparkSession.createDataFrame([(name,) for name in names], "feature string")
    return every.join(found, "feature", "left")


def audience_interests(results: DataFrame, *stores: DataFrame) -> DataFrame:
    """(model_sex, model_age, tag, users, share, lift): tags of each predicted audience, compared with all users.

    ``results`` has one row per user. A tag counts once per user, wherever
    it stands in the interest stores.
    """
    tags = None
    for store in stores:
        own = scan_tag_store(store).select("key", F.explode(F.concat("c", "k")["tag"]).alias("tag"))
        tags = own if tags is None else tags.union(own)
    tags = tags.where("tag is not null").distinct()
    audiences = results.groupBy(*AUDIENCE).agg(F.count("*").alias("size"))
    everyone = audiences.agg(F.sum("size").alias("everyone"))
    counts = results.select(*AUDIENCE, user_key(F.col("uid")).alias("key")).join(tags, "key").groupBy(*AUDIENCE, "tag").agg(
        F.count("*").alias("users"))
    share = F.col("users") / F.col("size")
    with_tag = F.sum("users").over(Window.partitionBy("tag"))
    # one row of totals beside each of the few audiences
    sizes = audiences.withColumn("one", F.lit(1)).join(everyone.withColumn("one", F.lit(1)), "one").drop("one")
    return counts.withColumn("with_tag", with_tag).join(sizes, [*AUDIENCE]).select(
        *AUDIENCE, "tag", "users", share.alias("share"), (share / (F.col("with_tag") / F.col("everyone"))).alias("lift"))


def recommend_items(results: DataFrame, lists: DataFrame, top: int = 10) -> DataFrame:
    """(uid, items): for each row of ``results``, the items most clicked by the user's audience that the user hasn't clicked.

    An item's popularity is the number of different users in the audience
    that clicked it; equally popular items are ordered by code. Users
    without clicks share their audience's list. The others look down the
    list as far as their own clicks can push them, so the work grows with
    the number of clicks.
    """
    users = results.select("uid", *AUDIENCE, text_to_int(trim_ws(F.col("uid"))).cast("long").alias("user_id"))
    position = F.col("position")
    clicks = lists.select("user_id", "items", F.explode("clicked").alias("position")).where(position.between(1, F.size("items"))).select(
        "user_id", F.get("items", position - 1).alias("item")).where("item is not null").distinct()
    ranked = users.join(clicks, "user_id").groupBy(*AUDIENCE, "item").agg(F.countDistinct("user_id").alias("popularity")).withColumn(
        "rank", F.row_number().over(Window.partitionBy(*AUDIENCE).orderBy(F.desc("popularity"), "item")))

    def in_order(found: DataFrame, *keys: str) -> DataFrame:
        items = F.slice(F.array_sort(F.collect_list(F.struct("rank", "item"))), 1, top)["item"]
        return found.groupBy(*keys).agg(items.alias("items"))

    shared = in_order(ranked.where(F.col("rank") <= top), *AUDIENCE)
    clicked = clicks.groupBy("user_id").agg(F.count("*").alias("n"))
    looked_at = users.join(clicked, "user_id").withColumn("rank", F.explode(F.sequence(F.lit(1), (F.col("n") + top).cast("int"))))
    own = in_order(looked_at.join(ranked, [*AUDIENCE, "rank"]).join(clicks, ["user_id", "item"], "left_anti"), "uid")
    nothing = F.array().cast("array<string>")
    has_clicks = clicked.select("user_id", F.lit(True).alias("has_clicks"))
    return (users.join(has_clicks, "user_id", "left").join(shared, [*AUDIENCE], "left").join(own.withColumnRenamed("items", "own"), "uid", "left")
            .select("uid", F.coalesce(F.when(F.col("has_clicks"), F.col("own")).otherwise(F.col("items")), nothing).alias("items")))
