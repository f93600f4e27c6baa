"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.plans.workspace import run_dir


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder and read back, so lost executors cost no recomputation."""
    path = run_dir(df.sparkSession, "steps")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _point_to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """One star step: every node's neighbours are linked to the smallest node among them and itself.

    ``both_ways`` looks at all neighbours and moves only the larger ones;
    otherwise only smaller neighbours count, and the node moves along.
    """
    around = links.union(links.select("low", "high")) if both_ways else links
    smallest = around.groupBy("high").agg(F.min("low").alias("least"))
    moved = around.join(smallest, "high")
    if both_ways:
        return moved.where("low > high").select(
            F.col("low").alias("high"), F.least("least", "high").alias("low")).distinct()
    return (moved.where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
            .union(smallest.select("high", F.col("least").alias("low"))).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``: the component is its smallest reachable node.

    Alternates large-star and small-star steps until the links stop
    changing. The number of rounds grows with the logarithm of the longest
    chain, and no step gathers a node's neighbours in one place.
    """
    links = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    before = None
    while True:
        links = materialize(_point_to_smallest(_point_to_smallest(links, both_ways=True), both_ways=False))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                links.select("low", "low").distinct())
        before = state
