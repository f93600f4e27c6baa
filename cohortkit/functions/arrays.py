"""Statistics over numeric arrays, evaluated per row with built-in higher-order functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def non_null(a: Column) -> Column:
    """The array without its null elements."""
    return F.array_compact(a)


def array_count(a: Column) -> Column:
    """Number of non-null elements (null for a null array)."""
    return F.array_size(non_null(a))


def array_sum(a: Column) -> Column:
    """Sum of the non-null elements as double (0 for an empty array, null for a null array)."""
    return F.aggregate(non_null(a), F.lit(0.0), lambda acc, x: acc + x.cast("double"))


def array_mean(a: Column) -> Column:
    """Mean of the non-null elements; null when there are none."""
    n = array_count(a)
    return F.when(n > 0, array_sum(a) / n)


def array_pop_std(a: Column) -> Column:
    """Population standard deviation (divide by the count) of the non-null elements.

    One pass of Welford's update keeps it linear in the array length and
    numerically stable. Null when there are no elements.
    """
    init = F.struct(
        F.lit(0).cast("bigint").alias("n"), F.lit(0.0).alias("m"), F.lit(0.0).alias("s")
    )

    def step(acc: Column, x: Column) -> Column:
        xd = x.cast("double")
        n1 = acc["n"] + 1
        d = xd - acc["m"]
        m1 = acc["m"] + d / n1
        return F.struct(n1.alias("n"), m1.alias("m"), (acc["s"] + d * (xd - m1)).alias("s"))

    def finish(acc: Column) -> Column:
        return F.when(acc["n"] > 0, F.sqrt(acc["s"] / acc["n"]))

    return F.aggregate(non_null(a), init, step, finish)


def array_stats(a: Column, null_array_is_null: bool = False) -> dict[str, Column]:
    """min, max (element type), avg and std (double) of ``a``'s non-null elements.

    An empty or all-null array gives 0 for all four. A null array gives 0
    too, or null when ``null_array_is_null`` is set.
    """
    stats = {
        "min": F.coalesce(F.array_min(a), F.lit(0).cast("bigint")),
        "max": F.coalesce(F.array_max(a), F.lit(0).cast("bigint")),
        "avg": F.coalesce(array_mean(a), F.lit(0.0)),
        "std": F.coalesce(array_pop_std(a), F.lit(0.0)),
    }
    if null_array_is_null:
        stats = {k: F.when(a.isNotNull(), v) for k, v in stats.items()}
    return stats


def counted_stats(counts: Column) -> dict[str, Column]:
    """``array_stats`` of an array that is given as a map from each value to its number of copies."""
    init = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0.0).alias("m"), F.lit(0.0).alias("s"))

    def step(acc: Column, x: Column) -> Column:
        n1 = acc["n"] + x["value"]
        d = x["key"].cast("double") - acc["m"]
        m1 = acc["m"] + d * x["value"] / n1
        return F.struct(n1.alias("n"), m1.alias("m"), (acc["s"] + x["value"] * d * (x["key"] - m1)).alias("s"))

    def over(finish) -> Column:
        return F.coalesce(F.aggregate(F.map_entries(counts), init, step, finish), F.lit(0.0))

    return {
        "min": F.coalesce(F.array_min(F.map_keys(counts)), F.lit(0).cast("bigint")),
        "max": F.coalesce(F.array_max(F.map_keys(counts)), F.lit(0).cast("bigint")),
        "avg": over(lambda acc: acc["m"]),
        "std": over(lambda acc: F.when(acc["n"] > 0, F.sqrt(acc["s"] / acc["n"]))),
    }


def size_or_minus_one(a: Column) -> Column:
    """Element count with repeats and nulls; -1 for a null array.

    Independent of the session's ``sizeOfNull`` and ANSI settings.
    """
    return F.when(a.isNull(), F.lit(-1)).otherwise(F.array_size(a)).cast("int")
