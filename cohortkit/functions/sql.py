"""SQL-callable functions for queries written in Spark SQL.

The four array statistics are registered as SQL temporary functions whose
bodies are built-in expressions, so SQL over profile tables calls them by
name without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# name -> body over parameter a ARRAY<BIGINT>; a null array gives null,
# an empty or all-null array gives 0.
_BODIES = {
    "min_value": ("BIGINT", "CASE WHEN a IS NULL THEN NULL ELSE coalesce(array_min(a), 0L) END"),
    "max_value": ("BIGINT", "CASE WHEN a IS NULL THEN NULL ELSE coalesce(array_max(a), 0L) END"),
    "avg_value": (
        "DOUBLE",
        "CASE WHEN a IS NULL THEN NULL WHEN size(array_compact(a)) = 0 THEN 0D "
        "ELSE aggregate(array_compact(a), 0D, (s, x) -> s + CAST(x AS DOUBLE)) / size(array_compact(a)) END",
    ),
    "variance_of_mean": (
        "DOUBLE",
        "CASE WHEN a IS NULL THEN NULL ELSE aggregate(array_compact(a), "
        "named_struct('n', 0L, 'm', 0D, 's', 0D), "
        "(acc, x) -> named_struct('n', acc.n + 1, "
        "'m', acc.m + (CAST(x AS DOUBLE) - acc.m) / (acc.n + 1), "
        "'s', acc.s + (CAST(x AS DOUBLE) - acc.m) * "
        "(CAST(x AS DOUBLE) - (acc.m + (CAST(x AS DOUBLE) - acc.m) / (acc.n + 1)))), "
        "acc -> CASE WHEN acc.n = 0 THEN 0D ELSE sqrt(acc.s / acc.n) END) END",
    ),
}


def register_array_stats(spark: SparkSession) -> list[str]:
    """Register ``min_value``, ``max_value``, ``avg_value`` and ``variance_of_mean``.

    ``variance_of_mean`` returns the population standard deviation; the name
    is kept for existing SQL.
    """
    for name, (ret, body) in _BODIES.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(a ARRAY<BIGINT>) RETURNS {ret} RETURN {body}"
        )
    return list(_BODIES)
