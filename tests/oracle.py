"""Comparison of a Spark result with rows from DuckDB over the same Parquet tables."""

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = (
    "user_events", "payment_traits", "user_profile", "registration", "news_interest", "video_interest",
    "published_results", "holdout_scores", "rec_lists", "feature_lines",
)


def duck(root):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else norm(float(v))
    if isinstance(v, dt.datetime):
        return round(v.timestamp(), 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if hasattr(v, "toArray"):
        return tuple(norm(float(x)) for x in v.toArray())
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql):
    rel = con.sql(sql)
    return [c for c in rel.columns], [tuple(norm(x) for x in r) for r in rel.fetchall()]


def assert_same(df, con, sql, limit=5):
    cols, expected = duck_rows(con, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    got = spark_rows(df)
    cg, ce = Counter(got), Counter(expected)
    if cg != ce:
        extra = list((cg - ce).elements())[:limit]
        missing = list((ce - cg).elements())[:limit]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected\nunexpected: {extra}\nmissing: {missing}"
        )
