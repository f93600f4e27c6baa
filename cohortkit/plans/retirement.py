"""Closing a product.

The SQL constant states the same counts over views of the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import retirement as ret
from ..sources import partitions as parts
from ..sources.tables import load_table
from .workspace import run_dir

CLOSED_TENANT = "fjord"


def close_tenant(spark: SparkSession, tables: dict[str, DataFrame], tenant: str, where: str) -> DataFrame:
    """Store every table without the closed product's rows and without users who use no other one.

    The new tables go to ``where``/name; the given ones aren't touched, so a
    run that fails can be repeated, and whoever owns the old tables deletes
    them after the switch. The same holds for the product's saved models.
    Returns (table_name, removed, kept) for each table.
    """
    leaving = parts.stage_parquet(ret.leaving_users(tables, tenant), f"{where}/leaving_users")
    report = []
    for name, table in tables.items():
        kept = parts.stage_parquet(ret.without_tenant(table, name, tenant, leaving), f"{where}/{name}").count()
        report.append((name, table.count() - kept, kept))
    return spark.createDataFrame(report, "table_name string, removed long, kept long")


def retire_tenant(spark: SparkSession, root: str) -> DataFrame:
    """Rows removed and kept in every table when a product closes."""
    tables = {name: load_table(spark, root, name) for name in ret.USER_KEYS}
    return close_tenant(spark, tables, CLOSED_TENANT, run_dir(spark, "retire_tenant"))


def _retire_sql() -> str:
    trim = lambda c: rf"regexp_replace({c}, '^\s+|\s+$', '', 'g')"
    seen = " UNION ALL ".join(f"SELECT tenant, {trim('uid')} AS uid FROM {t}" for t in ret.TENANT_TABLES)
    gone = {t: f"tenant = '{CLOSED_TENANT}' OR {trim('uid')} IN (SELECT uid FROM leaving)" for t in ret.TENANT_TABLES}
    gone |= {t: f"{trim('uid')} IN (SELECT uid FROM leaving)" for t in ("published_results", "holdout_scores")}
    gone |= {t: "key IN (SELECT unhex(md5(uid)) FROM leaving)" for t in ("news_interest", "video_interest")}
    gone["rec_lists"] = "user_id IN (SELECT TRY_CAST(uid AS INTEGER) FROM leaving WHERE regexp_full_match(uid, '[+-]?[0-9]+'))"
    gone["feature_lines"] = f"starts_with(ds, '{CLOSED_TENANT}_') OR {trim('split_part(line, chr(1), 1)')} IN (SELECT uid FROM leaving)"
    counts = "\nUNION ALL ".join(
        f"SELECT '{t}' AS table_name, count(*) FILTER (gone) AS removed, count(*) FILTER (NOT gone) AS kept "
        f"FROM (SELECT coalesce({rule}, false) AS gone FROM {t})" for t, rule in gone.items())
    return f"""WITH seen AS ({seen}), leaving AS (
  SELECT uid FROM seen WHERE uid <> '' GROUP BY uid HAVING min(tenant) = '{CLOSED_TENANT}' AND max(tenant) = '{CLOSED_TENANT}'
)
{counts}"""


RETIRE_TENANT_SQL = _retire_sql()
