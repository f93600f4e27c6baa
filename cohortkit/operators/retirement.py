"""What has to go when a product closes: its own rows, and all rows of users who use no other product."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.codes import text_to_int, trim_ws
from .activity import clean_uid

# Tables that tell which products a user uses.
TENANT_TABLES = ("user_events", "user_profile", "registration", "payment_traits")

# Each table's user key, and the same key made from a trimmed uid.
USER_KEYS = {
    **dict.fromkeys((*TENANT_TABLES, "published_results", "holdout_scores"), (lambda: trim_ws(F.col("uid")), lambda uid: uid)),
    "rec_lists": (lambda: F.col("user_id"), lambda uid: text_to_int(uid).cast("long")),
    "feature_lines": (lambda: trim_ws(F.substring_index("line", "\x01", 1)), lambda uid: uid),
    **dict.fromkeys(("news_interest", "video_interest"), (lambda: F.col("key"), lambda uid: F.unhex(F.md5(uid)))),
}


def leaving_users(tables: dict[str, DataFrame], tenant: str) -> DataFrame:
    """The trimmed uids that occur with ``tenant`` and with no other product in any of ``TENANT_TABLES``."""
    seen = reduce(DataFrame.unionAll, (tables[t].select(clean_uid(F.col("uid")).alias("uid"), "tenant") for t in TENANT_TABLES))
    products = seen.where("uid is not null").groupBy("uid").agg(F.min("tenant").alias("first"), F.max("tenant").alias("last"))
    return products.where((F.col("first") == tenant) & (F.col("last") == tenant)).select("uid")


def _rows_of(name: str, tenant: str) -> Column:
    """Whether a row belongs to the product itself."""
    if name in TENANT_TABLES:
        return F.col("tenant").eqNullSafe(tenant)
    if name == "feature_lines":
        return F.coalesce(F.col("ds").startswith(f"{tenant}_"), F.lit(False))
    return F.lit(False)


def without_tenant(table: DataFrame, name: str, tenant: str, leaving: DataFrame) -> DataFrame:
    """The rows of table ``name`` that stay when ``tenant`` closes; rows without a user key stay unless they are the product's."""
    own_key, key_of = USER_KEYS[name]
    gone = leaving.select(key_of(F.col("uid")).alias("_gone"))
    return table.where(~_rows_of(name, tenant)).join(gone, own_key() == F.col("_gone"), "left_anti")
