"""Interest stores: one row per hashed user key with two weighted tag lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TAG_LIST = "array<struct<tag:string,weight:double>>"


def user_key(uid: Column) -> Column:
    """The store key of a user: the 16-byte MD5 digest of the uid's UTF-8 text."""
    return F.unhex(F.md5(uid.cast("string")))


def _tag_list(store: DataFrame, column: str) -> Column:
    """A cell as a tag list; text cells hold it as JSON, and anything else in them counts as null."""
    cell = F.col(column)
    if store.schema[column].dataType.simpleString() == "string":
        cell = F.from_json(cell, TAG_LIST)
    return F.coalesce(cell.cast(TAG_LIST), F.array().cast(TAG_LIST)).alias(column)


def scan_tag_store(store: DataFrame) -> DataFrame:
    """key, c and k with a null cell as an empty list; order, repeats and values kept.

    Cells are arrays of (tag, weight), or JSON text of such arrays.
    """
    return store.select("key", _tag_list(store, "c"), _tag_list(store, "k"))
