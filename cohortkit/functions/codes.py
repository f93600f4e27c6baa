"""Coded text traits read as integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_ws(c: Column) -> Column:
    """Trim leading and trailing white space of every kind, not just blanks."""
    return F.regexp_replace(c, r"\A\s+|\s+\z", "")


def code_to_int(text: Column) -> Column:
    """Trimmed text read as a decimal number and truncated toward zero.

    '1.0' is 1, '2.7' is 2, '-1.5' is -1. Empty, non-numeric or out-of-range
    text gives null. Works under ANSI mode (``try_cast`` never raises).
    """
    t = trim_ws(text)
    num = F.when(t.rlike(r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"), t)
    return num.try_cast("decimal(38,10)").try_cast("int")


def text_to_int(text: Column) -> Column:
    """Trimmed text read as a 32-bit integer; anything else is null."""
    t = trim_ws(text)
    return F.when(t.rlike(r"\A[+-]?[0-9]+\z"), t).try_cast("int")
