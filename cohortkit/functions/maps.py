"""Lookups in the weekday and hour maps of a behaviour profile."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday keys of the profile's weekly maps, Monday first.
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

# Three-hour bands (lower exclusive, upper inclusive) over hours 1..24.
HOUR_BANDS = tuple((lo, lo + 3) for lo in range(0, 24, 3))


def _zero(value_type: str) -> Column:
    return F.lit(0.0) if value_type == "double" else F.lit(0).cast("bigint")


def map_value(m: Column, key: str, value_type: str = "bigint") -> Column:
    """Value of ``m`` under the exact ``key``; a missing key, null value or null map is 0."""
    return F.coalesce(F.try_element_at(m, F.lit(key)), _zero(value_type))


def hour_keys(hour: int, convention: str = "any") -> list[str]:
    """Every key spelling that denotes ``hour`` (1..24).

    Hours are written '1'..'24' or zero-padded '01'..'09'; midnight may
    also appear as '0' or '00', which count as hour 24. The ``padded``
    convention reads only '01'..'24' and ``unpadded`` only '1'..'24', the
    literal keys of the legacy feature values.
    """
    if convention == "padded":
        return [f"{hour:02d}"]
    if convention == "unpadded":
        return [str(hour)]
    if hour == 24:
        return ["24", "0", "00"]
    if hour < 10:
        return [str(hour), f"0{hour}"]
    return [str(hour)]


def hour_value(m: Column, hour: int, value_type: str = "bigint", convention: str = "any") -> Column:
    """Sum of the values of ``m`` stored under any spelling of ``hour``."""
    parts = [map_value(m, k, value_type) for k in hour_keys(hour, convention)]
    return reduce(lambda a, b: a + b, parts)


def hour_band(m: Column, lo: int, hi: int, value_type: str = "bigint", convention: str = "any") -> Column:
    """Sum of the values of ``m`` whose hour h has ``lo < h <= hi``."""
    parts = [hour_value(m, h, value_type, convention) for h in range(lo + 1, hi + 1)]
    return reduce(lambda a, b: a + b, parts)


def band_name(lo: int, hi: int) -> str:
    """Column suffix of a band, e.g. '0_3'."""
    return f"{lo}_{hi}"
