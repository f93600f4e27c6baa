"""Zone-explicit time arithmetic.

Spark renders timestamps in the session time zone. These helpers take the
zone as an argument and work on epoch arithmetic instead, so a result never
depends on the session or the machine zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# client clocks send seconds, or milliseconds from this magnitude upward
MILLIS_THRESHOLD = 100_000_000_000


def local_micros(ts: Column, zone: str) -> Column:
    """Wall-clock time of instant ``ts`` in ``zone``, as microseconds since 1970-01-01 00:00.

    ``from_utc_timestamp`` shifts the stored instant by the zone's offset at
    that instant; ``unix_micros`` reads the shifted value without applying
    the session zone.
    """
    if zone.upper() in ("UTC", "Z", "+00:00", "GMT"):
        return F.unix_micros(ts)
    return F.unix_micros(F.from_utc_timestamp(ts, zone))


def local_seconds(ts: Column, zone: str) -> Column:
    """Wall-clock seconds of instant ``ts`` in ``zone``."""
    return F.floor(local_micros(ts, zone) / 1_000_000)


def epoch_local_seconds(epoch_seconds: Column, zone: str) -> Column:
    """Wall-clock seconds in ``zone`` of an epoch-seconds value."""
    if zone.upper() in ("UTC", "Z", "+00:00", "GMT"):
        return epoch_seconds.cast("bigint")
    return local_seconds(F.timestamp_seconds(epoch_seconds), zone)


def hour_of_day(local_secs: Column) -> Column:
    """Hour 0..23 of a wall-clock seconds value."""
    return F.pmod(F.floor(local_secs / 3600), F.lit(24)).cast("int")


def local_date(local_secs: Column) -> Column:
    """Calendar date of a wall-clock seconds value."""
    return F.date_from_unix_date(F.floor(local_secs / SECONDS_PER_DAY).cast("int"))


def clock_text(local_secs: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' of a wall-clock seconds value."""
    sod = F.pmod(local_secs, F.lit(SECONDS_PER_DAY))

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(
        F.date_format(local_date(local_secs), "yyyy-MM-dd"), F.lit(" "),
        two(F.floor(sod / 3600)), F.lit(":"),
        two(F.floor(F.pmod(sod, F.lit(3600)) / 60)), F.lit(":"),
        two(F.pmod(sod, F.lit(60))),
    )


def normalize_epoch_seconds(client_ts: Column) -> Column:
    """Epoch seconds from a device clock that sends seconds or milliseconds.

    Values whose magnitude reaches ``MILLIS_THRESHOLD`` are milliseconds;
    fractions of a second are dropped (floor).
    """
    return F.when(
        F.abs(client_ts) >= F.lit(MILLIS_THRESHOLD), F.floor(client_ts / 1000)
    ).otherwise(client_ts).cast("bigint")


def whole_days_since(end_micros: int, ts: Column) -> Column:
    """floor((end - ts) / 1 day) for an end instant given in epoch microseconds."""
    return F.floor((F.lit(end_micros) - F.unix_micros(ts)) / (SECONDS_PER_DAY * 1_000_000)).cast("bigint")
