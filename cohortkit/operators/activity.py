"""Operators over the raw event log ``user_events``.

Events are de-duplicated on ``event_id`` (re-delivered copies repeat every
column), the user key is trimmed and event types are normalised before
any per-user aggregate. Per-user aggregates are plain group-bys with
map-side partial aggregation, so a hot account (a shared guest login can
hold a large share of all events) is collapsed before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.codes import trim_ws
from ..functions.timecols import (
    SECONDS_PER_DAY, clock_text, hour_of_day, local_date, local_seconds, normalize_epoch_seconds,
)

# Event types that count as activity, after trimming and lower-casing.
ACTIVITY_TYPES = ("visit", "login", "pay")


def _date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def clean_uid(uid: Column) -> Column:
    """uid trimmed of white space; empty becomes null."""
    t = trim_ws(uid)
    return F.when(t != "", t)


def clean_type(event_type: Column) -> Column:
    """Event type trimmed and lower-cased."""
    return F.lower(trim_ws(event_type))


def clean_events(
    events: DataFrame, deduplicated: bool = False, columns: tuple[str, ...] = (), types: tuple[str, ...] | None = None,
) -> DataFrame:
    """Events once each, with a usable uid and a normalised event type.

    Returns event_id, uid, event_type, event_time and ``columns``, of the
    given ``types`` only if any are named. Copies of an event are alike in
    every column, so they go after filters and column selection, by a
    distinct. Pass ``deduplicated=True`` for a table that already holds one
    row per event (such as the streaming ingest's output) to skip that.
    """
    cleaned = events.select(
        "event_id", clean_uid(F.col("uid")).alias("uid"), clean_type(F.col("event_type")).alias("event_type"),
        "event_time", *columns,
    ).where(F.col("uid").isNotNull())
    if types is not None:
        cleaned = cleaned.where(F.col("event_type").isin(*types))
    return cleaned if deduplicated else cleaned.distinct()


def calendar_columns(events: DataFrame, zone: str = "UTC") -> DataFrame:
    """Readable time, month key, hour key, day-start epoch and previous date from the device clock.

    ``client_ts`` is seconds, or milliseconds from a magnitude of 1e11 up.
    """
    secs = normalize_epoch_seconds(F.col("client_ts"))
    local = secs if zone.upper() == "UTC" else local_seconds(F.timestamp_seconds(secs), zone)
    day = local_date(local)
    return events.select(
        "event_id",
        clock_text(local).alias("client_time"),
        F.date_format(day, "yyyy-MM").alias("month_key"),
        F.lpad(hour_of_day(local).cast("string"), 2, "0").alias("hour_key"),
        (F.floor(local / SECONDS_PER_DAY) * SECONDS_PER_DAY - (local - secs)).cast("bigint").alias("day_start"),
        F.date_format(F.date_sub(day, 1), "yyyy-MM-dd").alias("prev_day"),
    )


def recency_tenure(
    events: DataFrame, end_day="2026-05-29", types: tuple[str, ...] = ACTIVITY_TYPES, deduplicated: bool = False
) -> DataFrame:
    """Per (uid, event type): days since first and latest event, and the inclusive active-day span.

    ``end_day`` 00:00 UTC is the end instant; days are whole days
    (floor) plus one, as in "active yesterday" = 1.
    """
    end = dt.datetime.combine(_date(end_day), dt.time(), dt.timezone.utc)
    end_us = int(end.timestamp()) * 1_000_000
    ev = clean_events(events, deduplicated, types=types)
    g = ev.groupBy("uid", "event_type").agg(
        F.min(F.unix_micros("event_time")).alias("_first"), F.max(F.unix_micros("event_time")).alias("_last")
    )
    day_us = SECONDS_PER_DAY * 1_000_000

    def days_since(us: Column) -> Column:
        return (F.floor((F.lit(end_us) - us) / day_us) + 1).cast("bigint")

    return g.select(
        "uid", "event_type",
        days_since(F.col("_first")).alias("first_days"),
        days_since(F.col("_last")).alias("latest_days"),
        (F.floor(F.col("_last") / day_us) - F.floor(F.col("_first") / day_us) + 1).cast("int").alias("span_days"),
    )


def trailing_window(events: DataFrame, day="2026-05-29", n: int = 7, column: str = "ds") -> DataFrame:
    """Rows whose ds lies from ``day - n`` to ``day - 1`` inclusive (partition-pruned on ds)."""
    if n <= 1:
        raise ValueError(f"trailing window needs n > 1, got {n}")
    d = _date(day)
    lo = (d - dt.timedelta(days=n)).isoformat()
    hi = (d - dt.timedelta(days=1)).isoformat()
    return events.where(F.col(column).between(lo, hi))


def _utc_month_start(ts: Column) -> Column:
    return F.trunc(local_date(F.floor(F.unix_micros(ts) / 1_000_000)), "month")


def monthly_activity(events: DataFrame, end_day="2026-07-10", deduplicated: bool = False) -> DataFrame:
    """Per user, event counts for every month from the first active month to the end month, zero-filled.

    Counts are aggregated per (uid, month) first; the per-user month map
    that fills the gaps holds at most one entry per calendar month.
    """
    end_month = _date(end_day).replace(day=1)
    ev = clean_events(events, deduplicated).select("uid", _utc_month_start(F.col("event_time")).alias("month"))
    counts = ev.groupBy("uid", "month").agg(F.count(F.lit(1)).alias("n"))
    per_user = counts.groupBy("uid").agg(
        F.min("month").alias("_first"), F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("_m")
    )
    end = F.lit(end_month)
    months = F.sequence(F.least(F.col("_first"), end), end, F.expr("INTERVAL 1 MONTH"))
    return per_user.select("uid", "_m", F.explode(months).alias("month")).select(
        "uid",
        F.date_format("month", "yyyy-MM").alias("month"),
        F.coalesce(F.try_element_at(F.col("_m"), F.col("month")), F.lit(0)).cast("bigint").alias("events"),
    )


def hourly_histogram(events: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Per user, a 24-slot array of event counts by UTC hour of day."""
    ev = clean_events(events, deduplicated).select("uid", hour_of_day(F.floor(F.unix_micros("event_time") / 1_000_000)).alias("h"))
    g = ev.groupBy("uid").agg(*[F.count_if(F.col("h") == h).alias(f"h{h}") for h in range(24)])
    return g.select("uid", F.array(*[F.col(f"h{h}").cast("bigint") for h in range(24)]).alias("hours"))
