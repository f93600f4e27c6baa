"""Roll the raw event log up into the nested per-user behaviour profile.

The profile has one row per (uid, tenant) for a snapshot day: day counts,
weekday and hour maps, time segments, places, payment totals and
first/latest values. Where the nested layout lists one entry per event, this
profile holds counts, so no row grows with a user's events:

* ``pc_login_time_segment_counts`` and ``pc_pay_time_segment_counts`` map each
  time between two consecutive events of a type, in whole seconds, to how
  often it occurs;
* ``pc_city_array_count`` and its like say how many events name a place or
  address. ``profile_places`` has the values themselves, as a long table.

The feature jobs read either form.

Events are summarised per (user, type, active hour) and these summaries per
user, both with map-side partial aggregation, so a hot account (a shared guest
login holding a large share of all events) is collapsed before every shuffle.
Times between events are taken within each hour and then between hours, so
no task has to sort all events of one account.

Hours belong to one day each, so their summaries can be stored by day.
``profile_from_summaries`` then gives the same profile without reading events.

Monthly figures are over the months from the first active one, zero-filled;
weekly means divide by the weeks since the first event, rounded up.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.maps import WEEKDAYS
from .activity import clean_events

SECONDS = 1_000_000
HOUR_US = 3600 * SECONDS
DAY_US = 86400 * SECONDS

TYPES = ("visit", "login", "pay")


PLACES = {"city": "city", "prov": "province", "coun": "country", "ip": "ip"}


def _median(sorted_arr: Column) -> Column:
    """Lower median of a sorted numeric array (null for an empty one)."""
    n = F.size(sorted_arr)
    return F.when(n > 0, F.element_at(sorted_arr, (F.floor((n - 1) / 2) + 1).cast("int")))


def _end(snapshot_day) -> dt.datetime:
    """The instant at which the snapshot day is over, in UTC."""
    day = snapshot_day if isinstance(snapshot_day, dt.date) else dt.date.fromisoformat(str(snapshot_day))
    return dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)


def _profile_events(events: DataFrame, end: dt.datetime, window_days: int | None, deduplicated: bool) -> DataFrame:
    # bounds on the stored column itself, so that the scan can skip files
    events = events.where(F.col("event_time") < F.lit(end))
    if window_days is not None:
        events = events.where(F.col("event_time") >= F.lit(end - dt.timedelta(days=window_days)))
    return (
        clean_events(events, deduplicated, ("tenant", "amount", "city", "province", "country", "ip", "os"), TYPES)
        .select("uid", "tenant", "event_id", F.col("event_type").alias("type"), "amount", "city", "province",
                "country", "ip", "os", F.unix_micros("event_time").alias("t"))
        .withColumn("slot", F.floor(F.col("t") / HOUR_US))
    )


def _hour_summaries(ev: DataFrame) -> DataFrame:
    """One row per (uid, tenant, type, active hour)."""
    order = F.struct("t", "event_id")
    return ev.groupBy("uid", "tenant", "type", "slot").agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("money"),
        F.min("t").alias("lo"), F.max("t").alias("hi"),
        F.min_by("amount", order).alias("first_amount"), F.max_by("amount", order).alias("last_amount"),
        F.min_by("os", order).alias("first_os"), F.max_by("os", order).alias("last_os"),
        *[F.count(column).alias(f"_{name}") for name, column in PLACES.items()],
    )


def _gaps_in_hours(ev: DataFrame) -> DataFrame:
    """(uid, tenant, type, slot, gap, n): times in whole seconds between consecutive events of a type within an hour."""
    in_hour = Window.partitionBy("uid", "tenant", "type", "slot").orderBy("t")
    us = ev.select("uid", "tenant", "type", "slot", (F.col("t") - F.lag("t").over(in_hour)).alias("us"))
    return us.where("us is not null").select("uid", "tenant", "type", "slot", F.floor(F.col("us") / SECONDS).alias("gap"),
                                             F.lit(1).cast("bigint").alias("n"))


def _gap_counts(gaps: DataFrame, slots: DataFrame) -> DataFrame:
    """Per (uid, tenant): how often each time between consecutive events of a type occurs, its sum and count."""
    key = ["uid", "tenant"]
    hours = Window.partitionBy(*key, "type").orderBy("slot")
    us = slots.select(*key, "type", (F.col("lo") - F.lag("hi").over(hours)).alias("us")).where("us is not null")
    between = gaps.select(*key, "type", "gap", "n").union(
        us.select(*key, "type", F.floor(F.col("us") / SECONDS), F.lit(1).cast("bigint")))
    counts = between.groupBy(*key, "type", "gap").agg(F.sum("n").alias("n"))
    found = []
    for t in ("login", "pay"):
        own = F.col("type") == t
        found += [
            F.map_from_entries(F.array_sort(F.collect_list(F.when(own, F.struct("gap", "n"))))).alias(f"_g{t}"),
            F.sum(F.when(own, F.col("n"))).alias(f"_gn{t}"),
            F.sum(F.when(own, F.col("n") * F.col("gap"))).alias(f"_gs{t}"),
        ]
    return counts.groupBy(*key).agg(*found)


def _present_map(pairs: list[tuple[str, Column, Column]], value_type: str) -> Column:
    """Map of key -> value over the keys whose event count is positive."""
    entries = F.array(*[F.struct(F.lit(k).alias("k"), n.alias("n"), v.cast(value_type).alias("v")) for k, n, v in pairs])
    present = F.filter(entries, lambda e: e["n"] > 0)
    return F.map_from_entries(F.transform(present, lambda e: F.struct(e["k"], e["v"])))


def build_profile(
    events: DataFrame, snapshot_day="2026-05-28", window_days: int | None = None, deduplicated: bool = False
) -> DataFrame:
    """Profile rows for ``snapshot_day`` from all events up to that day, or from the last ``window_days`` only.

    On the streaming ingest's clean table pass ``deduplicated=True``: copies
    of events are then not looked for.
    """
    ev = _profile_events(events, _end(snapshot_day), window_days, deduplicated)
    return profile_from_summaries(_hour_summaries(ev), _gaps_in_hours(ev), snapshot_day)


def summarize_days(events: DataFrame, days: list[str] | None = None, deduplicated: bool = False) -> tuple[DataFrame, DataFrame]:
    """Summaries of events by hour, and of the times between them, each with its day as ``ds``.

    These are all that a profile needs. With ``days`` only events that
    happened on them count.
    """
    end = dt.datetime(9999, 12, 31, tzinfo=dt.timezone.utc)
    if days is not None:
        events = events.where(reduce(or_, (
            (F.col("event_time") >= F.lit(_end(day) - dt.timedelta(days=1))) & (F.col("event_time") < F.lit(_end(day))) for day in days),
            F.lit(False)))
    ev = _profile_events(events, end, None, deduplicated)
    day = F.date_from_unix_date(F.floor(F.col("slot") / 24).cast("int")).cast("string").alias("ds")
    gaps = _gaps_in_hours(ev).groupBy("uid", "tenant", "type", "gap", day).agg(F.sum("n").alias("n"))
    return _hour_summaries(ev).select("*", day), gaps


def profile_from_summaries(slots: DataFrame, gaps: DataFrame, snapshot_day="2026-05-28") -> DataFrame:
    """Profile rows for ``snapshot_day`` from the summaries of all days up to it (see ``summarize_days``)."""
    end = _end(snapshot_day)
    day = end.date() - dt.timedelta(days=1)
    end_us = int(end.timestamp()) * SECONDS
    key = ["uid", "tenant"]
    gaps = _gap_counts(gaps, slots)

    # gather the bounded hour summaries per user; map entries are conditional sums
    h = F.pmod(F.col("slot"), F.lit(24))
    slots = slots.withColumn(
        "wd", F.date_format(F.date_from_unix_date(F.floor(F.col("slot") / 24).cast("int")), "E")
    ).withColumn("hk", F.lpad(F.when(h == 0, F.lit(24)).otherwise(h).cast("string"), 2, "0"))
    is_t = {t: F.col("type") == t for t in TYPES}
    hours = [f"{x:02d}" for x in range(1, 25)]
    sums = []
    for t in TYPES:
        for k in WEEKDAYS:
            sums.append(F.sum(F.when(is_t[t] & (F.col("wd") == k), F.col("n"))).alias(f"_w_{t}_{k}"))
        for k in hours:
            sums.append(F.sum(F.when(is_t[t] & (F.col("hk") == k), F.col("n"))).alias(f"_h_{t}_{k}"))
    for k in WEEKDAYS:
        sums.append(F.sum(F.when(is_t["pay"] & (F.col("wd") == k), F.col("money"))).alias(f"_wm_{k}"))
    for k in hours:
        sums.append(F.sum(F.when(is_t["pay"] & (F.col("hk") == k), F.col("money"))).alias(f"_hm_{k}"))
    user = slots.groupBy(*key).agg(
        *sums,
        F.array_sort(F.collect_list(F.struct("slot", "type", "n", "money"))).alias("s"),
        *[F.min(F.when(is_t[t], F.col("lo"))).alias(f"_f{t}") for t in TYPES],
        *[F.max(F.when(is_t[t], F.col("hi"))).alias(f"_l{t}") for t in TYPES],
        F.min("lo").alias("_first"),
        F.min_by(F.when(is_t["pay"], F.col("first_amount")), F.when(is_t["pay"], F.col("lo"))).alias("first_pc_pay_money"),
        F.max_by(F.when(is_t["pay"], F.col("last_amount")), F.when(is_t["pay"], F.col("hi"))).alias("latest_pc_pay_money"),
        F.min_by(F.when(is_t["login"], F.col("first_os")), F.when(is_t["login"], F.col("lo"))).alias("first_pc_os"),
        F.max_by(F.when(is_t["login"], F.col("last_os")), F.when(is_t["login"], F.col("hi"))).alias("latest_pc_os"),
        *[F.sum(f"_{name}").alias(f"pc_{name}_array_count") for name in PLACES],
    ).join(gaps, key, "left")

    s = F.col("s")

    def of_type(t: str) -> Column:
        return F.filter(s, lambda x: x["type"] == t)

    def count(t: str) -> Column:
        return F.aggregate(of_type(t), F.lit(0).cast("bigint"), lambda a, x: a + x["n"])

    def counts_map(kind: str, t: str, keys: list[str]) -> Column:
        return _present_map([(k, F.col(f"_{kind}_{t}_{k}"), F.col(f"_{kind}_{t}_{k}")) for k in keys], "bigint")

    def money_map(kind: str, keys: list[str]) -> Column:
        return _present_map([(k, F.col(f"_{kind}_pay_{k}"), F.col(f"_{kind}m_{k}")) for k in keys], "double")

    last_month = day.replace(day=1)

    def month_counts(t: str) -> Column:
        b = of_type(t)
        first = F.trunc(F.date_from_unix_date(F.floor(F.array_min(F.transform(b, lambda x: x["slot"])) / 24)
                                              .cast("int")), "month")
        seq = F.sequence(F.least(first, F.lit(last_month)), F.lit(last_month), F.expr("INTERVAL 1 MONTH"))
        counts = F.transform(seq, lambda mth: F.aggregate(
            F.filter(b, lambda x: F.trunc(F.date_from_unix_date(F.floor(x["slot"] / 24).cast("int")), "month") == mth),
            F.lit(0).cast("bigint"), lambda a, x: a + x["n"]))
        return F.when(F.size(b) > 0, counts).otherwise(F.array().cast("array<bigint>"))

    def days_since(us: Column) -> Column:
        return (F.floor((F.lit(end_us) - us) / DAY_US) + 1).cast("bigint")

    staged = user.select(
        "*",
        *[count(t).alias(f"_n{t}") for t in TYPES],
        *[month_counts(t).alias(f"_m{t}") for t in ("login", "pay")],
        F.array_sort(F.array_distinct(F.transform(of_type("pay"), lambda x: F.floor(x["slot"] / 24)))).alias("_pd"),
        F.aggregate(of_type("pay"), F.lit(0.0), lambda a, x: a + x["money"]).alias("_money"),
    )

    def segment_counts(t: str) -> Column:
        return F.coalesce(F.col(f"_g{t}"), F.create_map().cast("map<bigint,bigint>"))

    def seg_stats(t: str) -> list[Column]:
        n, start = F.col(f"_gn{t}"), F.struct(F.lit(0).cast("bigint").alias("seen"), F.lit(None).cast("bigint").alias("at"))
        # the first length with half of all segments up to it
        middle = F.aggregate(F.map_entries(F.col(f"_g{t}")), start, lambda a, x: F.struct(
            (a["seen"] + x["value"]).alias("seen"),
            F.when(2 * a["seen"] < n, x["key"]).otherwise(a["at"]).alias("at")), lambda a: a["at"])
        return [F.floor(F.col(f"_gs{t}") / n).cast("bigint").alias(f"{t}_time_segment_avg"),
                middle.alias(f"{t}_time_segment_median")]

    def month_stats(m: str, name: str) -> list[Column]:
        c = F.col(m)
        total = F.aggregate(c, F.lit(0).cast("bigint"), lambda a, x: a + x)
        return [
            F.when(F.size(c) > 0, F.floor(total / F.size(c))).cast("bigint").alias(f"pc_{name}_avgtimes_m"),
            _median(F.array_sort(c)).cast("bigint").alias(f"pc_{name}_mediantimes_m"),
        ]

    pay_days = F.col("_pd")
    day_gaps = F.transform(F.sequence(F.lit(2), F.size(pay_days)),
                           lambda i: F.element_at(pay_days, i) - F.element_at(pay_days, i - 1))
    weeks = F.greatest(F.ceil((F.lit(end_us) - F.col("_first")) / (7 * DAY_US)), F.lit(1))
    has_pay = F.col("_npay") > 0
    null_str = F.lit(None).cast("string")
    return staged.select(
        "uid", "tenant",
        days_since(F.col("_lvisit")).alias("latest_pc_visit_day"),
        days_since(F.col("_llogin")).alias("latest_pc_login_day"),
        days_since(F.col("_fvisit")).alias("first_pc_visit_day"),
        days_since(F.col("_flogin")).alias("first_pc_login_day"),
        F.col("_nlogin").alias("pc_login_times"),
        *month_stats("_mlogin", "login"),
        *seg_stats("login"),
        counts_map("w", "visit", list(WEEKDAYS)).alias("pc_visit_week_num"),
        counts_map("w", "login", list(WEEKDAYS)).alias("pc_login_week_num"),
        counts_map("h", "visit", hours).alias("pc_visit_hour_num"),
        counts_map("h", "login", hours).alias("pc_login_hour_num"),
        segment_counts("login").alias("pc_login_time_segment_counts"),
        *[f"pc_{name}_array_count" for name in PLACES],
        F.floor(F.col("_lvisit") / SECONDS).cast("bigint").alias("latest_pc_visit_in_time"),
        F.floor(F.col("_fvisit") / SECONDS).cast("bigint").alias("first_pc_visit_in_time"),
        F.timestamp_micros(F.col("_lpay")).alias("latest_pc_pay_time"),
        F.timestamp_micros(F.col("_fpay")).alias("first_pc_pay_time"),
        "latest_pc_pay_money", "first_pc_pay_money",
        F.when(has_pay, F.col("_npay")).alias("pc_pay_times"),
        *month_stats("_mpay", "pay"),
        *seg_stats("pay"),
        counts_map("w", "pay", list(WEEKDAYS)).alias("pc_pay_week_num"),
        money_map("w", list(WEEKDAYS)).alias("pc_pay_week_money"),
        counts_map("h", "pay", hours).alias("pc_pay_hour_num"),
        money_map("h", hours).alias("pc_pay_hour_money"),
        F.when(has_pay, F.col("_money")).alias("pc_pay_game_money"),
        segment_counts("pay").alias("pc_pay_time_segment_counts"),
        F.when(F.size(pay_days) >= 2, F.array_max(day_gaps)).cast("int").alias("max_paytime_interval"),
        F.when(F.size(pay_days) >= 1, F.array_max(pay_days) - F.array_min(pay_days)).cast("int")
        .alias("total_paytime_interval"),
        null_str.alias("user_payfrequency"),
        F.when(has_pay, F.ceil(F.col("_npay") / weeks)).cast("int").alias("avg_pay_times_weekly"),
        F.ceil(F.col("_nlogin") / weeks).cast("int").alias("avg_login_times_weekly"),
        F.when(has_pay, F.col("_money")).alias("his_charge"),
        *[null_str.alias(c) for c in ("user_paytype", "user_payactive", "userisrepay", "userismotion", "user_payvariety")],
        "latest_pc_os", "first_pc_os",
        F.lit(day.isoformat()).alias("ds"),
    )


def profile_places(
    events: DataFrame, snapshot_day="2026-05-28", window_days: int | None = None, deduplicated: bool = False
) -> DataFrame:
    """(uid, tenant, kind, value, n): how many of a user's events name each city, province, country and address.

    Covers the same events as ``build_profile``; ``kind`` is city, prov, coun or ip.
    """
    ev = _profile_events(events, _end(snapshot_day), window_days, deduplicated)
    named = F.array(*[F.struct(F.lit(name).alias("kind"), F.col(column).alias("value")) for name, column in PLACES.items()])
    return (ev.select("uid", "tenant", F.inline(named)).where("value is not null")
            .groupBy("uid", "tenant", "kind", "value").agg(F.count(F.lit(1)).alias("n")))
