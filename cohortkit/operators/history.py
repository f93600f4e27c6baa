"""Each past day's user profiles, as known on that day.

What a user did is summed up by arrival day. Such sums can be added up: over
all days for a user's state, and over the days so far for the profiles of
every day. So one more day takes the state before it and that day's events.
Events that arrive late change no earlier day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .activity import ACTIVITY_TYPES, clean_events

DAY_US = 86_400_000_000

_KEY = ("tenant", "uid")
_SUMS = ("login_times", "pay_times", "pay_money")
_FIRSTS = tuple(f"first_{t}" for t in ("visit", "login"))
_LASTS = (*(f"latest_{t}" for t in ("visit", "login")), "latest_pay")


def _total(column: str) -> Column:
    """How a column of a user's state adds up over days."""
    return F.sum(column) if column in _SUMS else F.min(column) if column in _FIRSTS else F.max(column)


def summarize_arrivals(events: DataFrame, first_day: str) -> DataFrame:
    """The state that each user's events of one arrival day ``ds`` make up; days before ``first_day`` count as that one."""
    ev = clean_events(events, columns=("tenant", "amount", "ds"), types=ACTIVITY_TYPES)
    of = {t: F.col("event_type") == t for t in ACTIVITY_TYPES}
    time = F.unix_micros("event_time")
    return ev.groupBy(*_KEY, F.greatest("ds", F.lit(first_day)).alias("ds")).agg(
        F.count_if(of["login"]).alias("login_times"), F.count_if(of["pay"]).alias("pay_times"),
        F.coalesce(F.sum(F.when(of["pay"], F.col("amount"))), F.lit(0.0)).alias("pay_money"),
        *(F.min(F.when(of[t], time)).alias(f"first_{t}") for t in ("visit", "login")),
        *(F.max(F.when(of[t], time)).alias(f"latest_{t}") for t in ("visit", "login")),
        F.max(F.when(of["pay"], F.struct(time.alias("time"), "event_id", "amount"))).alias("latest_pay"))


def add_to_state(state: DataFrame, arrivals: DataFrame) -> DataFrame:
    """A stored state (one row per user) with the summaries of later days added."""
    columns = [*_KEY, *_SUMS, *_FIRSTS, *_LASTS]
    both = state.select(*columns).unionByName(arrivals.select(*columns))
    return both.groupBy(*_KEY).agg(*(_total(c).alias(c) for c in columns[2:]))


def states_by_day(arrivals: DataFrame, last_day: str) -> DataFrame:
    """Each user's state on every day ``ds`` from their first arrival to ``last_day``.

    A user's sums change only on days with arrivals, so they are taken over
    these and repeated until the day before the next one.
    """
    by_day = Window.partitionBy(*_KEY).orderBy("ds")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    until = F.coalesce(F.date_sub(F.lead("ds").over(by_day).cast("date"), 1), F.lit(dt.date.fromisoformat(last_day)))
    # rows without a tenant belong to no known user: they have days, but no sums
    states = arrivals.where(F.col("ds") <= last_day).select(
        F.sequence(F.col("ds").cast("date"), until).cast("array<string>").alias("days"), *_KEY,
        *(F.when(F.col("tenant").isNotNull(), _total(c).over(so_far)).alias(c) for c in (*_SUMS, *_FIRSTS, *_LASTS)))
    return states.select(F.explode("days").alias("ds"), *(c for c in states.columns if c != "days"))


def profiles_of_states(states: DataFrame) -> DataFrame:
    """Days since the first and latest visit and login, and counts and money, for each state at the end of its ``ds``."""
    end = (F.unix_date(F.col("ds").cast("date")) + 1).cast("long") * DAY_US

    def days_since(column: str) -> Column:
        return F.floor((end - F.col(column)) / DAY_US) + 1

    return states.select(
        "ds", *_KEY, *(days_since(f"{which}_{t}").alias(f"{which}_pc_{t}_day") for t in ("visit", "login") for which in ("latest", "first")),
        F.col("login_times").alias("pc_login_times"), F.col("pay_times").alias("pc_pay_times"),
        F.col("pay_money").alias("pc_pay_game_money"), F.col("latest_pay.amount").alias("latest_pc_pay_money"))
