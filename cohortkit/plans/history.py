"""Jobs that keep profiles up to date day by day instead of reading all events again.

The SQL constant states the result over a view named ``user_events``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import history
from ..operators.profile_builder import build_profile, profile_from_summaries, summarize_days
from ..sources.partitions import overwrite_partition, path_exists, read_partition
from ..sources.tables import load_table
from .workspace import run_dir

FIRST_DAY = "2026-05-01"
LAST_DAY = "2026-05-28"


def _replace_days(df: DataFrame, path: str) -> None:
    df.repartition("ds").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ds").parquet(path)


def add_arrivals(events: DataFrame, summaries: str, first_day: str, last_day: str) -> None:
    """Bring the stored day summaries up to date with the events that arrived from ``first_day`` to ``last_day``.

    Only days on which these events happened are summed up again, from the
    arrivals since the earliest of them. The events' ``ds`` is the day they
    arrived, which is never before the day they happened.
    """
    happened = F.date_from_unix_date(F.floor(F.unix_micros("event_time") / history.DAY_US).cast("int")).cast("string")
    new = events.where(F.col("ds").between(first_day, last_day))
    days = sorted(r[0] for r in new.select(happened).where("event_time is not null").distinct().collect())
    if days:
        hours, gaps = summarize_days(events.where(F.col("ds").between(days[0], last_day)), days)
        _replace_days(hours, f"{summaries}/hours")
        _replace_days(gaps, f"{summaries}/gaps")


def stored_profile(spark: SparkSession, summaries: str, day: str) -> DataFrame:
    """The nested profile of ``day`` from the stored day summaries, without reading events."""
    hours, gaps = (spark.read.parquet(f"{summaries}/{name}").where(F.col("ds") <= F.lit(day)) for name in ("hours", "gaps"))
    return profile_from_summaries(hours.drop("ds"), gaps.drop("ds"), day)


def daily_profile(spark: SparkSession, root: str) -> DataFrame:
    """The last day's nested profile: summaries of all days before are stored, then the last day's arrivals are added."""
    events = load_table(spark, root, "user_events")
    summaries = run_dir(spark, "daily_profile")
    before = events.where(F.col("ds") < LAST_DAY).agg(F.min("ds"), F.max("ds")).first()
    if before[0] is not None:
        add_arrivals(events, summaries, *before)
    add_arrivals(events, summaries, LAST_DAY, LAST_DAY)
    return stored_profile(spark, summaries, LAST_DAY) if path_exists(spark, summaries) else build_profile(events, LAST_DAY)


def backfill(events: DataFrame, table: str, state: str, first_day: str, last_day: str) -> None:
    """Write the profiles of every day from ``first_day`` to ``last_day`` into their partitions, and the last day's state.

    Each task writes the rows of its own users into every day, so a large
    day is written by many tasks, without moving all days' rows first.
    """
    arrivals = history.summarize_arrivals(events.where(F.col("ds") <= last_day), first_day)
    # both results need a user's arrivals side by side
    arrivals = arrivals.repartition("tenant", "uid").persist(StorageLevel.DISK_ONLY)
    try:
        profiles = history.profiles_of_states(history.states_by_day(arrivals, last_day))
        profiles.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ds").parquet(table)
        nobody = arrivals.limit(0)
        overwrite_partition(history.add_to_state(nobody, arrivals), state, last_day)
    finally:
        arrivals.unpersist()


def add_day(events: DataFrame, table: str, state: str, before: str, day: str) -> None:
    """Add the profiles of ``day``, from the state of the day ``before`` and the events that arrived since."""
    spark = events.sparkSession
    arrivals = history.summarize_arrivals(events.where((F.col("ds") > before) & (F.col("ds") <= day)), day)
    overwrite_partition(history.add_to_state(read_partition(spark, state, before), arrivals), state, day)
    overwrite_partition(history.profiles_of_states(read_partition(spark, state, day)), table, day)


def backfill_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Every day's short profiles from the event log as known on that day."""
    run = run_dir(spark, "backfill_profiles")
    backfill(load_table(spark, root, "user_events"), f"{run}/profiles", f"{run}/state", FIRST_DAY, LAST_DAY)
    columns = ("ds string, tenant string, uid string, latest_pc_visit_day long, first_pc_visit_day long, latest_pc_login_day long, "
               "first_pc_login_day long, pc_login_times long, pc_pay_times long, pc_pay_game_money double, latest_pc_pay_money double")
    if not path_exists(spark, f"{run}/profiles"):
        return spark.createDataFrame([], columns)
    return spark.read.schema(columns).parquet(f"{run}/profiles").select(*(c.split()[0] for c in columns.split(", ")))


_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"

BACKFILL_PROFILES_SQL = f"""WITH ev AS (
  SELECT DISTINCT event_id, tenant, {_TRIM.format(c='uid')} AS uid, lower({_TRIM.format(c='event_type')}) AS event_type,
    epoch_us(event_time) AS t, amount, ds
  FROM user_events WHERE {_TRIM.format(c='uid')} <> '' AND lower({_TRIM.format(c='event_type')}) IN ('visit', 'login', 'pay')
), days AS (SELECT unnest(generate_series(DATE '{FIRST_DAY}', DATE '{LAST_DAY}', INTERVAL 1 DAY))::DATE AS d)
SELECT strftime(d, '%Y-%m-%d') AS ds, tenant, uid,
  {", ".join(f"(floor((epoch_us((d + 1)::TIMESTAMP) - {f}(t) FILTER (WHERE event_type = '{e}')) / 86400000000) + 1)::BIGINT AS {n}_pc_{e}_day"
             for e in ("visit", "login") for f, n in (("max", "latest"), ("min", "first")))},
  count(*) FILTER (WHERE event_type = 'login') AS pc_login_times, count(*) FILTER (WHERE event_type = 'pay') AS pc_pay_times,
  coalesce(sum(amount) FILTER (WHERE event_type = 'pay'), 0)::DOUBLE AS pc_pay_game_money,
  (max({{'t': t, 'event_id': event_id, 'amount': amount}}) FILTER (WHERE event_type = 'pay')).amount AS latest_pc_pay_money
FROM days JOIN ev ON ev.ds <= strftime(d, '%Y-%m-%d') GROUP BY d, tenant, uid"""
