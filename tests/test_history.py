"""Profiles kept up to date by day, against SQL and against runs over all events."""

import pytest
from oracle import assert_same, duck, spark_rows
from pyspark.sql import functions as F

from cohortkit.operators import history
from cohortkit.operators.profile_builder import build_profile
from cohortkit.plans import history as jobs

DAYS = ("2026-05-27", "2026-05-28")


@pytest.mark.parametrize("where", ["sf", "odd"])
def test_backfill_matches_sql(spark, request, where):
    root = request.getfixturevalue(where)
    assert_same(jobs.backfill_profiles(spark, root), duck(root), jobs.BACKFILL_PROFILES_SQL)


def test_added_day_equals_full_backfill(spark, odd, scratch):
    events = spark.read.parquet(f"{odd}/user_events.parquet")
    jobs.backfill(events, f"{scratch}/all", f"{scratch}/all_state", jobs.FIRST_DAY, DAYS[1])
    # events of later days aren't there yet
    jobs.backfill(events.where(F.col("ds") <= DAYS[0]), f"{scratch}/table", f"{scratch}/state", jobs.FIRST_DAY, DAYS[0])
    jobs.add_day(events, f"{scratch}/table", f"{scratch}/state", *DAYS)
    full, added = (spark.read.parquet(f"{scratch}/{name}") for name in ("all", "table"))
    assert sorted(map(repr, spark_rows(full))) == sorted(map(repr, spark_rows(added.select(*full.columns))))


def _made_up_arrivals(spark):
    """Logins of a user with idle days between them, and of one without a tenant."""
    rows = [(f"{tenant}{day}", tenant, "u", "login", f"{day} 12:00:00", None, day)
            for tenant, day in (("t", "2026-05-02"), ("t", "2026-05-05"), (None, "2026-05-05"))]
    events = spark.createDataFrame(rows, "event_id string, tenant string, uid string, event_type string, event_time string, amount double, ds string")
    return history.summarize_arrivals(events.withColumn("event_time", F.to_timestamp("event_time")), "2026-05-01")


def test_sums_stay_until_the_next_arrival(spark):
    states = history.states_by_day(_made_up_arrivals(spark), "2026-05-06").select("tenant", "ds", "login_times", "pay_money")
    assert sorted(map(tuple, states.collect()), key=repr) == [
        *[("t", f"2026-05-0{day}", n, 0.0) for day, n in ((2, 1), (3, 1), (4, 1), (5, 2), (6, 2))],
        (None, "2026-05-05", None, None), (None, "2026-05-06", None, None)]


def test_daily_states_move_only_the_arrivals(spark, scratch):
    _made_up_arrivals(spark).write.parquet(scratch + "/arrivals")
    states = history.states_by_day(spark.read.parquet(scratch + "/arrivals"), "2026-05-06")
    plan = states._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan
    assert plan.index("Generate") < plan.index("Exchange")  # days are filled in after the shuffle


def test_profile_from_day_summaries_equals_full_run(spark, data_root, scratch):
    events = spark.read.parquet(f"{data_root}/sf0.001/user_events.parquet").where("ds >= '2026-05-20'")
    jobs.add_arrivals(events, scratch, "2026-05-20", "2026-05-25")
    for day in ("2026-05-26", *DAYS):
        jobs.add_arrivals(events, scratch, day, day)
    assert events.where("ds > to_date(event_time)").count() > 0  # late arrivals touch earlier days
    got, want = jobs.stored_profile(spark, scratch, DAYS[1]), build_profile(events, DAYS[1])
    assert got.columns == want.columns
    assert sorted(map(repr, spark_rows(got))) == sorted(map(repr, spark_rows(want)))


def test_no_events(spark, odd, scratch):
    spark.read.parquet(f"{odd}/user_events.parquet").limit(0).write.parquet(f"{scratch}/user_events.parquet")
    assert jobs.backfill_profiles(spark, scratch).isEmpty()
    assert jobs.daily_profile(spark, scratch).isEmpty()
