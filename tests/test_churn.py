import datetime as dt

from pyspark.sql import functions as F

from cohortkit.operators import churn
from cohortkit.operators import models as mdl
from cohortkit.plans.churn import CUT_DAY, score_churn


def area(rows, score):
    """Share of (stayed away, returned) pairs that the score puts in the right order."""
    ranks, ordered = {}, sorted(score(r) for r in rows)
    for i, s in enumerate(ordered, 1):
        ranks.setdefault(s, []).append(i)
    away = [sum(ranks[score(r)]) / len(ranks[score(r)]) for r in rows if not r.returned]
    return (sum(away) - len(away) * (len(away) + 1) / 2) / (len(away) * (len(rows) - len(away)))


def test_risk_ranks_users_better_than_the_time_since_their_latest_event(spark, sf, scratch):
    events = spark.read.parquet(f"{sf}/user_events.parquet")
    got = {r.uid: r for r in score_churn(spark, events, CUT_DAY, f"{scratch}/model").collect()}
    users = events.withColumn("uid", F.trim("uid")).where("uid <> ''")
    latest = {r.uid: r.t for r in users.where(F.col("ds") <= CUT_DAY).groupBy("uid").agg(
        F.max(F.unix_micros("event_time")).alias("t")).collect()}
    assert set(got) == set(latest) and len(got) > 1000
    week = users.where((F.unix_micros("event_time") >= 1779408000 * 10**6) & (F.unix_micros("event_time") < 1780012800 * 10**6))
    back = {r.uid for r in week.select("uid").distinct().collect()}
    assert all(r.returned == (u in back) and 0 <= r.risk <= 1 for u, r in got.items())
    assert area(got.values(), lambda r: r.risk) > area(got.values(), lambda r: -latest[r.uid]) + 0.05
    assert mdl.load_model(spark, f"{scratch}/model")[1]["features"] == churn.CHURN_FEATURES
    # what arrives later, and copies, don't change the risk
    early = events.where(F.col("ds") <= CUT_DAY)
    again = score_churn(spark, early.union(early.limit(500)), CUT_DAY, f"{scratch}/again").collect()
    assert {r.uid: r.risk for r in again} == {u: r.risk for u, r in got.items()}


def test_without_earlier_weeks_there_is_no_risk(spark, scratch):
    at = dt.datetime(2026, 5, 21, 12, tzinfo=dt.timezone.utc)
    schema = "event_id long, uid string, event_type string, event_time timestamp, ds string"
    rows = [(1, " 7 ", "visit", at, "2026-05-21"), (2, "7", "visit", at + dt.timedelta(7), "2026-05-28"), (3, None, "pay", at, "2026-05-21"),
            (4, "8", "visit", at, "2026-05-21"), (5, "8", "visit", at + dt.timedelta(8), "2026-05-29"), (6, "9", "pay", at, "2026-05-22")]
    got = score_churn(spark, spark.createDataFrame(rows, schema), CUT_DAY, scratch).collect()
    assert sorted(map(tuple, got)) == [("7", None, 1), ("8", None, 0)]
    assert score_churn(spark, spark.createDataFrame([], schema), CUT_DAY, scratch).isEmpty()
