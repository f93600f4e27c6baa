import pytest
from oracle import assert_same, duck

from cohortkit.operators import activity as act
from cohortkit.plans import activity as jobs

CASES = {
    "calendar_columns": jobs.CALENDAR_COLUMNS_SQL,
    "recency_tenure": jobs.RECENCY_TENURE_SQL,
    "trailing_window": jobs.TRAILING_WINDOW_SQL,
    "monthly_activity": jobs.MONTHLY_ACTIVITY_SQL,
    "hourly_histogram": jobs.HOURLY_HISTOGRAM_SQL,
    "ingest_events": jobs.INGEST_EVENTS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("where", ["sf", "odd"])
def test_matches_sql(spark, request, name, where):
    root = request.getfixturevalue(where)
    df = getattr(jobs, name)(spark, root)
    assert_same(df, duck(root), CASES[name])


def test_trailing_window_needs_two_days(spark, sf):
    ev = spark.read.parquet(f"{sf}/user_events.parquet")
    with pytest.raises(ValueError):
        act.trailing_window(ev, "2026-05-29", 1)


def test_window_dates():
    import datetime as dt
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    df = spark.createDataFrame([(d,) for d in ("2018-08-08", "2018-08-09", "2018-11-06", "2018-11-07")], "ds string")
    kept = [r.ds for r in act.trailing_window(df, dt.date(2018, 11, 7), 90).collect()]
    assert kept == ["2018-08-09", "2018-11-06"]
