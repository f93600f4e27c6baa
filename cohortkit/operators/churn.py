"""Which users are about to stay away, learned from the weeks before in the same event log."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .datasets import feature_array

WEEK = 7
CHURN_FEATURES = ["log_days_away", "log_events_a_day", "log_active_days_share", "log_events_last_week"]


def _midnight(day: dt.date) -> Column:
    """Epoch seconds of a day's first instant, UTC."""
    return F.lit(int(dt.datetime.combine(day, dt.time(), dt.timezone.utc).timestamp()))


def habits(events: DataFrame, day: dt.date, first_day: dt.date) -> DataFrame:
    """One row per user with an event that had arrived by the end of ``day``: what is known of the user's habits then.

    ``events`` come from ``clean_events`` with their ``ds``. Counts are taken
    per day of the log since ``first_day``, so that users are comparable on
    days with more or less history.
    """
    days = (day - first_day).days + 1
    seconds = F.unix_micros("event_time") / 1_000_000
    ago = F.greatest((_midnight(day + dt.timedelta(1)) - seconds) / 86400, F.lit(0.0))
    # events are counted by date first, which leaves few rows of even the busiest account
    dates = events.where(F.col("ds") <= day.isoformat()).groupBy("uid", F.floor(ago).alias("days_ago")).agg(
        F.count(F.lit(1)).alias("n"), F.min(ago).alias("away"))
    users = dates.groupBy("uid").agg(
        F.min("away").alias("away"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("dates"),
        F.sum(F.when(F.col("days_ago") < WEEK, F.col("n")).otherwise(0)).alias("last_week"))
    return users.select(
        "uid", F.log1p("away").alias("log_days_away"), F.log(F.col("n") / days).alias("log_events_a_day"),
        F.log(F.col("dates") / days).alias("log_active_days_share"), F.log1p("last_week").alias("log_events_last_week"))


def with_return(users: DataFrame, events: DataFrame, day: dt.date) -> DataFrame:
    """``users`` with ``returned``: 1 if one of ``events`` happened in the seven days after ``day``, else 0."""
    seconds = F.unix_micros("event_time") / 1_000_000
    week = (seconds >= _midnight(day + dt.timedelta(1))) & (seconds < _midnight(day + dt.timedelta(1 + WEEK)))
    back = events.where(week).select("uid").distinct().withColumn("returned", F.lit(1))
    return users.join(back, "uid", "left").fillna(0, ["returned"])


def churn_input(users: DataFrame) -> DataFrame:
    """``users`` with their habits as the vector ``xv``, in the order of ``CHURN_FEATURES``."""
    return users.withColumn("xv", array_to_vector(feature_array(CHURN_FEATURES)))


def past_weeks(events: DataFrame, day: dt.date, first_day: dt.date, weeks: int = 2) -> DataFrame:
    """Users as they were one, two, ... weeks before ``day``, with ``y`` = 1 for those who then stayed away for a week.

    Only events that had arrived by ``day`` are looked at.
    """
    known = events.where(F.col("ds") <= day.isoformat())
    rows = None
    for back in range(1, weeks + 1):
        then = day - dt.timedelta(WEEK * back)
        week = with_return(habits(known, then, min(first_day, then)), known, then)
        rows = week if rows is None else rows.unionByName(week)
    return churn_input(rows).withColumn("y", 1.0 - F.col("returned"))


def train_churn(rows: DataFrame):
    """Fit a logistic regression to ``past_weeks``; None if all of these users stayed away, or none of them."""
    if rows.select("y").distinct().count() < 2:
        return None
    return Pipeline(stages=[LogisticRegression(featuresCol="xv", labelCol="y", regParam=1e-3)]).fit(rows)
