"""Users who are likely to stay away next week."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import churn
from ..operators import models as mdl
from ..operators.activity import clean_events
from ..sources.tables import load_table
from .workspace import run_dir

CUT_DAY = "2026-05-21"


def score_churn(spark: SparkSession, events: DataFrame, day: str, model_path: str) -> DataFrame:
    """(uid, risk, returned) for every user with an event that had arrived by ``day``.

    ``risk`` is the chance that the user has no event in the seven days
    after ``day``, by a model of the weeks before that is trained and saved
    at ``model_path``; later arrivals don't change it. It is null where the
    weeks before can't teach anything: in a log without them, or if nobody
    or everybody came back. ``returned`` tells what came true.
    """
    cut = dt.date.fromisoformat(day)
    first = events.where(F.col("ds") <= day).agg(F.min("ds")).first()[0]
    first_day = dt.date.fromisoformat(first) if first else cut
    cleaned = clean_events(events, columns=("ds",))
    past = churn.past_weeks(cleaned, cut, first_day).persist()
    model = churn.train_churn(past)
    users = churn.churn_input(churn.with_return(churn.habits(cleaned, cut, first_day), cleaned, cut))
    if model is None:
        past.unpersist()
        return users.select("uid", F.lit(None).cast("double").alias("risk"), "returned")
    mdl.save_model(model, model_path, churn.CHURN_FEATURES, "churn")
    past.unpersist()
    # sums of a fit may differ in their last digits from run to run
    return mdl.predict(model, users).select("uid", F.round(F.col("probability")[1], 6).alias("risk"), "returned")


def predict_churn(spark: SparkSession, root: str) -> DataFrame:
    """Every user's chance of staying away for the next seven days, learned from the weeks before."""
    return score_churn(spark, load_table(spark, root, "user_events"), CUT_DAY, f"{run_dir(spark, 'predict_churn')}/model")
