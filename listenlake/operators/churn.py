"""Which listeners will stay away during the coming week.

A logistic regression learns from the week before the cutoff who stayed away then, given what
was known before that week, and is applied to what is known at the cutoff.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.functions import parse_time

HORIZON = timedelta(days=7)
FEATURES = ["activity", "recent_activity", "days", "days_away"]
UNKNOWN = 0.5


def listener_activity(events: DataFrame, cutoff: datetime, horizon: timedelta = HORIZON) -> DataFrame:
    """Per listener seen before ``cutoff``: features from before it, and whether they stayed away after it.

    ``events`` holds ``user_id`` and ``event_time``.  Features are the logarithms of the numbers
    of events, in all and in the last ``horizon``, of active days and of days since the last event.
    """
    at, end, recent = F.lit(cutoff), F.lit(cutoff + horizon), F.lit(cutoff - horizon)
    time = F.col("event_time")
    before = time < at
    seen = events.where(time < end).groupBy("user_id").agg(
        F.count_if(before).alias("events"),
        F.count_if(before & (time >= recent)).alias("recent"),
        F.countDistinct(F.when(before, F.to_date(time))).alias("active_days"),
        F.max(F.when(before, time)).alias("last"),
        F.count_if(~before).alias("later"),
    )
    away = (F.unix_seconds(at) - F.unix_seconds("last")) / 86400
    return seen.where("events > 0").select(
        "user_id", F.log1p("events").alias("activity"), F.log1p("recent").alias("recent_activity"),
        F.log1p("active_days").alias("days"), F.log1p(away).alias("days_away"), (F.col("later") == 0).alias("went_quiet"),
    )


def predict_quiet_listeners(events: DataFrame, cutoff: datetime, horizon: timedelta = HORIZON) -> DataFrame:
    """The chance that each known listener has no event in the ``horizon`` after ``cutoff``, and whether it was so.

    Takes raw lake events.  Those without a readable time or a listener are ignored, and
    nothing from the cutoff on reaches the model.  Fitting uses no chance, so runs repeat.
    Without earlier listeners to learn from, every chance is 0.5.
    """
    timed = events.where("userId != ''").select(F.col("userId").alias("user_id"), parse_time("ts").alias("event_time")).where("event_time is not null")
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    past = vectors.transform(listener_activity(timed.where(F.col("event_time") < F.lit(cutoff)), cutoff - horizon, horizon))
    known = vectors.transform(listener_activity(timed, cutoff, horizon))
    if past.isEmpty():
        return known.select("user_id", F.lit(UNKNOWN).alias("quiet_probability"), "went_quiet")
    model = LogisticRegression(labelCol="label", regParam=0.01).fit(past.withColumn("label", F.col("went_quiet").cast("double")))
    chance = F.get(vector_to_array("probability"), F.lit(1))
    return model.transform(known).select("user_id", chance.alias("quiet_probability"), "went_quiet")
