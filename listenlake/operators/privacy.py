"""Listeners who cancelled: their personal data leaves the lake, their plays keep counting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CANCELLED_PAGE = "Cancellation Confirmation"
PERSONAL_COLUMNS = ("location", "userAgent", "lastName", "firstName", "registration", "gender")


def cancelled_listeners(events: DataFrame) -> DataFrame:
    """Distinct ``userId`` of listeners with a confirmed cancellation."""
    return events.where((F.col("page") == CANCELLED_PAGE) & (F.col("userId") != "")).select("userId").distinct()


def forget_listeners(events: DataFrame, leavers: DataFrame) -> DataFrame:
    """All events, with the leavers' rows made like those of logged-out traffic.

    A leaver's rows are those under their id, at any time, and the rows without an id in one
    of their sessions.  Other listeners' rows in such a session stay as they are.

    Each row looks for one key only, its listener or else its session, so the events are
    joined once.  Rows with neither can't match; their keys are spread over all tasks.
    """
    known = F.col("userId") != ""
    listener, session = F.concat(F.lit("u"), "userId"), F.concat(F.lit("s"), F.col("sessionId").cast("string"))
    sessions = events.where(known).join(leavers, "userId", "left_semi").where("sessionId is not null").select(session.alias("_key"))
    leaving = leavers.select(listener.alias("_key")).unionByName(sessions).distinct().withColumn("_leaves", F.lit(True))
    nobody = F.concat(F.lit("n"), F.xxhash64("ts", "itemInSession", "song", "page").cast("string"))
    marked = events.withColumn("_key", F.coalesce(F.when(known, listener).otherwise(session), nobody)).join(leaving, "_key", "left")
    cleared = {"userId": F.lit(""), **{name: F.lit(None) for name in PERSONAL_COLUMNS}}
    return marked.withColumns({name: F.when(F.col("_leaves"), value).otherwise(F.col(name)) for name, value in cleared.items()}).select(events.columns)
