"""Staging: from raw lake rows to play-level views.

A play is a row whose ``page`` is exactly ``'NextSong'``.  The catalog table
over the lake declares every column non-nullable, so readers see NULL text as
``''`` and NULL numbers as ``0``: anonymous plays become one listener ``''``
and a missing artist, song or location is the value ``''``.  The play filter
runs before the defaults are applied, so it is pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listenlake.functions import event_id, from_epoch_millis, parse_time

PLAY_PAGE = "NextSong"


def _default_for(data_type: T.DataType):
    if isinstance(data_type, T.StringType):
        return F.lit("")
    if isinstance(data_type, T.NumericType):
        return F.lit(0).cast(data_type)
    return None


def fill_defaults(events: DataFrame) -> DataFrame:
    """Read every NULL text value as ``''`` and every NULL number as ``0``; other values unchanged."""
    columns = []
    for field in events.schema.fields:
        default = _default_for(field.dataType)
        col = F.col(f"`{field.name}`")
        columns.append(F.coalesce(col, default).alias(field.name) if default is not None else col)
    return events.select(columns)


def plays(events: DataFrame, drop_anonymous: bool = False) -> DataFrame:
    """Plays of the lake with NULLs read as defaults.

    ``drop_anonymous`` also drops plays whose ``userId`` is NULL or exactly
    ``''``; by default anonymous plays are kept as listener ``''``.
    """
    kept = events.where(F.col("page") == PLAY_PAGE)
    if drop_anonymous:
        kept = kept.where(F.col("userId").isNotNull() & (F.col("userId") != ""))
    return fill_defaults(kept)


def stg_events(events: DataFrame, drop_anonymous: bool = False) -> DataFrame:
    """Staging view: plays with parsed event and sign-up times and thirteen pass-through columns."""
    p = plays(events, drop_anonymous)
    return p.select(
        parse_time("ts").alias("event_time"),
        parse_time("registration").alias("registered_at"),
        "userId", "sessionId", "page", "auth", "level", "artist", "song", "length",
        "firstName", "lastName", "gender", "location", "userAgent",
    )


def fct_listens(events: DataFrame, drop_anonymous: bool = False) -> DataFrame:
    """Listens fact: one row per play with a hashed event id, the event second and renamed keys."""
    p = plays(events, drop_anonymous)
    return p.select(
        event_id("userId", "ts", "sessionId").alias("event_id"),
        from_epoch_millis("ts").alias("event_time"),
        F.col("userId").alias("user_id"),
        F.col("sessionId").alias("session_id"),
        "artist", "song", "length", "page", "location",
    )


def event_times(events: DataFrame) -> DataFrame:
    """Every lake row's text times with their parsed timestamps, all pages included."""
    return events.select(
        "ts", "registration",
        parse_time("ts").alias("event_time"),
        parse_time("registration").alias("registered_at"),
    )
