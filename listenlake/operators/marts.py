"""The four marts built from the listens fact.

Each is one grouped aggregation.  Spark plans them as a partial aggregation
before the shuffle and a final one after it, so a hot key (one artist with a
tenth of all plays, or the anonymous listener) is reduced map-side and
shuffles one row per task instead of its raw rows.  Distinct counts are exact:
Spark first groups by (key, value) and then counts per key, which spreads even
a hot key's distinct values over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.functions import city, hour_start, round2


def artist_stats(listens: DataFrame) -> DataFrame:
    """Per artist: plays, distinct listeners and minutes played (summed seconds / 60, 2 decimals)."""
    return listens.groupBy("artist").agg(
        F.count(F.lit(1)).alias("play_count"),
        F.countDistinct("user_id").alias("unique_listeners"),
        round2(F.sum(F.col("length").cast("double")) / F.lit(60.0)).alias("total_minutes_played"),
    )


def hourly_trends(listens: DataFrame) -> DataFrame:
    """Per UTC clock hour: listens and distinct listeners; hours without plays have no row.

    Plays whose event time is unknown form one row with a NULL hour.
    """
    return (
        listens.select(hour_start("event_time").alias("hour_timestamp"), "user_id")
        .groupBy("hour_timestamp")
        .agg(F.count(F.lit(1)).alias("total_listens"), F.countDistinct("user_id").alias("unique_listeners"))
    )


def location_stats(listens: DataFrame) -> DataFrame:
    """Per full location text: plays, distinct listeners and the city before the first comma."""
    return (
        listens.groupBy("location")
        .agg(F.count(F.lit(1)).alias("total_plays"), F.countDistinct("user_id").alias("unique_users"))
        .withColumn("city", city("location"))
    )


def user_play_counts(listens: DataFrame) -> DataFrame:
    """Plays per listener, song title and artist: the sparse listener-by-song matrix."""
    return listens.groupBy("user_id", "song", "artist").agg(F.count(F.lit(1)).alias("play_count"))


# Mart name -> builder from the listens fact, in publishing order.
MARTS = {
    "mart_top_artists": artist_stats,
    "mart_hourly_trends": hourly_trends,
    "mart_location_stats": location_stats,
    "mart_user_play_counts": user_play_counts,
}


# ---------------------------------------------------------------- partial results


def partial_counts(listens: DataFrame) -> dict[str, DataFrame]:
    """Plays per listener and title, hour or location: what marts can be put together from later.

    Partial results of separate batches of plays add up (``add_counts``), and since each
    keeps its listeners apart, one who returns in a later batch still counts once.
    """
    plays = F.count(F.lit(1)).alias("plays")
    hours = listens.select(hour_start("event_time").alias("hour_timestamp"), "user_id")
    return {
        "songs": listens.groupBy("user_id", "song", "artist").agg(plays, F.sum(F.col("length").cast("double")).alias("seconds")),
        "hours": hours.groupBy("hour_timestamp", "user_id").agg(plays),
        "locations": listens.groupBy("location", "user_id").agg(plays),
    }


def add_counts(one: DataFrame, other: DataFrame) -> DataFrame:
    """The partial result of two batches of plays together."""
    sums = [c for c in ("plays", "seconds") if c in one.columns]
    keys = [c for c in one.columns if c not in sums]
    return one.unionByName(other).groupBy(keys).agg(*(F.sum(c).alias(c) for c in sums))


def marts_from_counts(counts: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four marts from partial results, equal to those built from the plays themselves."""
    plays, listeners = F.sum("plays"), F.countDistinct("user_id")
    return {
        "mart_top_artists": counts["songs"].groupBy("artist").agg(
            plays.alias("play_count"), listeners.alias("unique_listeners"),
            round2(F.sum("seconds") / F.lit(60.0)).alias("total_minutes_played"),
        ),
        "mart_hourly_trends": counts["hours"].groupBy("hour_timestamp").agg(
            plays.alias("total_listens"), listeners.alias("unique_listeners")
        ),
        "mart_location_stats": counts["locations"].groupBy("location").agg(
            plays.alias("total_plays"), listeners.alias("unique_users")
        ).withColumn("city", city("location")),
        "mart_user_play_counts": counts["songs"].select("user_id", "song", "artist", F.col("plays").alias("play_count")),
    }


def mart_rows(models: dict[str, DataFrame]) -> DataFrame:
    """Every row of the four marts in one table; columns that a mart lacks are NULL."""
    shared = {
        "hour_timestamp": ("timestamp", ["hour_timestamp"]), "location": ("string", ["location"]), "city": ("string", ["city"]),
        "user_id": ("string", ["user_id"]), "song": ("string", ["song"]), "artist": ("string", ["artist"]),
        "plays": ("long", ["play_count", "total_listens", "total_plays"]),
        "listeners": ("long", ["unique_listeners", "unique_users"]),
        "minutes_played": ("double", ["total_minutes_played"]),
    }
    parts = []
    for name, mart in models.items():
        columns = [
            next((F.col(c) for c in names if c in mart.columns), F.lit(None)).cast(kind).alias(column)
            for column, (kind, names) in shared.items()
        ]
        parts.append(mart.select(F.lit(name).alias("mart"), *columns))
    return reduce(DataFrame.unionByName, parts)
