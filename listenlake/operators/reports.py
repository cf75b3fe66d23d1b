"""Dashboard and spot-check queries over the marts and the published recommendations.

Top-k reports use ``orderBy(...).limit(n)``, which Spark runs as a per-task
top-k followed by a merge of ``n`` rows per task, never a full sort.  Ties are
broken by ascending key (code-point order), so results are deterministic.
Long-form reshapes use ``unpivot`` and run on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.functions import round2
from listenlake.operators.numbering import number_rows


def overview(listens: DataFrame) -> DataFrame:
    """One row: total listens and exact distinct songs, artists, listeners and sessions.

    Songs are counted by title alone and sessions by id alone.  Spark computes
    the four distinct counts in one scan, deduplicating each (column, value)
    map-side before the shuffle.
    """
    return listens.agg(
        F.count(F.lit(1)).alias("total_listens"),
        F.countDistinct("song").alias("total_songs"),
        F.countDistinct("artist").alias("total_artists"),
        F.countDistinct("user_id").alias("total_users"),
        F.countDistinct("session_id").alias("total_sessions"),
    )


# How each mart is ordered when read for display: (column, descending) pairs.
MART_ORDER = {
    "mart_top_artists": [("play_count", True), ("artist", False)],
    "mart_hourly_trends": [("hour_timestamp", False)],
    "mart_location_stats": [("total_plays", True), ("location", False)],
    "mart_user_play_counts": [("play_count", True), ("user_id", False), ("song", False), ("artist", False)],
}


def ordered(mart: DataFrame, name: str) -> DataFrame:
    """A mart in display order: hours ascending (unknown hour last), the others by plays descending."""
    keys = [F.desc_nulls_last(c) if descending else F.asc_nulls_last(c) for c, descending in MART_ORDER[name]]
    return mart.orderBy(*keys)


def display_positions(models: dict[str, DataFrame]) -> DataFrame:
    """Rows of all marts in one table with their position in display order.

    Marts are numbered in one distributed sort.  Columns a mart lacks are NULL.
    """
    plays = {"mart_hourly_trends": "total_listens", "mart_location_stats": "total_plays"}
    columns = {"hour_timestamp": "timestamp", "location": "string", "user_id": "string", "song": "string", "artist": "string"}
    rows = None
    for name, mart in models.items():
        known = [F.col(c) if c in mart.columns else F.lit(None).cast(kind).alias(c) for c, kind in columns.items()]
        part = mart.select(F.lit(name).alias("mart"), *known, F.col(plays.get(name, "play_count")).cast("long").alias("plays"))
        rows = part if rows is None else rows.unionByName(part)
    by_plays = F.when(F.col("mart") == "mart_hourly_trends", F.lit(0)).otherwise(-F.col("plays"))
    keys = [F.asc_nulls_last(c) for c in ("hour_timestamp", "location", "user_id", "song", "artist")]
    numbered = number_rows(rows.orderBy("mart", by_plays, *keys), "place")
    starts = F.broadcast(numbered.groupBy("mart").agg(F.min("place").alias("start")))  # a row per mart
    position = (F.col("place") - F.col("start") + 1).alias("position")
    return numbered.join(starts, "mart").select("mart", position, *columns, "plays")


def top_artists(mart: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` artists with the most plays, with all mart columns."""
    return mart.orderBy(F.desc("play_count"), F.asc("artist")).limit(n)


def top_locations(mart: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` locations with the most plays, with all mart columns."""
    return mart.orderBy(F.desc("total_plays"), F.asc("location")).limit(n)


def hourly_series(mart: DataFrame) -> DataFrame:
    """The whole hourly series in time order, the unknown hour (if any) last."""
    return mart.orderBy(F.asc_nulls_last("hour_timestamp"))


def spot_artists(mart: DataFrame, n: int = 5) -> DataFrame:
    """Spot check: the ``n`` artists with the most plays, artist and plays only."""
    return top_artists(mart, n).select("artist", "play_count")


def spot_hours(mart: DataFrame, n: int = 5) -> DataFrame:
    """Spot check: the ``n`` latest hours with their listens."""
    return mart.orderBy(F.desc_nulls_last("hour_timestamp")).limit(n).select("hour_timestamp", "total_listens")


def spot_locations(mart: DataFrame, n: int = 5) -> DataFrame:
    """Spot check: the ``n`` locations with the most plays, location and plays only."""
    return top_locations(mart, n).select("location", "total_plays")


def spot_pairs(mart: DataFrame, n: int = 5) -> DataFrame:
    """Spot check: the ``n`` largest cells of the listener-by-song matrix."""
    return (
        mart.orderBy(F.desc("play_count"), F.asc("user_id"), F.asc("song"), F.asc("artist"))
        .limit(n)
        .select("user_id", "song", "play_count")
    )


def preview(df: DataFrame, columns: list[str] | None = None, n: int = 5) -> DataFrame:
    """An unordered ``n``-row preview, for manual inspection."""
    return (df.select(*columns) if columns else df).limit(n)


def artist_metrics(top: DataFrame) -> DataFrame:
    """Chart data: the top artists' three metrics in long form, values as double."""
    metrics = ["play_count", "unique_listeners", "total_minutes_played"]
    wide = top.select("artist", *[F.col(m).cast("double").alias(m) for m in metrics])
    return wide.unpivot(["artist"], metrics, "Metric", "Value")


def hourly_metrics(series: DataFrame) -> DataFrame:
    """Chart data: the hourly series' two metrics in long form."""
    return series.unpivot(["hour_timestamp"], ["total_listens", "unique_listeners"], "Metric", "Count")


def location_metrics(top: DataFrame) -> DataFrame:
    """Chart data: the top locations' two metrics in long form."""
    return top.unpivot(["location"], ["total_plays", "unique_users"], "Metric", "Value")


def recommended_users(recs: DataFrame) -> DataFrame:
    """Listeners with published recommendations, in code-point order, for a user picker."""
    return recs.select("user_id").distinct().orderBy("user_id")


def user_recommendations(recs: DataFrame, user_id: str | None = None) -> DataFrame:
    """One listener's list as ``Rank, Song, Artist, Score`` (2 decimals), by rank.

    The id is matched as a value (a column literal, never spliced into SQL),
    so any id works, ``''`` included.  Without an id, the first listener of
    ``recommended_users`` is shown; it is found with an aggregate and a
    one-row semi-join, not by collecting the list.
    """
    if user_id is None:
        chosen = recs.agg(F.min("user_id").alias("user_id"))
        mine = recs.join(F.broadcast(chosen), "user_id", "left_semi")
    else:
        mine = recs.where(F.col("user_id") == F.lit(user_id))
    return mine.select(
        F.col("rec_rank").alias("Rank"),
        F.col("song").alias("Song"),
        F.col("artist").alias("Artist"),
        # Round the float's exact value: through double, not through its shortest decimal text.
        round2(F.col("score").cast("double")).cast("float").alias("Score"),
    ).orderBy("Rank")
