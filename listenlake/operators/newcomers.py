"""Suggestions for listeners with too few plays for the recommender.

Their few titles lead to similar ones, and the most played titles fill up the list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listenlake.operators.recommend import MIN_PLAYS, TOP_K
from listenlake.operators.staging import PLAY_PAGE


def new_listeners(events: DataFrame, min_plays: int = MIN_PLAYS) -> DataFrame:
    """Distinct ids of known listeners with fewer than ``min_plays`` plays, none included."""
    plays = F.count_if(F.col("page") == PLAY_PAGE)
    return events.where("userId != ''").groupBy(F.col("userId").alias("user_id")).agg(plays.alias("_plays")).where(F.col("_plays") < min_plays).select("user_id")


def recommend_new_listeners(listeners: DataFrame, listens: DataFrame, similar: DataFrame, k: int = TOP_K) -> DataFrame:
    """``k`` titles for each listener, one row per title and artist, in the form of published recommendations.

    ``listens`` holds the plays of all known listeners and ``similar`` the output of
    ``similar_songs``.  Titles similar to those a listener played come first, by their highest
    similarity, which is the score; then follow the most played titles, with score 0.  Ties go by
    title.  A new listener has few plays, so the arrays built here hold a few dozen titles at most.
    """
    titles = listens.where("song != ''")
    most_played = titles.groupBy("song").agg(F.count(F.lit(1)).alias("plays")).orderBy(F.desc("plays"), "song").limit(k)
    pick = lambda score, song: F.struct(score.cast("double").alias("score"), song.alias("song"))
    popular = F.array(*(pick(F.lit(0), F.lit(row.song)) for row in most_played.collect()))  # k titles
    heard = titles.join(listeners, "user_id", "left_semi").select("user_id", "song").distinct()
    found = heard.join(similar, "song").groupBy("user_id", "similar_song").agg(F.max("similarity").alias("score"))
    # Ascending by the negative score, then by title.
    own = found.groupBy("user_id").agg(F.sort_array(F.collect_list(pick(-F.col("score"), F.col("similar_song")))).alias("own"))
    picks = listeners.join(own, "user_id", "left").withColumn("own", F.coalesce("own", F.array().cast("array<struct<score:double,song:string>>")))
    others = F.filter(popular.cast("array<struct<score:double,song:string>>"), lambda p: ~F.array_contains(F.col("own.song"), p["song"]))
    listed = picks.select("user_id", F.posexplode(F.slice(F.concat("own", others), 1, k)).alias("place", "pick"))
    artists = titles.select("song", "artist").distinct()
    rows = listed.select("user_id", "place", "pick.song", F.abs("pick.score").cast("float").alias("score")).join(artists, "song")
    order = Window.partitionBy("user_id").orderBy("place", "artist")
    return rows.select("user_id", F.row_number().over(order).alias("rec_rank"), "song", "artist", "score")
