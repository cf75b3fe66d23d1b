"""How well recommendations foretell what listeners play next.

The model is trained on the plays before a cutoff alone.  Its ten titles for each
listener, and one plain list of the ten most played titles for everyone, are then
compared with the titles that the listener played after the cutoff.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.operators import marts, recommend


def popular_titles(interactions: DataFrame, k: int = recommend.TOP_K) -> DataFrame:
    """The ``k`` titles with the most plays, ties by title."""
    return interactions.groupBy("song").agg(F.sum("play_count").alias("plays")).orderBy(F.desc("plays"), "song").limit(k).select("song")


def hit_rates(picks: DataFrame, popular: DataFrame, later: DataFrame, k: int = recommend.TOP_K) -> DataFrame:
    """One row: the number of listeners compared, and precision and recall of both kinds of list.

    ``picks`` holds ``user_id, song`` of each listener's own list, ``popular`` the ``song`` of the
    common one (``k`` rows), and ``later`` the plays to foretell.  A hit is a listed title among the
    listener's distinct later ones.  Without listeners the rates are NULL.
    """
    titles = later.select("user_id", "song").distinct()
    hits = (
        titles.join(picks.select("user_id", "song", F.lit(1).alias("picked")), ["user_id", "song"], "left")
        .join(F.broadcast(popular.withColumn("known", F.lit(1))), "song", "left")  # k rows
        .groupBy("user_id")
        .agg(F.count("picked").alias("picked"), F.count("known").alias("known"), F.count(F.lit(1)).alias("titles"))
    )
    return hits.agg(
        F.count(F.lit(1)).alias("listeners"),
        F.avg(F.col("picked") / k).alias("recommender_precision"),
        F.avg(F.col("picked") / F.col("titles")).alias("recommender_recall"),
        F.avg(F.col("known") / k).alias("popularity_precision"),
        F.avg(F.col("known") / F.col("titles")).alias("popularity_recall"),
    )


def evaluate_recommender(listens: DataFrame, cutoff: datetime, k: int = recommend.TOP_K) -> DataFrame:
    """Train on plays before ``cutoff`` and compare both lists with the later plays of active listeners.

    Plays without a time count on neither side.  Without earlier plays to learn from,
    no listener is compared.
    """
    interactions = recommend.training_interactions(marts.user_play_counts(listens.where(F.col("event_time") < F.lit(cutoff))))
    later = listens.where(F.col("event_time") >= F.lit(cutoff)).join(interactions.select("user_id").distinct(), "user_id", "left_semi")
    if interactions.isEmpty():
        return hit_rates(interactions, popular_titles(interactions, k), later, k)
    labels = recommend.index_labels(interactions).checkpoint()
    model = recommend.train_als(recommend.encode_interactions(interactions, labels))
    picks = recommend.decode_labels(recommend.flatten_recommendations(recommend.top_items(model, k)), labels)
    return hit_rates(picks, popular_titles(interactions, k), later, k)
