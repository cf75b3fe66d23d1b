"""Songs that share most of their listeners.

The similarity of two titles is the number of listeners they share, divided by the
number of listeners of at least one of them.  Every title gets its most similar ones,
exactly, without comparing all titles that a listener played in one task.

A listener's titles are dealt into cells of at most ``CELL_TITLES``, and each pair of
cells is one unit of work, so even a listener who played everything is spread over
the cluster.  Ordinary listeners fit in one cell.  Their pairs are counted first: each title
is sent the later titles of its listeners as arrays, at a few bytes a pair, and the pairs of a title
with many listeners are dealt over several tasks by the other title.  This gives each title a similarity that its tenth best match reaches for certain.  The pairs
of the few listeners with more titles are then only counted where the numbers of
listeners of both titles are close enough to reach that similarity for one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listenlake.operators.numbering import number_rows

CELL_TITLES = 500
LISTENERS_PER_TASK = 50_000
MATCHES = 10
LEAST_SHARED = 2


def _pairs_of_one_cell(titles: DataFrame, listeners_per_task: int) -> DataFrame:
    """Shared listeners of each pair of titles (a < b), for listeners whose titles fit in one cell."""
    # Id and size in one number, ordered by id.
    title = F.shiftleft(F.col("id").cast("long"), 32).bitwiseOR(F.col("size").cast("int").cast("long"))
    number = lambda packed: F.shiftright(packed, 32)
    size = lambda packed: packed.bitwiseAND(F.lit((1 << 32) - 1))
    lists = titles.groupBy("user_id").agg(F.sort_array(F.collect_list(title)).alias("heard"))
    later = lists.select("heard", F.posexplode("heard").alias("place", "a")).select("a", F.expr("slice(heard, place + 2, size(heard))").alias("later"))
    parts = F.ceil(size(F.col("a")) / listeners_per_task).cast("int")
    dealt = later.select("a", "later", parts.alias("parts"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    own = F.filter("later", lambda b: number(b) % F.col("parts") == F.col("part"))
    sent = dealt.select("a", "part", F.when(F.col("parts") == 1, F.col("later")).otherwise(own).alias("later")).where(F.size("later") > 0)
    met = sent.repartition("a", "part").select("a", "part", F.explode("later").alias("b"))
    counted = met.groupBy("a", "part", "b").agg(F.count(F.lit(1)).alias("shared"))
    a, b = F.col("a"), F.col("b")
    return counted.select(number(a).alias("a"), number(b).alias("b"), size(a).alias("size_a"), size(b).alias("size_b"), "shared")


def _pairs(titles: DataFrame, condition: Column) -> DataFrame:
    """Shared listeners of each pair of titles (a < b), one unit of work per pair of a listener's cells."""
    every = F.explode(F.sequence(F.lit(0), F.col("cells") - 1))
    one = titles.select("user_id", F.col("cell").alias("cell_a"), every.alias("cell_b"), F.col("id").alias("a"), F.col("size").alias("size_a"), F.col("reach").alias("reach_a"))
    other = titles.select("user_id", every.alias("cell_a"), F.col("cell").alias("cell_b"), F.col("id").alias("b"), F.col("size").alias("size_b"), F.col("reach").alias("reach_b"))
    met = one.join(other, ["user_id", "cell_a", "cell_b"]).where("a < b").where(condition)
    return met.groupBy("a", "b", "size_a", "size_b").agg(F.count(F.lit(1)).alias("shared"))


def _ranked(pairs: DataFrame, matches: int) -> DataFrame:
    """For each title its most similar ones in order; ids follow the order of titles, which decides ties."""
    columns = [F.col("shared"), (F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))).alias("similarity")]
    both = pairs.select(F.col("a").alias("id"), F.col("b").alias("match"), *columns).unionByName(pairs.select(F.col("b").alias("id"), F.col("a").alias("match"), *columns))
    order = Window.partitionBy("id").orderBy(F.desc("similarity"), "match")
    return both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= matches)


def similar_songs(listens: DataFrame, matches: int = MATCHES, cell_titles: int = CELL_TITLES,
                  listeners_per_task: int = LISTENERS_PER_TASK) -> DataFrame:
    """For every title the ``matches`` titles with the highest similarity, ties by title.

    Takes ``user_id`` and ``song`` of plays by known listeners; plays without a title are
    left out, and repeated ones change nothing.  Pairs with fewer than two shared listeners
    do not count, so a title may have fewer matches or none.
    """
    heard = listens.where("song != ''").select("user_id", "song").distinct()
    songs = number_rows(heard.groupBy("song").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= LEAST_SHARED).orderBy("song"), "id").checkpoint()
    per_listener = heard.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / cell_titles).cast("int").alias("cells"))
    titles = (
        heard.join(songs, "song").join(per_listener, "user_id")
        .select("user_id", "id", "size", "cells", F.pmod(F.hash("id"), "cells").alias("cell"), F.lit(0.0).alias("reach"))
        .checkpoint()
    )
    pairs = _pairs_of_one_cell(titles.where("cells = 1"), listeners_per_task)
    busy = titles.where("cells > 1")
    if not busy.isEmpty():
        pairs = pairs.checkpoint()
        certain = _ranked(pairs.where(F.col("shared") >= LEAST_SHARED), matches).where(F.col("rank") == matches)
        reach = certain.select("id", F.col("similarity").alias("reach"))
        # No pair is more alike than the smaller number of listeners divided by the larger one.
        alike = F.least("size_a", "size_b") / F.greatest("size_a", "size_b") >= F.least("reach_a", "reach_b")
        more = _pairs(busy.drop("reach").join(reach, "id", "left").fillna(0.0, "reach"), alike)
        pairs = pairs.unionByName(more).groupBy("a", "b", "size_a", "size_b").agg(F.sum("shared").alias("shared"))
    ranked = _ranked(pairs.where(F.col("shared") >= LEAST_SHARED), matches)
    names = songs.select("id", "song")
    return (
        ranked.join(names, "id")
        .join(names.select(F.col("id").alias("match"), F.col("song").alias("similar_song")), "match")
        .select("song", "rank", "similar_song", F.col("shared").alias("shared_listeners"), "similarity")
    )
