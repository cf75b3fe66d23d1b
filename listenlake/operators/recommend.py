"""Implicit-feedback song recommendations from listeners' play counts.

The model is alternating least squares for implicit feedback (Hu, Koren and
Volinsky, 2008) as Spark ML implements it.  Items are song titles alone, so a
title shared by several artists is one item, and artists are attached back to
the picks afterwards: a title of two artists gives two rows with one score.

Pipeline (``recommend``; ``recommend_and_write`` also publishes):

1. ``active_interactions``: play-count rows of listeners with at least three
   plays in total (a semi-join against the aggregated active set), prepared
   by ``training_interactions``.
2. ``index_labels``: dense 0-based ids for listeners and titles, most frequent
   first, built by a distributed sort and per-partition offsets (no label list
   on the driver).
3. ``encode_interactions`` and ``train_als``.
4. ``top_items``, ``flatten_recommendations`` and ``decode_labels``.
5. ``attach_artists`` and ``rank_recommendations``.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listenlake.functions import as_rating
from listenlake.operators.numbering import number_rows
from listenlake.session import checkpoint_root
from listenlake.sources.lake import write_recommendations

log = logging.getLogger(__name__)

# Model settings: rank 10, 10 iterations, regularization 0.1, confidence scale alpha 1.0,
# ten titles per listener, listeners with at least three plays.
RANK = 10
MAX_ITER = 10
REG_PARAM = 0.1
ALPHA = 1.0
TOP_K = 10
MIN_PLAYS = 3
MIN_TRAINING_ROWS = 100
SEED = 42
BLOCKS = 10

# Scoring: the factors that meet in one step, and how the steps are dealt over tasks.
LISTENERS_PER_BLOCK = 2048
TITLES_PER_BLOCK = 4096
BLOCKS_PER_TASK = 4
TITLE_PARTS = 12


def active_users(counts: DataFrame, min_plays: int = MIN_PLAYS) -> DataFrame:
    """Listeners whose play counts sum to at least ``min_plays`` (plays, not songs)."""
    return (
        counts.groupBy("user_id")
        .agg(F.sum("play_count").alias("_plays"))
        .where(F.col("_plays") >= F.lit(min_plays))
        .select("user_id")
    )


def active_interactions(counts: DataFrame, min_plays: int = MIN_PLAYS, users: DataFrame | None = None) -> DataFrame:
    """Every play-count row of an active listener, unchanged: the training input.

    ``users`` may name the active listeners; by default they are found from ``counts``.
    """
    users = users if users is not None else active_users(counts, min_plays)
    return counts.join(users, "user_id", "left_semi").select(
        "user_id", "song", "artist", "play_count"
    )


def active_listeners(listens: DataFrame, min_plays: int = MIN_PLAYS) -> DataFrame:
    """The same listeners as ``active_users``, counted straight from their plays."""
    plays = listens.groupBy("user_id").agg(F.count(F.lit(1)).alias("_plays"))
    return plays.where(F.col("_plays") >= F.lit(min_plays)).select("user_id")


def song_artists(interactions: DataFrame) -> DataFrame:
    """Distinct (song, artist) pairs among the given interactions."""
    return interactions.select("song", "artist").distinct()


def index_labels(interactions: DataFrame) -> DataFrame:
    """Dense 0-based ids for listeners (kind ``user``) and titles (kind ``song``).

    Within a kind, labels are numbered by how many interaction rows hold them,
    most first, ties by label in code-point order; NULL labels are skipped.
    Both kinds are numbered in one distributed sort, and each kind's first
    position (a two-row table) is subtracted.  Ids must fit in 32 bits, as the
    model requires; a larger id fails the cast.
    """
    def counted(column: str, kind: str) -> DataFrame:
        return (
            interactions.where(F.col(column).isNotNull())
            .groupBy(F.lit(kind).alias("kind"), F.col(column).alias("label"))
            .agg(F.count(F.lit(1)).alias("_rows"))
        )

    counts = counted("user_id", "user").unionByName(counted("song", "song"))
    numbered = number_rows(counts.orderBy("kind", F.desc("_rows"), F.asc("label")), "_pos")
    starts = numbered.groupBy("kind").agg(F.min("_pos").alias("_start"))
    # One row per kind: bounded by construction.
    return numbered.join(F.broadcast(starts), "kind").select(
        "kind", "label", (F.col("_pos") - F.col("_start")).cast("int").alias("idx")
    )


def _dictionary(labels: DataFrame, kind: str, label_name: str, idx_name: str) -> DataFrame:
    return labels.where(F.col("kind") == F.lit(kind)).select(
        F.col("label").alias(label_name), F.col("idx").alias(idx_name)
    )


def encode_interactions(interactions: DataFrame, labels: DataFrame) -> DataFrame:
    """Interactions with listener and title ids and the play count as a float rating."""
    users = _dictionary(labels, "user", "user_id", "user_idx")
    songs = _dictionary(labels, "song", "song", "song_idx")
    return (
        interactions.join(users, "user_id")
        .join(songs, "song")
        .select("user_id", "song", "artist", "user_idx", "song_idx", as_rating("play_count").alias("rating"))
    )


def train_als(encoded: DataFrame, rank: int = RANK, max_iter: int = MAX_ITER, reg: float = REG_PARAM,
              alpha: float = ALPHA, seed: int = SEED, num_blocks: int = BLOCKS,
              checkpoint_interval: int = 5) -> ALSModel:
    """Fit implicit-feedback ALS on ``user_idx, song_idx, rating``.

    A fixed seed makes runs repeatable on any cluster.  ``num_blocks`` splits
    listeners and titles for training; it affects the starting factors, so it
    is a parameter and never taken from the cluster or the data.  Empty input raises ``ValueError``.
    Factors are checkpointed to the shared checkpoint folder every
    ``checkpoint_interval`` iterations, so a lost executor costs at most that
    many iterations instead of the whole fit.
    """
    spark = encoded.sparkSession
    checkpoint_root(spark)
    if encoded.isEmpty():
        raise ValueError("no training rows: no listener has enough plays to train the recommender")
    als = ALS(
        userCol="user_idx", itemCol="song_idx", ratingCol="rating",
        implicitPrefs=True, coldStartStrategy="drop",
        rank=rank, maxIter=max_iter, regParam=reg, alpha=alpha, seed=seed,
        numUserBlocks=num_blocks, numItemBlocks=num_blocks, checkpointInterval=checkpoint_interval,
    )
    return als.fit(encoded)


def _in_blocks(factors: DataFrame, size: int, name: str) -> DataFrame:
    """Factors in rows of up to ``size`` neighbouring ids: the ids and all their features in one array each."""
    rows = factors.groupBy(F.floor(F.col("id") / size)).agg(F.sort_array(F.collect_list(F.struct("id", "features"))).alias("rows"))
    return rows.select(F.col("rows.id").alias(f"{name}_ids"), F.flatten("rows.features").alias(f"{name}_features"))


def _best_of_blocks(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The best ``k`` titles of each listener among the title blocks that meet the listener's block in this task."""
    best = {}  # by a block's first listener: its ids, and row, title and score of the picks so far
    for batch in batches:
        for columns in zip(*(batch.column(n) for n in range(4))):
            users, user_features, songs, song_features = (c.values.to_numpy(zero_copy_only=False) for c in columns)
            found = user_features.reshape(len(users), -1) @ song_features.reshape(len(songs), -1).T
            if users[0] not in best:
                kept = min(k, len(songs))
                rows = np.repeat(np.arange(len(users)), kept)
                places = np.argpartition(found, len(songs) - kept, axis=1)[:, -kept:].ravel()
                picks = rows, songs[places], found[rows, places]
            else:
                _, *earlier, least = best[users[0]]
                rows, places = np.nonzero(found > least[:, None])
                picks = (np.concatenate(pair) for pair in zip(earlier, (rows, songs[places], found[rows, places])))
            rows, titles, scores = picks
            order = np.lexsort((-scores, rows))
            place = np.arange(len(rows)) - np.searchsorted(rows[order], rows[order])
            order, last = order[place < k], order[place == k - 1]
            least = np.full(len(users), -np.inf, dtype=scores.dtype)  # what a further title must exceed
            least[rows[last]] = scores[last]
            best[users[0]] = users.copy(), rows[order], titles[order], scores[order], least
    for users, rows, titles, scores, _ in best.values():
        yield pa.RecordBatch.from_arrays([pa.array(users[rows]), pa.array(titles), pa.array(scores)], ["user_idx", "song_idx", "rating"])


def top_items(model: ALSModel, k: int = TOP_K) -> DataFrame:
    """For every trained listener, the ``k`` titles with the highest predicted preference.

    Returns ``user_idx, recommendations: array<struct<song_idx, rating>>``.
    Blocks of listeners meet blocks of titles, and each task keeps only the best ``k`` of a
    listener while blocks pass by.  So at most ``TITLE_PARTS * k`` picks of a listener are
    shuffled, however many titles there are.
    """
    users = _in_blocks(model.userFactors, LISTENERS_PER_BLOCK, "user")
    songs = _in_blocks(model.itemFactors, TITLES_PER_BLOCK, "song")
    tasks = -(-model.userFactors.count() // (LISTENERS_PER_BLOCK * BLOCKS_PER_TASK))
    pairs = users.repartition(max(1, tasks)).crossJoin(songs.repartition(TITLE_PARTS))
    best = pairs.mapInArrow(lambda batches: _best_of_blocks(batches, k), "user_idx int, song_idx int, rating float")
    ranked = F.slice(F.sort_array(F.collect_list(F.struct("rating", "song_idx")), asc=False), 1, k)
    picks = F.transform(ranked, lambda pick: F.struct(pick["song_idx"].alias("song_idx"), pick["rating"].alias("rating")))
    return best.groupBy("user_idx").agg(picks.alias("recommendations"))


def flatten_recommendations(nested: DataFrame) -> DataFrame:
    """One row per pick: ``user_idx, song_idx, score``; empty arrays give no rows."""
    return nested.select("user_idx", F.inline("recommendations")).select(
        "user_idx", "song_idx", F.col("rating").alias("score")
    )


def decode_labels(recs: DataFrame, labels: DataFrame) -> DataFrame:
    """Turn ``user_idx`` and ``song_idx`` back into listener id and title; unknown ids give NULL."""
    users = _dictionary(labels, "user", "user_id", "user_idx")
    songs = _dictionary(labels, "song", "song", "song_idx")
    return recs.join(users, "user_idx", "left").join(songs, "song_idx", "left").select("user_id", "song", "score")


def attach_artists(picks: DataFrame, pairs: DataFrame) -> DataFrame:
    """Attach every artist of a picked title; a title without a pair keeps one row with NULL artist."""
    return picks.join(pairs, "song", "left").select("user_id", "song", "score", "artist")


def rank_recommendations(recs: DataFrame) -> DataFrame:
    """Number each listener's rows from 1 by score descending, then song and artist ascending.

    A listener holds at most ``k`` titles times their artists, so each window
    partition is small even for the anonymous listener.
    """
    w = Window.partitionBy("user_id").orderBy(F.desc("score"), F.asc("song"), F.asc("artist"))
    return recs.withColumn("rec_rank", F.row_number().over(w)).select(
        "user_id", "rec_rank", "song", "artist", "score"
    )


def training_interactions(counts: DataFrame, min_plays: int = MIN_PLAYS, checkpoint: bool = True) -> DataFrame:
    """Active listeners' interactions, which training reads four times.

    When ``counts`` is computed from the lake, the result is checkpointed:
    later reads skip the aggregation and a lost executor re-reads the
    checkpoint instead of recomputing it.  When ``counts`` is a published
    table, pass ``checkpoint=False``: re-reading it is cheap and its lineage short.
    """
    interactions = active_interactions(counts, min_plays)
    if not checkpoint:
        return interactions
    checkpoint_root(counts.sparkSession)
    return interactions.checkpoint(eager=True)


def recommend_from_interactions(interactions: DataFrame, k: int = TOP_K, rank: int = RANK,
                                max_iter: int = MAX_ITER, reg: float = REG_PARAM, alpha: float = ALPHA,
                                seed: int = SEED, min_training_rows: int = MIN_TRAINING_ROWS,
                                labels: DataFrame | None = None, num_blocks: int = BLOCKS) -> DataFrame:
    """Train on prepared interactions and return ranked recommendations (see ``recommend``).

    ``labels`` may pass in the interactions' ``index_labels`` (for example cached).
    """
    rows = interactions.count()
    if rows == 0:
        raise ValueError("no training rows: no listener has enough plays to train the recommender")
    if rows < min_training_rows:
        log.warning("only %d training rows (fewer than %d); training anyway", rows, min_training_rows)
    labels = labels if labels is not None else index_labels(interactions)
    model = train_als(encode_interactions(interactions, labels), rank, max_iter, reg, alpha, seed, num_blocks)
    picks = decode_labels(flatten_recommendations(top_items(model, k)), labels)
    return rank_recommendations(attach_artists(picks, song_artists(interactions)))


def recommend_and_write(interactions: DataFrame, path: str, **params) -> None:
    """Train, rank and publish to ``path`` by overwrite in one run.

    The label dictionaries are read four times (encode and decode, listeners
    and titles); they stay cached until the write has finished.  Nothing is
    written when there are no training rows.
    """
    labels = index_labels(interactions).persist()
    try:
        write_recommendations(recommend_from_interactions(interactions, labels=labels, **params), path)
    finally:
        labels.unpersist()


def recommend(counts: DataFrame, k: int = TOP_K, min_plays: int = MIN_PLAYS, rank: int = RANK,
              max_iter: int = MAX_ITER, reg: float = REG_PARAM, alpha: float = ALPHA,
              seed: int = SEED, min_training_rows: int = MIN_TRAINING_ROWS,
              checkpoint_interactions: bool = True, num_blocks: int = BLOCKS) -> DataFrame:
    """The whole recommender: play counts in, ranked recommendations out.

    ``k`` counts titles, so a listener can get more than ``k`` rows when a
    title has several artists.  Titles already heard are not filtered out.
    Fewer than ``min_training_rows`` training rows log a warning and go on;
    none at all raise ``ValueError`` before anything is written.  See
    ``training_interactions`` for ``checkpoint_interactions``.
    """
    interactions = training_interactions(counts, min_plays, checkpoint_interactions)
    return recommend_from_interactions(interactions, k, rank, max_iter, reg, alpha, seed, min_training_rows,
                                       num_blocks=num_blocks)
