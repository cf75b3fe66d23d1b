"""The recommender: numbering, label ids, assembly steps and learned tastes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from listenlake.operators import recommend
from listenlake.operators.numbering import number_rows
from listenlake.plans import jobs


def test_number_rows_is_consecutive_across_partitions(spark):
    df = spark.range(0, 5000, 1, 7).withColumn("k", (F.col("id") * 7919) % 5003)
    numbered = number_rows(df.orderBy("k"), "pos").collect()
    assert sorted(r.pos for r in numbered) == list(range(5000))
    assert [r.k for r in sorted(numbered, key=lambda r: r.pos)] == sorted(r.k for r in numbered)


def test_index_labels_order_by_rows_then_code_point(spark):
    # Labels made up for the test: ties, case, a trailing blank, composed and decomposed accents.
    rows = [("u1", "b", "x", 1), ("u1", "B", "x", 1), ("u2", "b", "y", 2), ("u2", "b ", "x", 1),
            ("u3", "é", "x", 1), ("u3", "é", "x", 1), ("", "b", "z", 4), ("", "é", "x", 1)]
    interactions = spark.createDataFrame(rows, "user_id string, song string, artist string, play_count long")
    got = {(r.kind, r.label): r.idx for r in recommend.index_labels(interactions).collect()}
    songs = sorted([k for k in got if k[0] == "song"], key=lambda k: got[k])
    assert [k[1] for k in songs] == ["b", "é", "B", "b ", "é"]
    users = sorted([k for k in got if k[0] == "user"], key=lambda k: got[k])
    assert [k[1] for k in users] == ["", "u1", "u2", "u3"]


def test_active_users_count_plays_not_songs(spark):
    counts = spark.createDataFrame(
        [("a", "s1", "x", 3), ("b", "s1", "x", 1), ("b", "s2", "x", 1), ("c", "s1", "x", 1), ("c", "s2", "y", 2),
         ("", "s3", "", 3)],
        "user_id string, song string, artist string, play_count long",
    )
    assert sorted(r.user_id for r in recommend.active_users(counts).collect()) == ["", "a", "c"]
    assert recommend.active_interactions(counts).count() == 4


def test_attach_and_rank_keep_every_artist(spark):
    picks = spark.createDataFrame([("u", "Home", 5.0), ("u", "Rain", 5.0), ("u", "Lost", 1.0)],
                                  "user_id string, song string, score float")
    pairs = spark.createDataFrame([("Home", "B"), ("Home", "A"), ("Rain", "A")], "song string, artist string")
    ranked = recommend.rank_recommendations(recommend.attach_artists(picks, pairs)).collect()
    assert [tuple(r) for r in ranked] == [("u", 1, "Home", "A", 5.0), ("u", 2, "Home", "B", 5.0),
                                          ("u", 3, "Rain", "A", 5.0), ("u", 4, "Lost", None, 1.0)]


def test_flatten_and_decode_round_trip(spark):
    nested = spark.createDataFrame(
        [Row(user_idx=0, recommendations=[Row(song_idx=1, rating=2.0), Row(song_idx=0, rating=1.0)]),
         Row(user_idx=1, recommendations=[])],
        "user_idx int, recommendations array<struct<song_idx:int, rating:float>>",
    )
    labels = spark.createDataFrame([("user", "alice", 0), ("user", "bob", 1), ("song", "s0", 0), ("song", "s1", 1)],
                                   "kind string, label string, idx int")
    flat = recommend.flatten_recommendations(nested)
    assert sorted(tuple(r) for r in flat.collect()) == [(0, 0, 1.0), (0, 1, 2.0)]
    decoded = sorted(tuple(r) for r in recommend.decode_labels(flat, labels).collect())
    assert decoded == [("alice", "s0", 1.0), ("alice", "s1", 2.0)]


def _taste_group_counts(spark):
    # Two made-up listener groups with disjoint songs: listener u plays title s of their group
    # 1 + (u + s) % 3 times, except when (u + s) % 5 == 0.
    rows = []
    for u in range(40):
        g = 0 if u < 20 else 1
        for s in range(15):
            if (u + s) % 5 == 0:
                continue
            rows.append((f"u{u}", f"g{g}-s{s}", f"artist-g{g}", 1 + (u + s) % 3))
    return spark.createDataFrame(rows, "user_id string, song string, artist string, play_count long")


def test_recommender_learns_planted_tastes(spark):
    recs = recommend.recommend(_taste_group_counts(spark)).collect()
    by_user = {}
    for r in recs:
        by_user.setdefault(r.user_id, []).append(r)
    assert len(by_user) == 40
    for user, rows in by_user.items():
        group = 0 if int(user[1:]) < 20 else 1
        assert sorted(r.rec_rank for r in rows) == list(range(1, 11))
        assert len({r.song for r in rows}) == 10
        assert all(r.song.startswith(f"g{group}-") for r in rows), user


def test_recommendations_are_well_formed(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    recs = jobs.recommend_songs(spark, data_dir).collect()
    active = {r.user_id for r in jobs.active_users(spark, data_dir).collect()}
    titles = {r.song for r in jobs.active_interactions(spark, data_dir).collect()}
    pairs = {(r.song, r.artist) for r in jobs.song_artist_pairs(spark, data_dir).collect()}
    by_user = {}
    for r in recs:
        by_user.setdefault(r.user_id, []).append(r)
    assert set(by_user) == active
    for rows in by_user.values():
        rows.sort(key=lambda r: r.rec_rank)
        assert [r.rec_rank for r in rows] == list(range(1, len(rows) + 1))
        assert len({r.song for r in rows}) == min(10, len(titles))
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
        assert all((r.song, r.artist) in pairs for r in rows)


def test_scores_are_factor_dot_products(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    interactions = jobs.active_interactions(spark, data_dir)
    labels = recommend.index_labels(interactions)
    model = recommend.train_als(recommend.encode_interactions(interactions, labels))
    users = {r.id: r.features for r in model.userFactors.collect()}
    items = {r.id: r.features for r in model.itemFactors.collect()}
    for r in recommend.flatten_recommendations(recommend.top_items(model)).collect():
        dot = sum(a * b for a, b in zip(users[r.user_idx], items[r.song_idx]))
        assert r.score == pytest.approx(dot, rel=1e-4, abs=1e-5)
        best = sorted((sum(a * b for a, b in zip(users[r.user_idx], v)) for v in items.values()), reverse=True)
        assert r.score >= best[min(9, len(best) - 1)] - 1e-4


def test_empty_training_input_raises(spark):
    counts = spark.createDataFrame([("a", "s", "x", 1)], "user_id string, song string, artist string, play_count long")
    with pytest.raises(ValueError, match="no training rows"):
        recommend.recommend(counts)


def test_fixed_seed_repeats(spark, data_root):
    counts = jobs.play_counts(spark, f"{data_root}/sf0.001")
    first = {(r.user_id, r.rec_rank): (r.song, r.artist, r.score) for r in recommend.recommend(counts).collect()}
    second = {(r.user_id, r.rec_rank): (r.song, r.artist, r.score) for r in recommend.recommend(counts).collect()}
    assert first.keys() == second.keys()
    for key, value in first.items():
        assert second[key][2] == pytest.approx(value[2], rel=1e-4, abs=1e-5)


def test_score_top_songs_covers_every_active_listener(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    picks = jobs.score_top_songs(spark, data_dir).collect()
    labels = jobs.index_labels(spark, data_dir).collect()
    users = {r.idx for r in labels if r.kind == "user"}
    titles = sum(1 for r in labels if r.kind == "song")
    per_user = {}
    for r in picks:
        per_user.setdefault(r.user_idx, set()).add(r.song_idx)
    assert set(per_user) == users
    assert all(len(songs) == min(10, titles) for songs in per_user.values())


def test_picks_do_not_depend_on_how_the_rows_are_spread(spark, data_root):
    counts = jobs.play_counts(spark, f"{data_root}/sf0.001")
    picks = [
        {(r.user_id, r.song, r.artist): r.rec_rank for r in recommend.recommend(counts.repartition(parts), max_iter=3).collect()}
        for parts in (2, 7)
    ]
    assert picks[0].keys() == picks[1].keys()


def test_a_task_hands_on_few_picks_however_many_titles_it_scores():
    rng = np.random.default_rng(7)
    listeners, titles = rng.normal(size=(5, 3)).astype("float32"), rng.normal(size=(40, 3)).astype("float32")
    blocks = [(u, s) for s in range(0, 40, 7) for u in (0, 3)]  # listener blocks take turns
    ids = lambda start, size, end: list(range(start, min(start + size, end)))
    rows = [(ids(u, 3, 5), listeners[u:u + 3].ravel(), ids(s, 7, 40), titles[s:s + 7].ravel()) for u, s in blocks]
    kinds = [pa.list_(pa.int32()), pa.list_(pa.float32())] * 2
    batches = [pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip(row, kinds)], list("abcd")) for row in rows]
    picks = [tuple(row.values()) for batch in recommend._best_of_blocks(iter(batches), 9) for row in batch.to_pylist()]
    scores = listeners @ titles.T
    assert len(picks) == 5 * 9
    assert {(user, song) for user, song, _ in picks} == {(u, s) for u in range(5) for s in np.argsort(-scores[u])[:9]}
    assert all(score == pytest.approx(scores[user, song], rel=1e-4, abs=1e-5) for user, song, score in picks)
