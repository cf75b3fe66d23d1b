"""Similar songs, lost offsets, compaction and the evaluation, on small made-up tables."""

import datetime as dt
import itertools
import random
import re

import pytest

from listenlake.operators.evaluate import evaluate_recommender, hit_rates, popular_titles
from listenlake.operators.offsets import lost_offsets
from listenlake.operators.similar import similar_songs
from listenlake.plans import jobs
from listenlake.sources.compaction import compact_lake, read_compacted


def all_pairs(plays):
    listeners = {}
    for user, song in plays:
        if song:
            listeners.setdefault(song, set()).add(user)
    rows = []
    for song, own in listeners.items():
        alike = [(-len(own & theirs) / len(own | theirs), other, len(own & theirs)) for other, theirs in listeners.items() if other != song and len(own & theirs) > 1]
        rows += [(song, rank, other, shared, -score) for rank, (score, other, shared) in enumerate(sorted(alike)[:10], 1)]
    return sorted(rows)


@pytest.mark.parametrize("cell_titles", [1, 3, 500])
def test_similar_songs_match_all_pairs_however_titles_are_dealt(spark, cell_titles):
    rng = random.Random(4)
    songs = [f"s{n}" for n in range(30)] + ["S1", "s1 ", "é", "é", ""]
    plays = [(f"u{rng.randrange(25)}", songs[int(rng.random() ** 2 * len(songs))]) for _ in range(400)]
    plays += itertools.product(["everything", "all"], songs)  # two listeners of every title
    rows = similar_songs(spark.createDataFrame(plays, "user_id string, song string"), cell_titles=cell_titles).collect()
    assert sorted(tuple(row) for row in rows) == all_pairs(plays)


def test_songs_without_shared_listeners_have_no_row(spark):
    listens = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "y")], "user_id string, song string")
    assert similar_songs(listens).count() == 0 == similar_songs(listens.limit(0)).count()


@pytest.mark.parametrize("stretch", [1, 3, 7, 1000])
def test_lost_offsets_do_not_depend_on_how_partitions_are_cut(spark, stretch):
    rng = random.Random(5)
    kept = {0: sorted(rng.sample(range(100, 160), 30)), 1: [5], 2: list(range(50)), 3: [0, 40]}
    at = lambda offset: dt.datetime(2026, 3, 2) + dt.timedelta(seconds=offset)
    rows = [(partition, offset, at(offset)) for partition, offsets in kept.items() for offset in offsets] * 2
    rng.shuffle(rows)
    found = lost_offsets(spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp"), stretch).collect()
    expected = [(p, a + 1, b - 1, b - a - 1, at(a), at(b)) for p, offsets in kept.items() for a, b in zip(offsets, offsets[1:]) if b > a + 1]
    assert sorted(tuple(row) for row in found) == sorted(expected)


def test_compacting_changes_no_row_and_leaves_few_files(spark, data_root, scratch):
    events = jobs.lake_scan(spark, f"{data_root}/sf0.001")
    events.repartition(40).write.parquet(f"{scratch}/lake")
    compact_lake(spark, f"{scratch}/lake", f"{scratch}/once")
    compact_lake(spark, f"{scratch}/once", f"{scratch}/twice")
    once, twice = read_compacted(spark, f"{scratch}/once"), read_compacted(spark, f"{scratch}/twice")
    assert once.drop("event_date").exceptAll(events).isEmpty() and once.count() == events.count()
    assert twice.exceptAll(once).isEmpty() and twice.count() == once.count()
    assert len(once.inputFiles()) == once.select("event_date").distinct().count()
    with pytest.raises(Exception, match="(?i)exists"):
        compact_lake(spark, f"{scratch}/lake", f"{scratch}/once")


def test_hit_rates_count_distinct_later_titles(spark):
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    picks = frame([("a", f"s{n}") for n in range(10)] + [("b", "x"), ("c", "s1")], "user_id string, song string")
    popular = frame([("s1",), ("x",)], "song string")
    later = frame([("a", "s1"), ("a", "s1"), ("a", "s2"), ("a", "y"), ("a", "z"), ("b", "s1")], "user_id string, song string")
    row = hit_rates(picks, popular, later).first()
    assert tuple(row) == pytest.approx((2, 0.1, 0.25, 0.1, 0.625))
    assert tuple(hit_rates(picks, popular, later.limit(0)).first()) == (0, None, None, None, None)


def test_later_plays_never_reach_the_lists(spark, data_root):
    cutoff = dt.datetime(2026, 3, 23, tzinfo=dt.timezone.utc)
    listens = jobs.fct_listens(spark, f"{data_root}/sf0.001").checkpoint()
    changed = listens.where(f"event_time < '{cutoff:%F}'").unionByName(
        listens.where(f"event_time >= '{cutoff:%F}'").selectExpr("* except (song)", "'new' as song").select(listens.columns)
    )
    before, after = evaluate_recommender(listens, cutoff).first(), evaluate_recommender(changed, cutoff).first()
    assert before.listeners == after.listeners > 0 and before.recommender_recall > 0
    assert tuple(after)[1:] == (0, 0, 0, 0)
    assert evaluate_recommender(listens, dt.datetime(2020, 1, 1)).first().listeners == 0
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 3)], "song string, play_count long")
    assert [row.song for row in popular_titles(counts, 2).collect()] == ["c", "a"]


@pytest.mark.parametrize("listeners_per_task", [1, 2, 50_000])
def test_pairs_of_songs_stay_right_when_a_song_is_dealt_over_tasks_and_are_not_moved_one_by_one(spark, listeners_per_task):
    heard = {str(user): {f"s{song}" for song in range(9) if (user * 7 + song * song) % 5 < 3} for user in range(12)}
    listens = spark.createDataFrame([(user, song) for user, songs in heard.items() for song in songs], "user_id string, song string")
    found = similar_songs(listens, listeners_per_task=listeners_per_task)
    fans = {song: {user for user, songs in heard.items() if song in songs} for songs in heard.values() for song in songs}
    shared = {(a, b): len(fans[a] & fans[b]) for a in fans for b in fans if a != b and len(fans[a] & fans[b]) > 1}
    assert {(row.song, row.similar_song): row.shared_listeners for row in found.collect()} == shared
    assert not re.search(r"hashpartitioning\(a#\d+L?, b#", found._jdf.queryExecution().toString())
