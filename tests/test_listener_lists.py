"""Lists for new listeners against a plain-Python version, and the forecast of quiet ones."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from listenlake.operators.churn import predict_quiet_listeners
from listenlake.plans import jobs

CUTOFF = dt.datetime(2026, 3, 23, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_new_listeners_get_similar_titles_first_and_popular_ones_after(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    similar, plays, artists, heard = defaultdict(list), Counter(), defaultdict(set), defaultdict(set)
    for row in jobs.similar_songs(spark, data_dir).collect():
        similar[row.song].append((row.similarity, row.similar_song))
    counts = Counter()
    for row in jobs.fct_listens_known_users(spark, data_dir).collect():
        counts[row.user_id] += 1
        if row.song:
            plays[row.song] += 1
            artists[row.song].add(row.artist)
            heard[row.user_id].add(row.song)
    popular = sorted(plays, key=lambda song: (-plays[song], song))
    expected = []
    for user in {r.userId for r in jobs.lake_scan(spark, data_dir).collect() if r.userId and counts[r.userId] < 3}:
        best = {}
        for score, song in (pair for title in heard[user] for pair in similar[title]):
            best[song] = max(score, best.get(song, 0))
        titles = sorted(best, key=lambda song: (-best[song], song))
        titles = (titles + [song for song in popular if song not in best])[:10]
        rows = [(song, artist, best.get(song, 0)) for song in titles for artist in sorted(artists[song])]
        expected += [(user, rank, song, artist, pytest.approx(score, rel=1e-6)) for rank, (song, artist, score) in enumerate(rows, 1)]
    found = sorted(tuple(row) for row in jobs.recommend_new_listeners(spark, data_dir).collect())
    assert found == sorted(expected, key=lambda row: row[:2]) and found


def test_forecast_ranks_quiet_listeners_first_and_ignores_later_events(spark, data_root):
    events = jobs.lake_scan(spark, f"{data_root}/sf0.1")
    rows = predict_quiet_listeners(events, CUTOFF).collect()
    seen = Counter(r.userId for r in events.join(jobs.parse_event_times(spark, f"{data_root}/sf0.1").where(f"event_time < '{CUTOFF:%F}'").select("ts").distinct(), "ts").collect())

    def share(score):
        quiet, other = ([score(r) for r in rows if r.went_quiet == kind] for kind in (True, False))
        return sum((q > o) + (q == o) / 2 for q in quiet for o in other) / (len(quiet) * len(other))

    assert share(lambda r: r.quiet_probability) > share(lambda r: -seen[r.user_id]) - 0.05
    earlier = events.where(f"ts < '{int(CUTOFF.timestamp() * 1000)}'")
    alone = {r.user_id: r for r in predict_quiet_listeners(earlier, CUTOFF).collect()}
    again = {r.user_id: r.quiet_probability for r in predict_quiet_listeners(earlier.unionByName(events.where(f"ts >= '{int(CUTOFF.timestamp() * 1000)}' and length(ts) = 13")), CUTOFF).collect()}
    assert {user: r.quiet_probability for user, r in alone.items()} == pytest.approx({user: again[user] for user in alone})
    assert all(r.went_quiet for r in alone.values())


def test_forecast_without_a_past_is_even(spark):
    at = lambda day: str(int(dt.datetime(2026, 3, day, tzinfo=dt.timezone.utc).timestamp() * 1000))
    events = spark.createDataFrame([("a", at(20)), ("a", at(23)), ("b", at(22)), ("b", at(30)), ("c", at(24)), ("", at(20)), (None, at(20)), ("d", "NaN")], "userId string, ts string")
    assert sorted(map(tuple, predict_quiet_listeners(events, CUTOFF).collect())) == [("a", 0.5, False), ("b", 0.5, True)]
    assert predict_quiet_listeners(events.limit(0), CUTOFF).isEmpty()
