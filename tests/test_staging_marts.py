"""Staging, marts and reports on edge-case events built here."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from listenlake.operators import marts, reports

# Events made up for the test.  Lines 2-3 straddle an hour; line 3 shares a title across
# artists and rounds a tie; lines 4-5 repeat each other with a numeric user id and an unknown
# key; lines 6-7 are anonymous (7 with a mistyped session); 8-9 are not plays; 10 is cut short
# and 11 is a log line.
LINES = [
    {"ts": 1704067200123, "userId": "1", "sessionId": 10, "page": "NextSong", "location": "Austin, TX",
     "registration": 1700000000000, "artist": "A", "song": "Home", "length": 200.0},
    {"ts": 1704070799999, "userId": "1", "sessionId": 10, "page": "NextSong", "location": "Austin, TX",
     "registration": 1700000000000, "artist": "A", "song": "Home", "length": 200.0},
    {"ts": 1704070800000, "userId": "1", "sessionId": 11, "page": "NextSong", "location": "Austin, TX",
     "registration": 1700000000000, "artist": "B", "song": "Home", "length": 7.5},
    {"ts": 1704070860000, "userId": 2, "sessionId": 10, "page": "NextSong", "location": "Austin, MN",
     "artist": "A", "song": "Rain", "length": 100.0, "tag": "x"},
    {"ts": 1704070860000, "userId": 2, "sessionId": 10, "page": "NextSong", "location": "Austin, MN",
     "artist": "A", "song": "Rain", "length": 100.0, "tag": "x"},
    {"ts": 1704078000000, "userId": "", "sessionId": 12, "page": "NextSong", "location": "Solo",
     "artist": "C", "song": "Sun", "length": 60.0},
    {"ts": 1704078001000, "sessionId": "abc", "page": "NextSong", "song": "Sun"},
    {"ts": 1704078002000, "userId": "3", "sessionId": 13, "page": "Home"},
    {"ts": 1704078003000, "userId": "3", "sessionId": 13, "page": "nextsong", "artist": "A", "song": "Home",
     "length": 1.0},
]


def test_reports_break_ties_by_key(spark):
    mart = spark.createDataFrame([("b", 5, 1, 1.0), ("a", 5, 1, 1.0), ("c", 9, 2, 3.0), ("", 5, 1, 0.0)],
                                 "artist string, play_count long, unique_listeners long, total_minutes_played double")
    assert [r.artist for r in reports.top_artists(mart, 3).collect()] == ["c", "", "a"]
    assert reports.spot_artists(mart, 2).columns == ["artist", "play_count"]


def test_user_recommendations_defaults_to_first_listener(spark):
    recs = spark.createDataFrame([("b", 1, "s", "x", 0.125), ("", 2, "t", "y", 1.0), ("", 1, "u", "z", 2.0)],
                                 "user_id string, rec_rank int, song string, artist string, score float")
    got = [tuple(r) for r in reports.user_recommendations(recs).collect()]
    assert got == [(1, "u", "z", 2.0), (2, "t", "y", 1.0)]
    only = reports.user_recommendations(recs, "b").collect()
    assert [tuple(r)[:3] for r in only] == [(1, "s", "x")] and only[0].Score == pytest.approx(0.12)
    assert reports.user_recommendations(recs, "nobody' OR '1'='1").count() == 0


def test_filter_is_pushed_into_the_scan(spark, data_root):
    from listenlake.plans import jobs

    plan = jobs.mart_top_artists(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)]" in plan
    assert "ReadSchema: struct<userId:string,page:string,artist:string,length:float>" in plan


def test_dashboard_pages(spark, data_root):
    from listenlake.plans import dashboard, jobs

    data_dir = f"{data_root}/sf0.001"
    page = dashboard.top_artists_page(jobs.mart_top_artists(spark, data_dir))
    assert page["table"].collect() == jobs.top_artists(spark, data_dir).collect()
    assert page["chart"].count() == 3 * page["table"].count()
    trends = dashboard.listening_trends_page(jobs.mart_hourly_trends(spark, data_dir))
    assert trends["chart"].count() == 2 * trends["table"].count()
    places = dashboard.locations_page(jobs.mart_location_stats(spark, data_dir))
    assert places["chart"].count() == 2 * places["table"].count()
    you = dashboard.for_you_page(jobs.recommendations_scan(spark, data_dir), "")
    assert you["list"].collect() == jobs.user_recommendations(spark, data_dir, "").collect()
    assert dashboard.overview_page(jobs.listens(spark, data_dir))["overview"].count() == 1


@pytest.mark.parametrize("name,source", [("table_preview", "lake_scan"), ("stg_events_preview", "stg_events"),
                                         ("events_flow_preview", "lake_scan")])
def test_previews_are_sub_multisets_of_their_source(spark, data_root, name, source):
    from collections import Counter

    from listenlake.plans import jobs

    data_dir = f"{data_root}/odd"
    preview = getattr(jobs, name)(spark, data_dir)
    rows = Counter(tuple(r) for r in preview.collect())
    whole = Counter(tuple(r) for r in getattr(jobs, source)(spark, data_dir).select(*preview.columns).collect())
    assert sum(rows.values()) == 5
    assert all(whole[row] >= n for row, n in rows.items())
