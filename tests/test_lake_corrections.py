"""Repair of doubled and lost events, and removal of personal data, against plain-Python versions."""

from collections import Counter

import pytest

from conftest import assert_same_rows
from listenlake.operators.privacy import PERSONAL_COLUMNS, cancelled_listeners, forget_listeners
from listenlake.schema import EVENT_COLUMNS, EVENT_SCHEMA


def forgotten(rows):
    leavers = {r["userId"] for r in rows if r["page"] == "Cancellation Confirmation" and r["userId"]}
    sessions = {r["sessionId"] for r in rows if r["userId"] in leavers and r["sessionId"] is not None}
    cleared = {"userId": "", **dict.fromkeys(PERSONAL_COLUMNS)}
    return [r | cleared if r["userId"] in leavers or (not r["userId"] and r["sessionId"] in sessions) else r for r in rows]


def event(**fields):
    return {name: None for name in EVENT_COLUMNS} | fields


def values(rows):
    return [tuple(r[c] for c in EVENT_COLUMNS) for r in rows]


def test_only_rows_of_leavers_lose_their_personal_data(spark):
    person = {"firstName": "Ada", "gender": "F", "location": "Rome, IT"}  # made up for the test
    rows = [
        event(userId="1", sessionId=5, page="NextSong", song="x", **person),
        event(userId="1", sessionId=None, page="Cancellation Confirmation", **person),
        event(userId="1 ", sessionId=5, page="NextSong", **person),
        event(userId="", sessionId=5, page="Home", **person),
        event(userId=None, sessionId=5, page="Home", userAgent="browser"),
        event(userId="", sessionId=None, page="Home", **person),
        event(userId="", sessionId=7, page="Cancellation Confirmation", **person),
        event(userId="2", sessionId=7, page="cancellation confirmation", **person),
        event(), event(),
    ]
    events = spark.createDataFrame(values(rows), EVENT_SCHEMA)
    once = forget_listeners(events, cancelled_listeners(events))
    assert_same_rows(once.collect(), values(forgotten(rows)))
    assert cancelled_listeners(once).isEmpty()
