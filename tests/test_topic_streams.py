"""Live sessions and the quarantine, over small made-up topics and through restarts."""

import datetime as dt
import json
from pathlib import Path

import pytest

from listenlake.functions import parse_event
from listenlake.schema import TOPIC_SCHEMA
from listenlake.streaming.quarantine import faulty_records

ARRIVAL = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

# Made-up payloads and the reason each is set aside for (None: it is fine).
PAYLOADS = [
    (None, "empty"),
    (b"", "empty"),
    (b" {}", "not_json_line"),
    (b"INFO started", "not_json_line"),
    (b"\xff{}", "not_json_line"),
    (b'{"ts":1', "not_one_object"),
    (b'{"ts":1} {"ts":2}', "not_one_object"),
    (b'{"ts":"1"},{}]', "not_one_object"),
    (b"{'ts':1}", "not_one_object"),
    (b'{"sessionId":"abc","page":"\xff"}', "bad_field"),
    (b'{"length":"3.5"}', "bad_field"),
    (b'{"status":[200]}', "bad_field"),
    (b'{"itemInSession":99999999999}', "bad_field"),
    (b'{"page":"caf\xe9"}', "bad_encoding"),
    (b"{}", None),
    (b'{"sessionId":null,"SessionId":"abc","tag":[1],"userId":5}', None),
    ('{"page":"é","status":200}'.encode(), None),
]


def topic(spark, payloads):
    rows = [(None, value, "t", n % 2, n, ARRIVAL, 0) for n, value in enumerate(payloads)]
    return spark.createDataFrame([tuple(bytearray(v) if isinstance(v, bytes) else v for v in row) for row in rows], TOPIC_SCHEMA)


def test_every_fault_has_its_reason(spark):
    found = {row.offset: (row.reason, row.value) for row in faulty_records(topic(spark, [value for value, _ in PAYLOADS])).collect()}
    assert found == {n: (reason, value) for n, (value, reason) in enumerate(PAYLOADS) if reason}


def test_only_one_whole_object_is_decoded(spark):
    texts = ['{"ts":"1"}', '{"ts":"1"},{}]', '{"ts":"1"},{}] more', '{"ts":"1"},{"ts":"2"}]', "{}", "", None]
    rows = spark.createDataFrame([(text,) for text in texts], "text string").select(parse_event("text").isNotNull()).collect()
    assert [row[0] for row in rows] == [True, False, False, False, True, False, False]


def event(session, ts, page="NextSong", length=30.5, **more):
    return json.dumps({"sessionId": session, "ts": ts, "page": page, "length": length, **more}).encode()


EVENTS = [
    event(1, 1772409600000),
    event(1, 1772409600000, item=2),
    event(1, "2026-03-01T00:00:00Z", page="Home"),
    event(1, None, length=None),
    event(2, "", page="Home", length=None),
    event(None, 1772409600000),
    event("abc", 1772409600000),
    b"no json",
    None,
]


def test_quarantine_reads_each_message_only_a_few_times(spark):
    plan = faulty_records(topic(spark, [b"{}"]))._jdf.queryExecution().optimizedPlan().toString()
    # The filter and the output column each decode the event and look for its number fields.
    assert plan.count("from_json") <= 4
