"""Column expressions on small rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from listenlake.functions import (
    city,
    event_id,
    from_epoch_millis,
    hour_start,
    parse_event,
    parse_time,
    payload_text,
    round2,
)

MIDNIGHT = dt.datetime(2024, 1, 1, 0, 0, 0)


def test_parse_time_accepts_the_lenient_forms(spark):
    texts = ["1704067200123", "1704067200", "20240101000000", "20240101", "2024-01-01T00:00:00Z",
             "2024-01-01T02:00:00.9+02:00", "2024-01-01 00:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_time("t")).collect()]
    assert got == [MIDNIGHT] * len(texts)


def test_parse_time_rejects_other_text(spark):
    texts = [None, "", "abc", "NaN", " 1704067200", "17040672001", "2024-13-45T00:00:00Z", "2026",
             "2024-01-01", "1704067200123\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(parse_time("t")).collect()] == [None] * len(texts)


def test_from_epoch_millis_floors_and_reads_every_integer_as_millis(spark):
    df = spark.createDataFrame([("1704067200999",), ("1704067200",), ("x",), ("",), (None,),
                                ("2026-03-05T12:00:00Z",), ("-1",), ("99999999999999999",)], "t string")
    got = [r[0] for r in df.select(from_epoch_millis("t")).collect()]
    assert got[0] == MIDNIGHT
    assert got[1] == dt.datetime(1970, 1, 20, 17, 21, 7)
    assert got[2:6] == [None, None, None, None]
    assert got[6] == dt.datetime(1969, 12, 31, 23, 59, 59)
    assert got[7] is None  # beyond the representable range


def test_event_id_is_upper_hex_md5_of_the_joined_parts(spark):
    import hashlib

    df = spark.createDataFrame([("1", "1704067200123", 10), ("", "", 0), ("é", "1", -5)], "u string, t string, s int")
    got = [r[0] for r in df.select(event_id("u", "t", "s")).collect()]
    want = [hashlib.md5(f"{u}{t}{s}".encode()).hexdigest().upper() for u, t, s in
            [("1", "1704067200123", 10), ("", "", 0), ("é", "1", -5)]]
    assert got == want


def test_hour_start_city_and_round2(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 1, 59, 59), "Austin, TX", 0.125), (None, "Solo", 1.005),
         (dt.datetime(2024, 1, 1, 2, 0, 0), "A-B, ST-ST, extra ", -0.125)],
        "t timestamp, loc string, x double",
    )
    got = df.select(hour_start("t"), city("loc"), round2("x")).collect()
    assert got[0] == (dt.datetime(2024, 1, 1, 1, 0), "Austin", 0.12)
    assert got[1][0] is None and got[1][1] == "Solo"
    assert got[2] == (dt.datetime(2024, 1, 1, 2, 0), "A-B", -0.12)


def test_parse_event_is_permissive(spark):
    # Payloads made up for the test: a mistyped session, an extra and a wrong-case key,
    # a numeric user id, a cut-short object and a log line.
    rows = [
        '{"ts":1704067200123,"userId":2,"sessionId":"abc","length":"231.5","tag":"x","UserId":"9","song":"S"}',
        '{"ts":"1","userId":"7","sess',
        "starting generator",
        '{"sessionId":3000000000,"length":12.5,"status":200}',
    ]
    df = spark.createDataFrame([(r,) for r in rows], "value string")
    got = df.select(parse_event("value").alias("e")).select("e.*").collect()
    assert (got[0].ts, got[0].userId, got[0].sessionId, got[0].length, got[0].song) == \
        ("1704067200123", "2", None, None, "S")
    assert all(v is None for v in got[1]) and all(v is None for v in got[2])
    assert (got[3].sessionId, got[3].length, got[3].status) == (None, 12.5, 200)


def test_payload_text_replaces_invalid_bytes(spark):
    df = spark.createDataFrame([(bytearray(b'{"song":"\xff\xfeA"}'),)], "value binary")
    assert df.select(payload_text("value")).first()[0] == '{"song":"��A"}'


def test_expressions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("1704067200123",)], "t string")
    plan = df.select(parse_time("t"), from_epoch_millis("t"), F.col("t"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "BatchEvalPython" not in plan


def test_parse_event_takes_exactly_one_json_object(spark):
    # Payloads made up for the test.
    bad = ['{"ts":"1"} trailing', '{"ts":"1"}{"ts":"2"}', '{"ts":"1"},{"ts":"2"}', "{'ts':'1'}", "", None, "[1]", "{broken"]
    odd = ['{"ts":"1","length":"NaN"}', '{"ts":"1","length":"Infinity"}']
    df = spark.createDataFrame([(text,) for text in bad + odd], "value string")
    got = [(row.ts, row.length) for row in df.select(parse_event("value").alias("e")).select("e.*").collect()]
    assert got == [(None, None)] * len(bad) + [("1", None)] * len(odd)
