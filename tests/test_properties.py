"""Property tests: Spark expressions against brute-force Python versions on generated input."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from listenlake.functions import from_epoch_millis, parse_time
from listenlake.operators.numbering import number_rows

EPOCH = dt.datetime(1970, 1, 1)


def _iso_python(text: str):
    value = dt.datetime.fromisoformat(text.replace(",", "."))
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value.replace(microsecond=0)


def parse_time_plain(text):
    """Plain-Python statement of the accepted time forms."""
    if text is None:
        return None
    try:
        if re.fullmatch(r"[0-9]{13}", text):
            return EPOCH + dt.timedelta(seconds=int(text) // 1000)
        if re.fullmatch(r"[0-9]{9,10}", text):
            return EPOCH + dt.timedelta(seconds=int(text))
        if re.fullmatch(r"[0-9]{14}", text):
            return dt.datetime.strptime(text, "%Y%m%d%H%M%S")
        if re.fullmatch(r"[0-9]{8}", text):
            return dt.datetime.strptime(text, "%Y%m%d")
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]{1,6})?)?"
                        r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?", text):
            return _iso_python(text)
    except ValueError:
        return None
    return None


def _two(lo, hi):
    return st.integers(lo, hi).map(lambda n: f"{n:02d}")


iso_texts = st.builds(
    lambda y, mo, d, sep, h, mi, s, frac, zone: f"{y}-{mo}-{d}{sep}{h}:{mi}{s}{frac}{zone}",
    st.integers(1950, 2100).map(str), _two(1, 13), _two(1, 31), st.sampled_from(["T", " "]),
    _two(0, 24), _two(0, 59), st.sampled_from(["", ":00", ":59", ":07"]),
    st.sampled_from(["", ".5", ".123456", ",25"]),
    st.sampled_from(["", "Z", "+02:00", "-0530", "+01", "-11:00"]),
)
digit_texts = st.integers(0, 10**14).map(str) | st.integers(10**12, 2 * 10**12).map(str)
compact = st.builds(lambda y, m, d, rest: f"{y}{m}{d}{rest}", st.integers(1950, 2100).map(str), _two(1, 13),
                    _two(1, 31), st.sampled_from(["", "000000", "235959", "246000"]))
junk = st.sampled_from(["", "NaN", "abc", " 1704067200", "2026", "1704067200.5", "-1704067200"]) | st.text(max_size=12)
texts = st.lists(st.one_of(iso_texts, digit_texts, compact, junk, st.none()), min_size=1, max_size=60)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts)
def test_parse_time_matches_plain_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(parse_time("t")).collect()]
    assert got == [parse_time_plain(v) for v in values]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.integers(-10**15, 10**15).map(str), junk, st.none()), min_size=1, max_size=40))
def test_from_epoch_millis_matches_plain_python(spark, values):
    def plain(v):
        if v is None or not re.fullmatch(r"\s*[+-]?[0-9]+\s*", v):
            return None
        return int(v) // 1000

    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(F.unix_seconds(from_epoch_millis("t"))).collect()]  # years may lie beyond Python's
    assert got == [plain(v) for v in values]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 50), st.text(max_size=3)), min_size=0, max_size=300),
       st.integers(1, 9))
def test_number_rows_follows_the_sort(spark, rows, partitions):
    df = spark.createDataFrame(rows, "n int, label string").repartition(partitions)
    numbered = number_rows(df.orderBy("n", "label"), "pos").collect()
    assert sorted(r.pos for r in numbered) == list(range(len(rows)))
    in_order = [(r.n, r.label) for r in sorted(numbered, key=lambda r: r.pos)]
    assert in_order == sorted(rows, key=lambda t: (t[0], t[1].encode("utf-8")))
