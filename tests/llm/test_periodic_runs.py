"""Periodic runs against a search that tries every period at every word."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from listenlake.llm import periodic_runs


def plain_runs(words, least_words):
    found = []
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            shorter = any(words[start : start + length - q] == words[start + q : start + length] for q in range(1, period))
            if length >= max(least_words, 3 * period) and not shorter:
                found.append([start, length, period])
            at += at == start
    return sorted(found, key=lambda run: (run[0], run[2]))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=20), st.lists(st.integers(0, 2), min_size=1, max_size=9), st.integers(1, 7), st.lists(st.integers(0, 1), max_size=20))
def test_runs_match_a_plain_search(before, repeated, times, after):
    words = before + repeated * times + after
    for least in (3, 24):
        assert periodic_runs.find_runs(np.array(words, int), least).tolist() == plain_runs(words, least)


def test_runs_stay_within_their_text():
    texts = [b"a b " * 6, b"a b " * 6, b"", b"x " * 30]
    runs = [own.tolist() for own, _ in periodic_runs.text_runs(texts)]
    assert runs == [[], [], [], [[0, 30, 1]]]


def test_report_of_odd_documents(spark):
    loop = "intro " + "ab c\t d " * 10 + "end"
    rows = [(1, None), (2, ""), (3, " \n "), (4, loop), (4, loop), (None, "é " * 24), (6, "w " * 23), (7, "w " * 100_000), (8, " ".join(map(str, range(50_000))))]
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, runs string")
    kept = {(row.doc_id, row.collapsed[:20]): row.runs for row in periodic_runs.collapse_runs(docs).collect()}
    assert kept[4, "intro ab c d end"] == [(1, 30, 3)]
    assert kept[7, "w"] == [(0, 100_000, 1)] and kept[None, "é"] == [(0, 24, 1)]
    assert kept[1, ""] == kept[2, ""] == kept[3, ""] == [] == kept[8, " ".join(map(str, range(50_000)))[:20]]
    report = sorted(tuple(row)[:6] for row in periodic_runs.run_report(docs).where("n_runs > 0").collect() if row.doc_id)
    assert report == [(4, 1, 1, 30, 3, 10_000)] * 2 + [(7, 1, 0, 100_000, 1, 100_000_000)]
    assert periodic_runs.run_report(docs.limit(0)).count() == 0


def test_the_run_with_most_periods_is_reported(spark):
    text = " ".join(["a b c"] * 9 + ["d"] + ["e f"] * 13 + ["g"] + ["h i"] * 13)
    row = periodic_runs.run_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period) == (3, 28, 26, 2)
