"""Quality rules against a plain count, and what the isolation forest makes of odd texts."""

import collections
import random
import re

import numpy as np
import pytest

from listenlake.llm import quality_rules
from listenlake.llm.quality_rules import grow_forest, judge_quality, text_statistics


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = collections.Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)]


def test_counts_match_plain_python():
    rng = random.Random(1)
    for _ in range(300):
        text = "".join(rng.choice(["a", "b ", "é", "\n", "# ", "🙂", " ", " a b c d e ", "\x0b", "\x85"]) for _ in range(rng.randrange(80)))
        assert text_statistics(text.encode())[0] == plain_counts(text)


def test_rows_far_from_the_others_score_highest():
    rows = np.random.default_rng(0).normal(size=(2000, 3))
    rows[:5] += 8
    scores = grow_forest(rows).scores(rows)
    assert set(np.argsort(-scores)[:5]) == set(range(5))
    assert np.all((scores > 0) & (scores < 1))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    prose = lambda: " ".join("".join(rng.choice("aeiourstln") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(20, 60)))
    good = [(n, prose()) for n in range(400)]
    # Made up for the test: every word shouted and followed by symbols, more and more of them.
    bad = [(400 + n, " ".join(f"{word.upper()}{'#%' * (n // 2 + 1)}" for word in prose().split())) for n in range(16)]
    odd = [(1000, None), (1001, ""), (1002, "a b"), (1003, "one two three four five " * 400_000), (None, prose()), (3, good[3][1])]
    return spark.createDataFrame([(*row, "clash") for row in good + bad + odd], "doc_id long, text string, kept string")


def test_odd_documents_are_dropped_and_clean_ones_kept(spark, docs):
    labels = spark.createDataFrame([(n, int(n < 400), "x") for n in range(0, 416, 2)] + [(None, 1, ""), (5000, 0, "")], "doc_id long, quality int, text string")
    rows = judge_quality(docs, labels).collect()
    assert len(rows) == 422
    kept = lambda low, high: np.mean([row.kept for row in rows if row.doc_id is not None and low <= row.doc_id < high])
    assert kept(0, 400) > 0.95 and kept(400, 416) < 0.1 and kept(1000, 1004) == 0
    assert next(row for row in rows if row.doc_id == 1003).n_repeat_words == 2_000_000
    assert len({row.anomaly for row in rows if row.doc_id == 3}) == 1


def test_without_labels_the_rules_decide(spark, docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert judge_quality(docs, none).where("kept = base_failed or anomaly is not null").count() == 0
    assert judge_quality(docs.limit(0), none).count() == 0
    only_bad = spark.createDataFrame([(400, 0)], "doc_id long, quality int")
    assert judge_quality(docs, only_bad).where("kept = base_failed").count() == 0
