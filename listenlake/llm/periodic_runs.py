"""Periodic runs: stretches of a text that repeat the same few words over and over.

A run has a period q: words q apart are identical, for as long as it goes on in
either direction.  Runs are found with the dictionary of basic factors: every
factor (word sequence) of a power-of-two length gets a name, two names of one
length making one of twice that length.  Where a factor comes again after q words,
with q at most its length, both lie in a stretch of period q, and the factors
at the next positions do the same until the stretch ends.  These arithmetic
progressions of neighbouring successors therefore give each run's start, period and end.

A period q is read off the shortest factors of at least q words.  A run of three
periods holds two such factors q apart, and none nearer, so every run is found once.
Factors that occur once are dropped at each length, which leaves little to do for
ordinary prose.  The texts of a block are worked on together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.llm.words import utf8

LEAST_PERIODS = 3
LEAST_WORDS = 24
_BLOCK_BYTES = 4_000_000


def find_runs(names: np.ndarray, least_words: int = LEAST_WORDS) -> np.ndarray:
    """Runs of at least ``LEAST_PERIODS`` periods in a sequence of numbers: start, length and period, by start and period."""
    found = [np.empty((0, 3), int)]
    at, length = np.arange(len(names)), 1  # positions whose factor of this length occurs again, and its names
    while len(at):
        order = np.argsort(names, kind="stable")
        ordered, where = names[order], at[order]
        again = ordered[1:] == ordered[:-1]
        distance = np.where(again, where[1:] - where[:-1], 0)
        near = np.flatnonzero((distance <= length) & (2 * distance > length))
        found.append(_progressions(where[near], distance[near], length))
        repeated = np.append(again, False) | np.append(False, again)
        named = np.cumsum(np.append(True, ~again))
        # The name of a factor of twice the length is made of its halves' names.
        name_at = np.zeros(at[-1] + 1 + length, int)
        name_at[where[repeated]] = named[repeated]
        at = np.flatnonzero(name_at[:-length].astype(bool) & name_at[length:].astype(bool))
        names = name_at[at] * (len(ordered) + 1) + name_at[at + length]
        length *= 2
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(least_words, LEAST_PERIODS * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _progressions(starts: np.ndarray, periods: np.ndarray, length: int) -> np.ndarray:
    """Join neighbouring factors with one period; the last factor and its successor reach to the end of the stretch."""
    order = np.argsort(starts)
    starts, periods = starts[order], periods[order]
    breaks = np.flatnonzero((np.diff(starts) != 1) | (np.diff(periods) != 0)) + 1
    first, last = np.append(0, breaks)[: len(starts)], np.append(breaks, len(starts))[: len(starts)] - 1
    return np.stack([starts[first], starts[last] - starts[first] + length + periods[first], periods[first]], 1)


def _blocks(texts: list[bytes | None]) -> Iterator[list[bytes]]:
    block, size = [], 0
    for text in texts:
        block.append(text or b"")
        size += len(block[-1])
        if size > _BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def text_runs(texts: list[bytes]) -> Iterator[tuple[np.ndarray, bytes]]:
    """For each text its runs, and its words without those that only repeat a run's first period, joined by blanks."""
    split = [text.split() for text in texts]
    numbers: dict[bytes, int] = {}
    # A number of its own between texts keeps runs within them.
    parts = [[*(numbers.setdefault(word, len(numbers)) for word in words), -1 - at] for at, words in enumerate(split)]
    names = np.concatenate([np.array(part, int) for part in parts])
    runs = find_runs(names)
    first = np.cumsum([0, *map(len, parts)])
    bounds = np.searchsorted(runs[:, 0], first)
    for words, start, low, high in zip(split, first, bounds, bounds[1:]):
        own = runs[low:high] - [start, 0, 0]
        if len(own):
            keep = np.ones(len(words), bool)
            for begin, length, period in own:
                keep[begin + period : begin + length] = False
            words = [words[i] for i in np.flatnonzero(keep)]
        yield own, b" ".join(words)


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _collapse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [result for block in _blocks(utf8(batch.column("text"))) for result in text_runs(block)]
        runs = [[dict(zip(("start", "length", "period"), run)) for run in own.tolist()] for own, _ in found]
        collapsed = pa.array([text for _, text in found], pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(runs, _RUNS), collapsed], ["doc_id", "runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, its runs by start and period, and the text with each run cut to its first period.

    Words are separated by white space and numbered from 0; the collapsed text joins
    those left by single blanks.  NULL and empty texts have no runs and collapse to
    the empty text.  Repeated rows are each judged by themselves.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(_collapse, schema)


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document: how many runs it has, the one with the most periods, and digests of all runs and of the collapsed text.

    Of runs with equally many periods the first one counts, then the one of the
    shorter period; start, length, period and exponent_milli (thousandths of a period) are
    NULL without a run.
    """
    def more_periods(one, other):
        return other["length"] * one["period"] - one["length"] * other["period"]

    order = lambda one, other: F.signum(more_periods(one, other)).cast("int")
    # The sort is stable, and runs come by start and period.
    best = F.get(F.array_sort("runs", order), F.lit(0)).alias("best")
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return collapse_runs(docs).select("*", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start", "best.length", "best.period",
        F.floor(F.col("best.length") * 1000 / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
