"""Quality of documents: fixed rules, and an isolation forest over what the rules count.

The rules count words, symbols, repeated lines and repeated five-word windows of a
whole text, and fail texts that are too short or mostly repetition.  Odd texts that
no fixed limit catches are found by an isolation forest (Liu, Ting and Zhou, 2008):
its trees split a small sample at random features and random values, and a text
that is alone after few splits is an anomaly.

The trees are grown from a bounded sample of the labelled documents that pass the
rules.  The score that a document may reach is calibrated on all of them: all but
``GOOD_LOST`` of the good ones stay under it.  Repetition is left to the rules, since
good texts with a repeated line or two are rare enough to look odd to the forest.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from listenlake.llm.words import utf8
from listenlake.session import checkpoint_root

WINDOW_WORDS = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
TREES, TREE_SAMPLE = 100, 256  # at most TREES * TREE_SAMPLE labelled documents are used to grow the trees
GOOD_LOST = 0.01
SEED = 12

SYMBOLS = b"#*$%&|<>"
_BLANKS = b" \t\n\v\f\r"
_MARKS = b"!?.,:;'\"()[]{}/\\-_=+@~^`"
# Letters, non-ASCII characters included, become "a"; all else but white space becomes ".".
_LETTERS = bytes(byte if byte in _BLANKS else ord("a") if byte >= 0x80 or chr(byte).isalpha() else ord(".") for byte in range(256))
_CONTINUATION = bytes(range(0x80, 0xC0))  # bytes of a UTF-8 character after its first
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_FACTORS = np.array([pow(0x9E3779B97F4A7C15, power, 2**64) for power in range(WINDOW_WORDS)], np.uint64)


def repeated_words(tokens: list[bytes]) -> int:
    """How many words lie in a window of ``WINDOW_WORDS`` words that the text holds at least twice."""
    starts = len(tokens) - WINDOW_WORDS + 1
    if starts < 2:
        return 0
    hashes = np.fromiter(map(hash, tokens), np.int64, len(tokens)).astype(np.uint64)
    windows = sum(hashes[at : at + starts] * factor for at, factor in enumerate(_FACTORS))
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    repeated = np.union1d(order[1:][same], order[:-1][same])
    return len(np.unique(repeated[:, None] + np.arange(WINDOW_WORDS)))


def _share(part: int, whole: int) -> float:
    return part / whole if whole else 0.0


def text_statistics(text: bytes | None) -> tuple[list[int], list[float]]:
    """The counts of the rules, and what the forest looks at; all zero for NULL.

    The latter are the mean word length, symbols per character, punctuation marks per word,
    capitals among ASCII letters, and the share of words without a letter.
    """
    text = text or b""
    tokens = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    count = lambda chars: len(text) - len(text.translate(None, chars))
    chars = len(text.translate(None, _BLANKS + _CONTINUATION))
    counts = [len(tokens), chars, count(SYMBOLS), len(lines) - len(set(lines)), repeated_words(tokens)]
    upper, lower = count(bytes(range(65, 91))), count(bytes(range(97, 123)))
    shares = [
        _share(chars, len(tokens)),
        _share(counts[2], chars),
        _share(count(_MARKS), len(tokens)),
        _share(upper, upper + lower),
        _share(sum(b"a" not in token for token in text.translate(_LETTERS).split()), len(tokens)),
    ]
    return counts, shares


def _statistics(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [text_statistics(text) for text in utf8(batch.column("text"))]
        counts = [pa.array([row[0][at] for row in rows], pa.int64()) for at in range(len(_COUNTS))]
        shares = pa.array([row[1] for row in rows], pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *counts, shares], ["doc_id", *_COUNTS, "shares"])


def rule_statistics(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, the counts of the rules, ``shares`` for the forest, and base_failed."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", "text").mapInArrow(_statistics, f"doc_id {kind}, {' long, '.join(_COUNTS)} long, shares array<double>")
    repetitive = 100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    return counted.withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | repetitive)


def _mean_path(size: int) -> float:
    """Mean depth at which a random search tree of that many rows isolates one."""
    return 2 * (math.log(size - 1) + 0.5772156649) - 2 * (size - 1) / size if size > 2 else float(size == 2)


@dataclass(frozen=True)
class Forest:
    """Trees side by side: node n of tree t splits ``feature[t, n]`` at ``value[t, n]``; its children are 2n+1 and 2n+2.

    ``depth`` is the path length of a row that ends in a node, and NaN where the node splits.
    """

    feature: np.ndarray
    value: np.ndarray
    depth: np.ndarray
    usual: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly score of each row, between 0 and 1: the higher, the sooner the trees isolate it."""
        total = np.zeros(len(rows))
        everyone = np.arange(len(rows))
        for feature, value, depth in zip(self.feature, self.value, self.depth):
            node = np.zeros(len(rows), int)
            while (going := np.isnan(depth[node])).any():
                right = rows[everyone, feature[node]] >= value[node]
                node = np.where(going, 2 * node + 1 + right, node)
            total += depth[node]
        return 2 ** (-total / len(self.depth) / self.usual)


def grow_forest(rows: np.ndarray, trees: int = TREES, sample: int = TREE_SAMPLE, seed: int = SEED) -> Forest:
    """Grow isolation trees, each from its own random sample of the rows (at least one)."""
    rng = np.random.default_rng(seed)
    sample = min(sample, len(rows))
    height = max(1, math.ceil(math.log2(sample)))
    feature = np.zeros((trees, 2 ** (height + 1) - 1), int)
    value, depth = np.zeros(feature.shape), np.zeros(feature.shape)

    def split(tree: int, node: int, part: np.ndarray, level: int) -> None:
        least, most = (part.min(0), part.max(0)) if len(part) else (0, 0)
        varied = np.flatnonzero(np.less(least, most))
        if level == height or not len(varied):
            depth[tree, node] = level + _mean_path(len(part))
            return
        chosen = rng.choice(varied)
        at = rng.uniform(least[chosen], most[chosen])
        feature[tree, node], value[tree, node], depth[tree, node] = chosen, at, np.nan
        right = part[:, chosen] >= at
        split(tree, 2 * node + 1, part[~right], level + 1)
        split(tree, 2 * node + 2, part[right], level + 1)

    for tree in range(trees):
        split(tree, 0, rows[rng.choice(len(rows), sample, replace=False)], 0)
    return Forest(feature, value, depth, max(_mean_path(sample), 1.0))


def _with_scores(statistics: DataFrame, forest: Forest) -> DataFrame:
    """Add the column anomaly, rounded to four decimals."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = batch.column("shares").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            yield batch.append_column("anomaly", pa.array(forest.scores(shares).round(4), pa.float64()))

    fields = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in statistics.schema)
    return statistics.mapInArrow(score, f"{fields}, anomaly double")


def _draw(rows: DataFrame, most: int) -> list[Row]:
    """The shares of at most ``most`` rows, chosen by their ids; about twice as many are ever compared."""
    place = F.xxhash64("doc_id", F.lit(SEED))
    share = 2 * most / max(rows.count(), 1)
    likely = rows.where(F.pmod(place, F.lit(2**52)) < int(2**52 * min(share, 1)))
    return likely.orderBy(place, "shares").limit(most).select("shares").collect()


def judge_quality(docs: DataFrame, labels: DataFrame, good_lost: float = GOOD_LOST) -> DataFrame:
    """One row per document: the counts of the rules, base_failed, anomaly, and whether the document is kept.

    ``labels`` has doc_id and quality (1 is good).  A document is kept if it passes
    the rules and its anomaly score is no higher than the calibrated one.  Without good
    labelled documents that pass the rules, the rules alone decide; without any labelled
    ones, anomaly is NULL too.
    NULL and empty texts have no words and fail the rules; equal texts get equal scores;
    labels of missing documents and documents without an id are not learned from.
    """
    checkpoint_root(docs.sparkSession)
    statistics = rule_statistics(docs).checkpoint()
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    learned = statistics.where("not base_failed").join(known, "doc_id")
    drawn = _draw(learned, TREES * TREE_SAMPLE)
    if not drawn:
        return statistics.select("doc_id", *_COUNTS, "base_failed", F.lit(None).cast("double").alias("anomaly"), (~F.col("base_failed")).alias("kept"))
    scored = _with_scores(statistics, grow_forest(np.array([row.shares for row in drawn])))
    of_good = scored.where("not base_failed").join(known.where("quality = 1"), "doc_id")
    most = of_good.agg(F.coalesce(F.percentile("anomaly", F.lit(1 - good_lost)), F.lit(1.0))).first()[0]
    return scored.select("doc_id", *_COUNTS, "base_failed", "anomaly", (~F.col("base_failed") & (F.col("anomaly") <= most)).alias("kept"))
