"""Language identification by piece probabilities, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary,
learned from how often the piece occurs in the words of that language's texts.
A word's probability is the sum over all ways to cut it into pieces, which the
forward algorithm adds up from left to right; a text's is the product over its
words.  The distinct words of a batch are scored once, all side by side.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.llm.vocabulary import BLANK, Vocabulary, read_vocabulary

UNKNOWN_LANGUAGE = "und"
_LETTERS = re.compile(r"[^\W\d_]+")
_STRETCH = 32  # longer words are scored in stretches, which keeps products within a double
_SCALE_BITS = 24  # every character adds this power of two to the sums, so that even unlearned stretches stay above 0
_BLOCK = 50_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SLOTS = np.uint64(64 - 22)


def letter_words(text: str | None) -> list[str]:
    """Lower-cased runs of letters, each after a blank, in stretches of bounded length."""
    found = _LETTERS.findall(text.lower()) if text else []
    if not any(char.isalpha() for word in found for char in word):
        return []
    if len(max(found, key=len)) < _STRETCH:
        return [BLANK + word for word in found]
    return [(BLANK + word)[at : at + _STRETCH] for word in found for at in range(0, len(word) + 1, _STRETCH)]


class PieceFinder:
    """Finds every piece of a vocabulary inside many words at once."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.longest = vocabulary.longest
        self.size = len(vocabulary.texts) + 1  # the last id stands for any character without a piece
        self.powers = np.full(_BLOCK * (_STRETCH + 1), _FACTOR, np.uint64).cumprod()
        self.inverse = np.full(len(self.powers), pow(int(_FACTOR), -1, 2**64), np.uint64).cumprod()
        pieces = list(vocabulary.pieces)
        ids = np.array([vocabulary.pieces[piece][1] for piece in pieces], np.int64)
        sums, starts, lengths = self._sums(pieces)
        hashes = self._hash(sums, starts, starts + lengths)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], ids[order]
        self.filled = np.zeros(1 << 22, bool)
        self.filled[hashes >> _SLOTS] = True

    def _sums(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(chars * self.powers[: len(chars)])]), np.cumsum(lengths) - lengths, lengths

    def _hash(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        values = (sums[end] - sums[start]) * self.inverse[start]
        values = (values ^ (values >> np.uint64(32))) * _FACTOR
        return values ^ (values >> np.uint64(29))

    def find(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, Iterator[tuple[int, np.ndarray, np.ndarray]]]:
        """Word starts and lengths, and for each piece length the ends and ids of the pieces found.

        Positions count the characters of all words together; a single character always has an id.
        """
        sums, starts, lengths = self._sums(words)
        inside = np.arange(lengths.sum()) - np.repeat(starts, lengths)

        def pieces() -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
            for length in range(1, self.longest + 1):
                ends = np.flatnonzero(inside >= length - 1) + 1
                hashes = self._hash(sums, ends - length, ends)
                if length > 1:
                    likely = self.filled[hashes >> _SLOTS]
                    ends, hashes = ends[likely], hashes[likely]
                at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
                known = self.hashes[at] == hashes
                if length == 1:
                    yield length, ends, np.where(known, self.ids[at], self.size - 1)
                else:
                    yield length, ends[known], self.ids[at[known]]

        return starts, lengths, pieces()


def forward_scores(finder: PieceFinder, words: list[str], chances: np.ndarray) -> np.ndarray:
    """Log probability of each word under each language; ``chances`` has a row per piece id."""
    scores = np.empty((len(words), chances.shape[1]))
    for first in range(0, len(words), _BLOCK):
        block = words[first : first + _BLOCK]
        starts, lengths, pieces = finder.find(block)
        total = int(lengths.sum())
        ids = np.full((finder.longest, total + 1), -1, np.int32)
        for length, ends, found in pieces:
            ids[length - 1, ends] = found
        # A word's characters fill the cells after its start; the start itself is the empty prefix.
        reached = np.zeros((total + len(block), chances.shape[1]))
        origin = starts + np.arange(len(block))
        reached[origin] = 1
        for end in range(1, int(lengths.max()) + 1):
            alive = np.flatnonzero(lengths >= end)
            for length in range(1, min(end, finder.longest) + 1):
                piece = ids[length - 1, starts[alive] + end]
                has = piece >= 0
                if has.any():
                    at = origin[alive[has]] + end
                    reached[at] += reached[at - length] * (chances[piece[has]] * 2.0 ** (_SCALE_BITS * length))
        scores[first : first + len(block)] = np.log(reached[origin + lengths]) - (lengths * _SCALE_BITS * np.log(2))[:, None]
    return scores


def learn(docs: DataFrame, vocabulary: Vocabulary, smoothing: float = 0.5) -> tuple[list[str], np.ndarray]:
    """Languages and piece probabilities from all rows with a language; rows without text teach nothing."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary.parts)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = PieceFinder(Vocabulary(*shared.value))
        totals = defaultdict(lambda: np.zeros(finder.size))
        for batch in batches:
            seen: dict[str, Counter] = defaultdict(Counter)
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                seen[lang].update(letter_words(text))
            for lang, counts in seen.items():
                words, times = list(counts), np.fromiter(counts.values(), float, len(counts))
                for first in range(0, len(words), _BLOCK):
                    block = words[first : first + _BLOCK]
                    _, lengths, pieces = finder.find(block)
                    weights = np.repeat(times[first : first + len(block)], lengths)
                    for _, ends, found in pieces:
                        totals[lang] += np.bincount(found, weights[ends - 1], finder.size)
        for lang, counts in totals.items():
            found = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(counts[found])], ["lang", "piece", "n"])

    labelled = docs.select("text", "lang").where("text is not null and lang is not null")
    counts = labelled.mapInArrow(count, "lang string, piece long, n double").groupBy("lang", "piece").agg(F.sum("n").alias("n"))
    rows = counts.collect()  # at most one row per language and piece
    languages = sorted({row.lang for row in rows})
    chances = np.full((len(vocabulary.texts) + 1, len(languages)), smoothing)
    for row in rows:
        chances[row.piece, languages.index(row.lang)] += row.n
    return languages, chances / chances.sum(0)


def identify(docs: DataFrame, languages: list[str], chances: np.ndarray, vocabulary: Vocabulary) -> DataFrame:
    """doc_id, lang_pred and score (posterior, languages being equally likely beforehand).

    Texts that are NULL or have no letter get ``und`` and score 0, and so does every
    text if no language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary.parts, chances))

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, chances = shared.value
        finder = PieceFinder(Vocabulary(*pieces))
        for batch in batches:
            numbers: defaultdict[str, int] = defaultdict()
            numbers.default_factory = numbers.__len__
            texts = [np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)) for words in map(letter_words, batch.column("text").to_pylist())]
            scores = forward_scores(finder, list(numbers), chances)
            found, certain = [], []
            for words in texts:
                if not len(words) or not languages:
                    found.append(UNKNOWN_LANGUAGE)
                    certain.append(0.0)
                    continue
                total = scores[words].sum(0)
                best = int(total.argmax())
                found.append(languages[best])
                certain.append(float(1 / np.exp(total - total[best]).sum()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.string()), pa.array(certain, pa.float64())], ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def held_out(fold: int = 2, folds: int = 4):
    """Whether a document is kept from learning, decided by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def label_languages(docs: DataFrame, vocabulary: Vocabulary | None = None) -> DataFrame:
    """doc_id, held_out, lang_pred and score for every document, learned from the labelled ones not held out."""
    vocabulary = vocabulary or read_vocabulary()
    languages, chances = learn(docs.where(~held_out()), vocabulary)
    return identify(docs, languages, chances, vocabulary).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
