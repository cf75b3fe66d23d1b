"""Token counts by dynamic programming over a trie of the distinct words.

The distinct words of a batch are walked in sorted order, which is the order of
their trie: each word keeps the scores of the prefix it shares with the one
before and only scores its own characters.  A word's token count is stored once
where it ends, and a document's count is the sum over its words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.llm.vocabulary import Vocabulary, read_vocabulary, split_words


class Trie:
    """Best segmentations under a vocabulary, for words given in sorted order."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.scores = {piece: score for piece, (score, _) in vocabulary.pieces.items()}
        # Lengths of the pieces that end in two given characters, ascending.
        lengths: dict[str, set[int]] = defaultdict(set)
        for piece in self.scores:
            if len(piece) > 1:
                lengths[piece[-2:]].add(len(piece))
        self.lengths = {ending: sorted(found) for ending, found in lengths.items()}

    def walk(self, words: Iterable[str]) -> Iterator[tuple[str, list[int], list[int]]]:
        """Each word with, for each of its prefixes, the start of the last piece and the number of tokens.

        The lists are reused for the next word.
        """
        known, endings, unknown = self.scores, self.lengths, self.vocabulary.unknown_score
        best, starts, counts, before = [0.0], [0], [0], ""
        for word in words:
            shared, limit = 0, min(len(before), len(word))
            while shared < limit and before[shared] == word[shared]:
                shared += 1
            del best[shared + 1 :], starts[shared + 1 :], counts[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                start, last, tokens = end - 1, word[end - 1], 1
                score = known.get(last)
                if score is None:
                    score, tokens = unknown, len(last.encode())
                score += best[start]
                for length in endings.get(word[end - 2 : end], ()) if end > 1 else ():
                    if length > end:
                        break
                    piece = known.get(word[end - length : end])
                    if piece is not None and best[end - length] + piece >= score:
                        score, start, tokens = best[end - length] + piece, end - length, 1
                best.append(score)
                starts.append(start)
                counts.append(counts[start] + tokens)
            before = word
            yield word, starts, counts


def count_tokens(docs: DataFrame, vocabulary: Vocabulary | None = None) -> DataFrame:
    """doc_id, n_words and n_tokens of every document; both are 0 for NULL and empty texts."""
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary or read_vocabulary()).parts)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Trie(Vocabulary(*shared.value))
        for batch in batches:
            texts = batch.column("text").to_pylist()
            distinct = set()
            for text in texts:
                distinct.update(split_words(text))
            tokens = {word: counts[-1] for word, _, counts in trie.walk(sorted(distinct))}
            words = [split_words(text) for text in texts]
            totals = [sum(map(tokens.__getitem__, found)) for found in words]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(map(len, words), pa.int64()), pa.array(totals, pa.int64())], ["doc_id", "n_words", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(count, f"doc_id {kind}, n_words long, n_tokens long")
