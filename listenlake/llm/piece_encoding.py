"""Encode texts as SentencePiece ids, and back.

The frequent words of the corpus are encoded once, as tables: their substrings up
to the longest piece are exploded and joined to the piece table, the edges found
are grouped by word, and a fold over each word's edges keeps the best path to
every position (Viterbi).  Each document then looks its words up in the resulting
dictionary, whose size is bounded so that it can be broadcast.  Words outside it
are cut by the same rule where they occur (``token_counts.Trie``), which
spares a shuffle of all texts and gives the same ids.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from listenlake.llm.token_counts import Trie
from listenlake.llm.vocabulary import Vocabulary, read_vocabulary, split_words

_LONGEST_LISTED = 64


def word_frequencies(docs: DataFrame) -> DataFrame:
    """word and n over all documents."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter()
            for text in batch.column("text").to_pylist():
                seen.update(split_words(text))
            yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(docs: DataFrame, most: int) -> DataFrame:
    """At most ``most`` words: all that occur more often than some number of times."""
    counts = word_frequencies(docs).where(F.length("word") <= _LONGEST_LISTED).where("n > 1").checkpoint()
    room, least = most, None
    for row in counts.groupBy("n").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("n")).toLocalIterator():
        if row.words > room:
            break
        room, least = room - row.words, row.n
    return counts.where(F.col("n") >= F.lit(least)).select("word")


def _edges(words: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """word, end, start, score and ids of every piece inside each word, and of characters without one."""
    rows = [(piece, score, [i]) for piece, (score, i) in vocabulary.pieces.items()]
    pieces = words.sparkSession.createDataFrame(rows, "piece string, score double, ids array<int>")
    starts = words.select("word", F.explode(F.sequence(F.lit(0), F.length("word") - 1)).alias("start"))
    ends = F.sequence(F.col("start") + 1, F.least(F.length("word"), F.col("start") + vocabulary.longest))
    spans = starts.select("word", "start", F.explode(ends).alias("end"))
    spans = spans.withColumn("piece", F.substring("word", F.col("start") + 1, F.col("end") - F.col("start")))
    # The vocabulary is a fixed file, so it may always be broadcast.
    found = spans.join(F.broadcast(pieces), "piece", "left").where("score is not null or end = start + 1")
    byte_ids = F.lit(vocabulary.byte_ids)
    hexed = F.hex(F.encode("piece", "UTF-8"))
    byte_at = lambda i: F.get(byte_ids, F.conv(F.substring(hexed, 2 * i + 1, F.lit(2)), 16, 10).cast("int"))
    spelled = F.transform(F.sequence(F.lit(0), (F.length(hexed) / 2 - 1).cast("int")), byte_at)
    return found.select("word", "end", "start", F.coalesce("score", F.lit(vocabulary.unknown_score)).alias("score"), F.coalesce("ids", spelled).alias("ids"))


def _best_path(edges: Column) -> Column:
    """Ids along the best-scoring path; edges come in order of end, then start."""
    step = lambda best, edge: F.struct((F.get(best, edge["start"])["score"] + edge["score"]).alias("score"), edge["start"].alias("start"), edge["ids"].alias("ids"))
    origin = F.array(F.struct(F.lit(0.0).alias("score"), F.lit(0).alias("start"), F.array().cast("array<int>").alias("ids")))
    best = F.aggregate(
        edges,
        origin,
        lambda best, edge: F.when(F.size(best) <= edge["end"], F.concat(best, F.array(step(best, edge))))
        .when(step(best, edge)["score"] > F.element_at(best, -1)["score"], F.concat(F.slice(best, 1, edge["end"]), F.array(step(best, edge))))
        .otherwise(best),
    )
    done = F.struct((F.size(best) - 1).alias("at"), F.array().cast("array<int>").alias("ids"), F.size(best).alias("from"))
    back = lambda state, node: F.struct(
        F.when(state["from"] - 1 == state["at"], node["start"]).otherwise(state["at"]).alias("at"),
        F.when(state["from"] - 1 == state["at"], F.concat(node["ids"], state["ids"])).otherwise(state["ids"]).alias("ids"),
        (state["from"] - 1).alias("from"),
    )
    return F.aggregate(F.reverse(best), done, back, lambda state: state["ids"])


def encode_words(words: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """word and ids, from distinct words in column word."""
    edge = F.struct("end", "start", "score", "ids")
    grouped = _edges(words, vocabulary).groupBy("word").agg(F.array_sort(F.collect_list(edge)).alias("edges"))
    return grouped.select("word", _best_path(F.col("edges")).alias("ids"))


def encode(docs: DataFrame, vocabulary: Vocabulary | None = None, listed_words: int = 20_000) -> DataFrame:
    """The rows of ``docs`` by doc_id with their piece ids; NULL and empty texts have none.

    ``listed_words`` bounds the broadcast dictionary and does not affect the result.
    """
    vocabulary = vocabulary or read_vocabulary()
    listed = encode_words(frequent_words(docs, listed_words), vocabulary).collect()
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary.parts, {row.word: np.array(row.ids, np.int32).tobytes() for row in listed}))

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, known = shared.value
        pieces = Vocabulary(*parts)
        trie = Trie(pieces)
        spelled, byte_ids = _id_bytes(pieces)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            rare = set()
            for text in texts:
                rare.update(split_words(text))
            encoded = known | {word: _ids(spelled, byte_ids, word, starts) for word, starts, _ in trie.walk(sorted(rare - known.keys()))}
            found = [b"".join(map(encoded.__getitem__, split_words(text))) for text in texts]
            offsets = np.cumsum([0, *map(len, found)]) // 4
            ids = pa.LargeListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(found), np.int32))).cast(pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(look_up, f"doc_id {kind}, ids array<int>")


def _id_bytes(vocabulary: Vocabulary) -> tuple[dict[str, bytes], list[bytes]]:
    """The ids of all pieces and of the 256 byte pieces, as they lie in an Arrow array."""
    pieces = {piece: np.int32(i).tobytes() for piece, (_, i) in vocabulary.pieces.items()}
    return pieces, [np.int32(i).tobytes() for i in vocabulary.byte_ids]


def _ids(spelled: dict[str, bytes], byte_ids: list[bytes], word: str, starts: list[int]) -> bytes:
    found, end = [], len(word)
    while end:
        start = starts[end]
        piece = word[start:end]
        found.append(spelled.get(piece) or b"".join([byte_ids[byte] for byte in piece.encode()]))
        end = start
    found.reverse()
    return b"".join(found)


def decode(encoded: DataFrame, vocabulary: Vocabulary | None = None) -> DataFrame:
    """``encoded`` with the text its column ids stands for; no ids, or ids of control pieces, give no text.

    A ``▁`` of the original text comes back as a space, since the vocabulary has one sign for both.
    """
    shared = encoded.sparkSession.sparkContext.broadcast((vocabulary or read_vocabulary()).texts)

    def spell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = pa.array(shared.value, pa.binary())
        for batch in batches:
            ids = batch.column("ids")
            offsets = np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()]).astype(np.int32)
            spelled = pc.binary_join(pa.ListArray.from_arrays(offsets, texts.take(ids.flatten())), b"").to_pylist()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([text.removeprefix(b" ").decode(errors="replace") for text in spelled], pa.string())], [*batch.schema.names, "text"])

    kept = encoded.drop("text")
    return kept.mapInArrow(spell, StructType([*kept.schema, StructField("text", StringType())]))


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary | None = None) -> DataFrame:
    """doc_id, ids and whether the ids decode to exactly the document's text (NULL counts as empty)."""
    vocabulary = vocabulary or read_vocabulary()
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    # The digest travels with the id, so no join has to find the original text again.
    decoded = decode(encode(docs.select(F.struct("doc_id", digest.alias("digest")).alias("doc_id"), "text"), vocabulary), vocabulary)
    return decoded.select("doc_id.doc_id", "ids", (digest == F.col("doc_id.digest")).alias("decodes"))
