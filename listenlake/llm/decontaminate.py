"""Find benchmark passages inside documents with a prefix-filtered set join.

Every benchmark item is cut into windows of consecutive words (one shorter
window if the item is short).  A document can only hold a window if it holds the
window's rarest word, so that single word is the whole prefix to join on: words
are ordered by how often the corpus uses them, each window is filed under its
rarest one, and a document probes the index with its own words.  The word's
place in the window fixes where the window would start; candidates that would
stick out of the document are dropped, the rest are compared word for word.

The index is broadcast, so its size is bounded: a benchmark above
``block_bytes`` is split into blocks by item, each joined in a pass of its own.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from listenlake.llm.words import utf8, words

_HITS = "n_words long, spans array<struct<start:int,end:int>>, items array<string>"
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _windows(text: str | None, size: int, short_items: bool) -> Iterator[list[bytes]]:
    found = words((text or "").encode())
    if found and (short_items or len(found) >= size):
        for start in range(max(1, len(found) - size + 1)):
            yield found[start : start + size]


def _word_counts(docs: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How often all documents use each word of the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, seen = shared.value, Counter()
        for batch in batches:
            for text in utf8(batch.column("text")):
                seen.update(filter(known.__contains__, words(text)))
        yield pa.RecordBatch.from_pydict({"word": pa.array(seen.keys(), pa.binary()), "n": pa.array(seen.values(), pa.int64())})

    counts = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(row.word): row.n for row in counts.collect()}  # at most the words of one benchmark block


def _index(items: list[Row], docs: DataFrame, size: int, short_items: bool) -> tuple[dict, dict]:
    """Shapes (place of the rarest word, length) by rarest word, and item ids by window."""
    owners: dict[bytes, set[str | None]] = defaultdict(set)
    for item in items:
        for window in _windows(item.text, size, short_items):
            owners[b" ".join(window)].add(item.item_id)
    counts = _word_counts(docs, {word for window in owners for word in window.split()})
    shapes: dict[bytes, set[tuple[int, int]]] = defaultdict(set)
    for window in owners:
        parts = window.split()
        rarest = min(parts, key=lambda word: (counts.get(word, 0), word))
        if rarest in counts:
            shapes[rarest].add((parts.index(rarest), len(parts)))
    return dict(shapes), {window: sorted(ids - {None}) for window, ids in owners.items()}


def _find(found: list[bytes], shapes: dict, owners: dict) -> tuple[list[dict], set[str]]:
    spans, items = [], set()
    for at, word in enumerate(found):
        if word in shapes:
            for place, length in shapes[word]:
                start = at - place
                if start >= 0 and start + length <= len(found):
                    ids = owners.get(b" ".join(found[start : start + length]))
                    if ids is not None:
                        spans.append({"start": start, "end": start + length})
                        items.update(ids)
    return spans, items


def _probe(docs: DataFrame, items: list[Row], size: int, short_items: bool) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(_index(items, docs, size, short_items))

    def probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes, owners = shared.value
        for batch in batches:
            lengths, spans, hit_items = [], [], []
            for text in utf8(batch.column("text")):
                found = words(text)
                where, items = _find(found, shapes, owners)
                lengths.append(len(found))
                spans.append(where)
                hit_items.append(list(items))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("digest"), pa.array(lengths, pa.int64()), pa.array(spans, _SPANS), pa.array(hit_items, pa.list_(pa.string()))],
                ["doc_id", "digest", "n_words", "spans", "items"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("digest"))
    return keyed.mapInArrow(probe, f"doc_id {kind}, digest long, {_HITS}")


def find_benchmark(docs: DataFrame, benchmark: DataFrame, size: int = 10, block_bytes: int = 16_000_000, short_items: bool = True) -> DataFrame:
    """One row per document: doc_id, n_words, merged hit ``spans`` (word positions) and sorted ``items`` ids.

    NULL or empty texts have no words and no hits.  Repeated documents give
    repeated rows.  Items without words never hit; items without an id mark
    their words but are not listed.  An empty benchmark leaves every document clean.
    Items of fewer than ``size`` words are found as a whole, or not at all without ``short_items``.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    block_of = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    passes = [_probe(docs, items.where(block_of == block).collect(), size, short_items) for block in range(blocks)]
    hits = passes[0]
    if blocks > 1:
        for more in passes[1:]:
            hits = hits.unionByName(more)
        hits = (
            hits.groupBy("doc_id", "digest", "n_words")
            .agg(F.flatten(F.collect_list("spans")).alias("spans"), F.flatten(F.collect_list("items")).alias("items"), F.count(F.lit(1)).alias("rows"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), (F.col("rows") / blocks).cast("int"))))
        )
    merged = F.expr(
        """aggregate(array_sort(spans), cast(array() as array<struct<start:int,end:int>>), (done, next) ->
             if(size(done) > 0 and next.start <= element_at(done, -1).end,
                concat(slice(done, 1, size(done) - 1),
                       array(named_struct('start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, next.end)))),
                concat(done, array(next))))"""
    )
    return hits.select("doc_id", "n_words", merged.alias("spans"), F.array_sort(F.array_distinct("items")).alias("items"))


def contamination_report(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Per document: words, words inside benchmark passages, items found and a digest of their ids."""
    return find_benchmark(docs, benchmark, size).select(
        "doc_id",
        "n_words",
        F.expr("aggregate(spans, 0L, (n, span) -> n + span.end - span.start)").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
