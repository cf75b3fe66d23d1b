"""Near-duplicate documents by ProbMinHash over word shingles.

A document is its set of five-word shingles.  Every shingle fires at the times of
a Poisson process whose rate is its weight, each time at a random register, and a
register keeps the shingle that reached it first; two documents agree in a
register with a probability equal to their probability Jaccard similarity.  All
weights are one here, however often a shingle occurs, so that registers estimate
the similarity of the sets, by which pairs are judged.  A shingle stops once its
next time is later than all registers, which for long documents is at once.

Registers are grouped into bands, and documents that share a band are
candidates.  A band's bucket may hold any number of documents, so its members
are first paired with a few leaders, drawn anew for each band, which joins most
near copies into groups.  Members of a bucket that are then still in different
groups are paired by a prefix-filtered join: similar sets have one of their
rarest shingles in common, however much of a template all of them share.  Each
candidate pair is checked by the exact Jaccard similarity of its shingle sets,
and the links found are joined into groups.  Documents with equal shingle sets
are merged before all that.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.llm.components import components
from listenlake.llm.words import utf8, words
from listenlake.session import checkpoint_root

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_REGISTERS = 25, 5  # a pair of similarity 0.8 shares a band with probability 0.9999
_BLOCK_BYTES = 1_500_000
_SETS_AT_ONCE = 1000
_COUNT_SLOTS = 2**20
_ROUNDING = 1e-6
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(5).integers(1, 2**63, 256, np.uint64)


def _mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document number, hash and count of each distinct shingle, ordered by document and hash.

    A text of fewer words, but not none, is one shingle.  A shingle is hashed as the
    polynomial of its bytes, read off running sums over all texts.
    """
    lengths = np.array([len(text) for text in texts], np.int64)
    joined = np.frombuffer(b" ".join(b" ".join(text) for text in texts if text), np.uint8)
    if not len(joined):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    powers = np.full(len(joined), _FACTOR, np.uint64).cumprod()
    inverse = np.full(len(joined), pow(int(_FACTOR), -1, 2**64), np.uint64).cumprod()
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[joined] * powers)])
    blanks = np.flatnonzero(joined == ord(" "))
    starts, ends = np.concatenate([[0], blanks + 1]), np.concatenate([blanks, [len(joined)]])
    owner = np.repeat(np.arange(len(texts)), lengths)
    last_word = np.cumsum(lengths)[owner] - 1
    first_word = last_word - lengths[owner] + 1
    word = np.arange(len(owner))
    begin = word[(word + SHINGLE_WORDS - 1 <= last_word) | (word == first_word)]
    until = np.minimum(begin + SHINGLE_WORDS - 1, last_word[begin])
    hashes = _mix((sums[ends[until]] - sums[starts[begin]]) * inverse[starts[begin]])
    order = np.lexsort((hashes, owner[begin]))
    owner, hashes = owner[begin][order], hashes[order]
    new = np.concatenate([[True], (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])])
    at = np.flatnonzero(new)
    return owner[at], hashes[at], np.diff(at, append=len(owner))


def signatures(owner: np.ndarray, hashes: np.ndarray, weights: np.ndarray, count: int, registers: int = BANDS * BAND_REGISTERS) -> np.ndarray:
    """For each of ``count`` documents, the shingle that reaches each register first."""
    earliest = np.full(count * registers, np.inf)
    winner = np.zeros(count * registers, np.uint64)
    latest = np.full(count, np.inf)
    time, arrival = np.zeros(len(hashes)), 0
    while len(hashes):
        arrival += 1
        draw = _mix(hashes + np.full(1, arrival, np.uint64) * _FACTOR)
        time = time - np.log((draw >> np.uint64(11)).astype(float) * 2.0**-53 + 2.0**-54) / weights
        register = owner * registers + (_mix(draw) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(earliest, register, time)
        first = time == earliest[register]
        winner[register[first]] = hashes[first]
        open_docs = np.unique(owner) if len(owner) < count else np.arange(count)
        latest[open_docs] = earliest.reshape(count, registers)[open_docs].max(1)
        going = time < latest[owner]
        owner, hashes, weights, time = owner[going], hashes[going], weights[going], time[going]
    return winner.reshape(count, registers)


def _blocks(texts: Iterable[bytes | None]) -> Iterator[list[list[bytes]]]:
    """Word lists of consecutive texts, of about ``_BLOCK_BYTES`` together."""
    block, size = [], 0
    for text in texts:
        block.append(words(text))
        size += len(text or b"")
        if size >= _BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        start = 0
        for block in _blocks(utf8(batch.column("text"))):
            owner, hashes, _ = shingles(block)
            found = signatures(owner, hashes, np.ones(len(hashes)), len(block)).reshape(len(block), BANDS, BAND_REGISTERS)
            place = np.arange(1, BANDS + 1, dtype=np.uint64)
            bands = np.zeros((len(block), BANDS), np.uint64) + place
            for register in range(BAND_REGISTERS):
                bands = _mix(bands * _FACTOR + found[:, :, register])
            sums = [np.zeros(len(block), np.uint64) for _ in range(2)]
            np.add.at(sums[0], owner, hashes)
            np.add.at(sums[1], owner, _mix(hashes))
            sizes = np.bincount(owner, minlength=len(block))
            lists = pa.ListArray.from_arrays(np.arange(0, BANDS * len(block) + 1, BANDS, np.int32), bands.view(np.int64).ravel())
            ids, digests = (batch.column(name).slice(start, len(block)) for name in ("doc_id", "digest"))
            yield pa.RecordBatch.from_arrays([ids, digests, pa.array(sizes), *(pa.array(x.view(np.int64)) for x in sums), lists], ["doc_id", "digest", "n", "sum1", "sum2", "bands"])
            start += len(block)


def _shingle_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        start = 0
        for block in _blocks(utf8(batch.column("text"))):
            owner, hashes, _ = shingles(block)
            offsets = np.searchsorted(owner, np.arange(len(block) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("node").slice(start, len(block)), pa.ListArray.from_arrays(offsets, hashes.view(np.int64))], ["node", "shingles"])
            start += len(block)


def _leaders(members: DataFrame) -> DataFrame:
    """size and up to four leaders of every bucket of two or more nodes."""
    # The order of nodes differs from band to band, and so do the first and last in it.
    orders = [F.xxhash64("band"), F.xxhash64("band", F.lit(1))]
    ends = [pick(F.col("node").bitwiseXOR(order)).bitwiseXOR(order) for order in orders for pick in (F.min, F.max)]
    leaders = members.groupBy("band").agg(F.count(F.lit(1)).alias("size"), *(end.alias(f"leader{i}") for i, end in enumerate(ends))).where("size > 1")
    return leaders.select("band", "size", F.array_distinct(F.array(*(f"leader{i}" for i in range(4)))).alias("leaders"))


def _led(members: DataFrame, leaders: DataFrame) -> DataFrame:
    """Pairs a < b of nodes: every member of a bucket with each leader of it."""
    paired = members.join(leaders, "band").select("node", F.explode("leaders").alias("leader")).where("node != leader")
    return paired.select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()


def _unsettled(members: DataFrame, leaders: DataFrame, labels: DataFrame) -> DataFrame:
    """node and label of the nodes that share a bucket with one they were neither compared nor grouped with."""
    followers = members.join(leaders.where(F.col("size") > F.size("leaders") + 1), "band").where(~F.array_contains("leaders", F.col("node")))
    followers = followers.join(labels, "node", "left").select("band", "node", F.coalesce("label", "node").alias("label")).checkpoint()
    mixed = followers.groupBy("band").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least != most")
    return followers.join(mixed, "band", "left_semi").select("node", "label").distinct().checkpoint()


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(_COUNT_SLOTS)).astype(np.int64)


def _flat(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of the batches, with the sizes and the joined hashes of their shingle sets."""
    for batch in batches:
        for start in range(0, batch.num_rows, _SETS_AT_ONCE):
            part = batch.slice(start, _SETS_AT_ONCE)
            column = part.column("shingles")
            yield part, column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64), column.flatten().to_numpy(zero_copy_only=False).view(np.uint64)


def _count_slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    uses = np.zeros(_COUNT_SLOTS, np.int64)
    for _, _, hashes in _flat(batches):
        uses += np.bincount(_slots(hashes), minlength=_COUNT_SLOTS)
    used = np.flatnonzero(uses)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(uses[used])], ["slot", "n"])


def _rarest(sets: DataFrame, similarity: float) -> DataFrame:
    """The rarest shingles of each set, as many as two similar sets need to have one in common.

    ``rest`` counts the shingles from this one on; the smaller set of a pair needs only its ``few`` rarest.
    Any one order of all shingles gives the same pairs, so rough counts of bounded size will do.
    """
    counted = sets.select("shingles").mapInArrow(_count_slots, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    uses = np.zeros(_COUNT_SLOTS, np.int64)
    uses[counted.column("slot").to_numpy()] = counted.column("n").to_numpy()
    shared = sets.sparkSession.sparkContext.broadcast(uses)

    def pick(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sizes, hashes in _flat(batches):
            owner = np.repeat(np.arange(len(sizes)), sizes)
            hashes = hashes[np.lexsort((hashes, shared.value[_slots(hashes)], owner))]
            place = np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner]
            many = np.floor(sizes * (1 - similarity) + _ROUNDING) + 1
            few = np.floor(sizes * (1 - similarity) / (1 + similarity) + _ROUNDING) + 1
            at = np.flatnonzero(place < many[owner])
            owner, place = owner[at], place[at]
            columns = [part.column("node").take(pa.array(owner)), part.column("label").take(pa.array(owner)), pa.array(sizes[owner]), pa.array(hashes[at].view(np.int64)), pa.array(sizes[owner] - place), pa.array(place < few[owner])]
            yield pa.RecordBatch.from_arrays(columns, ["node", "label", "n", "shingle", "rest", "few"])

    return sets.select("node", "label", "shingles").mapInArrow(pick, "node long, label long, n long, shingle long, rest long, few boolean")


def _across(sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs a < b of differently labelled nodes, among them all that are similar, from columns node, label and shingles."""
    rarest = _rarest(sets, similarity).checkpoint()
    mixed = rarest.groupBy("shingle").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least != most")
    rarest = rarest.join(mixed, "shingle", "left_semi").checkpoint()
    # Meeting the other labels first spares pairing the members of a large group with one another.
    smaller = rarest.where("few").select("shingle", F.col("label").alias("other"), F.col("node").alias("node2"), F.col("n").alias("n2"), F.col("rest").alias("rest2"))
    met = rarest.join(smaller.select("shingle", "other").distinct(), "shingle").where("label != other").join(smaller, ["shingle", "other"])
    ordered = F.struct("n2", "node2") < F.struct("n", "node")
    enough = F.least("rest", "rest2") >= (F.col("n") + F.col("n2")) * (similarity / (1 + similarity)) - _ROUNDING
    return met.where(ordered & enough).select(F.least("node", "node2").alias("a"), F.greatest("node", "node2").alias("b")).distinct()


def _alike(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose shingle sets are similar."""
    left, right = (sets.select(F.col("node").alias(end), F.col("shingles").alias(f"of_{end}")) for end in "ab")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    # Sizes alone rule out pairs whose shorter set is too small.
    alike = F.least(F.size("of_a"), F.size("of_b")) >= F.greatest(F.size("of_a"), F.size("of_b")) * similarity
    return pairs.join(left, "a").join(right, "b").where(alike).where(shared >= similarity * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b")


def _labels(docs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """node and label of the nodes that are similar to others, as ``components`` gives them."""
    members = texts.select("node", F.explode("bands").alias("band"))
    leaders = _leaders(members).checkpoint()
    pairs = _led(members, leaders).checkpoint()
    needed = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(texts.select("node", F.col("doc_id").alias("id"), F.col("digest").alias("text_digest")), "node")
    # An id may be missing or repeated, so it takes the digest to find a node's own text.
    found = docs.join(needed, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("text_digest"))).select("node", "text").mapInArrow(_shingle_sets, "node long, shingles array<long>")
    sets = found.dropDuplicates(["node"]).checkpoint()
    labels = components(_alike(pairs, sets, similarity))
    unsettled = _unsettled(members, leaders, labels)
    if unsettled.isEmpty():
        return labels
    more = _alike(_across(sets.join(unsettled, "node"), similarity), sets, similarity)
    return components(labels.select(F.col("node").alias("a"), F.col("label").alias("b")).unionByName(more))


def near_groups(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id, class_id (smallest doc_id of its group), class_size and kept, one row per document.

    Documents belong together when a chain of pairs, each sharing at least
    ``similarity`` of their distinct shingles, connects them.  Documents without
    words are never alike.  Of rows repeated with one doc_id and text, one is kept.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("digest"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    sketches = docs.mapInArrow(_sketch, f"doc_id {kind}, digest long, n long, sum1 long, sum2 long, bands array<long>").withColumn("row", F.monotonically_increasing_id()).checkpoint()
    worded = sketches.where("n > 0")
    same = ["n", "sum1", "sum2"]
    texts = worded.groupBy(*same).agg(F.min("row").alias("node")).checkpoint()
    firsts = worded.join(texts.select("node"), worded["row"] == F.col("node"), "left_semi").select(F.col("row").alias("node"), "doc_id", "digest", "bands").checkpoint()
    labels = _labels(docs, firsts, similarity)
    labelled = texts.join(labels, "node", "left").select(*same, F.coalesce("label", "node").alias("label")).checkpoint()
    rows = sketches.select("doc_id", "row", *same).join(labelled, same, "left").withColumn("label", F.coalesce("label", "row")).checkpoint()
    classes = rows.groupBy("label").agg(F.min(F.struct("doc_id", "row")).alias("best"), F.count(F.lit(1)).alias("class_size")).checkpoint()
    return rows.join(classes, "label").select("doc_id", F.col("best.doc_id").alias("class_id"), "class_size", (F.col("row") == F.col("best.row")).alias("kept"))
