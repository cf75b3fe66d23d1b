"""Write tokenised documents as fixed-stride binary shards in training order.

The documents of each input partition are tokenised with a byte-level BPE, joined
with an end mark after each, and cut into sequences of equal length.  A keyed Feistel network over the next
power of four, walked until it lands inside the range, permutes the sequence
numbers: every sequence gets one slot, which any machine can compute alone.
Sequences then move to the task that writes their range of slots, so a trainer
reads shards from front to back and resumes at any slot by a multiplication.

Documents are tokenised once and the sequences stored.  Counting them by input
partition fixes where each partition's numbers begin.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.session import work_dir

# How the vocabulary's public tokenizer splits text before merging bytes.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_BLANK = re.compile(r"(\s{5000})")  # the tokenizer cannot take much longer runs of white space at once
_LEVEL = 6
_ARROW_IDS = {"string": pa.string(), "bigint": pa.int64()}


def default_ranks() -> str:
    """Path of the 50,256-token rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ids by byte string."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def encoder(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """The tokenizer of a rank file."""
    return tiktoken.Encoding("ranks", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})


def encode_text(encoding: tiktoken.Encoding, text: str | None) -> bytes:
    """Token ids of a text as unsigned 16-bit numbers; very long runs of white space are cut into several tokens."""
    parts = [text] if text and len(text) < 5000 else _LONG_BLANK.split(text or "")
    return b"".join(encoding.encode_to_numpy(part).astype(np.uint16).tobytes() for part in parts if part)


def _store_of(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder; Hadoop's names for S3 addresses are understood too."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", folder))


def _id_kind(docs: DataFrame) -> str:
    return "string" if docs.schema["doc_id"].dataType.simpleString() == "string" else "bigint"


def slot_of(number: int, total: int, key: str) -> int:
    """The place of a sequence in a permutation of ``range(total)`` chosen by the key."""
    half = max(1, ((total - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = number >> half, number & mask
        for turn in range(4):
            digest = hashlib.blake2b(f"{key}/{turn}/{right}".encode(), digest_size=8).digest()
            left, right = right, left ^ (int.from_bytes(digest) & mask)
        number = left << half | right
        if number < total:
            return number


def _codec() -> pa.Codec:
    """Compresses each sequence by itself while it moves to its shard."""
    return pa.Codec("zstd", compression_level=_LEVEL)


def _store_sequences(docs: DataFrame, encoding: tiktoken.Encoding, length: int) -> DataFrame:
    """Tokenise all documents once and store their sequences.

    part and n place a sequence in its input partition; doc_ids are the documents with tokens in it.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(encoding)
    id_kind = _id_kind(docs)
    columns = pa.schema([("part", pa.int32()), ("n", pa.int64()), ("tokens", pa.binary()), ("doc_ids", pa.list_(_ARROW_IDS[id_kind]))])

    def tokenise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, part = shared.value, TaskContext.get().partitionId()
        end = np.uint16(encoding.n_vocab).tobytes()
        held, inside, size, n = [], {}, 0, 0

        def sequence() -> dict:
            return {"part": part, "n": n, "tokens": b"".join(held), "doc_ids": list(inside)}

        for batch in batches:
            ready = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                tokens, start = encode_text(encoding, text) + end, 0
                while start < len(tokens):
                    taken = tokens[start : start + 2 * length - size]
                    held.append(taken)
                    inside[doc_id] = True
                    start += len(taken)
                    size += len(taken)
                    if size == 2 * length:
                        ready.append(sequence())
                        held, inside, size, n = [], {}, 0, n + 1
            yield pa.RecordBatch.from_pylist(ready, columns)
        if held:
            held.append(end * (length - size // 2))
            yield pa.RecordBatch.from_pylist([sequence()], columns)

    path = work_dir(spark, "sequences")
    stored = docs.select("doc_id", "text").mapInArrow(tokenise, f"part int, n long, tokens binary, doc_ids array<{id_kind}>")
    stored.write.option("parquet.compression.codec.zstd.level", _LEVEL).parquet(path, compression="zstd")
    return spark.read.parquet(path)


def write_training_order(docs: DataFrame, folder: str, key: str = "0", length: int = 2048, shard_slots: int = 8192, ranks_path: str | None = None) -> DataFrame:
    """Write ``shard-NNNNNN.bin`` files of unsigned 16-bit ids and return one row per sequence.

    Columns: slot, shard, byte_offset in the shard, sequence (number before the
    permutation), and doc_ids of the documents that have tokens in it.  The last
    sequence of each input partition is filled up with end marks.  NULL and empty
    texts are an end mark alone.
    """
    stored = _store_sequences(docs, encoder(read_ranks(ranks_path or default_ranks())), length)
    begins, total = {}, 0
    for row in stored.groupBy("part").count().orderBy("part").collect():  # a row per input partition
        begins[row.part] = total
        total += row["count"]

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec()
        for batch in batches:
            numbers = [begins[part] + n for part, n in zip(batch.column("part").to_pylist(), batch.column("n").to_pylist())]
            slots = np.array([slot_of(number, total, key) for number in numbers], np.int64)
            placed = [pa.array(slots // shard_slots, pa.int32()), pa.array(slots), pa.array(numbers, pa.int64())]
            tokens = pa.array([codec.compress(tokens.as_buffer(), asbytes=True) for tokens in batch.column("tokens")], pa.binary())
            yield pa.RecordBatch.from_arrays([*placed, tokens, batch.column("doc_ids")], ["shard", "slot", "sequence", "tokens", "doc_ids"])

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store_of(folder)
        store.create_dir(root, recursive=True)
        codec, shard, out, draft = _codec(), None, None, ""

        def finish() -> None:
            if out:
                out.close()
                store.move(draft, f"{root}/shard-{shard:06d}.bin")  # a repeated task replaces the file whole

        for batch in batches:
            slots = batch.column("slot").to_numpy()
            for slot, tokens in zip(slots.tolist(), batch.column("tokens")):
                if slot // shard_slots != shard:
                    finish()
                    shard = slot // shard_slots
                    draft = f"{root}/.shard-{shard:06d}-{uuid.uuid4().hex}"
                    out = store.open_output_stream(draft)
                out.write(codec.decompress(tokens.as_buffer(), 2 * length))
            written = [batch.column("slot"), pa.array(slots // shard_slots), pa.array(slots % shard_slots * length * 2)]
            yield pa.RecordBatch.from_arrays([*written, batch.column("sequence"), batch.column("doc_ids")], ["slot", "shard", "byte_offset", "sequence", "doc_ids"])
        finish()

    id_kind = _id_kind(docs)
    placed = stored.mapInArrow(place, f"shard int, slot long, sequence long, tokens binary, doc_ids array<{id_kind}>")
    # Shards are ranges of slots, so the range of every sequence is known without sampling.
    ranged = placed.repartitionById(max(1, -(-total // shard_slots)), F.col("shard")).sortWithinPartitions("slot").drop("shard")
    return ranged.mapInArrow(write, f"slot long, shard long, byte_offset long, sequence long, doc_ids array<{id_kind}>").checkpoint()


def read_slots(folder: str, first: int, count: int, length: int = 2048, shard_slots: int = 8192) -> np.ndarray:
    """Rows of token ids for consecutive slots, as a trainer would read them."""
    store, root = _store_of(folder)
    rows = []
    for slot in range(first, first + count):
        with store.open_input_file(f"{root}/shard-{slot // shard_slots:06d}.bin") as file:
            file.seek(slot % shard_slots * length * 2)
            rows.append(np.frombuffer(file.read(length * 2), np.uint16))
    return np.stack(rows)
