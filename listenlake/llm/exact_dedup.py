"""Exact duplicates by composable polynomial fingerprints.

A text is a polynomial whose coefficients are its bytes; its fingerprint is the
polynomial's value modulo two primes.  The chunks of a text are evaluated side
by side in one matrix product, and chunk values combine by shifting the left
part by the length of the right one, so a text of any length needs only
chunk-sized work space.

Equal fingerprints are then proved: the texts that share one are compared chunk
by chunk as the least and greatest chunk at each position, which each task
reduces before the shuffle, so a group of any size never meets in one place.
Should different texts share a fingerprint, their SHA-256 digests tell them apart.
Group tables are checkpointed before rows join them: that leaves Spark free to
split the rows of a large group over several tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.llm.words import utf8
from listenlake.session import checkpoint_root

BLANKS = " \t\n\v\f\r"
_CHUNK = 4096
_PRIMES = (2147483647, 2147483629)
_BASES = (1103515245, 1664525)
# Column k holds base**(chunk-1-i) mod prime k.  255 * prime * chunk < 2**53, so float products are exact.
_POWERS = np.array([[pow(base, _CHUNK - 1 - i, prime) for base, prime in zip(_BASES, _PRIMES)] for i in range(_CHUNK)], float)


def fingerprint(text: bytes) -> int:
    """62-bit polynomial value of a byte string; leading zero bytes do not count, so compare lengths too."""
    padded = np.zeros(-(-len(text) // _CHUNK) * _CHUNK, np.uint8)
    padded[len(padded) - len(text) :] = np.frombuffer(text, np.uint8)
    left, right = 0, 0
    for start in range(0, len(padded), 256 * _CHUNK):
        values = padded[start : start + 256 * _CHUNK].reshape(-1, _CHUNK).astype(float) @ _POWERS
        for first, second in values:
            left, right = combine((left, right), (int(first) % _PRIMES[0], int(second) % _PRIMES[1]), _CHUNK)
    return left << 31 | right


def combine(left: tuple[int, int], right: tuple[int, int], right_length: int) -> tuple[int, int]:
    """Values of two joined byte strings from the values of the parts."""
    return tuple((a * pow(base, right_length, prime) + b) % prime for a, b, base, prime in zip(left, right, _BASES, _PRIMES))


def _keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blanks = BLANKS.encode()
    for batch in batches:
        texts = [(text or b"").translate(None, blanks) for text in utf8(batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("original"),
                batch.column("n_chars"),
                pa.array(map(fingerprint, texts), pa.int64()),
                pa.array(map(len, texts), pa.int64()),
                pa.array((hashlib.sha256(text).hexdigest() for text in texts), pa.string()),
            ],
            ["doc_id", "original", "n_chars", "print", "n_bytes", "text_sha256"],
        )


def _false_matches(docs: DataFrame, keys: DataFrame, chunk: int = 65536) -> DataFrame:
    """Fingerprints shared by different texts (normally none)."""
    shared = keys.groupBy("print", "n_bytes").count().where("count > 1").drop("count").checkpoint()
    suspects = keys.join(shared, ["print", "n_bytes"], "left_semi").select("doc_id", "original", "print", "n_bytes").distinct()
    text = F.translate(F.coalesce("text", F.lit("")), BLANKS, "")
    chunks = F.transform(F.sequence(F.lit(0), F.floor(F.length("text") / chunk).cast("int")), lambda i: F.substring(F.col("text"), i * chunk + 1, F.lit(chunk)))
    return (
        docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("digest"), text.alias("text"))
        # An id may be missing or repeated, so it takes the digest to find a row's own text.
        .join(suspects, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("digest") == F.col("original")))
        .select("print", "n_bytes", F.posexplode(chunks).alias("at", "chunk"))
        .groupBy("print", "n_bytes", "at")
        .agg(F.min("chunk").alias("least"), F.max("chunk").alias("most"))
        .where("least != most")
        .select("print", "n_bytes")
        .distinct()
        .withColumn("differs", F.lit(True))
        .checkpoint()
    )


def exact_groups(docs: DataFrame) -> DataFrame:
    """One row per document: which document of its group of equal texts stays.

    Texts are equal when they match after white space (``BLANKS``) is deleted; NULL
    counts as empty.  The longest original stays, then the smallest doc_id; of
    rows repeated with one doc_id, one stays.  Columns: doc_id, keep_id,
    group_size, kept, text_sha256.
    """
    checkpoint_root(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    source = docs.select("doc_id", "text")
    keys = (
        source.select("doc_id", "text", F.xxhash64("text").alias("original"), F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"))
        .mapInArrow(_keys, f"doc_id {kind}, original long, n_chars long, print long, n_bytes long, text_sha256 string")
        .withColumn("row", F.monotonically_increasing_id())
        .checkpoint()
    )
    # A digest joins the key only where a fingerprint proved ambiguous.
    digest = F.when(F.col("differs"), F.col("text_sha256"))
    keyed = keys.join(_false_matches(source, keys), ["print", "n_bytes"], "left").withColumn("group", F.struct("print", "n_bytes", F.coalesce(digest, F.lit("")).alias("digest")))
    best = F.min(F.struct((-F.col("n_chars")).alias("order"), "doc_id", "row")).alias("best")
    groups = keyed.groupBy("group").agg(best, F.count(F.lit(1)).alias("group_size")).checkpoint()
    return keyed.join(groups, "group").select("doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", (F.col("best.row") == F.col("row")).alias("kept"), "text_sha256")
