"""From raw documents to encoded training text, one stage after the other.

Every stage takes the documents its predecessor kept and, but for the last,
returns them with the same columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.llm.decontaminate import find_benchmark
from listenlake.llm.exact_dedup import exact_groups
from listenlake.llm.language_id import UNKNOWN_LANGUAGE, held_out, identify, learn
from listenlake.llm.near_dedup import near_groups
from listenlake.llm.piece_encoding import encode
from listenlake.llm.vocabulary import read_vocabulary
from listenlake.session import checkpoint_root, table_path, work_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

#: Below this posterior no language is clearly ahead of the others.
LEAST_CERTAIN = 0.5
#: At most this many keys of dropped documents are sent to every task (some 100 MB); more are joined by a shuffle.
BROADCAST_KEYS = 2_000_000
#: Text that goes to a Python worker at once; the workers stay for all stages, and so does the memory they once took.
BATCH_BYTES = "8m"


def _key() -> Column:
    """What tells documents apart: ids may be missing or repeated, so a digest of the text goes with them."""
    return F.struct("doc_id", F.xxhash64("text").alias("digest"))


def _use_small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def _keyed(docs: DataFrame) -> DataFrame:
    """The texts with their key in place of doc_id, to be judged by it."""
    return docs.select(_key().alias("doc_id"), "text")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose key is not in column ``doc_id`` of the dropped.

    No text moves: the keys of the dropped go to every task, unless they are too many.
    """
    checkpoint_root(docs.sparkSession)
    keys = dropped.select(F.col("doc_id").alias("key")).distinct().checkpoint()
    rows = docs.select(F.struct("*").alias("row"), _key().alias("key"))
    return rows.join(F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys, "key", "left_anti").select("row.*")


def _one_of_each(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Documents that a deduplication of keyed documents keeps; of rows repeated with one id and text, one."""
    counts = verdicts.groupBy("doc_id").agg(F.count_if("kept").alias("stay"), F.count(F.lit(1)).alias("rows"))
    odd = counts.where("stay < rows").checkpoint()
    left = _without(docs, odd.where("stay = 0"))
    repeated = odd.where("stay > 0").select(F.col("doc_id").alias("key"))
    if repeated.isEmpty():
        return left
    rows = left.select(F.struct("*").alias("row"), _key().alias("key"))
    once = rows.join(repeated, "key", "left_semi").groupBy("key").agg(F.first("row").alias("row"))
    return rows.join(repeated, "key", "left_anti").unionByName(once).select("row.*")


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without a letter, NULL ones included, and texts that fit no learned language better than the others.

    Every row is judged by itself, so equal rows stay or go together.
    """
    _use_small_batches(spark)
    vocabulary = read_vocabulary()
    judged = identify(_keyed(docs), *learn(docs.where(~held_out()), vocabulary), vocabulary)
    return _without(docs, judged.where((F.col("lang_pred") == UNKNOWN_LANGUAGE) | (F.col("score") < LEAST_CERTAIN)))


def one_per_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of texts equal but for white space; NULL and empty texts are one group."""
    _use_small_batches(spark)
    return _one_of_each(docs, exact_groups(_keyed(docs)))


def one_per_near_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies; texts without words are copies of nothing."""
    _use_small_batches(spark)
    return _one_of_each(docs, near_groups(_keyed(docs)))


def no_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat ten words in a row of the benchmark; shorter items are common phrases.

    Texts without words, NULL ones included, stay; so does everything if the benchmark is empty.
    """
    _use_small_batches(spark)
    found = find_benchmark(_keyed(docs), spark.read.parquet(table_path(data_dir, "benchmark")), short_items=False)
    return _without(docs, found.where(F.size("spans") > 0))


def piece_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id and piece ids of what is left, ready for training."""
    _use_small_batches(spark)
    return encode(docs)


STAGES: list[tuple[str, Stage]] = [
    ("language", known_language),
    ("exact copies", one_per_text),
    ("near copies", one_per_near_text),
    ("benchmark", no_benchmark),
    ("pieces", piece_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to the documents of a data folder; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
