"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.llm.decontaminate import contamination_report
from listenlake.llm.exact_dedup import exact_groups
from listenlake.llm.language_id import label_languages
from listenlake.llm.near_dedup import near_groups
from listenlake.llm.piece_encoding import encode_and_decode
from listenlake.llm.quality_rules import judge_quality
from listenlake.llm.sharding import shard_documents
from listenlake.llm.token_counts import count_tokens
from listenlake.llm.training_order import write_training_order
from listenlake.llm.url_filter import RULES, judge_urls, rules_table
from listenlake.session import table_path, work_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats ten or more words of a benchmark item."""
    return contamination_report(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the document that stays for its text."""
    return exact_groups(_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the default crawl rules allow or block every page."""
    return judge_urls(_table(spark, data_dir, "pages"), rules_table(spark, RULES))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sixteen shards of nearly equal bytes, copies together."""
    sharded = shard_documents(_table(spark, data_dir, "documents"))
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return sharded.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its group of near copies and whether it is the one that stays."""
    return near_groups(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, judged by its text alone."""
    return label_languages(_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens every document has."""
    return count_tokens(_table(spark, data_dir, "documents"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The piece ids of every document, and whether they decode to its text."""
    return encode_and_decode(_table(spark, data_dir, "documents"))


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as binary shards in training order, in a new shared folder; where each sequence lies."""
    return write_training_order(_table(spark, data_dir, "documents"), work_dir(spark, "training-order"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules and are not unlike all others."""
    return judge_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
