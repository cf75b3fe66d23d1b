"""Compaction of the lake: few large files per event day instead of one small file per task and minute.

The compacted lake is a new folder, and the old one is only read.  Readers that go
through the catalog view move to the new folder in one step once it is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listenlake.functions import parse_time
from listenlake.schema import EVENT_SCHEMA
from listenlake.sources.lake import read_events

FILE_BYTES = 512 * 1024 * 1024
DAY_SCHEMA = T.StructType([*EVENT_SCHEMA.fields, T.StructField("event_date", T.DateType())])
_PARTITION_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def read_compacted(spark: SparkSession, path: str) -> DataFrame:
    """The compacted lake: the eighteen event columns and ``event_date``, which prunes folders."""
    return spark.read.schema(DAY_SCHEMA).parquet(path)


def compact_lake(spark: SparkSession, lake: str, target: str, file_bytes: int = FILE_BYTES) -> None:
    """Write every committed row of the lake to the new folder ``target``, split by the UTC day of its ``ts``.

    Rows without a readable time get a folder of their own.  Spark merges the shuffled
    rows of small days and splits those of large ones into parts of ``file_bytes`` (before
    compression), so no task holds a whole busy day.  Plays lie together within a file, since
    nearly every query reads only them.  Fails if the row counts differ afterwards, for
    example because the stream appended meanwhile; the lake itself never changes.
    """
    events = read_events(spark, lake)
    dated = events.withColumn("event_date", F.to_date(parse_time("ts")))
    before = spark.conf.get(_PARTITION_BYTES)
    spark.conf.set(_PARTITION_BYTES, str(file_bytes))
    try:
        dated.hint("rebalance", "event_date").sortWithinPartitions("event_date", "page").write.partitionBy("event_date").parquet(target)
    finally:
        spark.conf.set(_PARTITION_BYTES, before)
    rows, written = read_events(spark, lake).count(), read_compacted(spark, target).count()
    if rows != written:
        raise RuntimeError(f"the lake {lake} has {rows} rows, but {written} were compacted to {target}; readers were not switched")


def point_view(spark: SparkSession, view: str, path: str) -> None:
    """Make a catalog view show the Parquet data of a folder; every session's next query reads it."""
    quoted = path.replace("`", "``")
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.`{quoted}`")
