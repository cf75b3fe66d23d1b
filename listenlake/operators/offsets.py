"""Gaps in the offsets of a topic: messages that were lost before the ingest could read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STRETCH = 1_000_000


def lost_offsets(records: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """One row per unbroken stretch of missing offsets between two records of a partition of one topic.

    A topic may have a single partition, so its records are compared within stretches of
    ``stretch`` offsets, each sorted by itself, and then the last record of each stretch with
    the first of the next one that has any.  Repeated records leave no gap.
    """
    record = F.struct("offset", "timestamp")
    placed = records.select("partition", F.floor(F.col("offset") / stretch).alias("stretch"), record.alias("record"))
    within = Window.partitionBy("partition", "stretch").orderBy("record")
    between = Window.partitionBy("partition").orderBy("stretch")  # one row per stretch
    edges = placed.groupBy("partition", "stretch").agg(F.min("record").alias("record"), F.max("record").alias("last"))
    steps = placed.select("partition", F.lag("record").over(within).alias("before"), F.col("record").alias("after")).unionByName(
        edges.select("partition", F.lag("last").over(between).alias("before"), F.col("record").alias("after"))
    )
    return steps.where("after.offset > before.offset + 1").select(
        "partition",
        (F.col("before.offset") + 1).alias("first_lost"),
        (F.col("after.offset") - 1).alias("last_lost"),
        (F.col("after.offset") - F.col("before.offset") - 1).alias("lost"),
        F.col("before.timestamp").alias("last_before"),
        F.col("after.timestamp").alias("first_after"),
    )
