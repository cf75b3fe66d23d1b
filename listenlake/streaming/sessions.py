"""Listening sessions, followed live from the topic.

Two kinds of state are kept between micro-batches: a digest of every payload seen,
so that a message delivered again counts once, and the totals of every session.
Digests are spread over the cluster by themselves, and totals are reduced before
they are shuffled, so one session with most of the events burdens no single task.
Nothing expires, since messages may come again, or late, at any time; with the
RocksDB state store the state lies on disk, not in the memory of the executors.
Every part of the state is loaded and saved in every micro-batch, however few messages
came, so the state is split into about as many parts as tasks can run at once.

Each micro-batch appends the new totals of the sessions it touched.  A batch that is
run again after a failure appends equal rows, and ``read_sessions`` takes the latest
of each session, so no restart counts an event twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from listenlake.functions import parse_event, parse_time, payload_text
from listenlake.operators.staging import PLAY_PAGE
from listenlake.streaming.ingest import LAKE_TRIGGER, json_lines, match_ids

STATE_PARTS = 24
PARTITIONS = "spark.sql.shuffle.partitions"

SESSION_COLUMNS = "session_id int, started_at timestamp, ended_at timestamp, events bigint, plays bigint, minutes_played double"


def session_totals(records: DataFrame) -> DataFrame:
    """One row per session with its first and last event time, events, plays and minutes played.

    Works on a stream and on a table of topic records alike.  Payloads that are equal
    byte for byte count once; events without a session number are left out.
    """
    payloads = records.select("value", F.unhex(F.sha2(F.col("value").cast("binary"), 256)).alias("digest"))
    lines = json_lines(payloads.dropDuplicates(["digest"]).select(payload_text("value").alias("value")))
    events = lines.select(parse_event("value").alias("event")).select("event.*").where("sessionId is not null")
    play = F.col("page") == PLAY_PAGE
    time = parse_time("ts")
    return events.groupBy(F.col("sessionId").alias("session_id")).agg(
        F.min(time).alias("started_at"),
        F.max(time).alias("ended_at"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(play).alias("plays"),
        (F.coalesce(F.sum(F.when(play, F.col("length").cast("double"))), F.lit(0.0)) / 60).alias("minutes_played"),
    )


def follow_sessions(records: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None,
                    state_parts: int = STATE_PARTS) -> StreamingQuery:
    """Keep the sessions in ``folder`` up to date with the topic stream (default trigger: once a minute).

    Refuses a checkpoint that does not belong to the folder, since its state and the
    totals written there would not fit together.  The state is split into ``state_parts``, or as
    many parts as the session's shuffles have if these are fewer.  This is settled on the first
    start, as a checkpoint keeps its number; larger clusters need more.
    """
    spark = records.sparkSession
    match_ids(spark, folder, checkpoint)

    def append(totals: DataFrame, batch: int) -> None:
        totals.withColumn("batch", F.lit(batch).cast("long")).write.mode("append").parquet(folder)

    writer = (
        session_totals(records)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": LAKE_TRIGGER}))
        .foreachBatch(append)
    )
    # A stream takes over the session's settings when it starts.
    usual = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, str(min(int(usual), state_parts)))
    try:
        return writer.start()
    finally:
        spark.conf.set(PARTITIONS, usual)


def read_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """The sessions as of the last finished micro-batch."""
    updates = spark.read.schema(f"{SESSION_COLUMNS}, batch bigint").parquet(folder)
    latest = F.max_by(F.struct(*(column for column in updates.columns if column not in ("session_id", "batch"))), "batch")
    return updates.groupBy("session_id").agg(latest.alias("latest")).select("session_id", "latest.*")
