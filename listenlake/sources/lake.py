"""The Parquet event lake and the published recommendations.

The lake is an append-only, unpartitioned Parquet folder written by the ingest
stream.  Reading the folder itself (not a glob of its files) makes Spark honour
the stream sink's commit log in ``_spark_metadata``, so files of a batch that
never committed, or copied in by hand, are not read.  A glob bypasses the log
and sees every file, which is what the diagnostic scan wants.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from listenlake.schema import EVENT_SCHEMA, RECOMMENDATION_SCHEMA
from listenlake.sources.files import replace_folder


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """The events table: the eighteen declared columns over the lake folder, committed files only."""
    return spark.read.schema(EVENT_SCHEMA).parquet(path)


def scan_files(spark: SparkSession, glob: str) -> DataFrame:
    """Ad-hoc scan of Parquet files matching a glob, with the schema inferred from the files.

    For a lake folder pass ``<lake>/*.parquet``: every file found is read,
    whether or not the sink committed it.
    """
    return spark.read.parquet(glob)


def lake_files_glob(lake: str) -> str:
    """Glob matching every Parquet file directly inside a lake folder."""
    return f"{lake.rstrip('/')}/*.parquet"


def scan_lake_files(spark: SparkSession, lake: str) -> DataFrame:
    """Every row of every Parquet file in the lake, committed or not; a lake that is one file reads it.

    A folder without Parquet files gives no rows.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(lake)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        return scan_files(spark, lake)
    matches = fs.globStatus(jvm.org.apache.hadoop.fs.Path(lake_files_glob(lake)))
    if not matches:
        return spark.createDataFrame([], EVENT_SCHEMA)
    return scan_files(spark, lake_files_glob(lake))


def read_recommendations(spark: SparkSession, path: str) -> DataFrame:
    """Published recommendations with their declared five columns."""
    return spark.read.schema(RECOMMENDATION_SCHEMA).parquet(path)


def write_recommendations(recs: DataFrame, path: str) -> None:
    """Publish recommendations as Parquet in the place of everything the folder held.

    They are computed and written to a new folder beside it, which takes its place once
    complete, so a failure at any time leaves the published ones as they are.  The
    committer leaves the part files and a ``_SUCCESS`` marker.
    """
    finished = f"{path.rstrip('/')}.new-{uuid.uuid4().hex[:12]}"
    recs.select([f.name for f in RECOMMENDATION_SCHEMA.fields]).write.parquet(finished)
    replace_folder(recs.sparkSession, finished, path)
