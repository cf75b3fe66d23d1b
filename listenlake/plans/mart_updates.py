"""Marts brought up to date from newly arrived lake files alone.

Each update writes a new version folder: the names of all lake files counted so far, the
partial results over them, and the four marts built from those.  Partial results are the
previous version's plus those of the new files, so no lake file is read twice.  A marker is
set when everything in the folder is written, and only then do the mart tables move to it.
An interrupted update leaves a folder without the marker, which is never read, so the next
one counts the same files again from the version before.

Versions hold all that is needed, so older ones can be removed by the storage's retention
rules.  Run one update at a time.  A compacted lake consists of new files: give it a new
root folder.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from listenlake.operators import marts, staging
from listenlake.schema import EVENT_SCHEMA
from listenlake.sources import catalog
from listenlake.sources.files import make_folder, matching_paths
from listenlake.sources.lake import read_events

_COMPLETE = "complete"


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The folder of the last complete version, or None before the first."""
    markers = matching_paths(spark, f"{root.rstrip('/')}/*/{_COMPLETE}")
    return markers[-1].rsplit("/", 1)[0] if markers else None


def _lake_files(spark: SparkSession, lake: str) -> DataFrame:
    """Names of the lake's committed files, from the listing that Spark makes to plan a scan."""
    names = [(unquote(name),) for name in read_events(spark, lake).inputFiles()]
    return spark.createDataFrame(names, "path string")


def _write_all(frames: dict[str, DataFrame], folder: str) -> None:
    """Write independent results side by side."""
    with ThreadPoolExecutor(max_workers=len(frames)) as pool:
        list(pool.map(lambda item: item[1].write.parquet(f"{folder}/{item[0]}"), frames.items()))


def update_marts(spark: SparkSession, lake: str, root: str, db: str) -> int:
    """Count the lake files that arrived since the last update and move the mart tables of ``db`` to the result.

    Returns the number of new files.  Without any, the tables stay as they are.
    """
    last = latest_version(spark, root)
    files = _lake_files(spark, lake)
    if last:
        files = files.join(spark.read.parquet(f"{last}/files"), "path", "left_anti")
    new = [row.path for row in files.collect()]
    if new or not last:
        number = int(last.rsplit("/", 1)[1].split("-")[0]) + 1 if last else 1
        version = f"{root.rstrip('/')}/{number:08d}-{uuid.uuid4().hex[:12]}"
        events = spark.read.schema(EVENT_SCHEMA).parquet(*new) if new else spark.createDataFrame([], EVENT_SCHEMA)
        counts = marts.partial_counts(staging.fct_listens(events))
        counted = spark.createDataFrame([(name,) for name in new], "path string")
        if last:
            counts = {name: marts.add_counts(spark.read.parquet(f"{last}/{name}"), part) for name, part in counts.items()}
            counted = spark.read.parquet(f"{last}/files").unionByName(counted)
        _write_all({"files": counted.coalesce(1), **counts}, version)
        _write_all(marts.marts_from_counts({name: spark.read.parquet(f"{version}/{name}") for name in counts}), version)
        make_folder(spark, f"{version}/{_COMPLETE}")
        last = version
    for name in marts.MARTS:
        catalog.point_table(spark, db, name, f"{last}/{name}")
    return len(new)
