"""Invariants: every mart accounts for every listen, and results do not depend on partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from listenlake.plans import jobs

PLAY_COLUMNS = {
    "mart_top_artists": "play_count",
    "mart_hourly_trends": "total_listens",
    "mart_location_stats": "total_plays",
    "mart_user_play_counts": "play_count",
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_mart_sums_to_the_listens(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    listens = jobs.fct_listens(spark, data_dir).count()
    assert listens == jobs.dashboard_overview(spark, data_dir).first().total_listens
    for name, column in PLAY_COLUMNS.items():
        assert getattr(jobs, name)(spark, data_dir).agg(F.sum(column)).first()[0] == listens, name


def test_listeners_per_artist_match_the_play_count_matrix(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    from_matrix = (
        jobs.mart_user_play_counts(spark, data_dir)
        .groupBy("artist").agg(F.countDistinct("user_id").alias("n"), F.sum("play_count").alias("plays"))
    )
    mart = jobs.mart_top_artists(spark, data_dir).select("artist", "unique_listeners", "play_count")
    assert sorted(tuple(r) for r in from_matrix.collect()) == sorted(tuple(r) for r in mart.collect())


@pytest.mark.parametrize("name", ["mart_top_artists", "mart_hourly_trends", "mart_location_stats",
                                  "mart_user_play_counts", "dashboard_overview", "index_labels"])
def test_results_do_not_change_with_partitioning(spark, data_root, name):
    data_dir = f"{data_root}/sf0.01"
    results = []
    for partitions, max_bytes in (("1", "128MB"), ("17", "64KB")):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.files.maxPartitionBytes", max_bytes)
        try:
            results.append(sorted((tuple(r) for r in getattr(jobs, name)(spark, data_dir).collect()), key=repr))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert results[0] == results[1]
