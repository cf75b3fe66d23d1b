"""Catalog publishing, mart refresh and the daily batch."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from listenlake.plans import jobs
from listenlake.sources.lake import write_recommendations


def test_publish_replaces_everything_and_leaves_a_marker(spark, data_root, scratch):
    import os

    data_dir = f"{data_root}/sf0.001"
    target = f"{scratch}/recommendations"
    stored = jobs.recommendations_scan(spark, data_dir)
    jobs.publish_recommendations(spark, data_dir, target)
    smaller = spark.createDataFrame(stored.limit(3).collect(), stored.schema)
    from listenlake.sources.lake import read_recommendations, write_recommendations

    write_recommendations(smaller, target)
    assert sorted(tuple(r) for r in read_recommendations(spark, target).collect()) == \
        sorted(tuple(r) for r in smaller.collect())
    names = os.listdir(target)
    assert "_SUCCESS" in names and any(n.endswith(".parquet") for n in names)
    assert sorted(tuple(r) for r in jobs.publish_recommendations(spark, data_dir, target).collect()) == \
        sorted(tuple(r) for r in stored.collect())


def test_command_line_batch(spark, data_root, scratch, capsys):
    from listenlake.__main__ import main

    data_dir = f"{data_root}/sf0.001"
    code = main(["batch", "--lake", f"{data_dir}/listen_events.parquet", "--listing", f"{data_dir}/lake_files.parquet",
                 "--output", f"{scratch}/daily", "--now", "2026-03-31T00:00:00", "--db", "cli_batch"])
    assert code == 0
    lines = [x for x in capsys.readouterr().out.splitlines() if x.strip()]
    assert len(lines) == 11 and lines[-1].split()[1] == "recommendations_output"
    assert main(["batch", "--lake", f"{data_dir}/listen_events.parquet", "--listing",
                 f"{data_dir}/lake_files.parquet", "--output", f"{scratch}/late", "--now", "2026-06-01T00:00:00",
                 "--db", "cli_batch"]) == 1


def test_failed_scoring_leaves_the_published_recommendations(spark, data_root, scratch):
    old = spark.read.parquet(f"{data_root}/sf0.001/stored_recommendations.parquet")
    write_recommendations(old, f"{scratch}/recs")
    with pytest.raises(Exception, match="scoring failed"):
        write_recommendations(old.withColumn("song", F.raise_error(F.lit("scoring failed")).cast("string")), f"{scratch}/recs")
    some_fail = F.when(F.col("rec_rank") == 9, F.raise_error(F.lit("write failed")).cast("string")).otherwise(F.col("song"))
    with pytest.raises(Exception, match="write failed"):  # after other files were written
        write_recommendations(old.repartition(20, "rec_rank").withColumn("song", some_fail), f"{scratch}/recs")
    assert spark.read.parquet(f"{scratch}/recs").count() == old.count()


def test_display_order_numbers_every_mart_row(spark, data_root):
    rows = jobs.mart_display_order(spark, f"{data_root}/sf0.001").collect()
    for name in ("mart_top_artists", "mart_hourly_trends", "mart_location_stats", "mart_user_play_counts"):
        mart = sorted((row for row in rows if row.mart == name), key=lambda row: row.position)
        assert [row.position for row in mart] == list(range(1, len(mart) + 1))
        if name != "mart_hourly_trends":
            assert mart == sorted(mart, key=lambda row: (-row.plays, row.location or "", row.user_id or "", row.song or "", row.artist or ""))
