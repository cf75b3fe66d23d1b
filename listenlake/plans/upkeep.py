"""Jobs that replace the lake by a corrected one.

Each writes a new folder and reads the old one only.  Readers use a catalog view, which
moves to the new folder once that is complete; until then, and if a job fails, they see the
old lake.  The old folder is left to the storage's retention rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listenlake.operators import privacy, repair
from listenlake.sources.compaction import point_view
from listenlake.sources.lake import read_events, read_recommendations, write_recommendations


def forget_listeners(spark: SparkSession, lake: str, target: str, view: str, recommendations: str,
                     published: str | None = None) -> None:
    """Take personal data of listeners who cancelled out of the recommendations and the lake.

    The recommendations go first: the new lake no longer tells who cancelled, so a run that
    fails in between can be repeated.  They replace those in their folder, or go to ``published``.
    The replaced files still hold the data until the storage removes them.
    """
    events = read_events(spark, lake)
    leavers = privacy.cancelled_listeners(events).checkpoint()
    kept = read_recommendations(spark, recommendations).join(leavers.withColumnRenamed("userId", "user_id"), "user_id", "left_anti")
    write_recommendations(kept, published or recommendations)
    privacy.forget_listeners(events, leavers).write.parquet(target)
    point_view(spark, view, target)


def repair_lake(spark: SparkSession, lake: str, expected: DataFrame, target: str, view: str) -> DataFrame:
    """Write the lake anew with every expected row exactly as often as expected; other rows stay.

    ``expected`` is what ingest makes of the topic.  Returns the distinct rows whose number of
    copies changed, with the numbers before and after.
    """
    counts = repair.compare_copies(read_events(spark, lake), expected).checkpoint()
    repair.repaired_rows(counts).write.parquet(target)
    point_view(spark, view, target)
    return counts.where("copies_before != copies_after")
