"""Consecutive row numbers over a large sorted DataFrame, without a single-task window.

``row_number()`` over a window with no partition moves every row into one
task.  Instead, each row takes ``monotonically_increasing_id()``, whose upper
bits hold the partition index and lower bits the position inside the
partition.  The per-partition row counts (one row per partition) give each
partition's starting offset, and a broadcast join of that small table adds it
to every row.  The tagged rows are checkpointed first: a recomputed sort could
draw different range boundaries after a lost executor, and the numbering must
stay the same for every later use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listenlake.session import checkpoint_root

# monotonically_increasing_id() keeps the record number in its lower 33 bits.
_RECORD_BITS = 33


def number_rows(ordered: DataFrame, column: str = "position") -> DataFrame:
    """Add a 0-based ``column`` numbering rows in the DataFrame's partition and row order.

    Pass a DataFrame sorted with ``orderBy``: Spark's range-partitioned sort
    keeps partitions in key order, so the numbers follow the sort order.
    """
    checkpoint_root(ordered.sparkSession)
    tagged = (
        ordered.withColumn("_row_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn("_part", F.shiftright("_row_id", _RECORD_BITS))
        .withColumn("_local", F.col("_row_id").bitwiseAND(F.lit((1 << _RECORD_BITS) - 1)))
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    # One row per partition of `ordered`: bounded by the partition count, not by the data.
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(column, F.col("_offset") + F.col("_local"))
        .drop("_row_id", "_part", "_local", "_offset")
    )
