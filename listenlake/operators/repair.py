"""Comparison of a lake with what its topic yields, and the repaired lake.

Rows have no key, so they are compared by how often each distinct row occurs.  Both sides
are counted in one grouping: NULLs equal each other there, and the many copies of one row
shrink to a partial count per task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPIES_PER_STEP = 10_000


def compare_copies(lake: DataFrame, expected: DataFrame) -> DataFrame:
    """Every distinct lake or expected row with ``copies_before`` and ``copies_after`` the repair.

    An expected row must occur exactly as often as in ``expected``; a row that is not
    expected at all, such as an older event, keeps its copies.
    """
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    both = lake.select("*", one.alias("_held"), none.alias("_due")).unionByName(expected.select("*", none.alias("_held"), one.alias("_due")))
    counts = both.groupBy(lake.columns).agg(F.sum("_held").alias("copies_before"), F.sum("_due").alias("_due"))
    after = F.when(F.col("_due") > 0, F.col("_due")).otherwise(F.col("copies_before"))
    return counts.select(*lake.columns, "copies_before", after.alias("copies_after"))


def repaired_rows(counts: DataFrame) -> DataFrame:
    """The repaired lake: each row as often as ``copies_after`` says.

    Copies are made in steps that are spread over all tasks, so a row with very many
    copies needs neither a long array nor a task of its own.
    """
    columns = [c for c in counts.columns if c not in ("copies_before", "copies_after")]
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies_after") - 1, F.lit(COPIES_PER_STEP).cast("long")))
    single = counts.where("copies_after = 1").select(columns)
    steps = counts.where("copies_after > 1").select(*columns, "copies_after", starts.alias("_start")).hint("rebalance")
    size = F.least(F.col("copies_after") - F.col("_start"), F.lit(COPIES_PER_STEP)).cast("int")
    return single.unionByName(steps.select(*columns, F.explode(F.array_repeat(F.lit(0), size)).alias("_copy")).select(columns))
