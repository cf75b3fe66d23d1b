"""Connected components of a link table, found by Spark without gathering the links.

Alternates two steps: every node points its larger neighbours at its smallest one,
then its smaller neighbours and itself.  It is done when each node has either no
smaller neighbour or that one alone: the smallest node of its component.
"""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.session import checkpoint_root


def release_files(spark: SparkSession) -> None:
    """Let Spark delete the shuffle and checkpoint files of finished steps.

    It does so once the driver's JVM has collected what refers to them, which can take
    hours on a large heap, while the files pile up on the executors' disks.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def components(links: DataFrame) -> DataFrame:
    """Columns node and label (the component's smallest node) from links of columns a and b.

    The smallest nodes themselves, and nodes without links, are not listed.
    """
    checkpoint_root(links.sparkSession)
    edges = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("label")).distinct().checkpoint()
    while True:
        release_files(links.sparkSession)
        both = edges.unionByName(edges.select(F.col("label").alias("node"), F.col("node").alias("label")))
        below = F.count_if(F.col("label") < F.col("node"))
        settled = (below == 0) | (F.count(F.lit(1)) == 1)
        smallest = both.groupBy("node").agg(F.least(F.min("label"), F.col("node")).alias("smallest"), settled.alias("settled")).checkpoint()
        if smallest.where("not settled").isEmpty():
            return edges
        larger = both.join(smallest, "node").where("label > node").select(F.col("label").alias("node"), F.col("smallest").alias("label")).distinct().checkpoint()
        smallest = larger.groupBy("node").agg(F.min("label").alias("smallest")).checkpoint()
        moved = larger.join(smallest, "node").where("label != smallest").select(F.col("label").alias("node"), F.col("smallest").alias("label"))
        edges = moved.unionByName(smallest.withColumnRenamed("smallest", "label")).distinct().checkpoint()
