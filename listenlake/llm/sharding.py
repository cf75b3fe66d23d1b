"""Spread documents over shards of nearly equal bytes without splitting copies.

Equal texts form a group that stays in one shard.  Groups are packed best-fit
decreasing: from the largest down, each goes to the open shard with the least
room that still holds it, found by binary search in an ordered list of rooms;
the capacity is the smallest for which the given number of shards suffices.

Packing needs all items in one place, so their number is bounded: only groups
above a small share of the corpus are items of their own, all others are first
gathered by hash into a fixed number of bundles of about that size.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.operators.numbering import number_rows
from listenlake.session import checkpoint_root


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """Bin of each item, given in decreasing order of size; bins hold at most ``capacity``."""
    rooms: list[tuple[int, int]] = []  # (room left, bin), in order
    placed = []
    for size in sizes:
        at = bisect_left(rooms, (size, -1))
        room, shard = rooms.pop(at) if at < len(rooms) else (capacity, len(placed) and max(placed) + 1)
        placed.append(shard)
        insort(rooms, (room - size, shard))
    return placed


def pack_evenly(sizes: list[int], shards: int) -> list[int]:
    """Shard of each item, given in decreasing order, with the fullest shard as small as packing allows.

    An item above the average shard gets one of its own.
    """
    alone, rest = 0, sum(sizes)
    while alone < min(len(sizes), shards - 1) and sizes[alone] * (shards - alone) > rest:
        rest -= sizes[alone]
        alone += 1
    others, left = sizes[alone:], shards - alone
    low, high = max([-(-rest // left), *others[:1]]), rest + 1
    while low < high:
        middle = (low + high) // 2
        if max(best_fit_decreasing(others, middle), default=0) < left:
            high = middle
        else:
            low = middle + 1
    return [*range(alone), *(alone + shard for shard in best_fit_decreasing(others, low))]


def shard_documents(docs: DataFrame, shards: int = 16, items_per_shard: int = 512) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot (0-based, gapless per shard, in doc_id order).

    A document's size is its UTF-8 length plus one separator byte; NULL texts have
    size 1, an empty checksum, and form one group.  Repeated rows each get a slot.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("\0")), 256)).alias("group"),
    ).checkpoint()
    bundle = F.pmod(F.xxhash64("group"), F.lit(shards * items_per_shard))
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"))
    share = (rows.agg(F.sum("size")).first()[0] or 0) / (shards * items_per_shard)
    large = groups.where(F.col("size") > share).withColumn("bundle", F.lit(None).cast("long"))
    small = groups.where(F.col("size") <= share).groupBy(bundle.alias("bundle")).agg(F.sum("size").alias("size"))
    # At most two times shards * items_per_shard rows.
    items = large.unionByName(small, allowMissingColumns=True).collect()
    items.sort(key=lambda item: (-item["size"], item["bundle"] or -1, item["group"] or b""))
    packed = [(item["group"], item["bundle"], shard) for item, shard in zip(items, pack_evenly([item["size"] for item in items], shards))]
    placed = docs.sparkSession.createDataFrame(packed, "group binary, bundle long, shard int")
    own = F.broadcast(placed.where("group is not null").select("group", F.col("shard").alias("own_shard")))
    shared = F.broadcast(placed.where("group is null").select("bundle", F.col("shard").alias("shared_shard")))
    sharded = (
        rows.withColumn("bundle", bundle)
        .join(own, "group", "left")
        .join(shared, "bundle", "left")
        .select("doc_id", "size", "text_crc32", F.coalesce("own_shard", "shared_shard").alias("shard"))
    )
    numbered = number_rows(sharded.orderBy("shard", "doc_id"), "position")
    starts = F.broadcast(numbered.groupBy("shard").agg(F.min("position").alias("start")))
    return numbered.join(starts, "shard").select("doc_id", "size", "text_crc32", "shard", (F.col("position") - F.col("start")).alias("slot"))
