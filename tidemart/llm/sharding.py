"""Split a corpus into shards of near-equal size without separating equal texts.

Documents with the same text form one indivisible group. Groups are packed by
best-fit decreasing: from the largest to the smallest, each goes into the shard
whose remaining room it fills most tightly. Shards are kept ordered by their
remaining room, so the tightest fit is found by binary search.

A corpus has too many groups to pack one by one, so only the groups that
matter for the balance are packed alone: those larger than a thousandth of a
shard. All smaller ones are first gathered, by hash, into a thousand bundles
per shard, and a bundle is packed like a group. That bounds the packing at
about two thousand items per shard, whatever the size of the corpus.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.common import checkpointed, with_running_totals

#: Items packed alone and bundles of small groups, per shard.
ITEMS_PER_SHARD = 1000


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[int]:
    """The shard of each item, using as few shards of ``capacity`` as best fit does.

    An item larger than the capacity gets a shard of its own.
    """
    rooms: list[tuple[int, int]] = []
    shards = [0] * len(sizes)
    count = 0
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        at = bisect_left(rooms, (sizes[i], -1))
        if at < len(rooms):
            room, shard = rooms.pop(at)
        else:
            room, shard, count = capacity, count, count + 1
        shards[i] = shard
        insort(rooms, (room - sizes[i], shard))
    return shards


def even_shards(sizes: Sequence[int], shards: int) -> list[int]:
    """The shard of each item, for the smallest capacity at which ``shards`` are enough.

    Items that would overfill an even shard get one of their own first.
    """
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    total, alone = sum(sizes), 0
    while alone < min(len(order), shards - 1) and sizes[order[alone]] * (shards - alone) > total:
        total -= sizes[order[alone]]
        alone += 1
    found = dict(zip(order, range(alone)))
    rest = order[alone:]
    own = [sizes[i] for i in rest]
    low, high = max(own, default=1), max(total, 1)
    best = best_fit_decreasing(own, high)
    while low < high:
        capacity = (low + high) // 2
        tried = best_fit_decreasing(own, capacity)
        if max(tried, default=0) < shards - alone:
            best, high = tried, capacity
        else:
            low = capacity + 1
    found.update((i, alone + s) for i, s in zip(rest, best))
    return [found[i] for i in range(len(sizes))]


def shard_documents(docs: DataFrame, shards: int | None = None, capacity: int | None = None) -> DataFrame:
    """Assign every document to a shard.

    Give either ``shards``, the number of shards to fill evenly, or
    ``capacity``, the bytes a shard may hold, to get as few shards as best fit
    needs. ``docs`` has ``doc_id`` and ``text``; other columns are ignored.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1),
    ``text_crc32``, ``shard`` and ``slot``, the document's place in its shard,
    gapless from 0. NULL and empty texts are equal and have size 1. A group
    larger than a shard stays whole and makes its shard larger. Repeated rows
    each get a slot. No documents give no rows.
    """
    if (shards is None) == (capacity is None):
        raise ValueError("give either the number of shards or their capacity")
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = checkpointed(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("_group"),
        )
    )
    rows, total = sized.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    expected = shards or max(1, -(-total // capacity))
    bundles = ITEMS_PER_SHARD * expected
    groups = sized.groupBy("_group").agg(F.sum("size").alias("bytes"))
    alone = F.col("bytes") * bundles > total
    # At most one group for each part of the total: no more rows than there are bundles.
    large = groups.where(alone).sort("_group").collect()
    gathered = (
        groups.where(~alone).groupBy(F.pmod("_group", F.lit(bundles)).alias("_bundle")).agg(F.sum("bytes").alias("bytes"))
    ).sort("_bundle").collect()
    sizes = [r.bytes for r in large] + [r.bytes for r in gathered]
    found = even_shards(sizes, shards) if shards else best_fit_decreasing(sizes, capacity)

    spark = docs.sparkSession
    of_group = spark.createDataFrame(
        [(r["_group"], s) for r, s in zip(large, found)], "_group long, _alone int"
    )
    of_bundle = spark.createDataFrame(
        [(r["_bundle"], s) for r, s in zip(gathered, found[len(large):])], "_bundle long, _with int"
    )
    placed = (
        sized.withColumn("_bundle", F.pmod("_group", F.lit(bundles)))
        .join(F.broadcast(of_group), "_group", "left")
        .join(F.broadcast(of_bundle), "_bundle", "left")
        .select("doc_id", "size", "text_crc32", F.coalesce("_alone", "_with").alias("shard"))
    )
    return with_running_totals(
        placed, "shard", ["doc_id", "text_crc32"], {"slot": F.lit(1)}, rows, max(found, default=0) + 1
    )
