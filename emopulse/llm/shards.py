"""Shards of nearly equal bytes, with equal texts kept together.

Karmarkar-Karp differencing: every group starts as a partition of its own, with all its
bytes in one shard.  The two partitions with the largest spread are combined, the
fullest shard of one with the emptiest of the other, until one partition is left.

Only sizes meet in one place, and their number is bounded: a group of at least a
thousandth of a shard takes part alone, smaller ones as bundles, dealt by hash, of which
there are a thousand for each shard.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emopulse.runtime import new_workspace, write_table

PER_SHARD = 1000
ROW_BYTES = 8


def balanced_parts(sizes: list[int], parts: int) -> list[int]:
    """The part, from 0, that each size belongs to, by differencing."""
    # A partition is its parts' sums, largest first, with what each part holds as a tree of indices.
    heap = [(-size, k, [(size, k)] + [(0, None)] * (parts - 1)) for k, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, k, one), (_, _, two) = heapq.heappop(heap), heapq.heappop(heap)
        both = [(a + b, y if x is None else x if y is None else (x, y)) for (a, x), (b, y) in zip(one, reversed(two))]
        both.sort(key=lambda part: -part[0])
        heapq.heappush(heap, (both[-1][0] - both[0][0], k, both))
    out = [0] * len(sizes)
    for part, (_, held) in enumerate(heap[0][2] if heap else []):
        left = [] if held is None else [held]
        while left:
            node = left.pop()
            if isinstance(node, tuple):
                left += node
            else:
                out[node] = part
    return out


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal ``docs`` into ``shards`` of nearly equal bytes; equal texts stay in one shard.

    Returns ``id_col``, ``size`` (UTF-8 bytes of the text and 8 for the row),
    ``text_crc32``, ``shard`` from 0 and ``slot``, the row's place in its shard without
    gaps.  Null and empty texts are equal.  A group larger than an even share makes its
    shard larger by as much.  Repeated rows have slots of their own.
    """
    spark, folder = docs.sparkSession, new_workspace(docs.sparkSession, "shards")
    text = F.coalesce(F.col(text_col), F.lit(""))
    bundle = F.pmod(F.xxhash64("group"), F.lit(PER_SHARD * shards)).cast("string")
    rows = docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.sha2(text, 256).alias("group"))
    rows = write_table(rows.withColumn("bundle", bundle), f"{folder}/rows")

    total, count = rows.agg(F.sum("size"), F.count("*")).first()
    unit = max(1, (total or 0) // (PER_SHARD * shards))
    groups = rows.groupBy("group", "bundle").agg(F.sum("size").alias("size"))
    alone = F.when(F.col("size") > unit, F.col("group"))
    items = groups.groupBy(F.coalesce(alone, "bundle").alias("item"), alone.isNotNull().alias("alone")).agg(F.sum("size").alias("size"))
    items = sorted(items.collect(), key=lambda item: (-item.size, item.item))
    placed = [(item.item, item.alone, part) for item, part in zip(items, balanced_parts([item.size for item in items], shards))]
    # At most two thousand rows for each shard.
    placed = spark.createDataFrame(placed, "item string, alone boolean, shard int")
    large = F.broadcast(placed.where("alone").select(F.col("item").alias("group"), F.col("shard").alias("own_shard")))
    small = F.broadcast(placed.where("not alone").select(F.col("item").alias("bundle"), F.col("shard").alias("shared_shard")))
    dealt = rows.join(large, "group", "left").join(small, "bundle", "left").withColumn("shard", F.coalesce("own_shard", "shared_shard"))

    # Slots: rows are numbered inside small parts of each shard, and parts start where those before them end.
    parts = 16 + count // (500_000 * shards)
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("id", "text_crc32"), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "part").count().select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    inside = F.row_number().over(Window.partitionBy("shard", "part").orderBy("id", "text_crc32")) - 1
    numbered = dealt.select("id", "size", "text_crc32", "shard", "part", inside.alias("inside")).join(starts, ["shard", "part"])
    return numbered.select(F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("start") + F.col("inside")).alias("slot"))
