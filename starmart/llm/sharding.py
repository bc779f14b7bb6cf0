"""Deal documents into shards of nearly equal bytes; equal texts stay together."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.ranks import gapless_ranks
from starmart.llm.storage import stored

BLOCK_BITS = 16


def smallest_capacity(ends: list[int], start: int, stop: int, shards: int) -> int:
    """The least capacity with which ``shards`` consecutive runs cover the groups start..stop-1.

    ``ends[i]`` is the size of all groups before group i. Each capacity tried is checked
    greedily: every shard takes as many of the next groups as it can hold.
    """
    low = max([ends[i + 1] - ends[i] for i in range(start, stop)], default=0)
    high = ends[stop] - ends[start]
    while low < high:
        capacity = (low + high) // 2
        at = start
        for _ in range(shards):
            at = bisect_right(ends, ends[at] + capacity, at, stop + 1) - 1
        low, high = (low, capacity) if at == stop else (capacity + 1, high)
    return low


def cut_groups(sizes: list[int], shards: int) -> list[int]:
    """The first group of each shard after the first: a minimax partition into consecutive runs.

    Within the smallest feasible capacity each cut is put where the rest divides most
    evenly. A group larger than its fair share gets a shard of its own, and the groups on
    either side are divided among the remaining shards in the same way.
    """
    ends = [0, *accumulate(sizes)]

    def cuts(start: int, stop: int, shards: int) -> list[int]:
        if shards <= 1:
            return []
        total = ends[stop] - ends[start]
        largest = max(range(start, stop), key=lambda i: sizes[i], default=start)
        if start < stop and sizes[largest] * shards > total:
            left, right = ends[largest] - ends[start], ends[stop] - ends[largest + 1]
            before = round((shards - 1) * left / (left + right)) if left + right else 0
            before = min(max(before, left > 0), shards - 1 - (right > 0 and shards > 1 + (left > 0)))
            after = shards - 1 - before
            if (before or not left) and (after or not right):
                inner = [*cuts(start, largest, before), *([largest] if before else [])]
                return inner + ([largest + 1, *cuts(largest + 1, stop, after)] if after else [])
        capacity = smallest_capacity(ends, start, stop, shards)
        earliest = [stop]
        for _ in range(shards - 1):
            earliest.append(bisect_left(ends, ends[earliest[-1]] - capacity, start, stop + 1))
        found, at = [], start
        for left, least in zip(range(shards, 1, -1), earliest[:0:-1]):
            ideal = ends[at] + (ends[stop] - ends[at]) / left
            most = bisect_right(ends, ends[at] + capacity, at, stop + 1) - 1
            near = bisect_left(ends, ideal, at, stop)
            if near > at and ideal - ends[near - 1] < ends[near] - ideal:
                near -= 1
            at = max(at, min(max(near, least), most))
            found.append(at)
        return found

    return cuts(0, len(sizes), shards)


def shard_documents(docs: DataFrame, shards: int = 40, overhead: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The shard of every document and its slot there, with shard sizes as equal as whole groups allow.

    Texts are ordered by a hash and grouped by its leading bits, so equal texts are never
    parted. The sizes of these groups (a fixed number of them, whatever the corpus) are
    divided by a minimax contiguous partition. ``size`` is the text's UTF-8 length plus
    ``overhead``; a NULL text has length 0. Repeated rows each take a slot of their own.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    narrow = stored(
        docs.select(
            F.col(id_col),
            (F.octet_length(text) + F.lit(overhead)).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.shiftrightunsigned(F.xxhash64(text), 64 - BLOCK_BITS).cast("int").alias("_block"),
        ),
        "sharding",
    )
    sizes = [0] * (1 << BLOCK_BITS)
    for row in narrow.groupBy("_block").agg(F.sum("size").alias("size")).collect():
        sizes[row["_block"]] = row["size"]
    firsts = F.array(*(F.lit(c) for c in cut_groups(sizes, shards)))
    shard = F.size(F.filter(firsts, lambda first: first <= F.col("_block"))).cast("int")
    dealt = narrow.withColumn("shard", shard).drop("_block")
    return gapless_ranks(dealt, "shard", [F.col(id_col), F.col("text_crc32")], "slot")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 40 shards of nearly equal bytes, with the law the shards obey."""
    placed = shard_documents(spark.read.parquet(f"{root}/documents.parquet"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
