import random
from itertools import accumulate
from zlib import crc32

from starmart.llm.sharding import cut_groups, shard_documents, smallest_capacity


def fewest_runs(sizes, capacity):
    runs, room = 1, capacity
    for size in sizes:
        if size > capacity:
            return float("inf")
        if size > room:
            runs, room = runs + 1, capacity
        room -= size
    return runs


def test_smallest_capacity_and_cuts():
    rng = random.Random(6)
    for _ in range(200):
        sizes = [rng.choice((0, 1, 5, 9, 60)) for _ in range(rng.randrange(1, 40))]
        shards = rng.randrange(1, 9)
        best = next(c for c in range(sum(sizes) + 1) if fewest_runs(sizes, c) <= shards)
        ends = [0, *accumulate(sizes)]
        assert smallest_capacity(ends, 0, len(sizes), shards) == best
        cuts = [0, *cut_groups(sizes, shards), len(sizes)]
        assert cuts == sorted(cuts) and len(cuts) == shards + 1
        if max(sizes) * shards <= sum(sizes):
            assert max(ends[b] - ends[a] for a, b in zip(cuts, cuts[1:])) == best


def test_documents_fill_shards_evenly(spark, odd_documents, no_documents):
    rows = [(i, f"text {i % 900} " * (i % 900 % 17 + 1)) for i in range(1000)]
    placed = shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), shards=8).collect()
    sizes, slots, homes = [0] * 8, [[] for _ in range(8)], {}
    for row in placed:
        text = rows[row["doc_id"]][1]
        assert (row["size"], row["text_crc32"]) == (len(text) + 16, crc32(text.encode()))
        sizes[row["shard"]] += row["size"]
        slots[row["shard"]].append(row["slot"])
        assert homes.setdefault(text, row["shard"]) == row["shard"]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in placed)
    assert all(sorted(s) == list(range(len(s))) for s in slots)
    assert shard_documents(odd_documents).count() == odd_documents.count()
    assert shard_documents(no_documents).count() == 0
