"""Find groups of near-duplicate documents by MinHash, and keep one document of each."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.flat_text import FlatTexts, mixed, shingles
from starmart.llm.storage import map_text, prepare_workers, small_slices, sorted_groups, stored

BANDS, ROWS = 20, 5
BLOCK = 512
FACTORS, SHIFTS = np.random.default_rng(41).integers(0, 2**63, (2, BANDS * ROWS), np.uint64) * np.uint64(2) + np.uint64(1)


def distinct_shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every text's distinct 5-word shingles, letters A-Z lower-cased, with the text's number."""
    texts = FlatTexts(column, lower=True)
    found, text = shingles(*texts.words(), texts.n)
    _, first = np.unique(found ^ mixed(text.astype(np.uint64) + np.uint64(1)), return_index=True)
    first.sort()
    return found[first], text[first]


def sketch_documents(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """Per document the size of its shingle set, two sums that identify the set, and its MinHash signature.

    ``bands`` holds one hash for every five minima of the signature. Both are NULL
    for a document without words.
    """

    def make():
        def sketch(column: pa.Array) -> list:
            found, text = distinct_shingles(column)
            n = len(column)
            counts = np.bincount(text, minlength=n)
            held = np.flatnonzero(counts)
            starts = np.searchsorted(text, held)
            sums = np.zeros((2, n), np.int64)
            minima = np.zeros((len(FACTORS), len(held)), np.uint64)
            if len(held):
                sums[0, held] = np.add.reduceat(found, starts).view(np.int64)
                sums[1, held] = np.add.reduceat(mixed(found + np.uint64(1)), starts).view(np.int64)
                for i, (factor, shift) in enumerate(zip(FACTORS, SHIFTS)):
                    minima[i] = np.minimum.reduceat(found * factor + shift, starts)
            minima >>= np.uint64(32)
            bands = np.zeros((BANDS, len(held)), np.uint64)
            for band in range(BANDS):
                bands[band] = band
                for row in range(ROWS):
                    bands[band] = mixed(bands[band] * np.uint64(31) + minima[band * ROWS + row])
            signature, keys = [None] * n, [None] * n
            for i, s, k in zip(held.tolist(), minima.T.astype(np.uint32).view(np.int32), bands.T.astype(np.uint64)):
                signature[i], keys[i] = s, k.view(np.int64)
            return [counts, sums[0], sums[1], signature, keys]

        return sketch

    return map_text(docs, text_col, keep, "n_shingles long, set_a long, set_b long, signature array<int>, bands array<long>", make)


def least_equal(percent: int) -> float:
    """So many equal minima a pair of this similarity has at least, but for five standard errors."""
    share = percent / 100
    return BANDS * ROWS * share - 5 * (BANDS * ROWS * share * (1 - share)) ** 0.5


def similar_pairs(pairs: DataFrame, signatures: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets overlap by at least ``percent`` of their union.

    Signatures go first: a pair with too few equal minima doesn't go on to the full sets.
    """
    side = lambda table, key, value: table.select(F.col("rep").alias(key), F.col(value).alias(f"{value}_{key}"))
    signed = pairs.join(side(signatures, "a", "signature"), "a").join(side(signatures, "b", "signature"), "b")
    equal = F.size(F.filter(F.zip_with("signature_a", "signature_b", lambda x, y: x == y), lambda same: same))
    close = signed.where(equal >= least_equal(percent)).select("a", "b")
    prepare_workers(pairs.sparkSession)

    def confirm(batches):
        for part in small_slices(batches, "text_a"):
            (found_a, of_a), (found_b, of_b) = (distinct_shingles(part.column(c)) for c in ("text_a", "text_b"))
            of = np.r_[of_a, of_b]
            keyed = np.r_[found_a, found_b] ^ mixed(of.astype(np.uint64) + np.uint64(1))
            order = np.argsort(keyed)
            shared = order[1:][keyed[order][1:] == keyed[order][:-1]]
            both, total = np.bincount(of[shared], minlength=part.num_rows), np.bincount(of, minlength=part.num_rows)
            yield part.select(["a", "b"]).filter(pa.array(100 * both >= percent * (total - both)))

    full = close.join(side(texts, "a", "text"), "a").join(side(texts, "b", "text"), "b")
    return full.select("a", "b", "text_a", "text_b").mapInArrow(confirm, close.schema)


def link_blocks(percent: int):
    """For a task: links that join documents of one bucket, from rows sorted by bucket and pair of blocks.

    Every pair with enough equal minima is compared on its full sets, unless the two are
    connected already, so n documents give at most n - 1 links.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["bucket", "low", "high"]):
            column = lambda name: group[name].combine_chunks()
            reps, block = column("rep"), column("block").to_numpy()
            signs = np.asarray(column("signature").flatten()).reshape(len(reps), -1)
            bands = np.asarray(column("bands").flatten()).reshape(len(reps), -1)
            _, root = np.unique(column("label").to_numpy(zero_copy_only=False), return_inverse=True)
            found, text = distinct_shingles(column("text"))
            sets = np.split(found, np.searchsorted(text, np.arange(1, len(reps))))
            bucket, links = group["bucket"][0].as_py(), []
            apart = group["low"][0].as_py() != group["high"][0].as_py()
            for i in range(len(reps) - 1):
                equal = (signs[i + 1 :] == signs[i]).sum(axis=1)
                near = np.flatnonzero((equal >= least_equal(percent)) & (not apart or block[i + 1 :] != block[i])) + i + 1
                # A pair that meets in several buckets is compared in the first.
                same = bands[near] == bands[i]
                near = near[bands[i][same.argmax(axis=1)] == bucket] if len(near) else near
                for j in near[np.argsort(-equal[near - i - 1], kind="stable")].tolist():
                    if root[i] != root[j]:
                        both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                        if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                            links.append((i, j))
                            root[root == root[j]] = root[i]
            if links:
                a, b = (reps.take(pa.array(x)) for x in zip(*links))
                yield pa.RecordBatch.from_arrays([a, b], names=["a", "b"])

    return link


def near_duplicate_groups(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every document its ``component_id``, the smallest id among its near-duplicates, and whether it is ``kept``.

    Documents are linked when their sets of distinct 5-word shingles overlap by ``percent``
    of their union; links chain. A text of fewer words is one shingle; a text without
    words, or NULL, is linked with nothing. ``n_shingles`` is the size of the set. Rows that
    share an id count as one document with several texts.

    Equal sets are joined first. The others meet in buckets, one per band of their MinHash
    signatures, and all of a bucket are compared with one centre. Where that leaves a bucket
    with several groups, its documents are compared with each other, block by block, so
    that no link is given up; only links that join groups leave a task.
    """
    sketches = stored(sketch_documents(docs, [id_col], text_col), "near_dedup").withColumnRenamed(id_col, "_id")
    sets = sketches.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("_id").alias("rep"))
    sets = stored(sets, "near_dedup")
    alone = sketches.join(sets.select("rep").hint("shuffle_hash"), F.col("_id") == F.col("rep"), "left_semi")
    rows = alone.select(F.col("_id").alias("rep"), F.explode("bands").alias("bucket"))
    draw = F.struct(F.xxhash64("rep").alias("order"), F.col("rep"))
    shared = rows.groupBy("bucket").agg(F.min(draw)["rep"].alias("centre"), F.count(F.lit(1)).alias("size")).where("size > 1")
    members = stored(rows.join(shared, "bucket"), "near_dedup")
    met = members.select("rep").distinct()
    signatures = stored(alone.join(met.withColumnRenamed("rep", "_met").hint("shuffle_hash"), F.col("_id") == F.col("_met"), "left_semi").select(F.col("_id").alias("rep"), "signature", "bands"), "near_dedup")
    texts = docs.select(F.col(id_col).alias("rep"), F.col(text_col).alias("text"))
    texts = stored(texts.join(met.hint("shuffle_hash"), "rep", "left_semi"), "near_dedup")

    pairs = members.where("rep != centre").select(F.least("rep", "centre").alias("a"), F.greatest("rep", "centre").alias("b")).distinct()
    groups = connected_components(similar_pairs(pairs, signatures, texts, percent))
    # In a bucket of two the only pair is done.
    labelled = members.where("size > 2").join(groups, F.col("rep") == F.col("node"), "left").select(
        "bucket", "rep", "size", F.coalesce("component", "rep").alias("label")
    )
    parted = labelled.groupBy("bucket").agg(F.min("label").alias("_l"), F.max("label").alias("_h")).where("_l != _h").select("bucket")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    left = labelled.join(parted, "bucket").withColumns({"blocks": blocks, "block": F.pmod(F.xxhash64("rep"), blocks).cast("int")})
    # A document goes to every pair of blocks that holds its own.
    left = left.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    left = left.select("bucket", "rep", "label", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    full = left.join(signatures, "rep").join(texts, "rep").repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
    found = full.mapInArrow(link_blocks(percent), pairs.schema)
    groups = connected_components(found.union(groups.select("node", "component")))

    component = sets.join(groups, F.col("rep") == F.col("node"), "left").select(
        F.col("set_a").alias("_a"), F.col("set_b").alias("_b"), F.coalesce("component", "rep").alias("_component")
    )
    same_set = (F.col("set_a") == F.col("_a")) & (F.col("set_b") == F.col("_b")) & (F.col("n_shingles") > 0)
    found = sketches.select("_id", "n_shingles", "set_a", "set_b").join(component, same_set, "left")
    component_id = F.coalesce("_component", "_id")
    return found.select(F.col("_id").alias(id_col), "n_shingles", component_id.alias("component_id"), (F.col("_id") == component_id).alias("kept"))


def drop_near_duplicates(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id."""
    groups = near_duplicate_groups(docs, percent, id_col, text_col)
    dropped = stored(groups.where("not kept").select(F.col(id_col).alias("_dropped")).distinct(), "near_dedup")
    return docs.join(dropped.hint("shuffle_hash"), F.col(id_col) == F.col("_dropped"), "left_anti")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"))
