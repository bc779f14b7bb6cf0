"""Find the hardest negatives for training pairs: other labels' vectors that score almost like a positive.

Each half of a vector belongs to the nearest centre of a small codebook, and the two centres
name the vector's cell (an inverted multi-index). For an anchor, half a cell's best possible score is
the centre's score plus what the farthest member can add. A heap takes cells by the sum of both
halves, best first, until no cell left can hold a vector that an answer still needs.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.storage import prepare_workers, return_memory, stored

#: Vectors from which the codebooks are learnt, and the most centres in each. They decide how much is searched, never what is found.
SAMPLE, MAX_CENTRES = 4096, 64
#: Vectors compared at once with a batch of anchors, and how many a cell holds on average.
BLOCK, PER_CELL = 8192, 2048
#: Room for rounding in bounds, relative to the size of the vectors.
SLACK = 1e-9


def whole_numbers(vector: Column) -> Column:
    """Every component x as floor(256 * x), in double precision."""
    return F.transform(vector, lambda x: F.floor(256 * x.cast("double")).cast("double"))


def complete(vector: Column) -> Column:
    """True for vectors without NULL or non-finite components."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def centres_of(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Up to ``k`` centres by k-means; sums of products run without threads, as the process may hold a Spark driver."""
    points = np.unique(points, axis=0)
    centres = points[np.random.default_rng(5).permutation(len(points))[:k]]
    for _ in range(rounds):
        nearest = nearest_centres(points, centres)[0]
        centres = np.stack([points[nearest == i].mean(axis=0) if (nearest == i).any() else c for i, c in enumerate(centres)])
    return centres


def nearest_centres(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centre and its distance from it."""
    nearest = np.argmin((centres**2).sum(axis=1) - 2 * np.einsum("ij,kj->ik", points, centres), axis=1)
    return nearest, np.sqrt(((points - centres[nearest]) ** 2).sum(axis=1))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of one width; shorter ones end in zeros."""
    values, sizes = np.asarray(column.flatten(), np.float64), np.asarray(column.value_lengths(), np.int64)
    if (sizes == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out


class MultiIndex:
    """Codebooks of both halves, the reach of each centre, and the number of vectors in every cell."""

    def __init__(self, books: list[np.ndarray], width: int):
        self.books, self.width, self.half = books, width, (width + 1) // 2
        self.reach = [np.zeros(len(b)) for b in books]
        self.rows: dict[tuple[int, int], int] = {}

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[:, : self.half], vectors[:, self.half :]

    def bounds(self, anchor: np.ndarray) -> list[np.ndarray]:
        """For each half the best score that a member of each centre can have with ``anchor``."""
        parts = self.halves(anchor[None])
        return [b @ p[0] + np.linalg.norm(p) * r * (1 + SLACK) for b, p, r in zip(self.books, parts, self.reach)]

    def cells_by_bound(self, anchor: np.ndarray) -> Iterator[tuple[float, tuple[int, int]]]:
        """All cells that hold vectors, by the best score possible in them, best first."""
        first, second = self.bounds(anchor)
        by_first, by_second = np.argsort(-first), np.argsort(-second)
        first, second = first[by_first].tolist(), second[by_second].tolist()
        room = SLACK * (np.abs(first).max() + np.abs(second).max())
        heap = [(-first[0] - second[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            cell = int(by_first[i]), int(by_second[j])
            if cell in self.rows:
                yield room - bound, cell
            if j + 1 < len(second):
                heapq.heappush(heap, (-first[i] - second[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-first[i + 1] - second[0], i + 1, 0))


def build_index(rows: DataFrame) -> tuple[MultiIndex, DataFrame]:
    """The index over ``rows`` (``id``, ``label``, ``vector``), and the rows with their cell and block.

    The number of cells grows with the rows up to a limit; a full cell is dealt over
    several blocks by id, so that no task holds more than about one block at a time.
    """
    n, size = rows.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    width = max(size or 0, 2)
    sample = [r["vector"] for r in rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").collect()]
    points = matrix(pa.array(sample or [[]], pa.list_(pa.float64())), width)
    k = int(np.clip(np.ceil(np.sqrt(n / PER_CELL)), 2, MAX_CENTRES))
    index = MultiIndex([], width)
    index.books = [centres_of(half, k) for half in index.halves(points)]
    shared = rows.sparkSession.sparkContext.broadcast(index.books)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local = MultiIndex(shared.value, width)
        for batch in batches:
            parts = local.halves(matrix(batch.column("vector"), width))
            (i, far_i), (j, far_j) = (nearest_centres(p, b) for p, b in zip(parts, local.books))
            columns = [pa.array(c) for c in (i.astype(np.int32), j.astype(np.int32), far_i, far_j)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, "i", "j", "far_i", "far_j"])

    placed = stored(rows.mapInArrow(place, "id long, label long, vector array<double>, i int, j int, far_i double, far_j double"), "hard_negatives")
    index.reach = [np.zeros(len(b)) for b in index.books]
    cells = placed.groupBy("i", "j").agg(F.count(F.lit(1)).alias("n"), F.max("far_i").alias("far_i"), F.max("far_j").alias("far_j"))
    for r in cells.collect():
        index.rows[r["i"], r["j"]] = r["n"]
        for reach, centre, far in zip(index.reach, (r["i"], r["j"]), (r["far_i"], r["far_j"])):
            reach[centre] = max(reach[centre], far)
    block = F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / BLOCK))
    # There are at most MAX_CENTRES ** 2 cells.
    dealt = placed.join(F.broadcast(cells.select("i", "j", "n")), ["i", "j"])
    return index, dealt.select((F.col("i") * MAX_CENTRES + F.col("j")).alias("cell"), block.alias("block"), "id", "label", "vector")


def best_in_windows(scores: np.ndarray, allowed: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``top`` highest allowed scores of each row; the first columns win ties."""
    masked = np.where(allowed, scores, -np.inf)
    n = masked.shape[1]
    least = np.partition(masked, n - top, axis=1)[:, n - top] if n > top else np.full(len(masked), -np.inf)
    row, column = np.nonzero(allowed & (masked >= least[:, None]))
    order = np.lexsort((column, -masked[row, column], row))
    row, column = row[order], column[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return row[rank < top], column[rank < top]


def _search_blocks(width: int, top: int):
    """For batches sorted by block, each block's vectors before its anchors: the best vectors in every window."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, ids, labels, vectors = None, [], [], []
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("cell", "block", "asks")], axis=1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(keys)]):
                part, key = batch.slice(a, b - a), tuple(keys[a, :2])
                if key != at:
                    at, ids, labels, vectors = key, [], [], []
                found = part.column("id").to_numpy(), part.column("label").to_numpy(), matrix(part.column("vector"), width)
                if not keys[a, 2]:
                    for held, new in zip((ids, labels, vectors), found):
                        held.append(new)
                    continue
                if len(ids) > 1:
                    ids, labels, vectors = [np.concatenate(ids)], [np.concatenate(labels)], [np.concatenate(vectors)]
                anchors, own, asked = found
                low, high, same, window = (part.column(c).to_numpy(zero_copy_only=False) for c in ("low", "high", "same", "window"))
                for s in range(0, len(anchors), 64):
                    e = s + 64
                    scores = asked[s:e] @ vectors[0].T
                    allowed = (scores >= low[s:e, None]) & (scores <= high[s:e, None]) & (ids[0] != anchors[s:e, None])
                    allowed &= (labels[0] == own[s:e, None]) == same[s:e, None]
                    row, column = best_in_windows(scores, allowed, top)
                    columns = anchors[s:e][row], window[s:e][row], scores[row, column].astype(np.int64), ids[0][column]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "window", "score", "id"])
        return_memory()

    return search


def best_per_window(found: DataFrame, top: int) -> DataFrame:
    ranked = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top)


def search_windows(index: MultiIndex, blocks: DataFrame, asked: DataFrame, top: int) -> DataFrame:
    """The ``top`` best vectors in each window of scores: ``anchor``, ``window``, ``score``, ``id`` and ``rank``.

    ``asked`` has a row per anchor and window: ``id``, ``label``, ``vector``, the number ``window``, the
    scores ``low`` to ``high``, and whether the ``same`` label is wanted or another one.

    The first pass visits the best cells until they hold enough vectors to expect an
    answer. What it finds, or else the window's lower end, is a score that the second pass needs
    not go below: it visits every other cell whose bound reaches it. Nothing outside them can
    belong to the answer.
    """
    spark = blocks.sparkSession
    width, shared = index.width, spark.sparkContext.broadcast(index)
    enough = sum(index.rows.values()) // 16 + 1

    def cells(second: bool):
        def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                chosen = []
                vectors = matrix(batch.column("vector"), width)
                floors, highs = (batch.column(c).to_numpy() for c in ("floor", "high"))
                for vector, floor, high in zip(vectors, floors, highs):
                    seen, cells = 0, []
                    for bound, cell in index.cells_by_bound(vector):
                        if bound < floor:
                            break
                        if seen < enough:
                            # The cells of the first pass.
                            seen += index.rows[cell]
                            if second:
                                continue
                        elif not second:
                            break
                        cells.append({"cell": cell[0] * MAX_CENTRES + cell[1], "blocks": -(-index.rows[cell] // BLOCK)})
                    chosen.append(cells)
                kind = pa.list_(pa.struct([("cell", pa.int32()), ("blocks", pa.int32())]))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chosen, kind)], names=[*batch.schema.names, "cells"])

        return visit

    def scored(asked: DataFrame, second: bool) -> DataFrame:
        given = asked.select("id", "label", "vector", "window", "low", "high", "same", "floor")
        schema = "id long, label long, vector array<double>, window long, low double, high double, same boolean, floor double, cells array<struct<cell: int, blocks: int>>"
        sent = given.mapInArrow(cells(second), schema).select("*", F.inline("cells"))
        sent = sent.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        columns = ["cell", "block", "asks", "id", "label", "vector", "window", "low", "high", "same"]
        # What was found so far narrows the window from below.
        sent = sent.withColumns({"asks": F.lit(True), "low": F.col("floor")}).select(columns)
        held = blocks.withColumns({"asks": F.lit(False), "window": F.lit(0).cast("long"), "low": F.lit(0.0), "high": F.lit(0.0), "same": F.lit(False)})
        both = held.select(columns).union(sent).repartition("cell", "block").sortWithinPartitions("cell", "block", "asks", "id")
        return both.mapInArrow(_search_blocks(width, top), "anchor long, window long, score long, id long")

    first = stored(best_per_window(scored(asked.withColumn("floor", F.col("low")), False), top), "hard_negatives")
    reached = first.where(F.col("rank") == top).select(F.col("anchor").alias("_a"), F.col("window").alias("_w"), F.col("score").cast("double").alias("reached"))
    again = asked.join(reached, (F.col("id") == F.col("_a")) & (F.col("window") == F.col("_w")), "left")
    rest = scored(again.withColumn("floor", F.coalesce("reached", "low")), True)
    return best_per_window(first.drop("rank").union(rest), top)


def mine_hard_negatives(
    vectors: DataFrame,
    every: int = 100,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """For each anchor and each of its best positives, the hardest negatives.

    Anchors are the rows whose id is divisible by ``every``. A score is the inner product of two vectors
    in whole 256ths, exact below 2**53. An anchor's positives are the best other rows of its
    label. A positive's negatives are the best rows of other labels that score at most as high
    as it and at least ``least_percent`` of that; a positive below 0 has none. Smaller ids win ties. ``rank``
    counts a positive's negatives from 1; fewer are returned where there are fewer.

    Ids and labels are whole numbers. Rows without an id or a label, and vectors that are NULL or hold NULL or
    non-finite components, take no part. Of rows that repeat an id the one with the smallest label,
    then vector, counts. Shorter vectors count as if they ended in zeros.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    id_, label, vector = F.col(id_col).cast("long"), F.col(label_col).cast("long"), F.col(vector_col)
    given = vectors.where(id_.isNotNull() & label.isNotNull() & complete(vector))
    given = given.select(id_.alias("id"), F.struct(label.alias("label"), whole_numbers(vector).alias("vector")).alias("row"))
    rows = stored(given.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "hard_negatives")
    index, blocks = build_index(rows)
    anchors = rows.where(F.col("id") % every == 0)
    any_score = {"window": F.lit(0).cast("long"), "low": F.lit(float("-inf")), "high": F.lit(float("inf")), "same": F.lit(True)}
    best = stored(search_windows(index, blocks, anchors.withColumns(any_score), positives), "hard_negatives")
    best = best.select("anchor", F.col("id").alias("positive"), F.col("score").alias("positive_score"))
    least = F.expr(f"({least_percent} * positive_score + 99) div 100").cast("double")
    wanted = best.where("positive_score >= 0").select(
        F.col("anchor").alias("id"), F.col("positive").alias("window"), least.alias("low"), F.col("positive_score").cast("double").alias("high"), F.lit(False).alias("same")
    )
    found = search_windows(index, blocks, anchors.join(wanted, "id"), negatives)
    joined = found.join(best, (found["anchor"] == best["anchor"]) & (found["window"] == best["positive"]))
    return joined.select(
        found["anchor"].alias("anchor_id"), F.col("positive").alias("positive_id"), F.col("rank").cast("int").alias("rank"),
        F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )
