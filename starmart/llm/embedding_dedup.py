"""Find near-duplicate vectors by lattice hashing and exact cosine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.components import connected_components
from starmart.llm.flat_text import mixed
from starmart.llm.storage import prepare_workers, sorted_groups, stored

TABLES, PROBES, CELL_WIDTH = 10, 2, 1.5
BLOCK = 1024


def nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest whole-number point whose coordinates have an even sum."""
    near = np.rint(x)
    rest = x - near
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(rest[odd]).argmax(axis=1)
    near[odd, worst] += np.where(rest[odd, worst] >= 0, 1, -1)
    return near


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """The nearest point of the E8 lattice: even whole-number points, and those moved by a half everywhere."""
    whole, half = nearest_even(x), nearest_even(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


def e8_neighbours() -> np.ndarray:
    """The 240 shortest lattice vectors."""
    eye = np.eye(8)
    whole = [s * eye[i] + t * eye[j] for i in range(8) for j in range(i) for s in (1, -1) for t in (1, -1)]
    signs = 1 - 2 * (np.arange(256)[:, None] >> np.arange(8) & 1)
    return np.vstack([whole, signs[signs.prod(axis=1) > 0] / 2])


NEIGHBOURS = e8_neighbours()


def lattice_cells(vectors: np.ndarray) -> np.ndarray:
    """For unit vectors the keys of the cells they meet others in: in each table their own and the nearest neighbours."""
    n, dims = vectors.shape
    keys = np.zeros((n, TABLES, 1 + PROBES), np.uint64)
    weights = np.random.default_rng(8).integers(0, 2**63, 8, np.uint64) | np.uint64(1)
    for table in range(TABLES):
        x = vectors @ (np.random.default_rng([dims, table]).normal(size=(dims, 8)) / CELL_WIDTH)
        own = nearest_e8(x)
        nearest = np.argpartition(-((x - own) @ NEIGHBOURS.T), PROBES, axis=1)[:, :PROBES]
        cells = np.concatenate([own[:, None], own[:, None] + NEIGHBOURS[nearest]], axis=1)
        whole = (2 * cells).astype(np.int64).astype(np.uint64)
        keys[:, table] = mixed((whole * weights).sum(axis=2) + np.uint64(dims * TABLES + table))
    return keys.view(np.int64)


def unit_rows(column: pa.Array) -> np.ndarray:
    """Vectors of one length in double precision, scaled to length 1."""
    rows = np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable(vector: Column) -> Column:
    """True for vectors without NULL or non-finite components that aren't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _with_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = batch.column("vector")
        sizes = np.asarray(vectors.value_lengths())
        for dims in np.unique(sizes):
            part = batch.filter(pa.array(sizes == dims))
            keys = lattice_cells(unit_rows(part.column("vector"))).reshape(part.num_rows, -1)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(keys), pa.list_(pa.int64()))], names=[*part.schema.names, "cells"])


def _link_cells(least: float):
    """For each cell the vectors linked in it: how many links count here, and a vector of their group."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("id", pa.int64()), ("n", pa.int64()), ("root", pa.int64())])
        out: list[tuple[np.ndarray, ...]] = []
        waiting = 0
        for group in sorted_groups(batches, ["cell", "low", "high"]):
            column = lambda name: group[name].combine_chunks()
            ids, block, weight = (column(c).to_numpy() for c in ("id", "block", "weight"))
            vectors = unit_rows(column("vector"))
            cell, low, high = (column(c)[0].as_py() for c in ("cell", "low", "high"))
            near = np.triu(vectors @ vectors.T >= least, 1)
            if low != high:
                near &= block[:, None] != block[None, :]
            i, j = np.nonzero(near)
            if not len(i):
                continue
            # A pair may meet in several cells; it counts in the one with the smallest key.
            cells = np.asarray(column("cells").flatten()).reshape(len(ids), TABLES, 1 + PROBES)
            counts = np.zeros(len(ids), np.int64)
            for at in range(0, len(i), 50_000):
                a, b = i[at : at + 50_000], j[at : at + 50_000]
                same = (cells[a][:, :, :, None] == cells[b][:, :, None, :]).any(axis=3)
                here = np.where(same, cells[a], np.iinfo(np.int64).max).min(axis=(1, 2)) == cell
                counts += np.bincount(a[here], weight[b[here]], len(ids)).astype(np.int64)
                counts += np.bincount(b[here], weight[a[here]], len(ids)).astype(np.int64)
            root = ids.copy()
            while True:
                lower = root.copy()
                np.minimum.at(lower, i, root[j])
                np.minimum.at(lower, j, root[i])
                if (lower == root).all():
                    break
                root = lower
            linked = np.unique(np.r_[i, j])
            out.append((ids[linked], counts[linked], root[linked]))
            waiting += len(linked)
            if waiting > 20_000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], schema=schema)
                out, waiting = [], 0
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], schema=schema)

    return link


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For every vector its number of links, its ``component_id`` (the smallest id reachable) and whether it is ``kept``.

    Vectors are linked when their cosine is at least ``least``. Vectors that are NULL, zero
    or hold NULL or non-finite components, and vectors of different lengths, are never
    linked, nor are vectors without an id; these have no component either. Ids are whole numbers.

    Equal vectors are joined first and count with their number. Each vector is projected
    to 8 dimensions in several tables and meets those whose own or neighbouring cell of the
    E8 lattice is one of its own. Large cells are divided into blocks, and every pair of
    blocks is a task's work of its own.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    given = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    comparable = F.col("id").isNotNull() & usable(F.col("vector"))
    sets = stored(given.where(comparable).groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("weight")), "embeddings")
    schema = T.StructType([*sets.schema.fields, T.StructField("cells", T.ArrayType(T.LongType()))])
    rows = stored(sets.mapInArrow(_with_cells, schema), "embeddings")
    placed = rows.withColumn("cell", F.explode(F.array_distinct("cells")))
    full = stored(placed.groupBy(F.col("cell").alias("_cell")).count().where("count > 1"), "embeddings")
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    dealt = placed.join(full, F.col("cell") == F.col("_cell")).withColumns(
        {"blocks": blocks, "block": F.pmod(F.xxhash64("id"), blocks).cast("int")}
    )
    # A row goes to every pair of blocks that holds its own.
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("id", "vector", "weight", "cells", "cell", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    found = dealt.repartition("cell", "low", "high").sortWithinPartitions("cell", "low", "high").mapInArrow(_link_cells(least), "id long, n long, root long")
    found = stored(found, "embeddings")
    links = found.groupBy("id").agg(F.sum("n").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    ends = sets.join(links.withColumnRenamed("id", "_l"), F.col("id") == F.col("_l"), "left").join(groups, F.col("id") == F.col("node"), "left")
    ends = ends.select(
        F.col("vector").alias("_vector"),
        (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("_links"),
        F.coalesce("component", "id").alias("_component"),
    )
    out = given.join(ends, comparable & (F.col("vector") == F.col("_vector")), "left")
    component = F.coalesce("_component", "id")
    return out.select(F.col("id").alias(id_col), F.coalesce("_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept"))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """The links and the near-duplicate group of every stored embedding."""
    return near_duplicate_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
