"""Pack tokenised documents into sequences of one length with little padding."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm import word_bpe
from starmart.llm.byte_bpe import SLICE, read_spec
from starmart.llm.cutting_stock import pack_histogram
from starmart.llm.ranks import gapless_ranks
from starmart.llm.storage import map_text, stored

STEP = 8
#: Words whose ids a Python worker remembers: many for speed; fewer where the ids themselves are
#: shuffled, since the workers keep this memory while the shuffle needs it.
MANY_WORDS, FEW_WORDS = 500_000, 50_000


def token_pieces(docs: DataFrame, spec: str, capacity: int, end_id: int, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Each document's tokens, closed by ``end_id``, cut after every ``capacity`` tokens.

    One row per piece: the id, ``start`` (tokens before it), ``length``, ``ids_crc32`` (of
    its ids as little-endian 32-bit numbers) and ``doc_tokens``. An empty or NULL text
    is one piece that holds the end id alone. ``with_ids`` adds the token ids themselves.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)
    end, width = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def make():
        codec = word_bpe.loaded(shared.value, FEW_WORDS if with_ids else MANY_WORDS)

        def pieces(texts) -> list[list]:
            encoded = [ids + end for ids in codec.encode_batch(texts.cast("binary").to_pylist())]
            cuts = [
                [
                    {"start": a // 4, "length": len(part := ids[a : a + width]) // 4, "ids_crc32": zlib.crc32(part)}
                    | ({"ids": np.frombuffer(part, "<i4")} if with_ids else {})
                    for a in range(0, len(ids), width)
                ]
                for ids in encoded
            ]
            return [[len(ids) // 4 for ids in encoded], cuts]

        return pieces

    ids = ", ids: array<int>" if with_ids else ""
    added = f"doc_tokens long, pieces array<struct<start: long, length: long, ids_crc32: long{ids}>>"
    found = map_text(docs, text_col, [id_col], added, make, SLICE).select(id_col, "doc_tokens", F.inline("pieces"))
    return found.select(id_col, "start", "length", "ids_crc32", "doc_tokens", *(["ids"] if with_ids else []))


def assign_sequences(pieces: DataFrame, capacity: int, order: list[str]) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there; no sequence exceeds ``capacity``.

    Lengths are counted in steps of 8 tokens. Column generation over this histogram finds
    patterns of lengths that fill a sequence. The pieces of each length are ranked, and
    each pattern takes the next ranks of the lengths it holds. ``order`` breaks ties.
    """
    steps = pieces.withColumn("_steps", F.ceil(F.col("length") / STEP).cast("int"))
    histogram = sorted(steps.groupBy("_steps").count().collect())
    bins = pack_histogram(np.array([r[0] for r in histogram], np.int64), np.array([r[1] for r in histogram], np.int64), capacity // STEP)
    # From which rank on the pieces of a length go to which sequences, so many to each.
    runs, taken, sequence = [], np.zeros(len(histogram), np.int64), 0
    for times, pattern in bins:
        for i in np.flatnonzero(pattern):
            runs.append((histogram[i][0] << 40 | int(taken[i]), sequence, int(pattern[i])))
            taken[i] += times * pattern[i]
        sequence += times
    plan = pieces.sparkSession.sparkContext.broadcast(np.array(sorted(runs), np.int64).reshape(-1, 3))

    @F.pandas_udf("long")
    def sequence_of(steps: pd.Series, rank: pd.Series) -> pd.Series:
        starts, first, each = plan.value.T
        place = steps.to_numpy(np.int64) << 40 | rank.to_numpy(np.int64)
        run = np.searchsorted(starts, place, "right") - 1
        return pd.Series(first[run] + (place - starts[run]) // each[run])

    ranked = gapless_ranks(steps, "_steps", [F.col(c) for c in order], "_rank")
    placed = ranked.withColumn("sequence_id", sequence_of("_steps", "_rank")).drop("_steps", "_rank")
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), *order).rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))


def pack_documents(docs: DataFrame, spec: str, capacity: int = 4096, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Where every token of every document goes: one row per piece with its sequence and offset.

    Texts are read once; only the narrow piece table is sorted and shuffled. Each row of
    a repeated document is packed on its own. An empty table gives no rows. ``with_ids``
    adds each piece's token ids, so that the sequences can be read from the result alone.
    """
    pieces = token_pieces(docs, spec, capacity, end_id, id_col, text_col, with_ids)
    if not with_ids:
        return assign_sequences(stored(pieces, "packing"), capacity, [id_col, "start", "ids_crc32"])
    pieces = stored(pieces.withColumn("_piece", F.monotonically_increasing_id()), "packing")
    placed = assign_sequences(pieces.drop("ids"), capacity, [id_col, "start", "ids_crc32"])
    return placed.join(pieces.select("_piece", "ids"), "_piece").drop("_piece")


def packed_corpus(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens; the vocabulary lies in ``$TOKENIZER_DIR``."""
    spec = read_spec(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"), spec)
