"""Judge documents by fixed rules and by how much they read like trusted text.

The language score is the mean log-likelihood ratio of a text's hashed byte 4-grams between
two multinomials: one counted over trusted documents, one over the whole corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.flat_text import SPACE, FlatTexts, mixed, windows
from starmart.llm.storage import map_text, prepare_workers, small_slices

BUCKETS = 1 << 16
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def grams(texts: FlatTexts) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each byte 4-gram, and which positions start one that lies in a single text."""
    b = texts.bytes.astype(np.uint32)
    if len(b) < 4:
        return np.zeros(0, np.int64), np.zeros(0, bool)
    code = b[:-3] | b[1:-2] << 8 | b[2:-1] << 16 | b[3:] << 24
    whole = np.ones(len(b) + 1, bool)
    for back in (1, 2, 3):
        whole[np.maximum(texts.offsets[1:] - back, 0)] = False
    return (code * np.uint32(2654435761) >> np.uint32(16)).astype(np.int64), whole[: len(code)]


def gram_counts(docs: DataFrame, trusted: str, text_col: str) -> DataFrame:
    """Occurrences of every bucket in all texts and in those where ``trusted`` is true."""
    prepare_workers(docs.sparkSession)

    def count(batches):
        every, good = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for part in small_slices(batches, "text"):
            texts = FlatTexts(part.column("text"))
            bucket, whole = grams(texts)
            every += np.bincount(bucket[whole], minlength=BUCKETS)
            chosen = np.repeat(part.column("trusted").to_numpy(zero_copy_only=False), np.diff(texts.offsets))[: len(whole)]
            good += np.bincount(bucket[whole & chosen], minlength=BUCKETS)
        seen = np.flatnonzero(every)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen, every[seen], good[seen])], names=["bucket", "every", "good"])

    chosen = docs.select(F.coalesce(text_col, F.lit("")).alias("text"), F.coalesce(trusted, F.lit(False)).alias("trusted"))
    counted = chosen.mapInArrow(count, "bucket long, every long, good long")
    return counted.groupBy("bucket").agg(F.sum("every").alias("every"), F.sum("good").alias("good"))


def log_ratios(counts: DataFrame) -> np.ndarray:
    """Per bucket the log of its trusted share over its corpus share, one added to each count.

    There is one row per bucket, a fixed number. Without any trusted text all are 0.
    """
    every, good = np.ones(BUCKETS), np.ones(BUCKETS)
    for row in counts.collect():
        every[row["bucket"]] += row["every"]
        good[row["bucket"]] += row["good"]
    if good.sum() == BUCKETS:
        return np.zeros(BUCKETS)
    return np.log(good / good.sum()) - np.log(every / every.sum())


def line_and_word_counts(texts: FlatTexts) -> dict[str, np.ndarray]:
    """The counts that the fixed rules use, one array entry per text."""
    visible = ~SPACE[texts.bytes]
    words, text = texts.words()
    starts, ends, of = texts.spans(texts.bytes != 10)
    marks = np.r_[0, np.cumsum(visible)]
    held = marks[ends] > marks[starts]
    lines = texts.hashes(starts[held], ends[held]) ^ mixed(of[held].astype(np.uint64) + np.uint64(1))
    _, first = np.unique(lines, return_index=True)
    # Windows of different texts differ by the text's own number.
    found, at = windows(words, text, 5)
    found = found ^ mixed(text[at].astype(np.uint64) + np.uint64(1))
    order = np.argsort(found)
    same = found[order][1:] == found[order][:-1]
    again = at[order[np.r_[same, False] | np.r_[False, same]]] if len(order) else at
    cover = np.bincount(again, minlength=len(words) + 1) - np.bincount(again + 5, minlength=len(words) + 1)
    per = lambda numbers: np.bincount(numbers, minlength=texts.n)
    return {
        "n_words": per(text),
        "word_chars": texts.per_text(visible & (texts.bytes & 0xC0 != 0x80)),
        "n_symbols": texts.per_text(SYMBOLS[texts.bytes]),
        "n_dup_lines": per(of[held]) - per(of[held][first]),
        "n_repeat_words": per(text[np.cumsum(cover[:-1]) > 0]),
    }


def judge_documents(
    docs: DataFrame, labels: DataFrame, keep: tuple[str, ...] = ("doc_id",), threshold: float = -0.25, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Counts, language score and verdict for every document, beside the columns ``keep``.

    ``labels`` names trusted documents (``quality`` = 1 under the same id); their text
    makes the target multinomial, all texts make the other. A document fails the fixed
    rules (``base_failed``) with fewer than 10 words or with over a fifth of its words in
    repeated 5-word windows. It is ``kept`` if it passes them and ``score``, its mean log
    ratio, is at least ``threshold``. NULL texts count as empty and fail. Without trusted
    documents every ratio is taken as 0, so that the fixed rules decide alone.
    """
    spark = docs.sparkSession
    trusted = labels.where("quality = 1").select(F.col(id_col).alias("_trusted")).distinct()
    joined = docs.select(F.col(id_col), F.col(text_col)).join(trusted.hint("shuffle_hash"), F.col(id_col) == F.col("_trusted"), "left")
    counts = gram_counts(joined.withColumn("_good", F.col("_trusted").isNotNull()), "_good", text_col)
    ratios = log_ratios(counts)
    shared = spark.sparkContext.broadcast(ratios)

    def make():
        ratio = shared.value

        def judged(column: pa.Array) -> list:
            texts = FlatTexts(column)
            found = line_and_word_counts(texts)
            bucket, whole = grams(texts)
            whole = np.r_[whole, np.zeros(len(texts.bytes) - len(whole), bool)]
            values = np.zeros(len(whole))
            values[: len(bucket)] = ratio[bucket]
            score = texts.per_text(np.where(whole, values, 0)) / np.maximum(texts.per_text(whole), 1)
            failed = (found["n_words"] < 10) | (100 * found["n_repeat_words"] > 20 * found["n_words"])
            return [*found.values(), failed, score, ~failed & (score >= threshold)]

        return judged

    added = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, score double, kept boolean"
    return map_text(docs, text_col, list(keep), added, make)


def keep_good_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`judge_documents` keeps, with all their columns, whatever their names."""
    packed = docs.select(F.col(id_col), F.col(text_col), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"))
    return judge_documents(packed, labels, ("_row",), id_col=id_col, text_col=text_col).where("kept").select("_row.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every document, with labelled good documents as the trusted text."""
    return judge_documents(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
