"""What each filter of a corpus costs and adds, in every order in which the filters can run.

Documents that fail the same set of filters are alike here, so they are counted once per
set. All orders then follow from the survivors of each subset of filters: a step's effect is
the difference of two subsets.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.storage import prepare_workers, stored

WORD = r"[^\x20\x09-\x0D]+"


def text_failures(text: Column) -> dict[str, Column]:
    """The filters that look at a text alone: too short, repetitive, shouting, and holding signs of markup."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failure_counts(
    docs: DataFrame, labels: DataFrame, failures: Mapping[str, Column], part: str = "lang", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Documents per ``part`` and ``failed``: how many there are, how many ``good`` and how many ``toxic`` ones.

    ``failed`` has one bit per entry of ``failures``, from the lowest on, and then one for
    documents whose text a smaller id holds too. A NULL text is empty, a NULL part the
    empty string. A document without an id is never a copy. Rows that repeat an id count each; they
    are copies only of smaller ids. An id with several labels has each that any row gives it.

    Texts are read once and shuffled as hashes. The first holder of a text is
    looked up by text and id together, so copies of one text spread over all tasks.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    bits = sum((F.when(condition, 1 << i).otherwise(0) for i, condition in enumerate(failures.values())), F.lit(0))
    judged = stored(
        docs.select(
            F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{part}`").cast("string"), F.lit("")).alias("part"),
            bits.alias("failed"), F.unhex(F.sha2(text, 256)).alias("held"),
        ),
        "filter_audit",
    )
    firsts = judged.groupBy(F.col("held").alias("_held")).agg(F.min("id").alias("_first")).where("_first is not null")
    marks = labels.groupBy(F.col(id_col).alias("_labelled")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    known = judged.join(firsts, (F.col("held") == F.col("_held")) & (F.col("id") == F.col("_first")), "left")
    known = known.join(marks, F.col("id") == F.col("_labelled"), "left")
    copy = F.when(F.col("id").isNotNull() & F.col("_first").isNull(), 1 << len(failures)).otherwise(0)
    return known.groupBy("part", (F.col("failed") + copy).alias("failed")).agg(
        F.count(F.lit(1)).alias("documents"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")
    )


def survivors(failed: np.ndarray, counts: np.ndarray, n_filters: int) -> np.ndarray:
    """What is left of ``counts`` under every subset of filters, by the subset's bits.

    Subsets are visited in Gray-code order, so that each differs from the last by one
    filter. Every cell counts how many of the active filters it fails, and only cells that
    the switched filter drops or brings back change the running sum.
    """
    left = np.zeros((1 << n_filters, counts.shape[1]), np.int64)
    against, running, active = np.zeros(len(failed), np.int64), counts.sum(axis=0), 0
    left[0] = running
    for step in range(1, 1 << n_filters):
        switched = step & -step
        active ^= switched
        hit = failed & switched != 0
        if active & switched:
            running = running - counts[hit & (against == 0)].sum(axis=0)
            against[hit] += 1
        else:
            against[hit] -= 1
            running = running + counts[hit & (against == 0)].sum(axis=0)
        left[active] = running
    return left


def effects_of_steps(left: np.ndarray, names: str) -> pd.DataFrame:
    """Every step of every order of the filters ``names``, from the survivors of all subsets."""
    every, rows = len(left) - 1, []
    for order in permutations(range(len(names))):
        active = 0
        for step, i in enumerate(order, 1):
            after = active | 1 << i
            removed, good, toxic = left[active] - left[after]
            failing, alone = left[0, 0] - left[1 << i, 0], left[every ^ 1 << i, 0] - left[every, 0]
            rows.append(("".join(names[j] for j in order), step, names[i], left[after, 0], removed, failing - removed, alone, good, toxic))
            active = after
    columns = ["filter_order", "step", "filter", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
    steps = pd.DataFrame(rows, columns=columns)
    return steps.assign(shapley=steps.groupby("filter")["removed"].transform("sum"))


def filter_interactions(counts: DataFrame, names: str) -> DataFrame:
    """For every part, order of the filters and step, what that step does.

    ``counts`` comes from :func:`failure_counts`; ``names`` has one letter per bit. ``kept`` are the
    documents after the step, ``removed`` those that go in it, ``redundant`` those that
    fail its filter but went earlier, ``unique_fails`` those that fail no other filter.
    ``good_lost`` and ``toxic_lost`` count the labelled ones among the removed. ``shapley`` adds up
    what the step's filter removes over all orders. A part is at most one row per subset of
    filters, whatever the corpus holds. A corpus without documents has no parts.
    """
    prepare_workers(counts.sparkSession)

    def walk(cells: pd.DataFrame) -> pd.DataFrame:
        left = survivors(cells["failed"].to_numpy(np.int64), cells[["documents", "good", "toxic"]].to_numpy(np.int64), len(names))
        steps = effects_of_steps(left, names)
        steps.insert(0, "part", cells["part"].iloc[0])
        return steps

    schema = "part string, filter_order string, step int, filter string, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"
    return counts.groupBy("part").applyInPandas(walk, schema)


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The interactions of four text filters and exact deduplication over all documents, per language."""
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    failures = text_failures(F.coalesce("text", F.lit("")))
    return filter_interactions(failure_counts(docs, labels, failures), "ABCDE")
