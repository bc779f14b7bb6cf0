"""From raw documents to packed training sequences, one stored stage after another.

Each stage takes (spark, docs, sf_dir) and works on all that the stage before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.byte_bpe import read_spec
from starmart.llm.line_dedup import drop_site_lines
from starmart.llm.near_dedup import drop_near_duplicates
from starmart.llm.packing import pack_documents
from starmart.llm.quality_rules import keep_good_documents
from starmart.llm.storage import stored
from starmart.llm.substring_dedup import drop_repeated_passages


def _measured(docs: DataFrame) -> DataFrame:
    """Documents whose text has changed: their length again, without those that have no words left."""
    counted = docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs
    return counted.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that repeat themselves or don't read like those labelled good."""
    return keep_good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that a source repeats in many of its documents."""
    return _measured(drop_site_lines(docs, "source"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, with a similarity of 0.8 or more."""
    return drop_near_duplicates(docs, percent=80)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds too."""
    return _measured(drop_repeated_passages(docs))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all that is left into sequences of 4096."""
    spec = read_spec(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pack_documents(docs, spec, with_ids=True)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``, each written as Parquet and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
