"""Ingestion from headered CSV text: with declared types, checked against the sources it was written from, or with discovered ones."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.audit import multiset_mismatch
from starmart.sources.csv import read_raw_csv
from starmart.sources.discovery import read_discovered_csv
from starmart.sources.parquet import write_table


def csv_roundtrip_audit(spark: SparkSession, expected: Mapping[str, DataFrame], csv_root: str) -> DataFrame:
    """Read each source from ``{csv_root}/{name}.csv`` with declared types and compare.

    One row per source: ``n_rows`` read and ``n_mismatched``, the rows of either side
    not matched one-to-one by an identical row of the other. A faithful reading
    keeps leading zeros, exact money, seconds and multi-line text, and gives 0.
    """
    back = read_raw_csv(spark, csv_root, names=list(expected))
    frames = [
        multiset_mismatch(expected[name], back[name]).select(
            F.lit(name).alias("table_name"), F.col("n_right").alias("n_rows"), "n_mismatched"
        )
        for name in expected
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


def load_undeclared_csv(spark: SparkSession, files: Mapping[str, str], out_dir: str) -> DataFrame:
    """Store each CSV of ``files`` (table name to path) as a Parquet table below ``out_dir``, with the types its values fit.

    Returns a row per table and column: its number of values and the kind found
    (``integer``, ``decimal``, ``timestamp`` or ``text``). A value that can't be loaded fails the job.
    """
    report = []
    for name, path in files.items():
        table, found = read_discovered_csv(spark, path)
        write_table(table, f"{out_dir.rstrip('/')}/{name}")
        report += [(name, column.name, column.n_values, column.kind) for column in found]
    return spark.createDataFrame(report, "table_name string, column_name string, n_values bigint, found_type string")
