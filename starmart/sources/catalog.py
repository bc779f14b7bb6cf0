"""Load the raw sources with their declared schemas, from Parquet or from CSV.

A raw folder holds ``<source>.parquet`` files, or a ``manifest.json`` that maps source
names to CSV files or folders beside it (see :func:`starmart.sources.csv.write_manifest`).

A source whose file is missing, or that lacks a declared column, fails the load
instead of silently yielding NULL columns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.sources.csv import read_listed_csv, read_manifest
from starmart.sources.schemas import RAW_SCHEMAS, RAW_SOURCES, SchemaMismatch


def conform(df: DataFrame, schema: T.StructType, name: str = "table") -> DataFrame:
    """Project ``df`` to ``schema``: every declared column must exist; types are cast.

    Casts are no-ops when the stored type already matches, so Catalyst keeps the
    projection inside the scan's whole-stage code.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SchemaMismatch(f"{name}: missing columns {missing}")
    cols = []
    for field in schema.fields:
        col = F.col(field.name)
        if present[field.name] != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw source below ``root``, conformed to its declared schema."""
    manifest = read_manifest(spark, root)
    if manifest is not None:
        return read_listed_csv(spark, root, manifest, name)
    return conform(spark.read.parquet(table_path(root, name)), RAW_SCHEMAS[name], name)


def read_sources(spark: SparkSession, root: str, names: Iterable[str] = RAW_SOURCES) -> dict[str, DataFrame]:
    """A name → DataFrame catalog of raw sources, each read lazily."""
    return {name: read_source(spark, root, name) for name in names}
